"""Jobs without a flat SQL statement, checked by brute force in Python over the same lines."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from datetime import datetime

import duckdb
import pytest

from tests.conftest import _norm, assert_same_rows, data_dir, rows_of_spark
from windmark.layout import LAYOUT
from windmark.plans import analysis, parsing, quality

NUMBER = re.compile(r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$")
DATE = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\Z")


def _fields(line):
    if line.startswith("\ufeff"):
        line = line[1:]
    if line.endswith("\r"):
        line = line[:-1]
    row = next(csv.reader(io.StringIO(line)), [])
    row = [None if f == "" else f for f in row]
    return row + [None] * (len(LAYOUT) - len(row))


def _valid(d):
    if d is None or not DATE.match(d):
        return False
    try:
        datetime.strptime(d, "%Y-%m-%dT%H:%M:%S")
        return True
    except ValueError:
        return False


def _number(x):
    return float(x) if x is not None and NUMBER.match(x) else None


def _lines(scale):
    return duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM '{data_dir(scale)}/obs_lines.parquet'").fetchall()


def _obs(scale):
    out = []
    for f, n, line in _lines(scale):
        row = _fields(line)
        if row[2] == "LATITUDE":
            continue
        out.append((f, n, row))
    return out


@pytest.fixture(scope="module")
def odd_obs():
    return _obs("odd")


def test_location_series_brute_force(spark, odd_obs):
    series = defaultdict(list)
    for _, _, row in odd_obs:
        series[(row[2], row[3])].append((row[1], row[23]))
    key = lambda p: (p[0] is not None, p[0] or "", p[1] is not None, p[1] or "")
    want = {loc: (len(v), tuple(sorted(v, key=key))) for loc, v in series.items()}
    got = {(r.latitude, r.longitude): (r.n, tuple((x.date, x.wind_speed) for x in r.readings))
           for r in analysis.location_series(spark, data_dir("odd")).collect()}
    assert got == want


def _monthly(obs, col):
    acc = defaultdict(list)
    for _, _, row in obs:
        if _valid(row[1]):
            acc[(row[2], row[3], row[1][:7])].append(_number(row[col]))
    return {k: ([x for x in v if x is not None]) for k, v in acc.items()}


def test_monthly_series_brute_force(spark, odd_obs):
    monthly = _monthly(odd_obs, 23)
    per_loc = defaultdict(list)
    for (lat, lon, month), vals in monthly.items():
        per_loc[(lat, lon)].append((month, _norm(sum(vals) / len(vals)) if vals else None, len(vals)))
    want = {k: (len(v), tuple(sorted(v))) for k, v in per_loc.items()}
    got = {(r.latitude, r.longitude): (r.n_months, tuple((m.month, _norm(m.wind_speed), m.wind_speed_n)
                                                         for m in r.months))
           for r in analysis.monthly_series(spark, data_dir("odd")).collect()}
    assert got == want


def test_measure_layers_brute_force(spark, odd_obs):
    want = {}
    for label, col in (("WindSpeed", 23), ("DryBulbTemperature", 10)):
        per_loc = defaultdict(list)
        for (lat, lon, _), vals in _monthly(odd_obs, col).items():
            per_loc[(lat, lon)].append(sum(vals) / len(vals) if vals else None)
        points = []
        for (lat, lon), means in per_loc.items():
            m = [x for x in means if x is not None]
            points.append((lat, lon, _norm(sum(m) / len(m)) if m else None))
        want[label] = (len(points), tuple(sorted(points, key=lambda p: (p[0], p[1], p[2] is not None, p[2] or 0))))
    got = {r.measure: (r.n_points, tuple((p.latitude, p.longitude, _norm(p.value)) for p in r.points))
           for r in analysis.measure_layers(spark, data_dir("odd")).collect()}
    assert got == want


def test_validate_file_headers_brute_force(spark):
    lines = _lines("odd")
    by_file = defaultdict(list)
    for f, n, line in lines:
        by_file[f].append((n, line))
    want = {}
    for f, rows in by_file.items():
        rows.sort(key=lambda r: r[0])
        headers = [line for _, line in rows if _fields(line)[2] == "LATITUDE"]
        first = rows[0][1]
        matches = all(next(csv.reader(io.StringIO(h.lstrip("\ufeff").rstrip("\r")))) == list(LAYOUT)
                      for h in headers)
        first_is_header = _fields(first)[2] == "LATITUDE"
        status = ("missing" if not headers else
                  "ok" if first_is_header and matches and len(headers) == 1 else "irregular")
        want[f] = (len(headers), first.startswith("\ufeff"), first_is_header, matches, status)
    got = {r.file_name: (r.header_lines, r.has_bom, r.first_is_header, r.matches, r.status)
           for r in quality.validate_file_headers(spark, data_dir("odd")).collect()}
    assert got == want
    assert {v[4] for v in got.values()} >= {"ok", "irregular"}


def test_approx_location_count_within_bounds(spark, odd_obs):
    exact = defaultdict(set)
    for _, _, row in odd_obs:
        if _valid(row[1]):
            exact[row[1][:7]].add((row[2], row[3]))
    got = {r.month: r.locations for r in quality.approx_location_count(spark, data_dir("odd")).collect()}
    assert set(got) == set(exact)
    for month, locs in exact.items():
        n = len(locs)
        assert got[month] == n if n < 100 else abs(got[month] - n) <= 0.05 * n


def test_approx_wind_quantiles_rank_error(spark, odd_obs):
    values = defaultdict(list)
    for _, _, row in odd_obs:
        v = _number(row[23])
        if _valid(row[1]) and v is not None:
            values[(row[2], row[3])].append(v)
    got = {(r.latitude, r.longitude): r for r in quality.approx_wind_quantiles(spark, data_dir("odd")).collect()}
    assert set(got) == set(values)
    for loc, vals in values.items():
        vals.sort()
        n = len(vals)
        r = got[loc]
        assert r.n == n
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            ranks = [i for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(i - p * n) for i in ranks) <= max(0.01 * n, 1)


def test_land_observations(spark, tmp_path, odd_obs):
    landed = parsing.land_observations(spark, data_dir("odd"), str(tmp_path / "landed"))
    assert landed.count() == len(odd_obs)
    invalid = sum(1 for _, _, row in odd_obs if not _valid(row[1]))
    assert landed.where("NOT valid").count() == invalid
    quarantine = spark.read.parquet(str(tmp_path / "landed" / "quarantine"))
    assert rows_of_spark(quarantine) == rows_of_spark(parsing.quarantine_bad_rows(spark, data_dir("odd")))


def test_scan_observations_shown_columns(spark, duck, tables):
    cols = ["file_name", "line_no", "STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME",
            "REPORT_TYPE", "HourlyDryBulbTemperature", "HourlyWindSpeed"]
    assert_same_rows(parsing.scan_observations_job(spark, tables).select(*cols), duck,
                     parsing.SCAN_OBSERVATIONS_SQL)


def test_hll_sketch_error_at_larger_counts(spark):
    from pyspark.sql import functions as F

    from windmark.operators import approx

    df = spark.range(0, 200_000).select((F.col("id") % 7).alias("g"), F.col("id").cast("string").alias("k"))
    exact = {r.g: r.n for r in df.groupBy("g").agg(F.countDistinct("k").alias("n")).collect()}
    got = {r.g: r.est for r in approx.approx_distinct_per_group(df, "g", F.col("k"), "est").collect()}
    assert all(abs(got[g] - n) <= 0.05 * n for g, n in exact.items())
    small = spark.range(0, 99).select(F.lit(1).alias("g"), F.col("id").cast("string").alias("k"))
    assert approx.approx_distinct_per_group(small, "g", F.col("k"), "est").first().est == 99
