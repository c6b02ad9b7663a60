"""Level shifts, day and night means and stored quantiles against plain versions."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import numpy as np
import pytest

from tests.conftest import assert_same_rows, data_dir, rows_of_spark
from windmark.functions.numbers import coerce_numeric
from windmark.layout import WIND_SPEED
from windmark.operators.level_shifts import level_shifts, steady_pieces
from windmark.operators.projections import month_readings
from windmark.plans import stations, wind_quantiles
from windmark.plans.analysis import lines_of


def _plain_pieces(values):
    """The same cuts from the definition, one at a time."""
    n, best = len(values), (0.0, 0)
    deviation = statistics.stdev(values) if n > 1 else 0
    for k in range(7, n - 6):
        if deviation:
            a, b = ((statistics.fmean(part) - statistics.fmean(values)) / deviation for part in (values[:k], values[k:]))
            best = max(best, (round(k * a * a + (n - k) * b * b, 7), -k))
    if best[0] <= 15:
        return [n]
    return _plain_pieces(values[:-best[1]]) + _plain_pieces(values[-best[1]:])


def test_pieces_equal_those_of_the_definition():
    rng = random.Random(5)
    for _ in range(40):
        levels = [rng.choice([0, 5, 9]) for _ in range(rng.randrange(1, 5))]
        values = [level + rng.gauss(0, 1) for level in levels for _ in range(rng.randrange(1, 60))]
        assert [b - a for a, b in steady_pieces(np.array(values))] == _plain_pieces(values)
    assert steady_pieces(np.full(100, 3.0)) == [(0, 100)]


def test_a_planted_shift_is_found_and_a_steady_series_left_whole(spark):
    rng, first = random.Random(1), dt.date(2024, 1, 1)
    rows = [(name, first + dt.timedelta(days=i), 10 + rng.gauss(0, 1) + (6 if name == "moved" and i >= 80 else 0))
            for name in ("moved", "steady") for i in range(200)] + [("steady", first + dt.timedelta(days=300), None), ("short", first, 1.0)]
    got = {(r.station, r.first_day): r for r in level_shifts(spark.createDataFrame(rows, "station string, day date, value double")).collect()}
    assert set(got) == {("moved", first), ("moved", first + dt.timedelta(days=80)), ("steady", first), ("short", first)}
    assert got["moved", first + dt.timedelta(days=80)].shift == pytest.approx(6, abs=0.5) and got["steady", first].shift is None


def test_daylight_means_match_their_sql(spark, duck, tables):
    assert_same_rows(stations.daylight_means(spark, tables), duck, stations.DAYLIGHT_MEANS_SQL)


def test_stored_quantiles_stay_within_their_rank_error(spark, tmp_path):
    tables, table = data_dir("sf0.01"), str(tmp_path / "quantiles")
    got = wind_quantiles.incremental_wind_quantiles(spark, tables, table)
    values = {}
    readings = month_readings(lines_of(spark, tables), [WIND_SPEED]).withColumn("value", coerce_numeric("wind_speed"))
    for r in readings.where("value is not null").collect():
        values.setdefault((r.latitude, r.longitude, r.month[5:]), []).append(r.value)
    rows = got.collect()
    assert {(r.latitude, r.longitude, r.month): r.n for r in rows} == {key: len(v) for key, v in values.items()}
    for r in rows:
        own = sorted(values[r.latitude, r.longitude, r.month])
        for name, rank in wind_quantiles.QUANTILES.items():
            places = [i for i, v in enumerate(own, 1) if v == r[name]]
            assert places and min(abs(p - rank * r.n) for p in (places[0], places[-1], min(max(rank * r.n, places[0]), places[-1]))) <= 0.01 * r.n + 1
    # The same year again changes nothing.
    wind_quantiles.load_year(lines_of(spark, tables), "2023", table)
    assert rows_of_spark(wind_quantiles.stored_quantiles(spark, table).drop(*wind_quantiles.QUANTILES)) == rows_of_spark(
        got.drop(*wind_quantiles.QUANTILES))
