"""Loads that merge into stored tables, against plain readings of everything loaded."""

from __future__ import annotations

import csv
import datetime as dt
import io
import re
import zipfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of_spark
from windmark.layout import LAYOUT, POSITION
from windmark.plans import analysis, deliveries, incremental
from windmark.sources import month_table


def _fields(line):
    line = line.removeprefix("\ufeff").removesuffix("\r")
    return [value or None for value in next(csv.reader([line]), [])]


def _newest(lines, archives):
    """Merged observations by plain search, from ``(file_name, line_no, line)`` and ``(name, delivered_at, content)``."""
    versions = [((False, "", name, -1, number, line), line, None) for name, number, line in lines]
    first = {}
    for name, at, content in sorted(archives, key=lambda a: a[1]):
        first.setdefault(name, (at, content))
    for name, (at, content) in first.items():
        try:
            archive = zipfile.ZipFile(io.BytesIO(content))
        except zipfile.BadZipFile:
            continue
        for member, info in enumerate(archive.infolist()):
            text = archive.read(info).decode()
            if text.removeprefix("\ufeff").startswith('"'):
                versions += [((True, str(at), name, member, number, ""), line, name)
                             for number, line in enumerate(text.removesuffix("\n").split("\n"), 1)]
    found = {}
    for version, line, archive in versions:
        fields = _fields(line)
        date = fields[POSITION["DATE"]] if len(fields) > 1 else None
        if len(fields) < len(LAYOUT) or fields[POSITION["LATITUDE"]] == "LATITUDE" or fields[0] is None:
            continue
        try:
            assert re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d", date or "")
            at = dt.datetime.fromisoformat(date)
        except (AssertionError, ValueError):
            continue
        kind = fields[POSITION["REPORT_TYPE"]]
        found.setdefault((fields[0], at, kind and kind.strip(" ")), []).append((version, fields, archive))
    rows = []
    for key, all_versions in found.items():
        _, fields, archive = max(all_versions, key=lambda v: v[0])
        rows.append((*key, *(fields[POSITION[c]] for c in ("LATITUDE", "LONGITUDE", "HourlyWindSpeed", "HourlyDryBulbTemperature")),
                     archive, len(all_versions)))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_merged_deliveries_equal_a_plain_merge(spark, tmp_path, scale):
    tables, table = data_dir(scale), str(tmp_path / "merged")
    lines = [tuple(r) for r in spark.read.parquet(f"{tables}/obs_lines.parquet").select("file_name", "line_no", "line").collect()]
    archives = [tuple(r) for r in spark.read.parquet(f"{tables}/station_archives.parquet").select("archive_name", "delivered_at", "content").collect()]
    want = _newest(lines, archives)
    assert rows_of_spark(deliveries.merge_deliveries(spark, tables, table)) == want
    # The same deliveries again change nothing.
    assert rows_of_spark(deliveries.merge_deliveries(spark, tables, table)) == want


def _row(station, date, wind, kind="FM-15"):
    """A line made up for the test, with just the fields that matter filled."""
    fields = [""] * len(LAYOUT)
    for name, value in (("STATION", station), ("DATE", date), ("LATITUDE", "1.0"), ("LONGITUDE", "2.0"),
                        ("REPORT_TYPE", kind), ("HourlyWindSpeed", wind)):
        fields[POSITION[name]] = value
    return ",".join(f'"{value}"' for value in fields)


def _zip(members):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, lines in members:
            archive.writestr(name, "\n".join(lines) + "\n")
    return out.getvalue()


def _land(spark, folder, lines, archives):
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.mode("overwrite").parquet(f"{folder}/obs_lines.parquet")
    spark.createDataFrame(archives, "archive_name string, delivered_at timestamp, content binary").write.mode("overwrite").parquet(
        f"{folder}/station_archives.parquet")


def test_later_deliveries_revise_only_their_months(spark, tmp_path):
    folder, table = str(tmp_path / "in"), tmp_path / "merged"
    day = lambda d: dt.datetime(2024, 3, d)
    lines = [("2024/a.csv", 1, _row("a", "2024-01-05T00:00:00", "3")), ("2024/a.csv", 2, _row("a", "2024-02-05T00:00:00", "4"))]
    first = [("one.zip", day(2), _zip([("a.csv", [_row("a", "2024-02-05T00:00:00", "5", "FM-15 ")])]))]
    _land(spark, folder, lines, first)
    deliveries.merge_deliveries(spark, folder, str(table))
    # One archive comes again with other content, and a new one is older than what is stored.
    later = first + [("one.zip", day(9), _zip([("a.csv", [_row("a", "2024-02-05T00:00:00", "99")])])),
                     ("two.zip", day(1), _zip([("a.csv", [_row("a", "2024-02-05T00:00:00", "6"), _row("b", "2024-02-05T00:00:00", "7")])]))]
    _land(spark, folder, lines, later)
    got = {(r.station, r.observed_at.month): (r.wind_speed, r.archive_name, r.versions) for r in
           deliveries.merge_deliveries(spark, folder, str(table)).collect()}
    assert got == {("a", 1): ("3", None, 1), ("a", 2): ("5", "one.zip", 3), ("b", 2): ("7", "two.zip", 1)}
    assert [p.name for p in (table / "load=1").glob("month=*")] == ["month=2024-02"]


def test_merging_moves_and_sorts_lines_once(spark, tmp_path, monkeypatch):
    folder, written = str(tmp_path / "in"), []
    _land(spark, folder, [("2024/a.csv", 1, _row("a", "2024-01-05T00:00:00", "3"))], [])
    monkeypatch.setattr(deliveries, "write_load", lambda spark, table, rows, sources: written.append(rows))
    deliveries.merge_deliveries(spark, folder, str(tmp_path / "merged"))
    written[0].write.partitionBy("month").parquet(str(tmp_path / "out"))
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    lines = plan[:plan.index("Union")]
    assert lines.count("Exchange") == 1 and lines.count("Sort [") == 1


def test_new_and_changed_files_count_once(spark, tmp_path):
    tables, folder, table = data_dir("odd"), str(tmp_path / "in"), str(tmp_path / "means")
    lines = spark.read.parquet(f"{tables}/obs_lines.parquet")
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    changed = names[3]
    versions = [
        lines.where(F.col("file_name") != names[0]),
        lines,
        # The changed file loses most of its lines, and with them whole months.
        lines.where((F.col("file_name") != changed) | (F.col("line_no") < 4)),
    ]
    for version in versions:
        version.write.mode("overwrite").parquet(f"{folder}/obs_lines.parquet")
        got = incremental.upsert_monthly_means(spark, folder, table)
        assert rows_of_spark(got) == rows_of_spark(analysis.monthly_means(spark, folder))


def test_a_task_gets_few_rows_however_many_there_are(spark):
    rows = spark.range(10).selectExpr("id", "'2024-01' as month")
    assert month_table.gathered_by_month(rows, "id").rdd.getNumPartitions() == 8
    assert month_table.gathered_by_month(rows, "id", 30 * month_table.TASK_ROWS).rdd.getNumPartitions() == 30


def test_an_interrupted_load_leaves_no_trace(spark, tmp_path, monkeypatch):
    tables, table = data_dir("odd"), tmp_path / "means"
    with monkeypatch.context() as patch:
        # As if the second load had stopped with its months and ledger written.
        patch.setattr(month_table, "_loads", lambda *_: [])
        with pytest.raises(OSError):
            incremental.upsert_monthly_means(spark, tables, str(table))
    assert list(table.glob("_staged-*"))
    got = incremental.upsert_monthly_means(spark, tables, str(table))
    assert rows_of_spark(got) == rows_of_spark(analysis.monthly_means(spark, tables))
