"""Silent stations over lines that arrive in any order."""

from __future__ import annotations

import datetime as dt

from tests.conftest import assert_same_rows
from windmark.sources.observations import LINES_SCHEMA
from windmark.streaming import silences
from windmark.streaming.common import read_published


def test_stream_matches_its_sql(spark, duck, tables):
    assert_same_rows(silences.stream_silent_stations(spark, tables), duck, silences.SILENT_STATIONS_SQL)


def test_late_lines_change_silences_and_alerts_come_once(spark, tmp_path):
    source, out = str(tmp_path / "lines"), str(tmp_path)
    at = lambda day, hour=12: dt.datetime(2023, 5, day, hour)

    def deliver(*reports):
        lines = [("2023/x.csv", i, f'"{station}","{when:%Y-%m-%dT%H:%M:%S}","1.0","2.0"') for i, (station, when) in enumerate(reports)]
        spark.createDataFrame(lines, LINES_SCHEMA).write.mode("append").parquet(source)
        silences.start_silent_stations(spark, source, f"{out}/table", f"{out}/alerts", f"{out}/checkpoint").awaitTermination()
        found = {(r.station, r.silent_since.day, r.resumed_at and r.resumed_at.day) for r in read_published(spark, f"{out}/table").collect()}
        alerts = sorted((r.station, r.silent_since.day, r.alerted_at.day) for r in spark.read.parquet(f"{out}/alerts").collect())
        return found, alerts

    assert deliver(("a", at(1)), ("b", at(1)), ("b", at(2)), ("b", at(3))) == ({("a", 1, None)}, [("a", 1, 3)])
    # The silence goes on: no second alert.  One that is over when it is first seen raises none.
    assert deliver(("b", at(4)), ("b", at(7))) == ({("a", 1, None), ("b", 4, 7)}, [("a", 1, 3)])
    # Late lines split one silence and cancel the other; repeats change nothing.
    assert deliver(("a", at(3)), ("b", at(5)), ("b", at(6)), ("b", at(6))) == (
        {("a", 1, 3), ("a", 3, None)}, [("a", 1, 3), ("a", 3, 7)])
