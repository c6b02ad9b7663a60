"""Paged location histories, and reading only the pages of a date range."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of_spark
from windmark.plans import pages


def test_pages_match_their_sql_and_serve_a_date_range(spark, duck, tables, tmp_path):
    got = pages.location_series_pages(spark, tables, str(tmp_path / "out"))
    duck_pages = pages.LOCATION_SERIES_PAGES_SQL.replace("list(struct_pack(date := date, wind_speed := wind_speed) ORDER BY place)",
                                                         "list([date, wind_speed] ORDER BY place)")
    assert_same_rows(got.withColumn("readings", F.transform("readings", lambda r: F.array(r.date, r.wind_speed))), duck, duck_pages)
    assert got.where("n > 1000").isEmpty()

    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    ranged = pages.read_pages(spark, str(tmp_path / "out" / "pages"), "2023-03", "2023-04-15")
    overlap = [r for r in got.collect() if r.last_date and r.last_date >= "2023-03" and r.first_date[:10] <= "2023-04-15"]
    assert len(overlap) == ranged.count() > 0
    plan = ranged._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(last_date,2023-03)" in plan and "LessThanOrEqual(first_date,2023-04-15~)" in plan


def test_small_pages_of_odd_readings(spark):
    rows = [("1", "2", date, wind) for date in (None, "", "x", "2024-01-01T00:00:00", "2024-01-01T00:00:01") for wind in (None, "3", "3", "M")]
    frame = spark.createDataFrame(rows + [(None, "2", None, None)], "latitude string, longitude string, date string, wind_speed string")
    got = pages.series_pages(frame, 3).orderBy("page").collect()
    whole = [tuple(x) for r in got if r.latitude for x in r.readings]
    assert whole == sorted([r[2:] for r in rows], key=lambda r: [(v is not None, v or "") for v in r])
    assert [r.n for r in got if r.latitude] == [3] * 6 + [2] and len(rows_of_spark(pages.series_pages(frame.limit(0)))) == 0
