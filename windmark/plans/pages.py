"""Each location's raw wind history, stored in pages of bounded size.

No row grows with history, and a date range is answered from the pages that overlap it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windmark.layout import WIND_SPEED
from windmark.operators.aggregates import LOCATION
from windmark.plans import sql_fragments as q
from windmark.plans.analysis import lines_of
from windmark.session import run_dir
from windmark.sources.observations import observations

PAGE_READINGS = 1000


def series_pages(readings: DataFrame, page_readings: int = PAGE_READINGS) -> DataFrame:
    """``latitude, longitude, page, first_date, last_date, n, readings`` from ``latitude, longitude, date, wind_speed`` texts.

    A reading's place in its location's history is its place in the day plus the readings
    of earlier days, so the longest sort is that of one location's day.  ``readings`` is read twice.
    """
    day = F.substring("date", 1, 10)
    days = readings.groupBy(*LOCATION, day.alias("day")).agg(F.count("*").alias("n"))
    earlier = days.select(*LOCATION, "day", (F.sum("n").over(Window.partitionBy(*LOCATION).orderBy("day")) - F.col("n")).alias("before"))
    keys = [*LOCATION, "day"]
    within = Window.partitionBy(*keys).orderBy("date", "wind_speed")
    placed = readings.withColumn("day", day).withColumn("place", F.row_number().over(within) - 1).alias("r").join(
        earlier.alias("e"), [F.col(f"r.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys])
    place = F.col("before") + F.col("place")
    return (placed.groupBy("r.latitude", "r.longitude", F.floor(place / page_readings).alias("page"))
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count("*").alias("n"),
                 F.sort_array(F.collect_list(F.struct("date", "wind_speed"))).alias("readings")))


def read_pages(spark: SparkSession, table_dir: str, first: str, last: str) -> DataFrame:
    """The stored pages that overlap the dates from ``first`` to ``last`` (texts as in DATE, or their beginnings).

    Pages lie in the order of their dates, so files and row groups outside the range are skipped.
    """
    # No date holds a tilde, which sorts after everything that can follow ``last`` in one.
    return spark.read.parquet(table_dir).where((F.col("last_date") >= first) & (F.col("first_date") <= last + "~"))


def location_series_pages(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every location's raw wind speed history as pages of 1,000 readings, and return them."""
    out = out_dir or run_dir(spark, "location_series_pages")
    obs = observations(lines_of(spark, tables_dir), ["DATE", "LATITUDE", "LONGITUDE", WIND_SPEED], keep=())
    obs.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"), F.col("DATE").alias("date"),
               F.col(WIND_SPEED).alias("wind_speed")).write.parquet(f"{out}/readings")
    pages = series_pages(spark.read.parquet(f"{out}/readings"))
    pages.write.parquet(f"{out}/unsorted")
    # Sorted from a written table, so that drawing the ranges does not page everything twice.
    spark.read.parquet(f"{out}/unsorted").orderBy("first_date").write.parquet(f"{out}/pages")
    return spark.read.parquet(f"{out}/pages")


LOCATION_SERIES_PAGES_SQL = f"""
WITH {q.observations_cte(['DATE', 'LONGITUDE', 'HourlyWindSpeed'])},
placed AS (SELECT LATITUDE AS latitude, LONGITUDE AS longitude, DATE AS date, HourlyWindSpeed AS wind_speed,
                  row_number() OVER (PARTITION BY LATITUDE, LONGITUDE ORDER BY DATE NULLS FIRST, HourlyWindSpeed NULLS FIRST) - 1 AS place
           FROM obs)
SELECT latitude, longitude, place // {PAGE_READINGS} AS page, min(date) AS first_date, max(date) AS last_date, count(*) AS n,
       list(struct_pack(date := date, wind_speed := wind_speed) ORDER BY place) AS readings
FROM placed GROUP BY ALL
"""
