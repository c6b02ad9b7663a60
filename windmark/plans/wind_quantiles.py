"""Usual and extreme wind speeds per location and calendar month, kept current year by year.

The stored table has a quantile sketch per location, month and year of files.  Sketches
merge, so earlier years are never read again.  Of a year that is loaded several times the newest load counts.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.numbers import coerce_numeric
from windmark.layout import WIND_SPEED
from windmark.operators.projections import month_readings
from windmark.plans.analysis import lines_of
from windmark.session import run_dir

# Quantiles from a sketch of this size stand within half a percent of their rank, also after merging.
SKETCH_SIZE = 1000
QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}


def load_year(lines: DataFrame, year: str, table_dir: str) -> None:
    """Summarise the files of ``year`` (named ``<year>/<station>.csv``) into the table, in place of what it had of them."""
    value = coerce_numeric("wind_speed")
    readings = month_readings(lines.where(F.col("file_name").startswith(f"{year}/")), [WIND_SPEED])
    (readings.select("latitude", "longitude", F.substring("month", 6, 2).alias("month"), value.alias("value")).where("value is not null")
     .groupBy("latitude", "longitude", "month").agg(F.count("*").alias("n"), F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))
     .write.parquet(f"{table_dir}/year={year}/load={time.time_ns()}"))


def stored_quantiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Quantiles over all years loaded so far."""
    sketches = spark.read.parquet(table_dir)
    # One row a year.
    newest = F.broadcast(sketches.groupBy("year").agg(F.max("load").alias("load")))
    merged = sketches.join(newest, ["year", "load"]).groupBy("latitude", "longitude", "month").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
    return merged.select("latitude", "longitude", "month", "n", *[
        F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in QUANTILES.items()])


def incremental_wind_quantiles(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Load the landed files year by year, and return the 10th, 50th and 90th percentile of all."""
    table, lines = table_dir or f"{run_dir(spark, 'wind_quantiles')}/table", lines_of(spark, tables_dir)
    # As many rows as there are years.
    years = lines.select(F.substring_index("file_name", "/", 1).alias("year")).distinct().orderBy("year").collect()
    for row in years:
        load_year(lines, row.year, table)
    return stored_quantiles(spark, table)
