"""Incremental loading of station files into a stored monthly-means table.

The table keeps each file's share of a month: the sum and number of its counted values
per location.  New files add shares, and a file that changed replaces its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from windmark.functions.numbers import coerce_numeric
from windmark.layout import WIND_SPEED
from windmark.operators.projections import month_readings
from windmark.operators.sampling import global_rank
from windmark.plans.analysis import MONTHLY_MEANS_SQL, lines_of
from windmark.session import run_dir
from windmark.sources.month_table import gathered_by_month, merged_sources, months_of, read_months, write_load

SHARES_SCHEMA = ("file_name STRING, latitude STRING, longitude STRING, wind_speed_sum DOUBLE, wind_speed_n BIGINT, "
                 "rows BIGINT, month STRING")


def load_ranges(lines: DataFrame, loads: int, work_dir: str) -> list[Row]:
    """``load, first, last, files``: distinct file names split into ``loads`` consecutive ranges.

    File names are ranked with a range-partitioned global rank, so no single
    task sorts every name; one small row per load comes back.
    """
    ranked = global_rank(lines.select("file_name").distinct(), "file_name", f"{work_dir}/ranked_files")
    load = F.floor(F.col("rank") * loads / F.lit(ranked.count())).cast("int")
    return (ranked.groupBy(load.alias("load"))
            .agg(F.min("file_name").alias("first"), F.max("file_name").alias("last"), F.count("*").alias("files"))
            .orderBy("load").collect())


def content_digest() -> Column:
    """Aggregate over a file's lines: equal for equal lines, in whatever order they are stored."""
    line = F.xxhash64("line_no", "line")
    return F.concat_ws(":", F.count("*"), F.sum(F.shiftright(line, 32)), F.sum(line.bitwiseAND(0xFFFFFFFF)))


def merge_files(spark: SparkSession, table_dir: str, lines: DataFrame, work_dir: str) -> None:
    """Bring the table up to date with the files in ``lines``: only new and changed ones are parsed."""
    known = merged_sources(spark, table_dir)
    digests = lines.groupBy(F.col("file_name").alias("source")).agg(content_digest().alias("digest"))
    digests.join(known, ["source", "digest"], "left_anti").write.parquet(f"{work_dir}/files")
    files = spark.read.parquet(f"{work_dir}/files")
    if files.isEmpty():
        return
    names = files.select(F.col("source").alias("file_name"))
    value = coerce_numeric("wind_speed")
    (month_readings(lines.join(names, "file_name", "left_semi"), [WIND_SPEED], keep=("file_name",))
     .groupBy("file_name", "latitude", "longitude", "month")
     .agg(F.sum(value).alias("wind_speed_sum"), F.count(value).alias("wind_speed_n"), F.count("*").alias("rows"))
     .write.parquet(f"{work_dir}/shares"))
    new = spark.read.parquet(f"{work_dir}/shares")
    stored = read_months(spark, table_dir, SHARES_SCHEMA)
    # Shares of an earlier version count nothing from now on; their months are written anew even if no other share is left.
    old = (stored.join(names, "file_name", "left_semi")
           .withColumns({"wind_speed_sum": F.lit(None).cast("double"), "wind_speed_n": F.lit(0).cast("long"), "rows": F.lit(0).cast("long")}))
    months = months_of(new.select("month").unionByName(old.select("month")))
    others = read_months(spark, table_dir, SHARES_SCHEMA, months).join(names, "file_name", "left_anti")
    shares = gathered_by_month(others.unionByName(old).unionByName(new), "file_name").drop("section")
    write_load(spark, table_dir, shares, files)


def stored_monthly_means(spark: SparkSession, table_dir: str) -> DataFrame:
    """The monthly means over all files merged so far."""
    total = F.sum("wind_speed_n")
    return (read_months(spark, table_dir, SHARES_SCHEMA).where("rows > 0").groupBy("latitude", "longitude", "month")
            .agg(F.when(total > 0, F.sum("wind_speed_sum") / total).alias("wind_speed"), total.alias("wind_speed_n")))


def upsert_monthly_means(spark: SparkSession, tables_dir: str, table_dir: str | None = None,
                         loads: int = 2) -> DataFrame:
    """Load the landed files in ``loads`` increments (file-name order), merging each into the table.

    The result equals the monthly means over all files at once.  Run again on the same
    table, it takes in files that are new or changed since, and nothing twice.
    """
    work = run_dir(spark, "monthly_means_loads")
    table = table_dir or f"{work}/table"
    lines = lines_of(spark, tables_dir)
    for load in load_ranges(lines, loads, work):
        merge_files(spark, table, lines.where(F.col("file_name").between(load["first"], load["last"])), f"{work}/{load.load}")
    return stored_monthly_means(spark, table)


UPSERT_MONTHLY_MEANS_SQL = MONTHLY_MEANS_SQL
