"""Tables partitioned by month that later loads merge into.

A load writes the months that it touches anew, under ``<table>/load=<number>``, and the
newest load that has a month holds all of it.  So the cost of a load follows what arrived and not the table, and
nothing is overwritten.  With the months a load keeps its ledger: the sources (files, archives) that it
took in and a digest of what they held.  Both appear at once when the finished folder gets its
name, so a load that stops half way leaves no trace.  One load may run at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER_SCHEMA = "source STRING, digest STRING, number INT"
# Rows as long as a station-file line that a task sorts at a time; they take about 100 MB.
TASK_ROWS = 100_000


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and a function from text to its path type."""
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def _folders(spark: SparkSession, path: str, key: str) -> list[str]:
    """The values in the names of the folders ``<key>=<value>`` in ``path``."""
    fs, to_path = _file_system(spark, path)
    names = [status.getPath().getName() for status in fs.listStatus(to_path(path))] if fs.exists(to_path(path)) else []
    return [name.removeprefix(f"{key}=") for name in names if name.startswith(f"{key}=")]


def _loads(spark: SparkSession, table_dir: str) -> list[int]:
    return sorted(map(int, _folders(spark, table_dir, "load")))


def has_loads(spark: SparkSession, table_dir: str) -> bool:
    return bool(_loads(spark, table_dir))


def merged_sources(spark: SparkSession, table_dir: str) -> DataFrame:
    """``source, digest`` of everything merged so far, each source as last taken in."""
    ledgers = [f"{table_dir}/load={number}/_ledger" for number in _loads(spark, table_dir)]
    if not ledgers:
        return spark.createDataFrame([], "source STRING, digest STRING")
    return (spark.read.schema(LEDGER_SCHEMA).parquet(*ledgers)
            .groupBy("source").agg(F.max_by("digest", "number").alias("digest")))


def read_months(spark: SparkSession, table_dir: str, schema: str, months: list[str] | None = None) -> DataFrame:
    """The table's rows, or those of ``months``; none before the first load.  ``schema`` ends with ``month STRING``."""
    newest = {month: number for number in _loads(spark, table_dir) for month in _folders(spark, f"{table_dir}/load={number}", "month")}
    paths = [f"{table_dir}/load={number}/month={month}" for month, number in newest.items() if months is None or month in months]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, load INT").option("basePath", table_dir).parquet(*paths).drop("load")


def months_of(rows: DataFrame) -> list[str]:
    """The months in ``rows``; their number is bounded by the calendar."""
    return [row.month for row in rows.select("month").distinct().collect()]


def gathered_by_month(rows: DataFrame, within: str, count: int = 0) -> DataFrame:
    """``rows`` dealt so that each month, and so each month's folder, is written by few tasks.

    A month takes its share of the tasks, by the values of ``within``, which the column ``section``
    numbers.  There are ``spark.sql.shuffle.partitions`` tasks, or more if ``count``, about the number
    of rows, would give one of them over TASK_ROWS.
    """
    partitions = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-count // TASK_ROWS))
    section = F.pmod(F.xxhash64(within), F.lit(max(1, partitions // 12)))
    return rows.withColumn("section", section).repartition(partitions, "month", "section")


def write_load(spark: SparkSession, table_dir: str, rows: DataFrame, sources: DataFrame) -> None:
    """Replace the months in ``rows`` by ``rows``, and enter ``sources`` (``source, digest``) in the ledger.

    Rows are written as they are dealt to tasks; :func:`gathered_by_month` deals them well.
    """
    number, staging = 1 + max(_loads(spark, table_dir), default=-1), f"{table_dir}/_staged-{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("month").parquet(staging)
    sources.select("source", "digest", F.lit(number).alias("number")).write.parquet(f"{staging}/_ledger")
    fs, to_path = _file_system(spark, table_dir)
    target = to_path(f"{table_dir}/load={number}")
    # Moving onto a folder that exists would put this load inside it.
    if fs.exists(target) or not fs.rename(to_path(staging), target):
        raise OSError(f"cannot move {staging} to {table_dir}/load={number}")
