"""Merging delivered archives into the landed station files.

The merged table holds each observation once, in its newest version: one row per
station, time and report type, with all fields as written.  It is partitioned by month,
and a merge rewrites only the months for which something arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.text import csv_field_count, parse_csv_fields
from windmark.functions.times import is_valid_date, month_key, parse_observed_at
from windmark.layout import DRY_BULB, LAYOUT, WIND_SPEED, layout_ddl
from windmark.plans.analysis import lines_of
from windmark.plans.archives import archives_of
from windmark.session import run_dir
from windmark.sources import archives as arc
from windmark.sources.month_table import gathered_by_month, has_loads, merged_sources, months_of, read_months, write_load
from windmark.sources.observations import drop_header_rows, parse_observations

KEY = ("station", "observed_at", "report_type")
# Versions are compared field by field: delivered ones are newer than landed ones.
VERSION = "delivered: BOOLEAN, at: TIMESTAMP, name: STRING, member: INT, line_no: BIGINT"
FIELDS = layout_ddl(LAYOUT).replace("` STRING", "`: STRING")
MERGED_SCHEMA = (f"station STRING, observed_at TIMESTAMP_NTZ, report_type STRING, fields STRUCT<{FIELDS}>, "
                 f"version STRUCT<{VERSION}>, versions BIGINT, month STRING")


def _landed_versions(lines: DataFrame) -> DataFrame:
    version = F.struct(F.lit(False), F.lit(None), "file_name", F.lit(None), "line_no").cast(f"struct<{VERSION}>")
    return lines.select("line", version.alias("version"))


def _delivered_versions(lines: DataFrame, archives: DataFrame) -> DataFrame:
    arrivals = archives.groupBy("archive_name").agg(F.min("delivered_at").alias("at"))
    version = F.struct(F.lit(True), "at", "archive_name", "member_index", "line_no").cast(f"struct<{VERSION}>")
    return lines.join(arrivals, "archive_name").select("line", version.alias("version"))


def _checked(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Header-free rows with the reason why they cannot be merged, null for those that can."""
    reason = (F.when(~is_valid_date("DATE"), "bad_date").when(F.col("STATION").isNull(), "no_station")
              .when(csv_field_count("line") < len(LAYOUT), "short_row"))
    return drop_header_rows(parse_observations(lines, ["LATITUDE", *columns], keep=("version", "line"))).withColumn("reason", reason)


def newest_versions(rows: DataFrame, count: int = 0) -> DataFrame:
    """One row per observation: its newest version and how many there were.

    ``rows`` have the table's columns and ``line``, which holds the text where ``fields`` is
    null.  They are moved once, as text, and only the newest are taken apart.  The result is
    gathered and sorted by month, as it is written; ``count`` is about the number of rows.
    """
    # A month that cannot be null needs no other sort for writing.
    dealt = gathered_by_month(rows.withColumn("month", F.coalesce("month", F.lit(""))), "station", count)
    # A file landed twice can hold two lines under one number; the greater text then counts.
    newest = dealt.groupBy("month", "section", *KEY).agg(
        F.max_by(F.struct("fields", "line"), F.struct("version", "line")).alias("newest"), F.max("version").alias("version"),
        F.sum("versions").alias("versions"))
    fields = F.coalesce("newest.fields", parse_csv_fields("newest.line"))
    return newest.select(*KEY, fields.alias("fields"), "version", "versions", "month")


def merge_versions(spark: SparkSession, table_dir: str, lines: DataFrame, sources: DataFrame, count: int = 0) -> None:
    """Merge ``version, line`` rows, about ``count``, into the table, and enter their ``sources`` in its ledger."""
    new = _checked(lines, ["STATION", "DATE", "REPORT_TYPE"]).where("reason is null").select(
        F.col("STATION").alias("station"), parse_observed_at("DATE").alias("observed_at"),
        F.trim("REPORT_TYPE").alias("report_type"), F.lit(None).cast(f"struct<{FIELDS}>").alias("fields"), "version",
        F.lit(1).cast("long").alias("versions"), month_key("DATE").alias("month"), "line")
    if has_loads(spark, table_dir):
        stored = read_months(spark, table_dir, MERGED_SCHEMA, months_of(new))
        new, count = new.unionByName(stored.withColumn("line", F.lit(None).cast("string"))), count + stored.count()
    write_load(spark, table_dir, newest_versions(new, count), sources)


def merge_deliveries(spark: SparkSession, tables_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge all landed files and delivered archives that the table does not hold yet; return its main columns.

    Each landed file and each archive name is merged once, an archive as first delivered.
    A run folder keeps what was left out: ``quarantine`` has the lines that cannot be used
    and ``rejects`` the archives and members that cannot be read, each with its reason.
    """
    work = run_dir(spark, "merge_deliveries")
    table = table_dir or f"{work}/table"
    known = merged_sources(spark, table).select("source") if has_loads(spark, table) else None

    def unmerged(rows: DataFrame, kind: str, name: str) -> DataFrame:
        rows = rows.withColumn("source", F.concat(F.lit(f"{kind} "), name))
        # A join would move all lines, even where there is nothing to leave out.
        return rows if known is None else rows.join(known, "source", "left_anti")

    landed = unmerged(lines_of(spark, tables_dir), "file", "file_name")
    archives = unmerged(archives_of(spark, tables_dir), "archive", "archive_name")

    arc.unpack_archives(archives).write.parquet(f"{work}/unpacked")
    unpacked = spark.read.schema(arc.UNPACKED_SCHEMA).parquet(f"{work}/unpacked")
    arc.archive_rejects(unpacked).write.parquet(f"{work}/rejects")
    lines = _landed_versions(landed).unionByName(_delivered_versions(unpacked.where("reason is null"), archives))
    (_checked(lines, ["STATION", "DATE"]).where("reason is not null").select("version.*", "reason", "line")
     .write.parquet(f"{work}/quarantine"))

    landed.select("source").unionByName(archives.select("source")).distinct().write.parquet(f"{work}/sources")
    sources = spark.read.parquet(f"{work}/sources")
    if not sources.isEmpty():
        merge_versions(spark, table, lines, sources.withColumn("digest", F.lit(None).cast("string")), landed.count() + unpacked.count())
    return read_months(spark, table, MERGED_SCHEMA).select(
        *KEY, F.col("fields.LATITUDE").alias("latitude"), F.col("fields.LONGITUDE").alias("longitude"),
        F.col(f"fields.{WIND_SPEED}").alias("wind_speed"), F.col(f"fields.{DRY_BULB}").alias("dry_bulb_temperature"),
        F.when(F.col("version.delivered"), F.col("version.name")).alias("archive_name"), "versions")
