"""Jobs over delivered station archives: unpacking, inventory, means and the daily analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.times import is_valid_date, month_key
from windmark.layout import WIND_SPEED
from windmark.operators import aggregates as agg
from windmark.operators.projections import month_readings, unpivot_measures
from windmark.session import run_dir
from windmark.sources import archives as arc
from windmark.sources.observations import observations, read_lines

WIND = [WIND_SPEED]
ARCHIVE_LINE_KEYS = ("archive_name", "member_index", "member", "line_no")


def archives_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return arc.read_archives(spark, f"{tables_dir}/station_archives.parquet")


def unpacked_archives(spark: SparkSession, tables_dir: str, out: str) -> DataFrame:
    """Every line, and every reject with its reason, unpacked once into the table ``out``."""
    arc.unpack_archives(archives_of(spark, tables_dir)).write.parquet(out)
    return spark.read.schema(arc.UNPACKED_SCHEMA).parquet(out)


def scan_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per line of every readable station-file member of each distinct archive.

    Rejected archives and members are in the same run's table, as rows with a reason.
    """
    unpacked = unpacked_archives(spark, tables_dir, f"{run_dir(spark, 'scan_archives')}/lines")
    return unpacked.where("reason is null").drop("reason")


def archive_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unreadable archives and rejected members, with reasons."""
    return arc.archive_rejects(arc.unpack_archives(archives_of(spark, tables_dir)))


def archive_member_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every member of every distinct archive with its size and kind."""
    return arc.archive_member_inventory(archives_of(spark, tables_dir))


def archive_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean wind speed per location over the station files inside all delivered archives."""
    lines = scan_archives(spark, tables_dir)
    return agg.monthly_means(month_readings(lines, WIND), WIND)


def daily_analysis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From delivered archives to the plot-ready wind-speed heatmap table.

    Writes, under one run folder: ``lines`` (unpacked lines and reject rows),
    ``rejects``, ``readings`` (the parsed fields), ``location_series`` (the same per
    location in file order), ``monthly_means`` and ``heatmap``.  Each stage reads an
    earlier stage's table, so archives are unpacked and lines parsed once.  Nothing is ever deleted.
    """
    out = out_dir or run_dir(spark, "daily_analysis")
    unpacked = unpacked_archives(spark, tables_dir, f"{out}/lines")
    arc.archive_rejects(unpacked).write.mode("overwrite").parquet(f"{out}/rejects")
    lines = unpacked.where(F.col("reason").isNull()).drop("reason")

    obs = observations(lines, ["LATITUDE", "LONGITUDE", "DATE", WIND_SPEED], keep=ARCHIVE_LINE_KEYS)
    (obs.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"), *ARCHIVE_LINE_KEYS,
                F.col("DATE").alias("date"), F.col(WIND_SPEED).alias("wind_speed"))
     .write.mode("overwrite").parquet(f"{out}/readings"))
    readings = spark.read.parquet(f"{out}/readings")
    (readings.orderBy("latitude", "longitude", "archive_name", "member_index", "line_no")
     .write.mode("overwrite").parquet(f"{out}/location_series"))

    dated = readings.where(is_valid_date("date")).withColumn("month", month_key("date"))
    agg.monthly_means(dated, WIND).write.mode("overwrite").parquet(f"{out}/monthly_means")
    monthly = spark.read.parquet(f"{out}/monthly_means")
    long = unpivot_measures(agg.location_means(monthly, WIND), WIND)
    agg.heatmap_layer(long, with_points=False).write.mode("overwrite").parquet(f"{out}/heatmap")
    return spark.read.parquet(f"{out}/heatmap")


def pack_archives(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bundle landed lines into per-year archives of at most 200 files; one ZIP file per row.

    The summary is written once (that run writes the ZIP files) and read back.
    """
    out = out_dir or run_dir(spark, "packed")
    lines = read_lines(spark, f"{tables_dir}/obs_lines.parquet")
    arc.pack_archives(lines, f"{out}/archives", work_dir=f"{out}/work").write.mode("overwrite").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/summary").select("archive_name", "members", "lines")


def packed_lines(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read packed ZIP files back as ``file_name, line_no, line`` (the round trip of packing)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(archive_dir)
             .select(F.regexp_extract("path", r"([^/]*)$", 1).alias("archive_name"), "content"))
    lines = arc.unpack_archives(files, clean=False, dedupe=False).where(F.col("reason").isNull())
    year = F.regexp_extract("archive_name", r"^(.*)-\d+\.zip$", 1)
    return lines.select(F.concat(year, F.lit("/"), F.col("member")).alias("file_name"), "line_no", "line")
