"""Parsing, landing and row-level jobs over landed station-file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.geometry import point_geometry
from windmark.functions.numbers import coerce_numeric
from windmark.functions.times import month_key, parse_observed_at
from windmark.layout import DRY_BULB, LAYOUT, WIND_SPEED
from windmark.operators.projections import invalid_date_rows, project_location, project_location_month
from windmark.functions.text import csv_field_count, parse_csv_fields
from windmark.operators.quality import rejection_reason, split_rejected, with_rejection_reason
from windmark.plans import sql_fragments as q
from windmark.plans.analysis import lines_of
from windmark.session import run_dir
from windmark.sources.month_table import gathered_by_month
from windmark.sources.observations import drop_header_rows, observations, parse_observations, scan_observations

_SHOWN = ("STATION", "DATE", "LATITUDE", "LONGITUDE", "ELEVATION", "NAME", "REPORT_TYPE", DRY_BULB, WIND_SPEED)


def scan_observations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed line, headers included, parsed into the 125-column all-text layout."""
    return scan_observations(lines_of(spark, tables_dir))


def drop_header_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observations without header rows, wherever in a file they occur."""
    obs = parse_observations(lines_of(spark, tables_dir), ["STATION", "DATE", "LATITUDE", "LONGITUDE"])
    return drop_header_rows(obs)


def parse_observed_at_job(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each observation's DATE text and its wall-clock timestamp (null when invalid).

    With ``strict`` the job fails on the first invalid DATE instead.
    """
    obs = observations(lines_of(spark, tables_dir), ["DATE"])
    return obs.select("file_name", "line_no", F.col("DATE").alias("date_text"),
                      parse_observed_at("DATE", strict=strict).alias("observed_at"))


def month_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observation rows per calendar month label."""
    obs = observations(lines_of(spark, tables_dir), ["DATE"], keep=())
    return (obs.select(month_key("DATE").alias("month")).where(F.col("month").isNotNull())
            .groupBy("month").agg(F.count(F.lit(1)).alias("rows")))


def coerce_numeric_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw wind-speed text, how many rows carry it, and its numeric value."""
    obs = observations(lines_of(spark, tables_dir), [WIND_SPEED], keep=())
    return (obs.groupBy(F.col(WIND_SPEED).alias("raw")).agg(F.count(F.lit(1)).alias("n"))
            .select("raw", "n", coerce_numeric("raw").alias("value")))


def point_geometry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One plot point per distinct location text: x, y and ``POINT (x y)``."""
    obs = observations(lines_of(spark, tables_dir), ["LATITUDE", "LONGITUDE"], keep=())
    locations = obs.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude")).distinct()
    geo = point_geometry("latitude", "longitude")
    return locations.select("latitude", "longitude", geo["x"].alias("x"), geo["y"].alias("y"),
                            geo["wkt"].alias("wkt"))


def project_location_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location texts and the raw wind-speed and dry-bulb texts of every observation."""
    obs = observations(lines_of(spark, tables_dir), ["LATITUDE", "LONGITUDE", WIND_SPEED, DRY_BULB], keep=())
    return project_location(obs, [WIND_SPEED, DRY_BULB])


def project_location_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month, location texts and raw measure texts of every observation with a valid DATE."""
    obs = observations(lines_of(spark, tables_dir), ["DATE", "LATITUDE", "LONGITUDE", WIND_SPEED, DRY_BULB])
    return project_location_month(obs, [WIND_SPEED, DRY_BULB])


def dropped_for_invalid_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows the month projection drops, with their DATE text."""
    return invalid_date_rows(observations(lines_of(spark, tables_dir), ["DATE"]))


def typed_observations(obs: DataFrame) -> DataFrame:
    """Adds the typed columns to observation rows that hold their 125 texts in a ``fields`` struct.

    Column names resolve case-insensitively, so the raw ``LATITUDE`` and the
    typed ``latitude`` cannot both be top-level columns.
    """
    observed_at = parse_observed_at("fields.DATE")
    return obs.select(
        "*",
        F.col("fields.STATION").alias("station"), F.col("fields.LATITUDE").alias("latitude"),
        F.col("fields.LONGITUDE").alias("longitude"),
        F.regexp_replace("fields.REPORT_TYPE", r"^ +| +$", "").alias("report_type"), observed_at.alias("observed_at"),
        coerce_numeric(f"fields.{WIND_SPEED}").alias("wind_speed"),
        coerce_numeric(f"fields.{DRY_BULB}").alias("dry_bulb_temperature"), observed_at.isNotNull().alias("valid"))


TYPED_COLUMNS = ("file_name", "line_no", "station", "latitude", "longitude", "report_type", "observed_at",
                 "month", "wind_speed", "dry_bulb_temperature", "valid")


def land_observations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Land lines as an observation table (typed columns plus all 125 texts) and a quarantine table.

    The observation table is partitioned by month (invalid dates fall in the
    null partition) and keeps the raw texts in its ``fields`` struct and each
    row's quarantine ``reason`` (with the raw line for rejected rows); the
    quarantine table holds the unusable lines with their reason.  One scan of
    the lines feeds both.  Lines are moved and sorted as text, which takes a third of
    the room of their fields, and are taken apart as they are written.
    """
    out = out_dir or run_dir(spark, "landed")
    lines = lines_of(spark, tables_dir)
    # An empty month is written to the null partition; one that cannot be null needs no other sort.
    dated = observations(lines, ["DATE"], keep=("file_name", "line_no", "line")).select(
        "file_name", "line_no", "line", F.coalesce(month_key("DATE"), F.lit("")).alias("month"))
    dealt = gathered_by_month(dated, "file_name", lines.count()).drop("section").sortWithinPartitions("month")
    obs = dealt.withColumn("fields", parse_csv_fields("line"))
    reason = rejection_reason(F.col("fields.DATE"), csv_field_count("line"), F.col("fields.LATITUDE"),
                              F.col("fields.LONGITUDE"))
    # The raw line is kept only for rejected rows (the quarantine needs it); the
    # fields struct already holds every text of the usable ones.
    checked = (typed_observations(obs).withColumn("reason", reason)
               .withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))
    checked.write.mode("overwrite").partitionBy("month").parquet(f"{out}/observations")
    landed = spark.read.parquet(f"{out}/observations")
    quarantine = landed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "reason", "line")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return landed.select(*TYPED_COLUMNS)


def quarantine_bad_rows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unusable observation lines, each with its first failing check, written as the quarantine table."""
    _, quarantine = write_quarantine(spark, tables_dir, out_dir)
    return quarantine


def write_quarantine(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Write the quarantine table; return (usable rows unchanged, quarantine table).

    Only the fields the checks need are parsed; the usable rows are the
    header-free observations with DATE, LATITUDE and LONGITUDE plus the raw line.
    """
    out = out_dir or run_dir(spark, "quarantine")
    lines = lines_of(spark, tables_dir)
    obs = observations(lines, ["DATE", "LATITUDE", "LONGITUDE"], keep=("file_name", "line_no", "line"))
    checked = with_rejection_reason(obs)
    _, rejected = split_rejected(checked)
    rejected.select("file_name", "line_no", "reason", "line").write.mode("overwrite").parquet(out)
    usable, _ = split_rejected(checked)
    return usable, spark.read.parquet(out)


_OBS_DATE = q.observations_cte(["DATE"])

PARSE_OBSERVED_AT_SQL = f"""
WITH {_OBS_DATE}
SELECT file_name, line_no, DATE AS date_text,
       CASE WHEN {q.valid_date('DATE')} THEN CAST(strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS TIMESTAMP) END AS observed_at
FROM obs
"""

MONTH_KEY_SQL = f"""
WITH {_OBS_DATE}
SELECT substr(DATE, 1, 7) AS month, count(*) AS rows FROM obs WHERE {q.valid_date('DATE')} GROUP BY 1
"""

COERCE_NUMERIC_SQL = f"""
WITH {q.observations_cte(['HourlyWindSpeed'])}
SELECT HourlyWindSpeed AS raw, count(*) AS n, {q.number('HourlyWindSpeed')} AS value FROM obs GROUP BY 1
"""

SCAN_OBSERVATIONS_SQL = f"""
SELECT file_name, line_no, {', '.join(q.field(c) for c in _SHOWN)}
FROM ({q.parsed_lines_sql()})
"""

DROP_HEADER_ROWS_SQL = f"""
WITH {q.observations_cte(['STATION', 'DATE', 'LONGITUDE'])}
SELECT file_name, line_no, STATION, DATE, LATITUDE, LONGITUDE FROM obs
"""

PROJECT_LOCATION_SQL = f"""
WITH {q.observations_cte(['LONGITUDE', 'HourlyWindSpeed', 'HourlyDryBulbTemperature'])}
SELECT LATITUDE AS latitude, LONGITUDE AS longitude, HourlyWindSpeed AS wind_speed,
       HourlyDryBulbTemperature AS dry_bulb_temperature FROM obs
"""

PROJECT_LOCATION_MONTH_SQL = f"""
WITH {q.month_readings_cte(['HourlyWindSpeed', 'HourlyDryBulbTemperature'])}
SELECT month, latitude, longitude, HourlyWindSpeed AS wind_speed,
       HourlyDryBulbTemperature AS dry_bulb_temperature FROM readings
"""

POINT_GEOMETRY_SQL = f"""
WITH {q.observations_cte(['LONGITUDE'])},
loc AS (SELECT DISTINCT LATITUDE AS latitude, LONGITUDE AS longitude FROM obs),
pt AS (SELECT latitude, longitude, {q.number('longitude')} AS x, {q.number('latitude')} AS y FROM loc)
SELECT latitude, longitude, x, y,
       CASE WHEN x IS NOT NULL AND y IS NOT NULL THEN 'POINT (' || CAST(x AS VARCHAR) || ' ' || CAST(y AS VARCHAR) || ')' END AS wkt
FROM pt
"""

_FIELD_COUNT = ("length(regexp_replace(l, '\"(?:[^\"]|\"\")*(?:\"|$)', '', 'g')) - "
                "length(replace(regexp_replace(l, '\"(?:[^\"]|\"\")*(?:\"|$)', '', 'g'), ',', '')) + 1")

QUARANTINE_BAD_ROWS_SQL = f"""
WITH p AS ({q.parsed_lines_sql(keep='file_name, line_no, line')}),
o AS (SELECT file_name, line_no, line, {q.field('DATE', lst='f')}, {q.field('LATITUDE', lst='f')},
             {q.field('LONGITUDE', lst='f')}, {_FIELD_COUNT} AS n_fields
      FROM p WHERE f[3] IS DISTINCT FROM 'LATITUDE'),
r AS (SELECT *, CASE
        WHEN NOT coalesce({q.valid_date('DATE')}, FALSE) THEN 'bad_date'
        WHEN n_fields < {len(LAYOUT)} THEN 'short_row'
        WHEN NOT coalesce({q.is_number('LATITUDE')}, FALSE) OR NOT coalesce({q.is_number('LONGITUDE')}, FALSE)
             THEN 'bad_location' END AS reason FROM o)
SELECT file_name, line_no, reason, line FROM r WHERE reason IS NOT NULL
"""
