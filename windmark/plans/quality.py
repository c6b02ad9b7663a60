"""Data-quality and profiling jobs over landed station-file lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.numbers import coerce_numeric
from windmark.functions.text import parse_csv_fields
from windmark.functions.times import parse_observed_at
from windmark.layout import DRY_BULB, HOURLY_MEASURES, LAYOUT, WIND_SPEED
from windmark.operators import approx, quality
from windmark.operators.projections import month_readings
from windmark.plans import sql_fragments as q
from windmark.plans.analysis import lines_of
from windmark.sources.observations import observations


def measure_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and measure: how many rows hold a number, a flagged text or nothing."""
    obs = observations(lines_of(spark, tables_dir), ["LATITUDE", "LONGITUDE", WIND_SPEED, DRY_BULB], keep=())
    return quality.measure_coverage(obs, {"WindSpeed": WIND_SPEED, "DryBulbTemperature": DRY_BULB})


def flag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hourly measure column: counts of each quality flag or special code."""
    obs = observations(lines_of(spark, tables_dir), list(HOURLY_MEASURES), keep=())
    return quality.flag_counts(obs, list(HOURLY_MEASURES))


def colocated_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations where several stations report under one coordinate text."""
    obs = observations(lines_of(spark, tables_dir), ["STATION", "LATITUDE", "LONGITUDE"], keep=())
    return quality.colocated_stations(obs)


def location_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinate texts that spell one position differently and so split its series."""
    obs = observations(lines_of(spark, tables_dir), ["LATITUDE", "LONGITUDE"], keep=())
    return quality.location_text_variants(obs)


def duplicate_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station files whose lines were landed more than once."""
    return quality.duplicate_file_loads(lines_of(spark, tables_dir).select("file_name", "line_no"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station file: records written twice in a row."""
    lines = lines_of(spark, tables_dir)
    header = parse_csv_fields("line", LAYOUT[:3])["LATITUDE"].eqNullSafe("LATITUDE")
    return quality.repeated_lines(lines, header)


def late_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station file: records earlier than a record above them, and the first such line."""
    obs = observations(lines_of(spark, tables_dir), ["DATE"])
    dated = obs.select("file_name", "line_no", parse_observed_at("DATE").alias("observed_at")).where(
        F.col("observed_at").isNotNull())
    return quality.late_corrections(dated)


def validate_file_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: its header lines, byte-order mark, and whether the header matches the layout.

    One pass of partial aggregates per file; the first line is found with
    ``min_by`` on the line number, so no window or join is needed.
    """
    from windmark.functions.text import csv_field_count

    lines = lines_of(spark, tables_dir)
    is_header = parse_csv_fields("line", LAYOUT[:3])["LATITUDE"].eqNullSafe("LATITUDE")
    layout_names = F.struct(*[F.lit(n).alias(n) for n in LAYOUT])
    # The full 125-field comparison is only evaluated for header lines.
    matches_layout = F.when(is_header, F.coalesce(
        (csv_field_count("line") == len(LAYOUT)) & (parse_csv_fields("line") == layout_names), F.lit(False)))
    checked = lines.select(
        "file_name", "line_no",
        is_header.alias("is_header"),
        matches_layout.alias("header_ok"),
        F.col("line").startswith("\ufeff").alias("bom"),
    )
    per_file = checked.groupBy("file_name").agg(
        F.count_if("is_header").alias("header_lines"),
        F.min_by(F.struct("bom", "is_header"), "line_no").alias("first"),
        F.coalesce(F.bool_and("header_ok"), F.lit(True)).alias("matches"),
    )
    status = (F.when(F.col("header_lines") == 0, F.lit("missing"))
              .when(F.col("first.is_header") & F.col("matches") & (F.col("header_lines") == 1), F.lit("ok"))
              .otherwise(F.lit("irregular")))
    return per_file.select("file_name", "header_lines", F.col("first.bom").alias("has_bom"),
                           F.col("first.is_header").alias("first_is_header"), "matches", status.alias("status"))


def approx_location_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated number of distinct locations reporting in each month."""
    readings = month_readings(lines_of(spark, tables_dir), [])
    return approx.approx_distinct_per_group(
        readings, "month", approx.location_key(F.col("latitude"), F.col("longitude")), "locations")


def approx_wind_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of counted wind speeds per location."""
    readings = month_readings(lines_of(spark, tables_dir), [WIND_SPEED])
    values = readings.select("latitude", "longitude", coerce_numeric("wind_speed").alias("v"))
    return approx.approx_quantiles(values, ["latitude", "longitude"], "v", {"p50": 0.5, "p90": 0.9})


_COVER_OBS = q.observations_cte(["LONGITUDE", "HourlyWindSpeed", "HourlyDryBulbTemperature"])

MEASURE_COVERAGE_SQL = f"""
WITH {_COVER_OBS},
long AS (SELECT LATITUDE AS latitude, LONGITUDE AS longitude, 'WindSpeed' AS measure, HourlyWindSpeed AS raw FROM obs
         UNION ALL
         SELECT LATITUDE, LONGITUDE, 'DryBulbTemperature', HourlyDryBulbTemperature FROM obs)
SELECT latitude, longitude, measure, count(*) AS rows,
       count(*) FILTER (WHERE {q.is_number('raw')}) AS numeric,
       count(*) FILTER (WHERE raw IS NULL) AS blank,
       count(*) FILTER (WHERE raw IS NOT NULL AND NOT {q.is_number('raw')}) AS other
FROM long GROUP BY ALL
"""

FLAG_COUNTS_SQL = f"""
WITH {q.observations_cte(list(HOURLY_MEASURES), keep='')},
long AS ({' UNION ALL '.join(f"SELECT '{m}' AS column_name, {m} AS raw FROM obs" for m in HOURLY_MEASURES)})
SELECT column_name, regexp_replace(regexp_replace(raw, '^\\s+|\\s+$', '', 'g'), '[0-9+.-]', '', 'g') AS code,
       count(*) AS n
FROM long WHERE raw IS NOT NULL AND NOT {q.is_number('raw')} GROUP BY ALL
"""

COLOCATED_STATIONS_SQL = f"""
WITH {q.observations_cte(['STATION', 'LONGITUDE'])}
SELECT LATITUDE AS latitude, LONGITUDE AS longitude, count(DISTINCT STATION) AS stations,
       list_sort(list_distinct(list(STATION))) AS station_list, count(*) AS rows
FROM obs GROUP BY ALL HAVING count(DISTINCT STATION) >= 2
"""

LOCATION_TEXT_VARIANTS_SQL = f"""
WITH {q.observations_cte(['LONGITUDE'])},
pairs AS (SELECT LATITUDE AS latitude, LONGITUDE AS longitude, count(*) AS rows FROM obs GROUP BY ALL),
num AS (SELECT *, {q.number('latitude')} AS y, {q.number('longitude')} AS x FROM pairs),
keyed AS (SELECT * FROM num WHERE y IS NOT NULL AND x IS NOT NULL),
g AS (SELECT y, x, count(*) AS variants FROM keyed GROUP BY ALL HAVING count(*) >= 2)
SELECT latitude, longitude, keyed.y, keyed.x, variants, rows FROM keyed JOIN g ON keyed.y = g.y AND keyed.x = g.x
"""

DUPLICATE_FILE_LOADS_SQL = """
WITH per_line AS (SELECT file_name, line_no, count(*) AS c FROM obs_lines GROUP BY ALL)
SELECT file_name, sum(c) AS rows, count(*) AS distinct_lines, max(c) AS copies
FROM per_line GROUP BY file_name HAVING max(c) > 1
"""

REPEATED_LINES_SQL = f"""
WITH p AS ({q.parsed_lines_sql(keep='file_name, line_no, line')}),
t AS (SELECT DISTINCT file_name, line_no, line FROM p WHERE f[3] IS DISTINCT FROM 'LATITUDE')
SELECT a.file_name, count(DISTINCT a.line_no) AS doubled
FROM t a JOIN t b ON a.file_name = b.file_name AND b.line_no = a.line_no + 1 AND a.line = b.line
GROUP BY a.file_name
"""

LATE_CORRECTIONS_SQL = f"""
WITH {q.observations_cte(['DATE'])},
d AS (SELECT file_name, line_no, strptime(DATE, '%Y-%m-%dT%H:%M:%S') AS t FROM obs WHERE {q.valid_date('DATE')}),
w AS (SELECT *, coalesce(max(t) OVER (PARTITION BY file_name ORDER BY line_no
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > t, FALSE) AS late FROM d)
SELECT file_name, count(*) AS rows, count(*) FILTER (WHERE late) AS late,
       min(line_no) FILTER (WHERE late) AS first_late_line
FROM w GROUP BY file_name
"""
