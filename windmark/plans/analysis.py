"""The monthly-mean analysis over landed station-file lines.

Lines -> header-free observations -> rows with a valid DATE keyed by location
text and month -> per-(location, month) means -> per-location means of the
monthly means -> long rows per measure -> plot-ready heatmap table.  The whole
chain is one lazy plan; Spark aggregates partially before each exchange, so the
large shuffle carries one row per (location, month) per map task, not readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.numbers import is_number
from windmark.layout import DRY_BULB, HOURLY_MEASURES, WIND_SPEED, measure_label, snake_name
from windmark.operators import aggregates as agg
from windmark.operators.projections import month_readings, unpivot_measures
from windmark.plans import sql_fragments as q
from windmark.session import run_dir
from windmark.sources.observations import observations, read_lines

WIND = [WIND_SPEED]
WIND_AND_TEMPERATURE = [WIND_SPEED, DRY_BULB]


def lines_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, f"{tables_dir}/obs_lines.parquet")


def monthly_means_of(lines: DataFrame, measures: list[str]) -> DataFrame:
    return agg.monthly_means(month_readings(lines, measures), measures)


def location_means_of(lines: DataFrame, measures: list[str]) -> DataFrame:
    return agg.location_means(monthly_means_of(lines, measures), measures)


def monthly_means_of_files(spark: SparkSession, path: str, measures: list[str] | None = None) -> DataFrame:
    """Monthly means straight from station CSV files under ``path`` (folder or glob)."""
    from windmark.operators.projections import project_location_month
    from windmark.sources.observations import drop_header_rows, read_station_files

    chosen = measures or WIND
    obs = drop_header_rows(read_station_files(spark, path, ["DATE", "LATITUDE", "LONGITUDE", *chosen]))
    return agg.monthly_means(project_location_month(obs, chosen), chosen)


def monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean hourly wind speed and its count per location and calendar month."""
    return monthly_means_of(lines_of(spark, tables_dir), WIND)


def csv_monthly_means(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Wind speed and dry-bulb temperature means per location and month, written by year.

    The table is written partitioned by ``year`` (the month's year) and the result
    is read back from it, which also ends the lineage of the computation.
    """
    out = out_dir or run_dir(spark, "monthly_means")
    means = monthly_means_of(lines_of(spark, tables_dir), WIND_AND_TEMPERATURE)
    (means.withColumn("year", F.substring("month", 1, 4))
     .write.mode("overwrite").partitionBy("year").parquet(out))
    return (spark.read.parquet(out)
            .select("latitude", "longitude", "month", "wind_speed", "wind_speed_n",
                    "dry_bulb_temperature", "dry_bulb_temperature_n"))


def daily_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wind speed and dry-bulb temperature per location and calendar day (``yyyy-MM-dd``).

    The same rules as the monthly means at a finer grain: rows with a valid
    DATE, counted values only, every row counted.
    """
    readings = month_readings(lines_of(spark, tables_dir), WIND_AND_TEMPERATURE, keep=(), with_date=True)
    days = readings.withColumn("day", F.substring("date", 1, 10)).drop("date", "month")
    return agg.means_by(days, "day", WIND_AND_TEMPERATURE).select(
        "latitude", "longitude", "day", "wind_speed", "wind_speed_n", "dry_bulb_temperature",
        "dry_bulb_temperature_n")


def monthly_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's monthly wind-speed means as one list sorted by month."""
    return agg.monthly_series(monthly_means(spark, tables_dir), WIND).select(
        "latitude", "longitude", "n_months", "months")


def location_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location: unweighted mean of its monthly means, for wind speed and dry-bulb temperature."""
    return location_means_of(lines_of(spark, tables_dir), WIND_AND_TEMPERATURE).select(
        "latitude", "longitude", "months", "wind_speed", "dry_bulb_temperature")


def location_values(lines: DataFrame, measures: list[str]) -> DataFrame:
    """Long rows ``measure, latitude, longitude, value`` of the per-location means."""
    return unpivot_measures(location_means_of(lines, measures), measures)


def unpivot_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two rows per location (WindSpeed, DryBulbTemperature) holding its mean of monthly means."""
    return location_values(lines_of(spark, tables_dir), WIND_AND_TEMPERATURE)


def measure_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One point list per measure: every location with its mean of monthly means."""
    return agg.measure_layers(location_values(lines_of(spark, tables_dir), WIND_AND_TEMPERATURE)).select(
        "measure", "n_points", "points")


def heatmap_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plot-ready points per measure with the value's place on the measure's min-max scale."""
    return agg.heatmap_layer(location_values(lines_of(spark, tables_dir), WIND_AND_TEMPERATURE))


def all_measures_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly mean and count for all sixteen hourly measures, one row per location, month and measure."""
    measures = list(HOURLY_MEASURES)
    wide = monthly_means_of(lines_of(spark, tables_dir), measures)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(measure_label(m)).alias("measure"), F.col(snake_name(m)).alias("value"),
                 F.col(f"{snake_name(m)}_n").alias("n"))
        for m in measures]))
    return wide.select("latitude", "longitude", "month", stacked.alias("m")).select(
        "latitude", "longitude", "month", "m.measure", "m.value", "m.n")


def location_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's raw wind-speed readings as one series sorted by DATE text, whatever the DATE."""
    obs = observations(lines_of(spark, tables_dir), ["LATITUDE", "LONGITUDE", "DATE", WIND_SPEED], keep=())
    readings = obs.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
                          F.col("DATE").alias("date"), F.col(WIND_SPEED).alias("wind_speed"))
    return agg.location_series(readings).select("latitude", "longitude", "n", "readings")


def csv_location_series(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every raw wind-speed reading per location in file-line order; return per-location counts.

    The series table is range-partitioned and sorted by location, file and line,
    so a location with a large share of rows spans several output files instead
    of one task.
    """
    out = out_dir or run_dir(spark, "location_series")
    obs = observations(lines_of(spark, tables_dir), ["LATITUDE", "LONGITUDE", "DATE", WIND_SPEED])
    series = obs.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
                        "file_name", "line_no", F.col("DATE").alias("date"),
                        F.col(WIND_SPEED).alias("wind_speed"))
    series.orderBy("latitude", "longitude", "file_name", "line_no").write.mode("overwrite").parquet(out)
    saved = spark.read.parquet(out)
    return saved.groupBy("latitude", "longitude").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count("wind_speed").alias("n_wind"),
        F.count_if(F.coalesce(is_number("wind_speed"), F.lit(False))).alias("n_numeric"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def write_results(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the monthly series per location, read it back with its declared schema, and explode it."""
    from windmark.sources.results import MONTHLY_SERIES_SCHEMA, read_results_table, write_results_table

    out = out_dir or run_dir(spark, "monthly_series")
    series = agg.monthly_series(monthly_means(spark, tables_dir), WIND).select("latitude", "longitude", "months")
    write_results_table(series, out)
    saved = read_results_table(spark, out, MONTHLY_SERIES_SCHEMA)
    return saved.select("latitude", "longitude", F.posexplode("months").alias("pos", "m")).select(
        "latitude", "longitude", F.col("pos").cast("int").alias("pos"), "m.month", "m.wind_speed",
        "m.wind_speed_n")


_WIND_READINGS = q.month_readings_cte(["HourlyWindSpeed", "HourlyDryBulbTemperature"])

MONTHLY_MEANS_SQL = f"""
WITH {_WIND_READINGS}
SELECT latitude, longitude, month,
       avg({q.number('HourlyWindSpeed')}) AS wind_speed,
       count({q.number('HourlyWindSpeed')}) AS wind_speed_n
FROM readings GROUP BY ALL
"""

CSV_MONTHLY_MEANS_SQL = f"""
WITH {_WIND_READINGS}
SELECT latitude, longitude, month,
       avg({q.number('HourlyWindSpeed')}) AS wind_speed,
       count({q.number('HourlyWindSpeed')}) AS wind_speed_n,
       avg({q.number('HourlyDryBulbTemperature')}) AS dry_bulb_temperature,
       count({q.number('HourlyDryBulbTemperature')}) AS dry_bulb_temperature_n
FROM readings GROUP BY ALL
"""

LOCATION_MEANS_SQL = f"""
WITH monthly AS ({CSV_MONTHLY_MEANS_SQL})
SELECT latitude, longitude, count(*) AS months, avg(wind_speed) AS wind_speed,
       avg(dry_bulb_temperature) AS dry_bulb_temperature
FROM monthly GROUP BY ALL
"""

UNPIVOT_MEASURES_SQL = f"""
WITH loc AS ({LOCATION_MEANS_SQL})
SELECT 'WindSpeed' AS measure, latitude, longitude, wind_speed AS value FROM loc
UNION ALL
SELECT 'DryBulbTemperature', latitude, longitude, dry_bulb_temperature FROM loc
"""

HEATMAP_LAYER_SQL = f"""
WITH long AS ({UNPIVOT_MEASURES_SQL}),
bounds AS (SELECT measure, min(value) AS lo, max(value) AS hi FROM long GROUP BY measure)
SELECT l.measure, latitude, longitude, l.measure || ' Heatmap' AS title,
       {q.number('longitude')} AS x, {q.number('latitude')} AS y, value, lo, hi,
       CASE WHEN value IS NULL THEN NULL WHEN hi = lo THEN 0.0 ELSE (value - lo) / (hi - lo) END AS intensity
FROM long l JOIN bounds b ON l.measure = b.measure
"""

ALL_MEASURES_MONTHLY_MEANS_SQL = "WITH " + q.month_readings_cte(list(HOURLY_MEASURES)) + "\n" + "\nUNION ALL\n".join(
    f"SELECT latitude, longitude, month, '{measure_label(m)}' AS measure, avg({q.number(m)}) AS value, "
    f"count({q.number(m)}) AS n FROM readings GROUP BY ALL"
    for m in HOURLY_MEASURES)

_SERIES_OBS = q.observations_cte(["DATE", "LONGITUDE", "HourlyWindSpeed"])

CSV_LOCATION_SERIES_SQL = f"""
WITH {_SERIES_OBS}
SELECT LATITUDE AS latitude, LONGITUDE AS longitude, count(*) AS n_readings,
       count(HourlyWindSpeed) AS n_wind,
       count(*) FILTER (WHERE {q.is_number('HourlyWindSpeed')}) AS n_numeric,
       min(DATE) AS first_date, max(DATE) AS last_date
FROM obs GROUP BY ALL
"""

DAILY_MEANS_SQL = f"""
WITH {q.observations_cte(["DATE", "LONGITUDE", "HourlyWindSpeed", "HourlyDryBulbTemperature"])}
SELECT LATITUDE AS latitude, LONGITUDE AS longitude, substr(DATE, 1, 10) AS day,
       avg({q.number('HourlyWindSpeed')}) AS wind_speed,
       count({q.number('HourlyWindSpeed')}) AS wind_speed_n,
       avg({q.number('HourlyDryBulbTemperature')}) AS dry_bulb_temperature,
       count({q.number('HourlyDryBulbTemperature')}) AS dry_bulb_temperature_n
FROM obs WHERE {q.valid_date('DATE')} GROUP BY ALL
"""

WRITE_RESULTS_SQL = f"""
WITH m AS ({MONTHLY_MEANS_SQL})
SELECT latitude, longitude,
       CAST(row_number() OVER (PARTITION BY latitude, longitude ORDER BY month) - 1 AS INTEGER) AS pos,
       month, wind_speed, wind_speed_n
FROM m
"""


def request_heatmaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The heatmap of every hourly measure that at least one run request selects.

    Requests share it: their own measures pick its rows.  Text-only measures have
    null values throughout.
    """
    from windmark.operators.measures import request_measures
    from windmark.plans.listings import requests_of

    heat = agg.heatmap_layer(location_values(lines_of(spark, tables_dir), list(HOURLY_MEASURES)), with_points=False)
    chosen = request_measures(requests_of(spark, tables_dir)).select(
        F.regexp_replace("column_name", "^Hourly", "").alias("measure"))
    return heat.join(chosen, "measure", "left_semi").select(
        "measure", "latitude", "longitude", "value", "lo", "hi", "intensity")
