"""Climate reports over landed station-file lines: normals, wind roses, daily extremes, coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windmark.functions.numbers import coerce_numeric
from windmark.functions.times import is_valid_date
from windmark.layout import DRY_BULB, WIND_SPEED
from windmark.operators.aggregates import LOCATION
from windmark.plans import sql_fragments as q
from windmark.plans.analysis import MONTHLY_MEANS_SQL, lines_of, monthly_means_of
from windmark.sources.observations import observations

WIND_DIRECTION = "HourlyWindDirection"
DAILY_MAXIMUM, DAILY_MINIMUM = "DailyMaximumDryBulbTemperature", "DailyMinimumDryBulbTemperature"
# The sixteen points of the compass, clockwise from north.
COMPASS = ("N", "NNE", "NE", "ENE", "E", "ESE", "SE", "SSE", "S", "SSW", "SW", "WSW", "W", "WNW", "NW", "NNW")


def monthly_departures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's mean wind speed against the location's mean for that calendar month over all years.

    The normal weighs every year the same and includes the month itself.
    """
    monthly = monthly_means_of(lines_of(spark, tables_dir), [WIND_SPEED]).where("wind_speed is not null")
    same_month = Window.partitionBy(*LOCATION, F.substring("month", 6, 2))
    return monthly.select(
        *LOCATION, "month", "wind_speed", F.avg("wind_speed").over(same_month).alias("normal"),
        F.count("*").over(same_month).alias("years"),
    ).withColumn("departure", F.col("wind_speed") - F.col("normal"))


def compass_direction(speed: Column, direction: Column) -> Column:
    """``calm``, ``variable``, the compass point a wind blows from, or ``unknown``.

    Each point covers 22.5 degrees round its bearing, the lower bound included.
    """
    degrees = coerce_numeric(direction)
    point = (F.floor((degrees + 11.25) / 22.5) % len(COMPASS)).cast("int")
    return (F.when(speed == 0, "calm")
            .when(F.trim(direction) == "VRB", "variable")
            .when(degrees.between(0, 360), F.get(F.array(*map(F.lit, COMPASS)), point))
            .otherwise("unknown"))


def wind_rose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and wind direction: readings, their mean speed and their share of the location's readings."""
    obs = observations(lines_of(spark, tables_dir), ["LATITUDE", "LONGITUDE", WIND_DIRECTION, WIND_SPEED], keep=())
    speeds = obs.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
                        coerce_numeric(WIND_SPEED).alias("speed"), WIND_DIRECTION).where("speed is not null")
    roses = speeds.groupBy(*LOCATION, compass_direction(F.col("speed"), F.col(WIND_DIRECTION)).alias("direction")).agg(
        F.count("*").alias("n"), F.avg("speed").alias("wind_speed"))
    return roses.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy(*LOCATION)))


def daily_summary_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's published daily temperature extremes against those of its hourly readings.

    ``status`` is ``no_summary`` or ``no_readings`` if either side is missing, ``outside`` if
    a reading lies beyond the published extremes, else ``ok``.
    """
    obs = observations(lines_of(spark, tables_dir), ["STATION", "DATE", DRY_BULB, DAILY_MAXIMUM, DAILY_MINIMUM], keep=())
    days = obs.where(is_valid_date("DATE")).groupBy(
        F.col("STATION").alias("station"), F.substring("DATE", 1, 10).alias("day")).agg(
        F.max(coerce_numeric(DAILY_MAXIMUM)).alias("published_max"),
        F.min(coerce_numeric(DAILY_MINIMUM)).alias("published_min"),
        F.max(coerce_numeric(DRY_BULB)).alias("hourly_max"),
        F.min(coerce_numeric(DRY_BULB)).alias("hourly_min"))
    return days.withColumn("status", F.expr("""
        CASE WHEN published_max IS NULL OR published_min IS NULL THEN 'no_summary'
             WHEN hourly_max IS NULL THEN 'no_readings'
             WHEN hourly_max > published_max OR hourly_min < published_min THEN 'outside'
             ELSE 'ok' END"""))


def station_month_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station file and month: wind readings, hours that have one, and their share of the month's hours.

    Every month from the file's first row to its last is listed, also those without rows.
    """
    obs = observations(lines_of(spark, tables_dir), ["DATE", WIND_SPEED], keep=("file_name",))
    hours = obs.where(is_valid_date("DATE")).groupBy("file_name", F.substring("DATE", 1, 13).alias("hour")).agg(
        F.count(coerce_numeric(WIND_SPEED)).alias("readings"))
    months = hours.groupBy("file_name", F.to_date(F.concat(F.substring("hour", 1, 7), F.lit("-01"))).alias("first")).agg(
        F.sum("readings").alias("readings"), F.count_if(F.col("readings") > 0).alias("hours_present"))
    # A month also stands for the empty ones between it and the file's next month.
    following = F.lead("first").over(Window.partitionBy("file_name").orderBy("first"))
    listed = months.withColumn("until", F.coalesce(F.add_months(following, -1), "first")).select(
        "*", F.explode(F.expr("sequence(first, until, interval 1 month)")).alias("start"))
    own = F.col("start") == F.col("first")
    return listed.select(
        "file_name", F.substring(F.col("start").cast("string"), 1, 7).alias("month"),
        F.when(own, F.col("readings")).otherwise(0).alias("readings"),
        F.when(own, F.col("hours_present")).otherwise(0).alias("hours_present"),
        (F.day(F.last_day("start")) * 24).cast("long").alias("hours"),
    ).withColumn("coverage", F.col("hours_present") / F.col("hours"))


MONTHLY_DEPARTURES_SQL = f"""
WITH m AS (SELECT latitude, longitude, month, wind_speed FROM ({MONTHLY_MEANS_SQL}) WHERE wind_speed IS NOT NULL),
n AS (SELECT latitude, longitude, month[6:7] AS calendar_month, avg(wind_speed) AS normal, count(*) AS years
      FROM m GROUP BY ALL)
SELECT m.*, normal, years, wind_speed - normal AS departure
FROM m JOIN n ON m.latitude IS NOT DISTINCT FROM n.latitude AND m.longitude IS NOT DISTINCT FROM n.longitude
             AND m.month[6:7] = calendar_month
"""

WIND_ROSE_SQL = f"""
WITH {q.observations_cte(['LONGITUDE', WIND_DIRECTION, WIND_SPEED])},
s AS (SELECT LATITUDE AS latitude, LONGITUDE AS longitude, {q.number(WIND_SPEED)} AS speed,
             trim({WIND_DIRECTION}) AS text, {q.number(WIND_DIRECTION)} AS degrees FROM obs),
d AS (SELECT latitude, longitude, speed, CASE
        WHEN speed = 0 THEN 'calm' WHEN text = 'VRB' THEN 'variable'
        WHEN degrees >= 348.75 AND degrees <= 360 THEN 'N'
        WHEN degrees >= 0 AND degrees < 348.75
        THEN ({list(COMPASS)})[1 + CAST(floor((degrees + 11.25) / 22.5) AS INT)]
        ELSE 'unknown' END AS direction FROM s WHERE speed IS NOT NULL),
r AS (SELECT latitude, longitude, direction, count(*) AS n, avg(speed) AS wind_speed FROM d GROUP BY ALL)
SELECT *, n / sum(n) OVER (PARTITION BY latitude, longitude) AS share FROM r
"""

DAILY_SUMMARY_CHECK_SQL = f"""
WITH {q.observations_cte(['STATION', 'DATE', DRY_BULB, DAILY_MAXIMUM, DAILY_MINIMUM])},
d AS (SELECT STATION AS station, DATE[1:10] AS day, max({q.number(DAILY_MAXIMUM)}) AS published_max,
             min({q.number(DAILY_MINIMUM)}) AS published_min, max({q.number(DRY_BULB)}) AS hourly_max,
             min({q.number(DRY_BULB)}) AS hourly_min
      FROM obs WHERE {q.valid_date('DATE')} GROUP BY ALL)
SELECT *, CASE WHEN published_max IS NULL OR published_min IS NULL THEN 'no_summary'
               WHEN hourly_max IS NULL THEN 'no_readings'
               WHEN hourly_max <= published_max AND hourly_min >= published_min THEN 'ok' ELSE 'outside' END AS status
FROM d
"""

STATION_MONTH_COVERAGE_SQL = f"""
WITH {q.observations_cte(['DATE', WIND_SPEED])},
k AS (SELECT file_name, DATE AS date, {q.is_number(WIND_SPEED)} AS counted FROM obs WHERE {q.valid_date('DATE')}),
spans AS (SELECT file_name, unnest(generate_series(CAST(min(date)[1:7] || '-01' AS DATE),
                 CAST(max(date)[1:7] || '-01' AS DATE), INTERVAL 1 MONTH)) AS start FROM k GROUP BY file_name),
c AS (SELECT file_name, date[1:7] AS month, count(*) AS readings, count(DISTINCT date[1:13]) AS hours_present
      FROM k WHERE counted GROUP BY ALL)
SELECT s.file_name, strftime(start, '%Y-%m') AS month, coalesce(readings, 0) AS readings,
       coalesce(hours_present, 0) AS hours_present, 24 * day(last_day(start)) AS hours,
       coalesce(hours_present, 0) / (24 * day(last_day(start))) AS coverage
FROM spans s LEFT JOIN c ON s.file_name = c.file_name AND strftime(start, '%Y-%m') = c.month
"""
