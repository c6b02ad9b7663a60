"""Jobs on stations and their course in time: level shifts, copied readings, day and night."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windmark.functions.numbers import coerce_numeric
from windmark.functions.times import is_valid_date, parse_observed_at
from windmark.layout import DRY_BULB, WIND_SPEED
from windmark.operators.copied_series import copied_series
from windmark.operators.level_shifts import level_shifts
from windmark.plans import sql_fragments as q
from windmark.plans.analysis import lines_of
from windmark.session import run_dir
from windmark.sources.observations import observations

COMPARED = ["HourlyDryBulbTemperature", "HourlyDewPointTemperature", WIND_SPEED]
CLOCK = r"^([01][0-9]|2[0-3])[0-5][0-9]\z"


def station_readings(lines: DataFrame, columns: list[str]) -> DataFrame:
    """Observations with a STATION and a valid DATE, as ``station, date`` and the named layout columns."""
    obs = observations(lines, ["STATION", "DATE", *columns], keep=())
    return (obs.where(is_valid_date("DATE") & F.col("STATION").isNotNull())
            .select(F.col("STATION").alias("station"), F.col("DATE").alias("date"), *columns))


def wind_level_periods(readings: DataFrame) -> DataFrame:
    """Steady periods of each station's daily mean wind speed from ``station, date, wind_speed`` (numbers)."""
    daily = readings.groupBy("station", F.to_date(F.substring("date", 1, 10)).alias("day")).agg(F.avg("wind_speed").alias("value"))
    return level_shifts(daily).withColumnRenamed("value", "wind_speed")


def station_breakpoints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The periods between lasting shifts of each station's wind speed level."""
    readings = station_readings(lines_of(spark, tables_dir), [WIND_SPEED])
    return wind_level_periods(readings.select("station", "date", coerce_numeric(WIND_SPEED).alias("wind_speed")))


def compared_readings(lines: DataFrame) -> DataFrame:
    """``station, observed_at`` and the texts by which copied readings are told: temperature, dew point and wind speed."""
    return station_readings(lines, COMPARED).select("station", parse_observed_at("date").alias("observed_at"), *COMPARED)


def copied_station_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings filed under two stations, also when shifted in time, since copies distort every mean and map."""
    return copied_series(compared_readings(lines_of(spark, tables_dir)), COMPARED, run_dir(spark, "copied_station_series"))


def daylight_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean wind speed and temperature per location by day and by night.

    A reading goes by the sunrise and sunset that its station last published, for its own
    day or an earlier one; without any its period is ``unknown``.
    """
    out = run_dir(spark, "daylight_means")
    station_readings(lines_of(spark, tables_dir), ["LATITUDE", "LONGITUDE", "Sunrise", "Sunset", WIND_SPEED, DRY_BULB]).select(
        "station", "date", F.substring("date", 1, 10).alias("day"), F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
        "Sunrise", "Sunset", coerce_numeric(WIND_SPEED).alias("wind_speed"), coerce_numeric(DRY_BULB).alias("dry_bulb_temperature")
    ).write.parquet(f"{out}/readings")
    rows = spark.read.parquet(f"{out}/readings")
    published = F.when(F.col("Sunrise").rlike(CLOCK) & F.col("Sunset").rlike(CLOCK), F.struct("date", "Sunrise", "Sunset"))
    # One row per station and day, so that the window stays as short as the calendar.
    days = rows.groupBy("station", "day").agg(F.max(published).alias("published")).select(
        "station", "day", F.last("published", ignorenulls=True).over(Window.partitionBy("station").orderBy("day")).alias("sun"))
    clock = F.concat(F.substring("date", 12, 2), F.substring("date", 15, 2))
    period = (F.when(F.col("sun").isNull(), "unknown")
              .when((clock >= F.col("sun.Sunrise")) & (clock < F.col("sun.Sunset")), "day").otherwise("night"))
    return (rows.where("wind_speed is not null or dry_bulb_temperature is not null").join(days, ["station", "day"])
            .groupBy("latitude", "longitude", period.alias("period"))
            .agg(F.count("*").alias("n"), F.avg("wind_speed").alias("wind_speed"), F.avg("dry_bulb_temperature").alias("dry_bulb_temperature")))


DAYLIGHT_MEANS_SQL = f"""
WITH {q.observations_cte(['STATION', 'DATE', 'LONGITUDE', 'Sunrise', 'Sunset', 'HourlyWindSpeed', 'HourlyDryBulbTemperature'])},
r AS (SELECT *, substr(DATE, 1, 10) AS day, {q.number('HourlyWindSpeed')} AS wind, {q.number('HourlyDryBulbTemperature')} AS temperature
      FROM obs WHERE STATION IS NOT NULL AND {q.valid_date('DATE')}),
p AS (SELECT STATION AS station, day, Sunrise AS rise, Sunset AS set_ FROM r
      WHERE regexp_full_match(Sunrise, '([01][0-9]|2[0-3])[0-5][0-9]') AND regexp_full_match(Sunset, '([01][0-9]|2[0-3])[0-5][0-9]')
      QUALIFY row_number() OVER (PARTITION BY STATION, day ORDER BY DATE DESC, Sunrise DESC, Sunset DESC) = 1),
t AS (SELECT r.*, p.rise, p.set_, substr(DATE, 12, 2) || substr(DATE, 15, 2) AS clock
      FROM r ASOF LEFT JOIN p ON r.STATION = p.station AND r.day >= p.day WHERE wind IS NOT NULL OR temperature IS NOT NULL)
SELECT LATITUDE AS latitude, LONGITUDE AS longitude,
       CASE WHEN rise IS NULL THEN 'unknown' WHEN clock >= rise AND clock < set_ THEN 'day' ELSE 'night' END AS period,
       count(*) AS n, avg(wind) AS wind_speed, avg(temperature) AS dry_bulb_temperature
FROM t GROUP BY ALL
"""
