"""Jobs that compare or combine locations with those around them: neighbours, surfaces, storms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.geometry import degrees
from windmark.functions.numbers import coerce_numeric
from windmark.functions.times import parse_observed_at
from windmark.layout import DRY_BULB, WIND_SPEED
from windmark.operators.aggregates import location_means
from windmark.operators import storms
from windmark.operators.neighbours import grid_points_around, nearest_neighbours
from windmark.plans import sql_fragments as q
from windmark.plans.analysis import LOCATION_MEANS_SQL, lines_of, monthly_means_of
from windmark.session import run_dir
from windmark.sources.observations import observations

SURFACE_RADIUS_KM = 500.0


def nearest_location_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's monthly temperature beside that of the nearest other location with one that month.

    A wide difference at a short distance points to a faulty sensor or wrong coordinates.
    Locations written differently but at one position are no neighbours of each other.
    """
    out = run_dir(spark, "nearest_location_check")
    monthly = monthly_means_of(lines_of(spark, tables_dir), [DRY_BULB]).where("dry_bulb_temperature is not null")
    (monthly.select("latitude", "longitude", "month", F.col("dry_bulb_temperature").alias("temperature"))
     .withColumns(degrees("latitude", "longitude")).where("y is not null").write.parquet(f"{out}/monthly"))
    located = spark.read.parquet(f"{out}/monthly")
    # Of several texts for one position, the first speaks for it.
    payload = ["neighbour_latitude", "neighbour_longitude", "neighbour_temperature"]
    positions = located.groupBy("month", "y", "x").agg(F.min(F.struct(*[
        F.col(c).alias(name) for c, name in zip(("latitude", "longitude", "temperature"), payload)])).alias("p")).select("month", "y", "x", "p.*")
    nearest = nearest_neighbours(positions, "month", payload, f"{out}/search")
    return located.join(nearest, ["month", "y", "x"], "left").select(
        "latitude", "longitude", "month", "temperature", *payload[:2], "distance_km", payload[2])


def heatmap_surface(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimated mean wind speed at every whole degree that has a location within 500 km.

    Nearer locations weigh more, by the inverse square of their distance (of at least 1 km).
    """
    means = location_means(monthly_means_of(lines_of(spark, tables_dir), [WIND_SPEED]), [WIND_SPEED]).where("wind_speed is not null")
    near = grid_points_around(means.withColumns(degrees("latitude", "longitude")).where("y is not null"), SURFACE_RADIUS_KM)
    weight = 1 / F.pow(F.greatest("distance_km", F.lit(1.0)), F.lit(2))
    return near.groupBy("grid_latitude", "grid_longitude").agg(
        F.count("*").alias("locations"), (F.sum(F.col("wind_speed") * weight) / F.sum(weight)).alias("wind_speed"),
        F.min("distance_km").alias("nearest_km"))


def storm_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Storms: strong-wind readings joined across stations and hours."""
    readings = observations(lines_of(spark, tables_dir), ["LATITUDE", "LONGITUDE", "DATE", WIND_SPEED], keep=()).select(
        F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"), parse_observed_at("DATE").alias("observed_at"),
        coerce_numeric(WIND_SPEED).alias("wind_speed"))
    return storms.storm_tracks(readings.where("observed_at is not null"), run_dir(spark, "storm_tracks"))


def _distance_sql(y1: str, x1: str, y2: str, x2: str) -> str:
    half = lambda a, b: f"pow(sin(radians({b} - {a}) / 2), 2)"
    return (f"2 * 6371 * asin(least(1, sqrt({half(y1, y2)} + cos(radians({y1})) * cos(radians({y2})) * {half(x1, x2)})))")


NEAREST_LOCATION_CHECK_SQL = f"""
WITH {q.month_readings_cte(['HourlyDryBulbTemperature'])},
m AS (SELECT latitude, longitude, month, avg({q.number('HourlyDryBulbTemperature')}) AS temperature,
             {q.number('latitude')} AS y, {q.number('longitude')} AS x
      FROM readings GROUP BY ALL HAVING temperature IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180),
pairs AS (SELECT a.latitude, a.longitude, a.month, b.latitude AS neighbour_latitude, b.longitude AS neighbour_longitude,
                 {_distance_sql('a.y', 'a.x', 'b.y', 'b.x')} AS distance_km, b.temperature AS neighbour_temperature
          FROM m a JOIN m b ON a.month = b.month AND (a.y != b.y OR a.x != b.x)
          QUALIFY row_number() OVER (PARTITION BY a.latitude, a.longitude, a.month
                                     ORDER BY distance_km, neighbour_latitude, neighbour_longitude) = 1)
SELECT latitude, longitude, month, temperature, neighbour_latitude, neighbour_longitude, distance_km, neighbour_temperature
FROM m LEFT JOIN pairs USING (latitude, longitude, month)
"""

HEATMAP_SURFACE_SQL = f"""
WITH means AS ({LOCATION_MEANS_SQL}),
l AS (SELECT wind_speed AS value, {q.number('latitude')} AS y, {q.number('longitude')} AS x FROM means
      WHERE wind_speed IS NOT NULL AND abs(y) <= 90 AND abs(x) <= 180),
g AS (SELECT la.range AS gy, lo.range AS gx FROM range(-89, 90) la, range(-180, 180) lo),
near AS (SELECT gy, gx, value, {_distance_sql('y', 'x', 'gy', 'gx')} AS d FROM l, g WHERE d <= {SURFACE_RADIUS_KM})
SELECT CAST(gy AS INTEGER) AS grid_latitude, CAST(gx AS INTEGER) AS grid_longitude, count(*) AS locations,
       sum(value / pow(greatest(d, 1), 2)) / sum(1 / pow(greatest(d, 1), 2)) AS wind_speed, min(d) AS nearest_km
FROM near GROUP BY gy, gx
"""
