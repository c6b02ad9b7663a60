"""Nearest neighbours and surroundings of points on the globe."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windmark.functions.geometry import EARTH_RADIUS_KM, cube, great_circle_km

# Search radii in kilometres, up to half way round the globe.
RADII = (25.0, 100.0, 400.0, 1600.0, 6400.0, 20100.0)


def nearest_neighbours(points: DataFrame, group: str, payload: list[str], work_dir: str) -> DataFrame:
    """``group, y, x, distance_km`` and ``payload`` of the nearest other point of the same ``group``.

    ``points`` holds each position (``y, x`` in degrees) once a group.  Of equally near points the
    one whose payload comes first counts.  Positions alone in their group have no row.

    The search widens in steps.  Every position is compared with those in the cubes around it,
    whose side is the radius.  Whoever finds one within the radius is done; the others, which lie that far apart, go on.
    """
    spark = points.sparkSession
    spark_points = points.select(group, "y", "x", F.struct(*payload).alias("payload"))
    searching, found = spark_points.select(group, "y", "x"), []
    for step, radius in enumerate(RADII):
        axes = [f"axis{i}" for i in range(3)]
        cubes = cube(F.col("y"), F.col("x"), radius)
        around = searching.select(group, F.col("y").alias("y1"), F.col("x").alias("x1"), *[c.alias(a) for c, a in zip(cubes, axes)])
        for axis in axes:
            around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in (-1, 0, 1)])))
        others = spark_points.select("*", *[c.alias(a) for c, a in zip(cubes, axes)])
        distance = great_circle_km(F.col("y1"), F.col("x1"), F.col("y"), F.col("x"))
        nearest = (around.join(others, [group, *axes]).where("y1 != y or x1 != x")
                   .groupBy(group, F.col("y1").alias("y"), F.col("x1").alias("x"))
                   .agg(F.min(F.struct(distance.alias("distance_km"), "payload")).alias("nearest"))
                   .where(F.col("nearest.distance_km") <= radius))
        nearest.write.parquet(f"{work_dir}/within_{step}")
        done = spark.read.parquet(f"{work_dir}/within_{step}")
        found.append(done)
        searching.join(done, [group, "y", "x"], "left_anti").write.parquet(f"{work_dir}/beyond_{step}")
        searching = spark.read.parquet(f"{work_dir}/beyond_{step}")
        if searching.isEmpty():
            break
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    return every.select(group, "y", "x", "nearest.distance_km", "nearest.payload.*")


def grid_points_around(points: DataFrame, radius_km: float) -> DataFrame:
    """Adds ``grid_latitude, grid_longitude, distance_km`` for every whole degree within ``radius_km`` of ``y, x``.

    Latitudes go from -89 to 89 and longitudes from -180 to 179.
    """
    reach = radius_km / EARTH_RADIUS_KM
    high = F.radians("y")
    # Meridians converge: the circle spans more of them near a pole, and all once it holds the pole.
    span = F.when(F.abs(high) + reach < F.lit(3.14159265 / 2), F.degrees(F.asin(F.sin(F.lit(reach)) / F.cos(high)))).otherwise(180.0)
    degrees = lambda first, last: F.explode(F.sequence(F.ceil(first).cast("int"), F.floor(last).cast("int")))
    tall = F.degrees(F.lit(reach))
    rows = points.withColumn("grid_latitude", degrees(F.greatest(F.col("y") - tall, F.lit(-89)), F.least(F.col("y") + tall, F.lit(89))))
    # A full circle would name its first meridian twice.
    rows = rows.withColumn("grid_longitude", degrees(F.col("x") - span, F.least(F.col("x") + span, F.ceil(F.col("x") - span) + 359)))
    rows = rows.withColumn("grid_longitude", F.pmod(F.col("grid_longitude") + 180, F.lit(360)) - 180)
    distance = great_circle_km(F.col("y"), F.col("x"), F.col("grid_latitude"), F.col("grid_longitude"))
    return rows.withColumn("distance_km", distance).where(F.col("distance_km") <= radius_km)
