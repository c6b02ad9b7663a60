"""Storms: strong-wind readings that join up across stations and hours."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windmark.functions.geometry import cube, degrees, great_circle_km
from windmark.functions.times import epoch_seconds
from windmark.operators.components import connected_components

STRONG_WIND = 25.0
GAP_SECONDS, GAP_KM = 3 * 3600, 200.0
# Two points in a cube of this side are less than GAP_KM apart; two within GAP_KM are at most two cubes apart.
SIDE_KM = 0.995 * GAP_KM / math.sqrt(3)


def _cluster(slot: Column, cubes: list[Column]) -> Column:
    """One number for a slot of time and a cube, whose axes lie between -64 and 63."""
    number = slot
    for axis in cubes:
        number = number * 128 + axis + 64
    return number


def storm_tracks(readings: DataFrame, work_dir: str) -> DataFrame:
    """One row per storm: where and when it began and ended, its size and its peak wind.

    ``readings`` has ``latitude, longitude`` (texts), ``observed_at`` and ``wind_speed``.
    Those of at least 25 at valid coordinates count.  Two are linked if at most 3 hours and
    200 km apart, and a storm is all that links join.  Of readings at one time, the least
    latitude text, then longitude text, names the place.

    Time is cut into slots of 3 hours and the globe into cubes.  Readings in one slot and
    cube are always linked, so they are one node of the graph; between nodes, only the first
    and last reading of each position in a slot matter.
    """
    spark = readings.sparkSession
    slot = F.floor(epoch_seconds("observed_at") / GAP_SECONDS)
    (readings.where(F.col("wind_speed") >= STRONG_WIND).withColumns(degrees("latitude", "longitude")).where("y is not null")
     .groupBy("latitude", "longitude", "y", "x", slot.alias("slot"))
     .agg(F.min("observed_at").alias("first_at"), F.max("observed_at").alias("last_at"),
          F.count("*").alias("readings"), F.max("wind_speed").alias("peak_wind"))
     .withColumn("cluster", _cluster(F.col("slot"), cube(F.col("y"), F.col("x"), SIDE_KM)))
     .write.parquet(f"{work_dir}/spells"))
    spells = spark.read.parquet(f"{work_dir}/spells")

    roots = connected_components(_links(spells))
    joined = spells.join(roots, F.col("cluster") == F.col("node"), "left").withColumn("storm", F.coalesce("component", "cluster"))
    place = ("latitude", "longitude")
    places = joined.groupBy("storm", *place).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("readings").alias("readings"), F.max("peak_wind").alias("peak_wind"))
    storms = places.groupBy("storm").agg(
        F.min(F.struct("first_at", *place)).alias("start"),
        F.min(F.struct((-epoch_seconds("last_at")).alias("before"), *place, "last_at")).alias("end"),
        F.sum("readings").alias("readings"), F.count("*").alias("locations"), F.max("peak_wind").alias("peak_wind"))
    return storms.select(
        F.col("start.first_at").alias("started_at"), "start.latitude", "start.longitude", F.col("end.last_at").alias("ended_at"),
        F.col("end.latitude").alias("end_latitude"), F.col("end.longitude").alias("end_longitude"), "readings", "locations", "peak_wind")


def _links(spells: DataFrame) -> DataFrame:
    """``src, dst``: clusters with readings close enough to each other."""
    span = [F.min(epoch_seconds("first_at")).alias("first"), F.max(epoch_seconds("last_at")).alias("last")]
    follows = (F.col("next_slot") == F.col("slot")) | (F.col("next_first") - F.col("last") <= GAP_SECONDS)

    clusters = spells.groupBy("cluster", "slot").agg(*span)
    later = clusters.select(F.col("cluster").alias("dst"), F.col("slot").alias("next_slot"), F.col("first").alias("next_first"))
    # The same cube one slot on is 128 ** 3 further.
    in_place = clusters.withColumn("dst", F.col("cluster") + 128 ** 3).join(later, "dst").where(follows)

    at = spells.groupBy("y", "x", "cluster", "slot").agg(*span)
    others = at.select(F.col("y").alias("y2"), F.col("x").alias("x2"), F.col("cluster").alias("dst"), F.col("slot").alias("next_slot"),
                       F.col("first").alias("next_first"))
    across = (at.join(_near_positions(spells), ["y", "x"]).withColumn("next_slot", F.explode(F.array("slot", F.col("slot") + 1)))
              .join(others, ["y2", "x2", "next_slot"]).where(follows))
    return in_place.select(F.col("cluster").alias("src"), "dst").unionByName(across.select(F.col("cluster").alias("src"), "dst")).distinct()


def _near_positions(spells: DataFrame) -> DataFrame:
    """``y, x, y2, x2``: positions within reach of each other that lie in different cubes."""
    axes = ["a", "b", "c"]
    positions = spells.select("y", "x").distinct().select(
        "y", "x", *[c.alias(a) for a, c in zip(axes, cube(F.col("y"), F.col("x"), SIDE_KM))])
    around = positions.withColumn("home", F.struct(*axes))
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + i for i in range(-2, 3)])))
    others = positions.select(F.col("y").alias("y2"), F.col("x").alias("x2"), *axes)
    return (around.where(F.col("home") != F.struct(*axes)).join(others, axes)
            .where(great_circle_km(F.col("y"), F.col("x"), F.col("y2"), F.col("x2")) <= GAP_KM).select("y", "x", "y2", "x2"))
