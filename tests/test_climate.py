"""Compass directions at the bounds between points."""

from __future__ import annotations

from pyspark.sql import functions as F

from windmark.plans.climate import compass_direction


def test_compass_points_include_their_lower_bound(spark):
    want = {"0": "N", "11.24": "N", "11.25": "NNE", "180": "S", "348.74": "NNW", "348.75": "N", "360": "N",
            "361": "unknown", "-1": "unknown", " VRB ": "variable", "070s": "unknown", None: "unknown"}
    rows = spark.createDataFrame([(5.0, text) for text in want], "speed double, text string")
    got = rows.select("text", compass_direction(F.col("speed"), F.col("text")).alias("direction")).collect()
    assert {r.text: r.direction for r in got} == want
    calm = rows.limit(1).select(compass_direction(F.lit(0.0), F.lit("VRB"))).first()[0]
    assert calm == "calm"
