"""The analysis aggregates: series, monthly means, location means, layers, heatmap.

All of them are built-in aggregates, so Spark combines partial results on the
map side before each exchange; only the layer lists collect rows, and those are
bounded by the number of locations (stations), not by the number of readings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from windmark.functions.geometry import point_geometry
from windmark.functions.numbers import coerce_numeric
from windmark.layout import snake_name

LOCATION = ("latitude", "longitude")


def means_by(readings: DataFrame, period: str, measures: list[str]) -> DataFrame:
    """Per location and ``period`` value: ``<m>`` mean of counted values (null if none) and ``<m>_n``."""
    aggs: list[Column] = []
    for m in measures:
        value = coerce_numeric(snake_name(m))
        aggs += [F.avg(value).alias(snake_name(m)), F.count(value).alias(f"{snake_name(m)}_n")]
    return readings.groupBy(*LOCATION, period).agg(*aggs)


def monthly_means(readings: DataFrame, measures: list[str]) -> DataFrame:
    """Per location and month: ``<m>`` mean of counted values (null if none) and ``<m>_n`` count.

    ``readings`` carries ``latitude, longitude, month`` and the raw measure texts
    under their snake names.  Missing values are skipped per measure; every row
    counts, repeats included.
    """
    return means_by(readings, "month", measures)


def monthly_series(monthly: DataFrame, measures: list[str]) -> DataFrame:
    """Per location: ``months`` sorted by month, each ``(month, <m>, <m>_n ...)``; null means kept."""
    fields = ["month"] + [c for m in measures for c in (snake_name(m), f"{snake_name(m)}_n")]
    return monthly.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n_months"),
        F.sort_array(F.collect_list(F.struct(*fields))).alias("months"),
    )


def location_means(monthly: DataFrame, measures: list[str]) -> DataFrame:
    """Per location: the unweighted mean of its non-null monthly means; ``months`` its month count."""
    return monthly.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("months"),
        *[F.avg(snake_name(m)).alias(snake_name(m)) for m in measures],
    )


def location_series(readings: DataFrame, date: str = "date", value: str = "wind_speed") -> DataFrame:
    """Per location: ``n`` and ``readings``, its ``(date, value)`` pairs sorted, nulls first.

    Sorting is split by the month prefix of the date text: each (location, month)
    chunk is collected and sorted in its own task, and the location row only
    concatenates the sorted chunks, which keeps the ordering work spread out
    even for a location holding a large share of all rows.
    """
    chunks = readings.groupBy(*LOCATION, F.substring(date, 1, 7).alias("_chunk")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(F.collect_list(F.struct(F.col(date).alias("date"), F.col(value).alias(value)))).alias("_part"),
    )
    return chunks.groupBy(*LOCATION).agg(
        F.sum("_n").alias("n"),
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("_chunk", "_part"))),
                              lambda c: c["_part"])).alias("readings"),
    )


def measure_layers(long: DataFrame) -> DataFrame:
    """Per measure: ``points`` (latitude, longitude, value) sorted by location text; null values kept."""
    return long.groupBy("measure").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sort_array(F.collect_list(F.struct("latitude", "longitude", "value"))).alias("points"),
    )


def scale_bounds(long: DataFrame) -> DataFrame:
    """Per measure: least and greatest non-null value (one row per measure)."""
    return long.groupBy("measure").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))


def intensity(value: Column, lo: Column, hi: Column) -> Column:
    """Position on the min-max scale: null for a null value, 0 when the scale is flat."""
    return (F.when(value.isNull(), F.lit(None).cast("double"))
            .when(hi == lo, F.lit(0.0))
            .otherwise((value - lo) / (hi - lo)))


def heatmap_layer(long: DataFrame, with_points: bool = True) -> DataFrame:
    """Plot-ready rows per measure and location with ``lo, hi`` and ``intensity``.

    The bounds table has one row per measure (at most the sixteen hourly
    measures), so it is broadcast back to the location rows.
    """
    bounds = F.broadcast(scale_bounds(long))
    scaled = long.join(bounds, "measure").withColumn(
        "intensity", intensity(F.col("value"), F.col("lo"), F.col("hi")))
    if not with_points:
        return scaled.select("measure", *LOCATION, "value", "lo", "hi", "intensity")
    geo = point_geometry("latitude", "longitude")
    return scaled.select("measure", *LOCATION, F.concat(F.col("measure"), F.lit(" Heatmap")).alias("title"),
                         geo["x"].alias("x"), geo["y"].alias("y"), "value", "lo", "hi", "intensity")
