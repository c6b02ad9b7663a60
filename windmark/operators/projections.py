"""Keyed projections of observations.

A location is the LATITUDE and LONGITUDE text exactly as written; STATION is
ignored, so co-located stations merge while ``44.2071`` and ``44.20710`` stay
apart.  Raw measure texts are kept (flags, spaces and nulls).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windmark.functions.times import is_valid_date, month_key
from windmark.layout import measure_label, snake_name
from windmark.sources.observations import observations


def project_location(obs: DataFrame, measures: list[str]) -> DataFrame:
    """``latitude, longitude`` and the raw chosen measures, one row per observation."""
    return obs.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
                      *[F.col(m).alias(snake_name(m)) for m in measures])


def project_location_month(obs: DataFrame, measures: list[str]) -> DataFrame:
    """``month, latitude, longitude`` and raw measures for rows with a valid DATE.

    The same pass counts the rows left out as the observed metric
    ``invalid_dates.dropped``, which query listeners and the event log receive.
    """
    counted = obs.observe("invalid_dates", F.count_if(~is_valid_date("DATE")).alias("dropped"))
    return (counted.where(is_valid_date("DATE"))
            .select(month_key("DATE").alias("month"), F.col("LATITUDE").alias("latitude"),
                    F.col("LONGITUDE").alias("longitude"), *[F.col(m).alias(snake_name(m)) for m in measures]))


def invalid_date_rows(obs: DataFrame) -> DataFrame:
    """Rows the month projection drops, with their DATE text."""
    return obs.where(~is_valid_date("DATE")).select("file_name", "line_no", F.col("DATE").alias("date_text"))


def month_readings(lines: DataFrame, measures: list[str],
                   keep: tuple[str, ...] = (), with_date: bool = False) -> DataFrame:
    """Header-free rows with a valid DATE as ``latitude, longitude, month`` and raw measures.

    ``with_date`` also keeps the DATE text as ``date``.
    """
    obs = observations(lines, ["DATE", "LATITUDE", "LONGITUDE", *measures], keep=keep)
    date = [F.col("DATE").alias("date")] if with_date else []
    return (obs.where(is_valid_date("DATE"))
            .select(*keep, F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
                    month_key("DATE").alias("month"), *date, *[F.col(m).alias(snake_name(m)) for m in measures]))


def unpivot_measures(location_values: DataFrame, measures: list[str]) -> DataFrame:
    """One row per location and measure: ``measure`` (name without Hourly), ``latitude, longitude, value``.

    NULL values are kept, so every location has one row per measure.
    """
    renamed = location_values.select("latitude", "longitude",
                                     *[F.col(snake_name(m)).alias(measure_label(m)) for m in measures])
    long = renamed.unpivot(["latitude", "longitude"], [measure_label(m) for m in measures], "measure", "value")
    return long.select("measure", "latitude", "longitude", F.col("value").cast("double"))
