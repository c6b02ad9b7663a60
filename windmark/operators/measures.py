"""Measure selection by name patterns.

A column is selected when it is an hourly measure and some requested pattern
is a substring of its name, both lower-cased.  The match is literal: no trimming
or other normalisation.  Columns come out in layout order, each once.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windmark.layout import HOURLY_MEASURES, POSITION


class NoMeasureSelected(ValueError):
    """Raised when the patterns select no hourly measure."""


def select_measures(patterns: Iterable[str | None]) -> list[str]:
    """Resolve patterns to hourly measure columns in layout order; raise if none."""
    wanted = [p.lower() for p in patterns if p is not None]
    chosen = [c for c in HOURLY_MEASURES if any(p in c.lower() for p in wanted)]
    if not chosen:
        raise NoMeasureSelected(f"no hourly measure matches {list(patterns)!r}")
    return chosen


def _measure_catalog():
    return F.array(*[F.struct(F.lit(POSITION[c]).alias("idx"), F.lit(c).alias("column_name"))
                     for c in HOURLY_MEASURES])


def _selected(fields: str = "fields"):
    return F.filter(
        _measure_catalog(),
        lambda m: F.exists(
            F.coalesce(F.col(fields), F.array().cast("array<string>")),
            lambda p: p.isNotNull() & F.lower(m["column_name"]).contains(F.lower(p)),
        ),
    )


def request_measures(requests: DataFrame) -> DataFrame:
    """One row per request and selected hourly column: ``request_id, idx, column_name``.

    Evaluated per request row with array functions, so no join or shuffle is needed.
    """
    return (requests.select("request_id", F.explode(_selected()).alias("m"))
            .select("request_id", F.col("m.idx").cast("int").alias("idx"), F.col("m.column_name")))


def requests_without_measures(requests: DataFrame) -> DataFrame:
    """Requests whose fields are null, empty or select nothing, with a reason each."""
    reason = (F.when(F.col("fields").isNull(), F.lit("fields is null"))
              .when(F.size("fields") == 0, F.lit("fields is empty"))
              .otherwise(F.lit("no hourly measure matches")))
    return (requests.where(F.size(_selected()) == 0)
            .select("request_id", "requested_at", "fields", reason.alias("reason")))
