"""Observation time parsing.

DATE is wall-clock local time written ``yyyy-MM-ddTHH:mm:ss``.  It is parsed to
a timestamp without zone, so a time inside a daylight-saving gap keeps its
clock value whatever the session zone.  Only zero-padded text naming a real
calendar time is valid; ``2023-02-30``, a space for ``T``, a trailing ``Z`` and
unpadded fields are not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zero-padded yyyy-MM-ddTHH:mm:ss and nothing else (\z: no trailing newline).
DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _lenient(c: Column) -> Column:
    return F.when(c.rlike(DATE_PATTERN), c.try_cast("timestamp_ntz"))


def parse_observed_at(c: Column | str, strict: bool = False) -> Column:
    """DATE text as TIMESTAMP_NTZ.

    Lenient (default): null for invalid or null text.  Strict: the job fails on
    the first invalid or null DATE, naming the text.
    """
    c = _col(c)
    parsed = _lenient(c)
    if not strict:
        return parsed
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("invalid DATE: "), F.coalesce(c, F.lit("NULL")))).cast("timestamp_ntz")
    )


def is_valid_date(c: Column | str) -> Column:
    """True when DATE parses; false for invalid or null text."""
    return F.coalesce(_lenient(_col(c)).isNotNull(), F.lit(False))


def month_key(c: Column | str) -> Column:
    """Calendar month label ``yyyy-MM`` (year included) of a valid DATE, else null."""
    c = _col(c)
    return F.when(_lenient(c).isNotNull(), F.substring(c, 1, 7))


def epoch_seconds(c: Column | str) -> Column:
    """Seconds from 1970 to a timestamp without zone, by its clock value."""
    c = _col(c)
    return F.unix_date(F.to_date(c)).cast("long") * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
