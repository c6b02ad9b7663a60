"""Numeric coercion of measure texts.

A measure text counts as a number only when it is a plain decimal literal,
optionally signed, with optional exponent and surrounding white space.  Flags
(``7s``, ``M``, ``T``, ``*``, ``VRB``) and anything a bare cast would also
accept (``5d``, ``0x1p3``, ``NaN``, ``inf``, ``1_000``) are missing values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, exponent and surrounding spaces.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(c: Column | str) -> Column:
    """True when the text is a plain number, false for other text, null for null."""
    return _col(c).rlike(NUMBER_PATTERN)


def coerce_numeric(c: Column | str) -> Column:
    """The text as a double when it is a plain number, else null."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))
