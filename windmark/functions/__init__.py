"""Column functions: every one returns a Spark ``Column`` built from built-ins.

They stay JVM-side (whole-stage code generation where Spark supports it); no
Python runs per row.
"""

from windmark.functions.numbers import NUMBER_PATTERN, coerce_numeric, is_number
from windmark.functions.times import (
    DATE_PATTERN,
    is_valid_date,
    month_key,
    parse_observed_at,
)
from windmark.functions.text import clean_line, csv_field_count, parse_csv_fields
from windmark.functions.geometry import point_geometry, shortest_decimal
from windmark.functions.urls import source_urls

__all__ = [
    "NUMBER_PATTERN", "coerce_numeric", "is_number",
    "DATE_PATTERN", "is_valid_date", "month_key", "parse_observed_at",
    "clean_line", "csv_field_count", "parse_csv_fields",
    "point_geometry", "shortest_decimal", "source_urls",
]
