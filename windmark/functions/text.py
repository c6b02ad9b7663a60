"""Station-file line handling: cleaning, CSV field parsing and field counting.

Lines are comma-separated with double quotes; a doubled quote inside a quoted
field is a literal quote; an empty field (quoted or not) is null; fields beyond
the schema are ignored and missing ones are null.  Parsing runs in the JVM's CSV
parser through ``from_csv`` with a declared all-text schema, never inferred.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from windmark.layout import LAYOUT, layout_ddl

# Options of the station-file CSV dialect.
CSV_OPTIONS: dict[str, str] = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}

# A quoted run; a doubled quote splits into adjacent runs, removed all the same.
_QUOTED = r'"[^"]*+(?:"|$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_line(c: Column | str = "line") -> Column:
    """The line without a leading byte-order mark or a trailing carriage return.

    Tests the first and last character only, instead of a regular expression
    that would try every position of a long line.
    """
    c = _col(c)
    no_bom = F.when(c.startswith("\ufeff"), c.substr(F.lit(2), F.length(c))).otherwise(c)
    return F.when(no_bom.endswith("\r"), no_bom.substr(F.lit(1), F.length(no_bom) - 1)).otherwise(no_bom)


def parse_csv_fields(c: Column | str = "line", columns: tuple[str, ...] = LAYOUT) -> Column:
    """A struct of the named layout columns (a prefix of the layout) parsed from the line."""
    return F.from_csv(clean_line(c), layout_ddl(columns), CSV_OPTIONS)


def csv_field_count(c: Column | str = "line") -> Column:
    """Number of CSV fields in the cleaned line: one more than its unquoted commas."""
    unquoted = F.regexp_replace(clean_line(c), _QUOTED, "")
    return F.length(unquoted) - F.length(F.replace(unquoted, F.lit(","), F.lit(""))) + 1
