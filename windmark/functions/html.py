"""Directory-index pages: first table, its rows, first-cell text.

Index pages are flat HTML tables, so rows and cells are located with JVM
regular expressions (tag case ignored); entity decoding uses the HTML 4
unescaper that ships with Spark's classpath, called through ``reflect``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIRST_TABLE = r"(?is)<table\b.*?</table\s*>"
TABLE_ROW = r"(?is)<tr\b.*?</tr\s*>"
FIRST_CELL = r"(?is)<t[dh]\b[^>]*>(.*?)</t[dh]\s*>"
TAG = r"<[^>]*>"
# White space trimmed from cell text, including the no-break space of &nbsp;.
TRIMMED = " \t\n\r\f\u000b\u00a0"


def first_table(html: Column) -> Column:
    """The first ``<table>...</table>`` of a page, or empty text."""
    return F.regexp_extract(html, FIRST_TABLE, 0)


def table_rows(table: Column) -> Column:
    """The ``<tr>`` elements of a table, in order."""
    return F.regexp_extract_all(table, F.lit(TABLE_ROW), 0)


def unescape_html(text: Column) -> Column:
    """HTML entities decoded (``&amp;`` -> ``&``, numeric references too)."""
    return F.reflect(F.lit("org.apache.commons.text.StringEscapeUtils"), F.lit("unescapeHtml4"), text)


def first_cell_text(row: Column) -> Column:
    """Text of a row's first cell: tags removed, entities decoded, white space trimmed."""
    cell = F.regexp_extract(row, FIRST_CELL, 1)
    return F.trim(unescape_html(F.regexp_replace(cell, TAG, "")), F.lit(TRIMMED))
