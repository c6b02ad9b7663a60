"""SQL building blocks (DuckDB dialect) for the checks beside each job.

``parsed_lines_sql`` splits every landed line into its CSV fields the same way
the Spark jobs do (double quotes, doubled-quote escape, empty field null,
byte-order mark and trailing carriage return ignored).  ``f[p + 1]`` is the field
at layout position ``p``; an absent field is NULL.
"""

from __future__ import annotations

from windmark.layout import POSITION

NUMBER_RE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

_FIELD_RE = r'("(?:[^"]|"")*",|"(?:[^"]|"")*$|[^,"]*,)'


def parsed_lines_sql(source: str = "obs_lines", line: str = "line", keep: str = "file_name, line_no") -> str:
    """A SELECT yielding ``keep`` columns, the cleaned line ``l`` and its field list ``f``."""
    cleaned = f"regexp_replace({line}, '^\\x{{FEFF}}|\\r$', '', 'g')"
    raw = f"regexp_extract_all({cleaned} || ',', '{_FIELD_RE}', 1)"
    unquote = ("NULLIF(CASE WHEN starts_with(regexp_replace(x, ',$', ''), '\"') "
               "THEN replace(regexp_replace(regexp_replace(x, ',$', ''), '^\"|\"$', '', 'g'), '\"\"', '\"') "
               "ELSE regexp_replace(x, ',$', '') END, '')")
    prefix = f"{keep}, " if keep else ""
    return (f"SELECT {prefix}{cleaned} AS l, list_transform({raw}, lambda x: {unquote}) AS f "
            f"FROM {source}")


def field(name: str, alias: str | None = None, lst: str = "f") -> str:
    """The layout field ``name`` from the field list."""
    return f"{lst}[{POSITION[name] + 1}] AS {alias or name}"


def number(expr: str) -> str:
    """The text as DOUBLE when it is a plain number, else NULL."""
    return (f"CASE WHEN regexp_matches({expr}, '{NUMBER_RE}') "
            f"THEN TRY_CAST(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")


def is_number(expr: str) -> str:
    return f"regexp_matches({expr}, '{NUMBER_RE}')"


def valid_date(expr: str) -> str:
    """TRUE when the text is zero-padded yyyy-MM-ddTHH:mm:ss of a real time."""
    return (f"(regexp_full_match({expr}, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}') "
            f"AND TRY_STRPTIME({expr}, '%Y-%m-%dT%H:%M:%S') IS NOT NULL)")


def observations_cte(columns: list[str], name: str = "obs", keep: str = "file_name, line_no") -> str:
    """CTE ``name``: header-free parsed rows with the named layout fields."""
    cols = ", ".join(field(c) for c in dict.fromkeys(["LATITUDE", *columns]))
    prefix = f"{keep}, " if keep else ""
    return (f"{name} AS (SELECT {prefix}{cols} FROM ({parsed_lines_sql(keep=keep)}) "
            f"WHERE f[{POSITION['LATITUDE'] + 1}] IS DISTINCT FROM 'LATITUDE')")


def month_readings_cte(columns: list[str], name: str = "readings") -> str:
    """CTEs ``obs`` and ``name``: rows with a valid DATE keyed by location text and month."""
    cols = ", ".join(columns)
    return (observations_cte(["DATE", "LONGITUDE", *columns]) + ", "
            f"{name} AS (SELECT LATITUDE AS latitude, LONGITUDE AS longitude, substr(DATE, 1, 7) AS month, {cols} "
            f"FROM obs WHERE {valid_date('DATE')})")
