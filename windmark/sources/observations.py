"""Station-file lines to observation rows.

The landed-lines table has one row per line: ``file_name`` (``<year>/<station>.csv``),
``line_no`` (1-based) and the raw ``line``.  Parsing yields the fixed
all-text layout; header rows are any whose LATITUDE field is the text LATITUDE.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.text import parse_csv_fields
from windmark.layout import LAYOUT, POSITION
from windmark.session import limit_split_bytes

LINES_SCHEMA = "file_name STRING, line_no BIGINT, line STRING"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """The landed-lines table at ``path`` (Parquet), with its declared schema."""
    limit_split_bytes(spark)
    return spark.read.schema(LINES_SCHEMA).parquet(path)


def parse_observations(lines: DataFrame, columns: list[str] | tuple[str, ...] | None = None,
                       keep: tuple[str, ...] = ("file_name", "line_no"),
                       line_col: str = "line") -> DataFrame:
    """Parse each line into layout columns; header rows are still included.

    ``columns`` limits the output to the named layout columns.  The parser only
    converts the layout prefix up to the last column needed, which skips most
    of a 125-field line when just the leading fields are used.
    """
    wanted = tuple(LAYOUT) if columns is None else tuple(columns)
    last = max(POSITION[c] for c in wanted)
    kept = [F.col(k) for k in keep]
    # The parsed struct is unpacked by a generator, so later filters on its
    # fields stay above it and each line is parsed exactly once.
    fields = F.inline(F.array(parse_csv_fields(line_col, LAYOUT[: last + 1])))
    return lines.select(*kept, fields).select(*kept, *[F.col(f"`{c}`") for c in wanted])


def is_header(latitude: Column | str = "LATITUDE") -> Column:
    """True exactly when the LATITUDE field is the text LATITUDE (as written)."""
    lat = F.col(latitude) if isinstance(latitude, str) else latitude
    return lat.eqNullSafe(F.lit("LATITUDE"))


def drop_header_rows(obs: DataFrame, latitude: str = "LATITUDE") -> DataFrame:
    """Remove header rows wherever they occur; a headerless file keeps its first line."""
    return obs.where(~is_header(latitude))


def observations(lines: DataFrame, columns: list[str] | tuple[str, ...],
                 keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """Parsed, header-free observations carrying the named layout columns."""
    need = tuple(dict.fromkeys(("LATITUDE", *columns)))
    obs = drop_header_rows(parse_observations(lines, need, keep))
    return obs.select(*keep, *columns)


def scan_observations(lines: DataFrame) -> DataFrame:
    """Every line, headers included, as ``file_name, line_no`` plus all 125 text columns."""
    return parse_observations(lines)


def read_station_files(spark: SparkSession, path: str, columns: list[str] | tuple[str, ...] | None = None) -> DataFrame:
    """Station CSV files under ``path`` (a folder or glob) as ``file_name`` plus layout columns.

    Uses Spark's CSV reader with the declared all-text layout (never inferred)
    and no header handling: header rows, wherever they are, come through as
    rows and are removed by :func:`drop_header_rows`, while a headerless
    file keeps its first record.  ``file_name`` is ``<year folder>/<file>``.
    """
    from windmark.functions.text import CSV_OPTIONS
    from windmark.layout import layout_ddl

    wanted = tuple(LAYOUT) if columns is None else tuple(columns)
    raw = (spark.read.schema(layout_ddl(LAYOUT)).options(**{k: v for k, v in CSV_OPTIONS.items()})
           .option("header", "false").option("multiLine", "false").csv(path))
    name = F.regexp_extract(F.input_file_name(), r"([^/]+/[^/]+)$", 1)
    return raw.select(name.alias("file_name"), *[F.col(f"`{c}`") for c in wanted])
