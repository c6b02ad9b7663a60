"""Row checks and data-quality reports over parsed observations and landed lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from windmark.functions.numbers import is_number
from windmark.functions.text import csv_field_count
from windmark.functions.times import is_valid_date
from windmark.layout import LAYOUT

LAYOUT_WIDTH = len(LAYOUT)


def rejection_reason(date: Column, field_count: Column, latitude: Column, longitude: Column) -> Column:
    """First failing check of an observation row, or null when it passes all of them.

    Order: ``bad_date`` (DATE null or invalid), ``short_row`` (fewer than 125
    fields), ``bad_location`` (LATITUDE or LONGITUDE null or not a number).
    """
    bad_location = ~F.coalesce(is_number(latitude), F.lit(False)) | ~F.coalesce(is_number(longitude), F.lit(False))
    return (F.when(~is_valid_date(date), F.lit("bad_date"))
            .when(field_count < LAYOUT_WIDTH, F.lit("short_row"))
            .when(bad_location, F.lit("bad_location")))


def with_rejection_reason(obs: DataFrame, line: str = "line") -> DataFrame:
    """Adds ``reason`` (null for usable rows) to header-free observations that still carry the raw line."""
    return obs.withColumn("reason", rejection_reason(F.col("DATE"), csv_field_count(line),
                                                      F.col("LATITUDE"), F.col("LONGITUDE")))


def split_rejected(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(usable rows unchanged, rejected rows) of a frame carrying ``reason``."""
    return checked.where(F.col("reason").isNull()).drop("reason"), checked.where(F.col("reason").isNotNull())


def measure_coverage(obs: DataFrame, measures: dict[str, str]) -> DataFrame:
    """Per location and measure: rows, numeric, blank (null) and other (flagged) counts.

    ``measures`` maps a measure label to its raw text column.
    """
    stacked = F.explode(F.array(*[F.struct(F.lit(label).alias("measure"), F.col(col).alias("raw"))
                                  for label, col in measures.items()]))
    long = obs.select(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
                      stacked.alias("m"))
    raw = F.col("m.raw")
    return long.groupBy("latitude", "longitude", F.col("m.measure").alias("measure")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.coalesce(is_number(raw), F.lit(False))).alias("numeric"),
        F.count_if(raw.isNull()).alias("blank"),
        F.count_if(raw.isNotNull() & ~is_number(raw)).alias("other"),
    )


def flag_code(raw: Column) -> Column:
    """The flag part of a non-numeric measure text: trimmed, with digits, signs and dots removed."""
    return F.regexp_replace(F.regexp_replace(raw, r"^\s+|\s+$", ""), r"[0-9+\-.]", "")


def flag_counts(obs: DataFrame, columns: list[str]) -> DataFrame:
    """Per measure column and flag code: how many non-null, non-numeric texts carry it."""
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw"))
                                  for c in columns]))
    long = obs.select(stacked.alias("m")).select("m.column_name", "m.raw")
    flagged = long.where(F.col("raw").isNotNull() & ~is_number("raw"))
    return flagged.groupBy("column_name", flag_code(F.col("raw")).alias("code")).agg(F.count(F.lit(1)).alias("n"))


def colocated_stations(obs: DataFrame) -> DataFrame:
    """Locations where two or more distinct stations report under one coordinate text.

    Station lists are bounded by the number of stations sharing a coordinate.
    """
    per_station = obs.groupBy(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude"),
                              F.col("STATION").alias("station")).agg(F.count(F.lit(1)).alias("rows"))
    return (per_station.groupBy("latitude", "longitude").agg(
        F.count("station").alias("stations"),
        F.sort_array(F.collect_list("station")).alias("station_list"),
        F.sum("rows").alias("rows"))
        .where(F.col("stations") >= 2))


def location_text_variants(obs: DataFrame) -> DataFrame:
    """Coordinate-text pairs that read as the same numeric position as another pair."""
    from windmark.functions.numbers import coerce_numeric

    pairs = obs.groupBy(F.col("LATITUDE").alias("latitude"), F.col("LONGITUDE").alias("longitude")).agg(
        F.count(F.lit(1)).alias("rows"))
    pairs = pairs.withColumn("y", coerce_numeric("latitude")).withColumn("x", coerce_numeric("longitude"))
    keyed = pairs.where(F.col("y").isNotNull() & F.col("x").isNotNull())
    groups = keyed.groupBy("y", "x").agg(F.count(F.lit(1)).alias("variants")).where(F.col("variants") >= 2)
    return keyed.join(groups, ["y", "x"]).select("latitude", "longitude", "y", "x", "variants", "rows")


def duplicate_file_loads(lines: DataFrame) -> DataFrame:
    """Files with some line number landed more than once: rows, distinct line numbers, copies."""
    per_line = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("c"))
    return (per_line.groupBy("file_name").agg(
        F.sum("c").alias("rows"), F.count(F.lit(1)).alias("distinct_lines"), F.max("c").alias("copies"))
        .where(F.col("copies") > 1))


def repeated_lines(lines: DataFrame, header_flag: Column) -> DataFrame:
    """Per file: how many line numbers n have the same non-header text at n and n + 1.

    Texts are compared by their SHA-256 digest, so the shuffle carries 32 bytes
    per line instead of the line.  Rows are partitioned by file once; the
    per-(file, line number) digest sets and the neighbour window (bounded by
    the file's length) then run without another exchange.
    """
    digests = (lines.where(~header_flag)
               .select("file_name", "line_no", F.unhex(F.sha2("line", 256)).alias("digest"))
               .repartition("file_name")
               .groupBy("file_name", "line_no").agg(F.collect_set("digest").alias("texts")))
    w = Window.partitionBy("file_name").orderBy("line_no")
    paired = digests.select(
        "file_name", "line_no", "texts",
        F.lag("line_no").over(w).alias("prev_no"), F.lag("texts").over(w).alias("prev_texts"))
    doubled = paired.where((F.col("prev_no") == F.col("line_no") - 1) & F.arrays_overlap("texts", "prev_texts"))
    return doubled.groupBy("file_name").agg(F.count(F.lit(1)).alias("doubled"))


def late_corrections(dated: DataFrame) -> DataFrame:
    """Per file: rows with a valid time, rows earlier than a row above them, first such line.

    ``dated`` has ``file_name, line_no, observed_at``.  The running maximum over
    strictly smaller line numbers is a window per file, bounded by file length.
    """
    w = (Window.partitionBy("file_name").orderBy("line_no")
         .rangeBetween(Window.unboundedPreceding, -1))
    flagged = dated.withColumn("late", F.coalesce(F.max("observed_at").over(w) > F.col("observed_at"),
                                                  F.lit(False)))
    return flagged.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("late").alias("late"),
        F.min(F.when(F.col("late"), F.col("line_no"))).alias("first_late_line"),
    )
