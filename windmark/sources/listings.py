"""Listing pages (directory-index snapshots) to listed station-file entries.

A fetched page lists the files of one year in its first table: two heading
rows, one row per file, then footer rows.  The first two and last two rows of
that table are not entries; a page with no table or fewer than five rows lists
nothing.  The row counts to skip are parameters because a page with a one-row
footer would otherwise lose its last file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.functions.html import first_cell_text, first_table, table_rows

PAGES_SCHEMA = "listing_url STRING, fetched_at TIMESTAMP, status INT, html STRING"


def read_pages(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PAGES_SCHEMA).parquet(path)


def listing_entries(pages: DataFrame, skip_head: int = 2, skip_tail: int = 2, dedupe: bool = True) -> DataFrame:
    """``listing_url, fetched_at, pos, file_name`` for every entry of every status-200 snapshot.

    A snapshot repeated as an identical row (same listing_url and fetched_at)
    counts once; ``dedupe=False`` skips that step for consumers that are
    insensitive to repeats (it would be a stateful step in a stream).
    """
    ok = pages.where(F.col("status") == 200).select("listing_url", "fetched_at", "html")
    snapshots = ok.dropDuplicates(["listing_url", "fetched_at"]) if dedupe else ok
    rows = snapshots.select("listing_url", "fetched_at", table_rows(first_table(F.col("html"))).alias("rows"))
    n = F.size("rows")
    kept = F.when(n >= skip_head + skip_tail + 1, F.slice("rows", skip_head + 1, n - skip_head - skip_tail))
    return rows.select("listing_url", "fetched_at", F.posexplode(kept).alias("pos", "row")).select(
        "listing_url", "fetched_at", F.col("pos").cast("int").alias("pos"),
        first_cell_text(F.col("row")).alias("file_name"))


def csv_entries(entries: DataFrame) -> DataFrame:
    """Only entries naming a ``.csv`` file."""
    return entries.where(F.col("file_name").endswith(".csv"))


def listing_year(listing_url: str = "listing_url"):
    """The year directory of a listing: the path segment after ``/access/``."""
    return F.regexp_extract(F.col(listing_url), r"/access/([^/]+)/", 1)


def latest_snapshots(pages: DataFrame) -> DataFrame:
    """Per listing_url, its latest status-200 snapshot (one row each)."""
    ok = pages.where(F.col("status") == 200)
    latest = ok.groupBy("listing_url").agg(F.max_by(F.struct("fetched_at", "html"), "fetched_at").alias("s"))
    return latest.select("listing_url", F.col("s.fetched_at").alias("fetched_at"), F.lit(200).alias("status"),
                         F.col("s.html").alias("html"))
