"""Listed station files that no archive delivers in time, watched over arriving listings and archives."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.session import limit_arrow_batch_bytes, run_dir
from windmark.sources import archives as arc
from windmark.sources import listings
from windmark.streaming.common import (
    append_unseen,
    overwrite_publisher,
    parquet_stream,
    read_published,
    run_available,
    table_source,
    use_rocksdb_state,
)

DAYS_TO_DELIVER = 30
# ``kind`` is ``csv`` for a station file, ``delivery`` for the archive itself, else why it is rejected.
MEMBERS_SCHEMA = "archive_name STRING, delivered_at TIMESTAMP, member STRING, kind STRING"
OVERDUE_SCHEMA = "year STRING, file_name STRING, listed_at TIMESTAMP, delivered_at TIMESTAMP"


def _delivered_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """mapInPandas body: one row per delivered archive and one per member (or unreadable archive)."""
    for batch in batches:
        for i in range(len(batch)):
            archive = batch.iloc[[i]]
            yield archive[["archive_name", "delivered_at"]].assign(member=None, kind="delivery")
            for members in arc.inventory_rows(iter([archive])):
                yield members.assign(delivered_at=archive["delivered_at"].iloc[0])[["archive_name", "delivered_at", "member", "kind"]]


def arrivals(pages: DataFrame, members: DataFrame) -> DataFrame:
    """What has been listed and delivered, as one small table that late rows can still correct.

    ``year, file_name`` with the earliest ``listed_at``, ``file_name`` with each
    ``delivered_at``, and a row without a name for the rest; ``seen_at`` is the latest time.
    """
    none = lambda kind, name: F.lit(None).cast(kind).alias(name)
    listed = listings.csv_entries(listings.listing_entries(pages, dedupe=False)).select(
        listings.listing_year().alias("year"), "file_name", none("timestamp", "delivered_at"), F.col("fetched_at").alias("listed_at"),
        F.col("fetched_at").alias("seen_at"))
    fetched = pages.select(none("string", "year"), none("string", "file_name"), none("timestamp", "delivered_at"),
                           none("timestamp", "listed_at"), F.col("fetched_at").alias("seen_at"))
    usable = F.col("kind") == "csv"
    delivered = members.select(none("string", "year"), F.when(usable, F.col("member")).alias("file_name"),
                               F.when(usable, F.col("delivered_at")).alias("delivered_at"), none("timestamp", "listed_at"),
                               F.col("delivered_at").alias("seen_at"))
    return (listed.unionByName(fetched).unionByName(delivered).groupBy("year", "file_name", "delivered_at")
            .agg(F.min("listed_at").alias("listed_at"), F.max("seen_at").alias("seen_at")))


def overdue_files(arrived: DataFrame, now: dt.datetime | None) -> DataFrame:
    """``year, file_name, listed_at, delivered_at`` of listed files that came late or not at all.

    A delivery counts from the time of the first listing on.
    """
    listed = arrived.where("listed_at is not null").select("year", "file_name", "listed_at")
    deliveries = arrived.where("delivered_at is not null").select("file_name", F.col("delivered_at").alias("at"))
    first = F.min(F.when(F.col("at") >= F.col("listed_at"), F.col("at")))
    limit = F.col("listed_at") + F.make_dt_interval(F.lit(DAYS_TO_DELIVER))
    return (listed.join(deliveries, "file_name", "left").groupBy("year", "file_name", "listed_at").agg(first.alias("delivered_at"))
            .where((F.lit(now).cast("timestamp") > limit) & (F.col("delivered_at").isNull() | (F.col("delivered_at") > limit))))


def _publisher(table_dir: str, alerts_dir: str):
    publish_table = overwrite_publisher(table_dir)

    def publish(arrived: DataFrame, batch_id: int) -> None:
        arrived = arrived.persist()
        try:
            publish_table(overdue_files(arrived, arrived.agg(F.max("seen_at")).first()[0]), batch_id)
        finally:
            arrived.unpersist()
        append_unseen(read_published(arrived.sparkSession, table_dir), ["year", "file_name"], alerts_dir)

    return publish


def run_undelivered_files(spark: SparkSession, pages_source: tuple[str, str | None], archives_source: tuple[str, str | None],
                          out_dir: str) -> None:
    """Take in all new listings and archives, then stop; the next call goes on from there.

    Under ``out_dir``, ``members`` lists what archives hold (rejected ones by their ``kind``),
    ``table`` is the current table of overdue files and ``alerts`` has each of them once.
    """
    use_rocksdb_state(spark)
    limit_arrow_batch_bytes(spark)
    for schema, name in ((MEMBERS_SCHEMA, "members"), (OVERDUE_SCHEMA, "alerts")):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out_dir}/{name}")
    members = parquet_stream(spark, archives_source[0], arc.ARCHIVES_SCHEMA, archives_source[1]).mapInPandas(_delivered_members, MEMBERS_SCHEMA)
    run_available(lambda: members.writeStream.format("parquet").option("path", f"{out_dir}/members")
                  .option("checkpointLocation", f"{out_dir}/checkpoint/members").trigger(availableNow=True).start(), restarts=0)
    arrived = arrivals(parquet_stream(spark, pages_source[0], listings.PAGES_SCHEMA, pages_source[1]),
                       parquet_stream(spark, f"{out_dir}/members", MEMBERS_SCHEMA))
    run_available(lambda: arrived.writeStream.outputMode("complete").foreachBatch(_publisher(f"{out_dir}/table", f"{out_dir}/alerts"))
                  .option("checkpointLocation", f"{out_dir}/checkpoint/table").trigger(availableNow=True).start(), restarts=0)


def stream_undelivered_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the landed listings and archives, restart once, and return the overdue files."""
    out = run_dir(spark, "stream_undelivered_files")
    for _ in range(2):
        run_undelivered_files(spark, table_source(spark, tables_dir, "listing_pages"), table_source(spark, tables_dir, "station_archives"), out)
    return read_published(spark, f"{out}/table")
