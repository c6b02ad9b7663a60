"""Streams over arriving archives and listing snapshots."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from windmark.session import limit_arrow_batch_bytes, run_dir
from windmark.sources import archives as arc
from windmark.sources import listings
from windmark.streaming.common import (
    overwrite_publisher,
    parquet_stream,
    read_published,
    run_available,
    table_source,
    use_rocksdb_state,
)
from windmark.streaming.observations import monthly_means_stream


def start_archive_ingest(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str,
                         glob: str | None = None, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append the lines (and reject rows) of newly delivered archives to the Parquet table ``table_dir``.

    The source is an arriving archive table (``archive_name, delivered_at,
    content`` Parquet files).  Of an archive name that is delivered several times, the
    earliest delivery in the first batch with that name counts (state: one entry per archive name).
    The file sink and the checkpoint make each archive land exactly once
    across restarts.
    """
    use_rocksdb_state(spark)
    archives = parquet_stream(spark, source_dir, arc.ARCHIVES_SCHEMA, glob, max_files_per_trigger)
    return _ingest(archives, table_dir, checkpoint, available_now)


BINARY_FILE_SCHEMA = "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"


def zip_landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """ZIP files arriving in ``landing_dir`` as ``archive_name, delivered_at, content`` rows.

    Each file needs a new name: the file source tracks paths, so a file
    overwritten in place is not seen again.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("pathGlobFilter", "*.zip"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(landing_dir).select(F.regexp_extract("path", r"([^/]+)$", 1).alias("archive_name"),
                                           F.col("modificationTime").alias("delivered_at"), "content")


def start_zip_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint: str,
                     available_now: bool = True) -> StreamingQuery:
    """As :func:`start_archive_ingest`, for ZIP files landing in a folder."""
    use_rocksdb_state(spark)
    return _ingest(zip_landing_stream(spark, landing_dir), table_dir, checkpoint, available_now)


def _unpack_first_delivery(key: tuple, deliveries: Iterator[pd.DataFrame], seen: GroupState) -> Iterator[pd.DataFrame]:
    """Lines and rejects of the earliest delivery of one archive name, unless an earlier batch had one."""
    if seen.exists:
        return
    first = min((row for batch in deliveries for row in zip(batch["delivered_at"], batch["tie"], batch["content"])),
                key=lambda row: row[:2])
    seen.update((True,))
    yield from arc.unpack_rows(iter([pd.DataFrame({"archive_name": [key[0]], "content": [first[2]]})]))


def _ingest(archives: DataFrame, table_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    limit_arrow_batch_bytes(archives.sparkSession)
    unpacked = archives.withColumn("tie", F.xxhash64("content")).groupBy("archive_name").applyInPandasWithState(
        _unpack_first_delivery, arc.UNPACKED_SCHEMA, "seen BOOLEAN", "append", GroupStateTimeout.NoTimeout)
    writer = (unpacked.writeStream.format("parquet").option("path", table_dir)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_archive_monthly_means(spark: SparkSession, ingest_dir: str, table_dir: str,
                                checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep monthly wind-speed means current over the lines an archive-ingest stream has landed."""
    use_rocksdb_state(spark)
    unpacked = parquet_stream(spark, ingest_dir, arc.UNPACKED_SCHEMA)
    lines = unpacked.where(F.col("reason").isNull())
    writer = (monthly_means_stream(lines).writeStream.outputMode("complete")
              .foreachBatch(overwrite_publisher(table_dir)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def listed_names_stream(pages: DataFrame) -> DataFrame:
    """Per listing and file name: first snapshot time listing it and how many snapshots list it."""
    entries = listings.csv_entries(listings.listing_entries(pages, dedupe=False))
    return entries.groupBy("listing_url", "file_name").agg(
        F.min("fetched_at").alias("first_seen"),
        F.size(F.collect_set("fetched_at")).cast("bigint").alias("snapshots"))


def start_listing_entries(spark: SparkSession, source_dir: str, table_dir: str, new_names_dir: str,
                          checkpoint: str, glob: str | None = None,
                          available_now: bool = True) -> tuple[StreamingQuery, StreamingQuery]:
    """Two streams over arriving listing snapshots.

    One republishes the first-seen table; the other appends each newly listed
    (listing, file name) exactly once to ``new_names_dir``, the queue for fetching.
    """
    use_rocksdb_state(spark)
    pages = parquet_stream(spark, source_dir, listings.PAGES_SCHEMA, glob)
    table = (listed_names_stream(pages).writeStream.outputMode("complete")
             .foreachBatch(overwrite_publisher(table_dir)).option("checkpointLocation", f"{checkpoint}/table"))
    entries = listings.csv_entries(listings.listing_entries(pages, dedupe=False))
    fresh = entries.dropDuplicates(["listing_url", "file_name"]).select("listing_url", "file_name", "fetched_at")
    queue = (fresh.writeStream.format("parquet").option("path", new_names_dir)
             .option("checkpointLocation", f"{checkpoint}/queue").outputMode("append"))
    if available_now:
        table, queue = table.trigger(availableNow=True), queue.trigger(availableNow=True)
    return table.start(), queue.start()


def stream_archive_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the delivered archives into the line table, restart once, and return its line rows."""
    out = run_dir(spark, "stream_archive_ingest")
    source, glob = table_source(spark, tables_dir, "station_archives")
    run_available(lambda: start_archive_ingest(spark, source, f"{out}/lines", f"{out}/checkpoint", glob=glob))
    return (spark.read.schema(arc.UNPACKED_SCHEMA).parquet(f"{out}/lines")
            .where(F.col("reason").isNull()).drop("reason"))


def stream_archive_monthly_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream archives into lines and lines into monthly means (each restarted once); return the means."""
    out = run_dir(spark, "stream_archive_monthly_means")
    source, glob = table_source(spark, tables_dir, "station_archives")
    run_available(lambda: start_archive_ingest(spark, source, f"{out}/lines", f"{out}/checkpoint/ingest",
                                               glob=glob))
    run_available(lambda: start_archive_monthly_means(spark, f"{out}/lines", f"{out}/means",
                                                      f"{out}/checkpoint/means"))
    return read_published(spark, f"{out}/means")


def stream_listing_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the listing snapshots, restart once, and return the first-seen table."""
    out = run_dir(spark, "stream_listing_entries")
    source, glob = table_source(spark, tables_dir, "listing_pages")

    def both():
        table, queue = start_listing_entries(spark, source, f"{out}/table", f"{out}/new_names",
                                             f"{out}/checkpoint", glob=glob)
        queue.awaitTermination()
        return table

    run_available(both)
    return read_published(spark, f"{out}/table")
