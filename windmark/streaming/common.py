"""Stream sources, publication and run helpers shared by the streaming jobs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from windmark.session import limit_split_bytes

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk) unless a provider is set."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def parquet_stream(spark: SparkSession, source_dir: str, schema: str, glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """New Parquet files arriving in ``source_dir`` (optionally only names matching ``glob``)."""
    limit_split_bytes(spark)
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _delete(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def overwrite_publisher(table_dir: str, shape: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that replaces the published table with the batch's full result.

    Every attempt at a batch (the complete current aggregate) is shaped and written to a
    folder of its own, which a line appended to the ``_published`` table then names.  Readers
    take the newest such line, so they always see one complete table.  Once two newer tables
    are out, the folder that this publisher wrote is removed again.
    """
    written: list[str] = []

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"batch-{batch_id}-{uuid.uuid4().hex[:12]}"
        (shape(batch) if shape else batch).write.parquet(f"{table_dir}/{folder}")
        spark.createDataFrame([(batch_id, folder)], PUBLISHED_SCHEMA).coalesce(1).write.mode("append").json(
            f"{table_dir}/_published")
        written.append(f"{table_dir}/{folder}")
        if len(written) > 2:
            _delete(spark, written.pop(0))

    return publish


PUBLISHED_SCHEMA = "batch_id BIGINT, folder STRING"


def read_published(spark: SparkSession, table_dir: str) -> DataFrame:
    """The latest complete table written by :func:`overwrite_publisher`."""
    published = spark.read.schema(PUBLISHED_SCHEMA).json(f"{table_dir}/_published")
    return spark.read.parquet(f"{table_dir}/{published.orderBy(F.desc('batch_id')).first().folder}")


def append_unseen(found: DataFrame, keys: list[str], table_dir: str) -> None:
    """Append the rows of ``found`` whose ``keys`` the existing Parquet table ``table_dir`` lacks.

    A batch that is run again after a failure finds the rows it has already appended.
    """
    seen = found.sparkSession.read.schema(found.schema).parquet(table_dir).select(*keys)
    found.join(seen, keys, "left_anti").select(*found.columns).write.mode("append").parquet(table_dir)


def table_source(spark: SparkSession, tables_dir: str, table: str) -> tuple[str, str | None]:
    """(folder, file glob) to stream a landed table from: its own folder, or the single file in ``tables_dir``."""
    path = f"{tables_dir}/{table}.parquet"
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path, None
    return tables_dir, f"{table}.parquet"


def run_available(query_factory: Callable[[], StreamingQuery], restarts: int = 1) -> None:
    """Run a stream over everything available, then restart it from its checkpoint ``restarts`` times."""
    for _ in range(1 + restarts):
        query = query_factory()
        query.awaitTermination()
        if query.exception():
            raise query.exception()
