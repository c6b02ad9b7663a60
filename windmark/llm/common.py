"""What the corpus operators share: reading tables, durable intermediates, text spread."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from windmark.session import durable, limit_arrow_batch_bytes

__all__ = ["DOCUMENT_COLUMNS", "durable", "limit_arrow_batch_bytes", "read_table", "shuffle_partitions"]

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Texts that go to a Python worker at a time where the stages of a pipeline share its memory.
SHARED_BATCH_BYTES = 4 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` (a Parquet file or folder) under ``tables_dir``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
