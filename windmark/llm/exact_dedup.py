"""Exact duplicates, found by merging sorted runs of text digests in a tree.

Every partition aggregates its own texts into a run: one row a digest, sorted, with the
best row and the number of rows.  Runs are then exchanged in rounds.  In each round
``fan_in`` partitions whose numbers differ in one digit deal their runs out among
themselves by one more digit of the digest, and each merges the parts it gets.  After
the last round every part of the digest space lies merged in one place, and no task has
held more than its share of it, however many copies a text has.

Only Spark's own functions are used, so nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.llm.common import durable, read_table, shuffle_partitions

WHITE_SPACE = "\t\n\x0b\x0c\r "
FAN_IN = 16


def without_white_space(text: Column) -> Column:
    """``text`` without spaces, tabs and line breaks of the ASCII range; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for character in WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(""))
    return text


def merge_runs(runs: DataFrame, fan_in: int, rounds: int) -> DataFrame:
    """One row a digest from ``run, digest, size, best, copies``: its least ``best`` and all its copies.

    ``run`` is a number below ``fan_in ** rounds``.  Digests count as one only if the sizes
    of their texts agree too.
    """
    place = F.pmod(F.xxhash64("digest"), F.lit(fan_in ** rounds))
    for level in range(rounds):
        # The digit of this level now comes from the digest: runs that differ only there meet.
        unit = fan_in ** level
        digit = lambda number: F.pmod(F.floor(number / unit), F.lit(fan_in))
        runs = (runs.withColumn("run", F.col("run") + (digit(place) - digit(F.col("run"))) * unit)
                .groupBy("run", "digest", "size")
                .agg(F.min("best").alias("best"), F.sum("copies").alias("copies")))
    return runs.drop("run")


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every row of ``docs`` (``doc_id, text``).

    Texts are equal if they differ in white space only; a null text is empty.  Of equal
    texts the one with the most characters stays, then the one with the smallest doc_id
    (null last).  Of rows alike in that too, just one stays.  Other columns of ``docs`` are ignored, and no
    rows give no rows.
    """
    rounds = 1
    while fan_in ** rounds < shuffle_partitions(docs.sparkSession):
        rounds += 1
    text = without_white_space(F.col("text"))
    # Row numbers hold only for rows that are kept, so they are drawn just before the checkpoint.
    rows = durable(
        docs.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).alias("length"), text.cast("binary").alias("text"))
        .select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.octet_length("text").alias("size"),
                F.struct((-F.col("length")).alias("shortness"), F.col("doc_id").isNull().alias("unnamed"), "doc_id",
                         F.monotonically_increasing_id().alias("row")).alias("best"),
                F.pmod(F.spark_partition_id(), F.lit(fan_in ** rounds)).cast("long").alias("run")))
    runs = rows.groupBy("run", "digest", "size").agg(F.min("best").alias("best"), F.count("*").alias("copies"))
    groups = merge_runs(runs, fan_in, rounds).select("digest", "size", F.col("best").alias("stays"), "copies")
    # Results go back to the runs first: a text with very many copies is then looked up once in each.
    found = runs.select("run", "digest", "size").join(groups, ["digest", "size"])
    return rows.join(found, ["run", "digest", "size"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), F.col("copies").alias("group_size"),
        (F.col("best.row") == F.col("stays.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
