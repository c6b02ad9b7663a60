"""Seeded sampling with replacement, and run-request housekeeping.

A draw picks position ``h mod k`` among the ``k`` sorted candidate names, where
``h`` is the first 32 bits of ``md5("<seed>:<draw>")``.  The rule depends only on
the seed, the draw number and the sorted candidates, so reruns give the same
manifest; it is evaluated per row and joined back on (group, position), so the
candidate lists never travel to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def draw_position(seed: Column, draw: Column, k: Column) -> Column:
    """Position in ``[0, k)`` chosen by a draw."""
    digest = F.md5(F.concat_ws(":", seed.cast("string"), draw.cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), k.cast("bigint"))


def indexed_candidates(candidates: DataFrame, group: list[str], name: str = "file_name") -> DataFrame:
    """Distinct candidate names per group with their 0-based sorted position and the group's count.

    The window runs per group, bounded by that group's candidate list.
    """
    distinct = candidates.select(*group, name).distinct()
    w = Window.partitionBy(*group).orderBy(name)
    return distinct.select(*group, name, (F.row_number().over(w) - 1).alias("idx"),
                           F.count(F.lit(1)).over(Window.partitionBy(*group)).alias("k"))


def draw_with_replacement(draws: DataFrame, candidates: DataFrame, group: list[str],
                          name: str = "file_name") -> DataFrame:
    """Join draws (with ``seed``, ``draw`` and ``group`` columns) to the candidate each one picks."""
    indexed = indexed_candidates(candidates, group, name)
    sizes = indexed.select(*group, "k").distinct()
    positioned = draws.join(sizes, group).withColumn(
        "idx", draw_position(F.col("seed"), F.col("draw"), F.col("k")))
    return positioned.join(indexed.drop("k"), [*group, "idx"])


def sample_manifest(entries: DataFrame, n: int = 10, seed: int = 42) -> DataFrame:
    """``listing_url, draw, file_name``: ``n`` draws per listing among its distinct entries.

    A listing's names come from its page, so they fit in a row.  Drawing from that row
    needs no joins, whose sorts would all hold memory in the same task.
    """
    listings = entries.where(F.col("listing_url").isNotNull()).groupBy("listing_url").agg(
        F.sort_array(F.collect_set(F.struct("file_name"))).alias("names"))
    draws = listings.select("listing_url", "names", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("draw"))
    picked = F.get("names", draw_position(F.lit(seed), F.col("draw"), F.size("names")).cast("int"))
    return draws.select("listing_url", F.col("draw").cast("int").alias("draw"), picked["file_name"].alias("file_name"))


def request_draws(requests: DataFrame) -> DataFrame:
    """One row per draw of every request with a positive ``numfile``."""
    ok = requests.where(F.col("numfile") >= 1)
    return ok.select("request_id", F.col("year").cast("string").alias("year"), "seed",
                     F.explode(F.sequence(F.lit(0), F.col("numfile") - 1)).alias("draw"))


def distinct_requests(requests: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Requests that are not resubmissions, with the length of the resubmission chain after each.

    A request resubmits the one just before it (by time, then id) when year,
    numfile, fields and seed are equal and it came less than ``within_seconds``
    later.  Without ordering the whole table in one task:

    1. per parameter set, the previous request with the same parameters is a
       candidate when it came less than ``within_seconds`` earlier;
    2. the candidate is the request just before only if no other request lies
       between them, checked by an equi-join on time buckets of
       ``within_seconds`` (anything in between falls in the same or the
       previous bucket);
    3. a chain is consecutive within its parameter set, so its first request is
       the last non-resubmission before each member there.
    """
    params = ["year", "numfile", "fields", "seed"]
    keyed = requests.select("request_id", "requested_at", *params,
                            F.unix_micros(F.col("requested_at").cast("timestamp")).alias("t"))
    within = within_seconds * 1_000_000
    by_params = Window.partitionBy(*params).orderBy("t", "request_id")
    cand = keyed.withColumn("prev_t", F.lag("t").over(by_params)).withColumn(
        "prev_id", F.lag("request_id").over(by_params))
    cand = cand.withColumn("candidate", F.col("prev_t").isNotNull() & (F.col("t") - F.col("prev_t") < within))

    bucket = F.floor(F.col("t") / within)
    pairs = cand.where("candidate").select(
        "request_id", "t", "prev_t", "prev_id",
        F.explode(F.array(bucket, bucket - 1)).alias("bucket"))
    others = keyed.select(F.col("request_id").alias("o_id"), F.col("t").alias("o_t"), bucket.alias("bucket"))
    after_prev = (F.col("o_t") > F.col("prev_t")) | ((F.col("o_t") == F.col("prev_t")) & (F.col("o_id") > F.col("prev_id")))
    before_cur = (F.col("o_t") < F.col("t")) | ((F.col("o_t") == F.col("t")) & (F.col("o_id") < F.col("request_id")))
    blocked = (pairs.join(others, "bucket").where(after_prev & before_cur)
               .select("request_id").distinct().withColumn("blocked", F.lit(True)))

    flagged = cand.join(blocked, "request_id", "left").withColumn(
        "resub", F.col("candidate") & F.col("blocked").isNull())
    chained = flagged.withColumn(
        "root", F.last(F.when(~F.col("resub"), F.col("request_id")), ignorenulls=True).over(
            by_params.rowsBetween(Window.unboundedPreceding, 0)))
    roots = chained.where(~F.col("resub")).select("request_id", "requested_at")
    counts = chained.where("resub").groupBy(F.col("root").alias("request_id")).agg(
        F.count(F.lit(1)).alias("resubmitted"))
    return roots.join(counts, "request_id", "left").select(
        "request_id", "requested_at", F.coalesce("resubmitted", F.lit(0)).cast("bigint").alias("resubmitted"))


def global_rank(df: DataFrame, column: str, table_dir: str, partitions: int | None = None) -> DataFrame:
    """Adds ``rank`` (0-based, in ``column`` order, ties broken arbitrarily) without a single-task sort.

    Rows are range-partitioned by ``column`` and written once (so partition
    boundaries are fixed), each partition is ranked locally, and the per-partition
    counts (one small row per partition) give each partition's offset.
    """
    spark = df.sparkSession
    n = partitions or spark.sparkContext.defaultParallelism
    (df.repartitionByRange(n, column).sortWithinPartitions(column)
     .withColumn("_pid", F.spark_partition_id()).write.mode("overwrite").parquet(table_dir))
    ranged = spark.read.parquet(table_dir)
    sizes = ranged.groupBy("_pid").count()
    offsets = sizes.select("_pid", (F.sum("count").over(Window.orderBy("_pid")) - F.col("count")).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_pid").orderBy(column)) - 1
    return (ranged.join(F.broadcast(offsets), "_pid").withColumn("rank", F.col("_offset") + local)
            .drop("_pid", "_offset"))
