"""Exact top-k search by inner product, longest vectors first.

Vectors are sorted by falling length and packed into blocks.  A rotation from a
singular value decomposition puts most of what tells vectors apart into the first
coordinates, so a partial sum over those, plus the product of the lengths of the rest
(Cauchy-Schwarz), bounds a full product from above.  Only pairs whose bound reaches
the query's k-th best score so far are multiplied out; where even the product of the
whole lengths falls short, the shorter vectors that follow are skipped altogether.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windmark.llm.common import durable, read_table

K = 5
SCALE = 256
QUERY_BLOCK, VECTOR_BLOCK, CHUNK = 1024, 65536, 1024
# The rotation is fitted on this many vectors.  It affects speed, never results.
SAMPLE_VECTORS = 5000
# Components beyond this cannot be told apart as doubles.
LARGEST = float(1 << 52)
PACKED = "part int, longest double, ids binary, vectors binary"


def integer_vectors(table: DataFrame, vector: str = "embedding", scale: int = SCALE) -> DataFrame:
    """``vec_id, vector`` with components ``floor(scale * x)``; unusable vectors are left out.

    Those are null, have no ``vec_id``, or have a component that is null, infinite or not a number.
    """
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = lambda x: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), x.cast("double") * scale))).cast("double")
    return table.where(F.col(vector).isNotNull() & F.col("vec_id").isNotNull()).where(usable).select("vec_id", F.transform(vector, whole).alias("vector"))


def rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """An orthogonal matrix that turns the directions of most spread first."""
    rows = vectors.orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("vector").collect()
    sample = _padded([r.vector for r in rows], width)
    return np.linalg.svd(sample.T @ sample)[0]


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest products of every query.

    Both sides have ``vec_id, vector`` (whole numbers as doubles).  A vector is not
    matched with the query of its own id; ties go to the smaller ``vec_id``; queries with
    fewer partners have fewer rows.  Shorter arrays count as ending in zeros.  Of queries
    with one id only the least vector is asked for; repeated vectors all take part.
    """
    queries = queries.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    spark = vectors.sparkSession
    width, number = vectors.agg(F.coalesce(F.max(F.size("vector")), F.lit(0)), F.count("*")).first()
    asked = queries.count()
    turn = spark.sparkContext.broadcast(rotation(vectors, width))

    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    parts = max(-(-number // VECTOR_BLOCK), min(-(-number // CHUNK), spark.sparkContext.defaultParallelism), 1)
    blocks = durable(vectors.withColumn("length", length).repartitionByRange(parts, F.desc("length"), "vec_id")
                     .sortWithinPartitions(F.desc("length"), "vec_id").select("vec_id", "vector").mapInArrow(_packer(width), PACKED))
    last_part = blocks.agg(F.coalesce(F.max("part"), F.lit(0))).first()[0]

    # A block of queries is one row.  No id is in two of them, so the first one names the block.
    query_blocks = durable(
        queries.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-asked // QUERY_BLOCK)))))
        .groupBy("block").applyInArrow(lambda table: pa.Table.from_batches(_packer(width)(table.combine_chunks().to_batches())), PACKED)
        .select(F.substring("ids", 1, 8).alias("query_block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries")))
    no_scores = query_blocks.withColumn("least", F.lit(None).cast("binary"))

    # The longest vectors give every query a first k-th best score to beat.
    first = no_scores.withColumn("part", F.explode(F.array(F.lit(0)))).join(blocks.where("part = 0"), "part").mapInArrow(
        _matcher(turn, width, k, thresholds=True), "query_block binary, least binary, reach double")
    known = durable(first.groupBy("query_block").agg(F.max("least").alias("least"), F.max("reach").alias("reach")))
    open_parts = reachable_parts(known, blocks.groupBy("part").agg(F.max("longest").alias("longest")), last_part)
    met = query_blocks.join(known, "query_block").join(open_parts, "query_block").join(blocks, "part")
    best = met.select("query_ids", "queries", "least", "ids", "vectors").mapInArrow(
        _matcher(turn, width, k), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def reachable_parts(known: DataFrame, lengths: DataFrame, last_part: int) -> DataFrame:
    """``query_block, part``: where vectors are long enough for one of the block's queries.

    ``known`` has ``query_block, reach``, the length below which no vector counts, and
    ``lengths`` the greatest length (``longest``) of each ``part``.
    """
    return (known.select("query_block", "reach", F.explode(F.sequence(F.lit(0), F.lit(last_part))).alias("part"))
            .join(lengths, "part").where("longest >= reach").select("query_block", "part"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best partners, among all embeddings, of every fiftieth one."""
    vectors = durable(integer_vectors(read_table(spark, tables_dir, "embeddings")))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"))


def _padded(rows: list[list[float]], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width))
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


def _packer(width: int):
    """Rows of ``vec_id, vector`` into rows that hold up to VECTOR_BLOCK of them as bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        for batch in batches:
            for at in range(0, batch.num_rows, VECTOR_BLOCK):
                block = batch.slice(at, VECTOR_BLOCK)
                ids = np.array(block.column("vec_id").to_pylist(), "<i8")
                data = _padded(block.column("vector").to_pylist(), width)
                yield pa.RecordBatch.from_pylist(
                    [{"part": part, "longest": float(np.linalg.norm(data, axis=1).max()), "ids": ids.tobytes(), "vectors": data.tobytes()}],
                    pa.schema([("part", pa.int32()), ("longest", pa.float64()), ("ids", pa.binary()), ("vectors", pa.binary())]))

    return pack


def _matcher(turn, width: int, k: int, thresholds: bool = False):
    """Matches each pair of a query block and a vector block; gives pairs, or k-th best scores only."""

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                query_ids, ids = np.frombuffer(row["query_ids"], "<i8"), np.frombuffer(row["ids"], "<i8")
                queries = np.frombuffer(row["queries"]).reshape(len(query_ids), width)
                vectors = np.frombuffer(row["vectors"]).reshape(len(ids), width)
                least = np.frombuffer(row["least"]) if row["least"] else np.full(len(query_ids), -np.inf)
                q, v, scores, least = _best_pairs(query_ids, queries, ids, vectors, least.copy(), turn.value, k)
                if thresholds:
                    yield pa.RecordBatch.from_pydict({
                        "query_block": [row["query_ids"][:8]], "least": [least.tobytes()], "reach": [_reach(queries, least)]})
                else:
                    yield pa.RecordBatch.from_pydict({"query_id": query_ids[q], "vec_id": ids[v], "score": scores.astype(np.int64)})

    return match


def _reach(queries: np.ndarray, least: np.ndarray) -> float:
    """The length below which a vector cannot give any of the queries a product of ``least``."""
    lengths = np.linalg.norm(queries, axis=1)
    # A product of 0 or less needs no length.  The factor leaves room for rounding.
    return float(np.min(np.divide(least, lengths, out=np.zeros(len(least)), where=(least > 0) & (lengths > 0)))) * (1 - 1e-9)


def _best_pairs(query_ids, queries, ids, vectors, least, turn, k):
    """Positions and scores of each query's best ``k`` vectors that reach ``least``, which rises on the way."""
    head = max(1, queries.shape[1] // 4)
    turned_q, lengths_q = queries @ turn, np.linalg.norm(queries, axis=1)
    tails_q = np.linalg.norm(turned_q[:, head:], axis=1)
    q, v, scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for at in range(0, len(ids), CHUNK):
        part = vectors[at:at + CHUNK]
        lengths = np.linalg.norm(part, axis=1)
        # Room for rounding in the bounds; the products themselves are sums of whole numbers.
        slack = 1e-9 * (1 + lengths_q * lengths.max())
        open_queries = np.flatnonzero(lengths_q * lengths.max() + slack >= least)
        if not len(open_queries):
            break
        turned = part @ turn
        bounds = (turned_q[open_queries, :head] @ turned[:, :head].T
                  + np.outer(tails_q[open_queries], np.linalg.norm(turned[:, head:], axis=1)))
        a, b = np.nonzero(bounds + slack[open_queries, None] >= least[open_queries, None])
        a = open_queries[a]
        other = query_ids[a] != ids[at + b]
        a, b = a[other], b[other]
        if len(a) > 0.05 * len(open_queries) * len(part):
            found = (queries @ part.T)[a, b]
        else:
            found = np.einsum("ij,ij->i", queries[a], part[b])
        good = found >= least[a]
        q, v, scores = np.append(q, a[good]), np.append(v, at + b[good]), np.append(scores, found[good])
        order = np.lexsort((ids[v], -scores, q))
        q, v, scores = q[order], v[order], scores[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        kept = rank < k
        last = rank == k - 1
        least[q[last]] = np.maximum(least[q[last]], scores[last])
        q, v, scores = q[kept], v[kept], scores[kept]
    return q, v, scores, least
