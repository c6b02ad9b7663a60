"""Connected components of a graph that no single machine can hold.

Alternating large-star and small-star steps (Kiveris et al., "Connected Components
in MapReduce and Beyond", 2014) turn every component into a star around its
smallest node.  Each step is a grouped minimum, which Spark pre-aggregates, and a
join that leaves the links of busy nodes where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windmark.session import durable

# A node is busy with more than this share of all links, so there are always fewer than 1000 busy ones.
BUSY_SHARE = 1 / 1000


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node, component`` for every linked node but the smallest of each component.

    ``component`` is the smallest node reachable, so nodes without a row are their own.  Edges are undirected; repeated
    edges, self-edges and edges with a null end change nothing.  Without edges the
    result is empty.
    """
    pairs = durable(
        edges.select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col("node") != F.col("parent")))
        .distinct())
    before = _digest(pairs)
    while before[0]:
        pairs = durable(_small_star(durable(_large_star(pairs, before[0]))).distinct())
        after = _digest(pairs)
        if after == before:
            break
        before = after
    return pairs.select("node", F.col("parent").alias("component"))


def _large_star(pairs: DataFrame, number: int) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("node").alias("node"), F.col("parent").alias("other")),
        F.struct(F.col("parent").alias("node"), F.col("node").alias("other")))).alias("e")).select("e.*")
    return (with_smallest(both, "other", 2 * number).where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("parent")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    return (with_smallest(pairs, "parent", pairs.count())
            .select(F.when(F.col("parent") == F.col("low"), F.col("node")).otherwise(F.col("parent")).alias("node"),
                    F.col("low").alias("parent")))


def with_smallest(links: DataFrame, other: str, number: int) -> DataFrame:
    """``links`` (``number`` rows) with ``low``, the least ``other`` of each ``node``.

    Busy nodes are few, whatever the size of the graph, so theirs are broadcast and no
    task has to take all links of one node.
    """
    smallest = links.groupBy("node").agg(F.min(other).alias("low"), F.count("*").alias("links"))
    busy = smallest.where(F.col("links") > number * BUSY_SHARE).select("node", F.col("low").alias("busy_low"))
    marked = links.join(F.broadcast(busy), "node", "left")
    rest = marked.where("busy_low is null").drop("busy_low").join(smallest.drop("links"), "node")
    return marked.where("busy_low is not null").withColumnRenamed("busy_low", "low").unionByName(rest)


def _digest(pairs: DataFrame) -> tuple:
    """Equal for equal sets of pairs: their number and two folds of their hashes."""
    h = F.xxhash64("node", "parent")
    return tuple(pairs.agg(F.count("*"), F.bit_xor(h), F.sum(h.bitwiseAND(0xFFFFFFFF))).first())
