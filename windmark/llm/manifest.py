"""A Merkle manifest of a dataset: one digest that vouches for every row of it.

Rows are leaves, in the order of their ids within each source.  Runs of sixteen are
hashed into one, level by level, up to a source's root, and those likewise to the
dataset's.  A row with its path, the hashes beside it on the way up, can then be
checked against the root without any other row.

Leaves find their places without being sorted.  The ids of a source are kept as a
bitmap of 64-bit words, of which only those with a bit set exist.  A directory of bit
counts over ever larger blocks of words tells how many ids come before a word, so an
id's place is that number plus the lower bits set in its own word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windmark.llm.common import durable
from windmark.operators.sampling import global_rank
from windmark.session import run_dir

RUN = 16
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
# Each level of the directory counts the bits of up to 1024 blocks of the level below.
BLOCK_BITS = 10
# Rows without an id come first.
NO_ID = -(1 << 63)


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, or ``-`` for null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return sha256(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]))


def _bits_before(blocks: DataFrame, levels: int) -> DataFrame:
    """Adds ``before`` and ``total`` to ``part, block, bits``: set bits of the part in lesser blocks, and in all."""
    if levels == 0:
        whole = Window.partitionBy("part")
        return (blocks.withColumn("total", F.sum("bits").over(whole))
                .withColumn("before", F.sum("bits").over(whole.orderBy("block")) - F.col("bits")))
    larger = F.shiftright("block", BLOCK_BITS)
    outer = _bits_before(blocks.groupBy("part", larger.alias("block")).agg(F.sum("bits").alias("bits")), levels - 1)
    within = F.sum("bits").over(Window.partitionBy("part", "larger").orderBy("block")) - F.col("bits")
    return (blocks.withColumn("larger", larger).withColumn("within", within)
            .join(outer.select("part", F.col("block").alias("larger"), F.col("before").alias("outside"), "total"), ["part", "larger"])
            .withColumn("before", F.col("outside") + F.col("within")).drop("larger", "outside", "within"))


def with_places(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, from 0 in the order of ``id`` within each ``part``, and ``nodes``, the number of places.

    Rows of one part that share an id share its place.
    """
    word, bit = F.shiftright("id", 6), F.col("id").bitwiseAND(63).cast("int")
    shifted = lambda bits: F.call_function("shiftleft", F.lit(bits).cast("long"), bit)
    words = durable(leaves.groupBy("part", word.alias("block")).agg(F.bit_or(shifted(1)).alias("ids")))
    widest = words.agg(F.greatest(F.max("block"), -F.min("block") - 1)).first()[0] or 0
    levels = max(0, (widest.bit_length() - 1) // BLOCK_BITS)
    counted = _bits_before(words.select("part", "block", F.bit_count("ids").cast("long").alias("bits")), levels)
    directory = words.join(counted, ["part", "block"]).select("part", F.col("block").alias("word"), "ids", "before", "total")
    lower = F.bit_count(F.col("ids").bitwiseAND(F.bitwise_not(shifted(-1))))
    return (leaves.withColumn("word", word).join(directory, ["part", "word"])
            .withColumns({"place": F.col("before") + lower, "nodes": F.col("total")})
            .drop("word", "ids", "before", "total"))


def _merged(nodes: DataFrame) -> DataFrame:
    """Runs of ``part, place, nodes, digest``: their ``slots`` in order, and themselves as nodes of the next level."""
    slot = F.col("place").bitwiseAND(RUN - 1)
    slots = F.filter(F.array(*[F.min(F.when(slot == i, F.col("digest"))) for i in range(RUN)]), lambda d: d.isNotNull())
    return (nodes.where("nodes > 1").groupBy("part", F.shiftright("place", 4).alias("place"), "nodes").agg(slots.alias("slots"))
            .select("part", "place", F.ceil(F.col("nodes") / RUN).alias("nodes"), "slots", sha256(F.array_join("slots", "")).alias("digest")))


def _levels(leaves: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The runs of every level from the lowest up, and the last node of each part."""
    nodes, levels = leaves.select("part", "place", "nodes", "digest"), []
    # A place that rows share has the least of their digests.
    tops = nodes.where("nodes = 1").groupBy("part").agg(F.min("digest").alias("digest"))
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        levels.append(durable(_merged(nodes)))
        nodes, most = levels[-1].drop("slots"), -(-most // RUN)
        tops = tops.unionByName(nodes.where("nodes = 1").select("part", "digest"))
    return levels, durable(tops)


def _step(slot: Column) -> Column:
    """The digests before and after the one at ``slot`` of a run, joined."""
    return F.struct(F.array_join(F.slice("slots", F.lit(1), slot), "").alias("left"),
                    F.array_join(F.slice("slots", slot + 2, F.lit(RUN)), "").alias("right"))


def _with_paths(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Adds ``path`` and the other columns of ``tops`` (``part, path``), whose paths lead on from the parts' last nodes."""
    carried = [c for c in tops.columns if c not in ("part", "path")]
    joined, slot = F.concat(F.array(_step(F.col("slot"))), "path"), F.col("place").bitwiseAND(RUN - 1).cast("int")
    above = None
    for runs in reversed(levels):
        last = runs.where("nodes = 1").join(tops, "part")
        known = last if above is None else last.unionByName(runs.where("nodes > 1").join(above, ["part", "place"]))
        below = known.select("part", F.col("place").alias("run"), "slots", "path", *carried)
        above = (below.withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("slots") - 1)))
                 .select("part", (F.col("run") * RUN + F.col("slot")).alias("place"), joined.alias("path"), *carried))
    alone = leaves.where("nodes = 1").join(tops, "part")
    if not levels:
        return alone
    # Leaves take their run's path as it is, and add the step within the run themselves.
    among = (leaves.where("nodes > 1").withColumns({"run": F.shiftright("place", 4), "slot": slot})
             .join(below, ["part", "run"]).withColumn("path", joined).drop("run", "slot", "slots"))
    return among.unionByName(alone)


def build_manifest(leaves: DataFrame) -> DataFrame:
    """Adds ``subroot``, ``root`` and ``path`` to rows of ``doc_id, source, leaf`` and any other columns.

    ``subroot`` is the digest of the row's source and ``root`` that of all sources, which
    follow each other in the order of their bytes, null first.  ``path`` lists, from the
    leaf's run up to the root, the digests left and right of the way, each joined to one text.

    An id counts once in a source.  Of different rows with one id the least leaf stands in
    the tree, so the others do not fold to the root.  Rows without an id count as one id, before all others.  No rows give
    no rows.  Columns of the added names are replaced.
    """
    leaves = durable(leaves.drop("subroot", "root", "path").withColumns({
        # Null is the least text, and no source can take its place.
        "part": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")), "id": F.coalesce("doc_id", F.lit(NO_ID)), "digest": F.col("leaf")}))
    placed = durable(with_places(leaves).drop("id"))
    levels, subroots = _levels(placed)
    ranked = global_rank(subroots, "part", run_dir(leaves.sparkSession, "sources"))
    sources = ranked.select(F.lit("").alias("part"), F.col("rank").alias("place"), F.lit(subroots.count()).alias("nodes"),
                            "digest", F.col("part").alias("of"), F.col("digest").alias("subroot"))
    sources = durable(sources)
    source_levels, top = _levels(sources)
    root = top.select("part", F.col("digest").alias("root"), F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"))
    tops = durable(_with_paths(sources, source_levels, root).select(F.col("of").alias("part"), "subroot", "root", "path"))
    return _with_paths(placed, levels, tops).drop("part", "place", "nodes", "digest")


def path_digest(path: Column | str = "path") -> Column:
    """SHA-256 of all digests beside a path."""
    return sha256(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def folded_root(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that follows from ``leaf`` and the digests beside its path."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf,
                       lambda digest, step: sha256(F.concat(step["left"], digest, step["right"])))
