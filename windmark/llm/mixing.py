"""Mixing text sources to target weights with Sainte-Laguë quotas of equal blocks.

Each source has a weight and may be repeated up to ``MAX_PASSES`` times; what a
source cannot supply is shared among the others by weight.  The targets are then
apportioned in blocks of ``BLOCK_WORDS`` words: first to the sources, then, within
a source, to sections of shards and to their shards.  A shard lays its documents end
to end in a seeded order, which cuts it into blocks; it takes all of them as often as
its quota covers them, and the blocks left over once more, from a seeded starting block.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windmark.llm.common import DOCUMENT_COLUMNS, durable, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_PASSES = 3
BLOCK_WORDS = 32
# A source is cut into shards of about this many words.
SHARD_WORDS = 500_000
# Shards that share one apportionment.
SECTION_SHARDS = 5_000
# The weight list of a mix has one entry per source and is handled as one small table.
MAX_SOURCES = 200_000
SEED = 17


def capped_targets(sizes: list[int], weights: list[float], passes: float = MAX_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source above ``passes`` times its size.

    The excess of capped sources is shared again by weight until none is above.
    """
    targets, free = [0.0] * len(sizes), [i for i, size in enumerate(sizes) if size > 0]
    left = float(sum(sizes))
    while free:
        share = left / sum(weights[i] for i in free)
        over = {i for i in free if weights[i] * share > passes * sizes[i]}
        for i in over or free:
            targets[i] = float(passes * sizes[i]) if over else weights[i] * share
        left -= sum(targets[i] for i in over)
        free = [i for i in free if i not in over] if over else []
    return targets


def sainte_lague(votes: list[float], seats: int) -> list[int]:
    """Give ``seats`` to the highest quotients ``vote / (2 * held + 1)``; ties go to the first.

    A common divisor, found by bisection, gives each party its quotients above it at
    once; the few seats that are left are handed out one by one.
    """
    votes = np.asarray(votes, float)
    if seats <= 0 or votes.sum() <= 0:
        return [0] * len(votes)
    rounded = lambda divisor: np.floor(votes / divisor + 0.5)
    low, high = votes.sum() / (4 * seats + 4 * len(votes)), 4 * votes.sum()
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (low, middle) if rounded(middle).sum() <= seats else (middle, high)
    held = [int(n) for n in rounded(high)]
    queue = [(-vote / (2 * held[i] + 1), i) for i, vote in enumerate(votes) if vote > 0]
    heapq.heapify(queue)
    for _ in range(seats - sum(held)):
        i = queue[0][1]
        held[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * held[i] + 1), i))
    return held


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, passes: int = MAX_PASSES,
                   block_words: int = BLOCK_WORDS) -> DataFrame:
    """``source, source_size, target, quota`` from one row per source (``source, source_size``).

    Sources in code-point order, null last, take the weights in turn.  ``quota`` counts blocks.
    """
    rows = sizes.select("source", "source_size").limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources: group them before mixing")
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = capped_targets([r.source_size for r in rows], [weights[i % len(weights)] for i in range(len(rows))], passes)
    quotas = sainte_lague(targets, round(sum(targets) / block_words))
    return sizes.sparkSession.createDataFrame(
        [(r.source, r.source_size, t, q) for r, t, q in zip(rows, targets, quotas)],
        "source string, source_size long, target double, quota long")


def mix_plan(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, passes: int = MAX_PASSES,
             block_words: int = BLOCK_WORDS, shard_words: int = SHARD_WORDS, seed: int = SEED) -> DataFrame:
    """How many words of every document a mix takes.

    Reads ``doc_id, text, source``; returns one row per input row with ``doc_id,
    size, source_size, target, taken`` and, for cutting texts, ``passes`` (whole
    copies), ``extra_start`` and ``extra`` (words of one further, partial copy).
    Null and wordless texts have size 0 and nothing taken; null sources are a source
    of their own; repeated rows count each time.  The result depends on ids, sizes
    and sources only, so reruns agree.
    """
    sized = durable(docs.select("doc_id", "source", _word_count("text").alias("size")))
    by_source = durable(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    shards = F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words))
    sources = source_targets(by_source, weights, passes, block_words).withColumn("shards", shards)

    placed = (sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
              .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "size"))
              .withColumn("shard", F.pmod(F.xxhash64(F.lit(seed + 1), "doc_id", "size"), "shards")))
    shard_quotas = _shard_quotas(placed, block_words, passes, seed)
    laid = placed.withColumn("end", F.sum("size").over(
        Window.partitionBy("source", "shard").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)))
    on = laid["source"].eqNullSafe(shard_quotas["source"]) & (laid["shard"] == shard_quotas["shard"])
    cut = laid.join(shard_quotas, on).withColumn("start", F.col("end") - F.col("size"))
    # Leftover blocks run from a seeded block to the shard's end and on from its beginning.
    first, last = F.col("from_word"), F.col("from_word") + F.col("more_words")
    overlap = lambda lo, hi: F.greatest(F.lit(0), F.least("end", hi) - F.greatest("start", lo))
    head = overlap(first, last)
    wrapped = overlap(F.lit(0), last - F.col("shard_size"))
    return cut.select(
        "doc_id", "size", "source_size", "target",
        (F.col("whole") * F.col("size") + head + wrapped).cast("long").alias("taken"),
        F.col("whole").alias("passes"),
        F.when(head > 0, F.greatest(F.lit(0), first - F.col("start"))).otherwise(0).cast("long").alias("extra_start"),
        (head + wrapped).cast("long").alias("extra"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words taken of every document when sources weigh 1, 2, 3 in turn."""
    plan = mix_plan(read_table(spark, tables_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", "taken")


def mixed_texts(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often, and as much of it, as the plan takes.

    A document taken 1.4 times comes back as two rows, the second with the words of the
    partial copy.  Documents of which nothing is taken are left out.  Repeated rows share
    the plan of one of them.
    """
    kept = docs.select(*DOCUMENT_COLUMNS).withColumn("size", _word_count("text"))
    plan = (mix_plan(kept).where("taken > 0").groupBy(F.col("doc_id").alias("id"), F.col("size").alias("words"))
            .agg(F.min(F.struct("passes", "extra_start", "extra")).alias("p")))
    copies = F.concat(F.array_repeat(F.lit(False), F.col("p.passes").cast("int")),
                      F.array_repeat(F.lit(True), F.when(F.col("p.extra") > 0, 1).otherwise(0)))
    rows = (kept.join(plan, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("size") == F.col("words")))
            .withColumn("partial", F.explode(copies)))
    part = _cut_words_udf()("text", F.when(F.col("partial"), F.col("p.extra_start")),
                            F.when(F.col("partial"), F.col("p.extra")))
    return rows.withColumn("text", part).withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENT_COLUMNS)


def _shard_quotas(placed: DataFrame, block_words: int, passes: int, seed: int) -> DataFrame:
    """Per source and shard: whole passes and the word range taken once more."""
    sizes = (placed.groupBy("source", "shard", "quota").agg(F.sum("size").alias("shard_size"))
             .withColumn("section", F.floor(F.col("shard") / SECTION_SHARDS)))

    def apportion(pdf):
        pdf = pdf.sort_values("part", ignore_index=True)
        pdf["blocks"] = sainte_lague([float(x) for x in pdf["words"]], int(pdf["quota"].iloc[0]))
        return pdf[["source", "part", "words", "blocks"]]

    # First to sections of a source, then to the shards of each, so that no task holds all shards of a large source.
    parts = "source string, part long, words long, blocks long"
    sections = (sizes.groupBy("source", F.col("section").alias("part"), "quota").agg(F.sum("shard_size").alias("words"))
                .groupBy("source").applyInPandas(apportion, parts)
                .select(F.col("source").alias("of"), F.col("part").alias("within"), F.col("blocks").alias("quota")))
    quotas = (sizes.drop("quota").join(sections, F.col("source").eqNullSafe(F.col("of")) & (F.col("section") == F.col("within")))
              .select("source", "section", F.col("shard").alias("part"), F.col("shard_size").alias("words"), "quota")
              .groupBy("source", "section").applyInPandas(apportion, parts)
              .select("source", F.col("part").alias("shard"), F.col("words").alias("shard_size"), "blocks"))
    held = F.greatest(F.lit(1), F.ceil(F.col("shard_size") / block_words))
    begin = F.pmod(F.xxhash64(F.lit(seed + 2), "source", "shard"), held) * block_words
    words = F.least(F.col("blocks") * block_words, passes * F.col("shard_size"))
    size = F.greatest(F.lit(1), "shard_size")
    return quotas.select("source", "shard", "shard_size", F.floor(words / size).alias("whole"),
                         F.least(begin, "shard_size").alias("from_word"), F.pmod(words, size).alias("more_words"))


def _word_count(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def _cut_words_udf() -> Callable[..., Column]:
    """Words ``start`` to ``start + count`` of a text, going on at its beginning; all of it if start is null."""

    @F.arrow_udf("string")
    def cut_words(texts, starts, counts):
        import re

        import pyarrow as pa

        def cut(text: str, start: int | None, count: int) -> str:
            if start is None:
                return text
            ends = [m.end() for m in re.finditer(WORD, text)]
            at = lambda i: ends[i - 1] if i else 0
            wrapped = text[:at(max(0, start + count - len(ends)))]
            return text[at(start):at(min(start + count, len(ends)))] + (" " + wrapped if wrapped else "")

        return pa.array((cut(*(x.as_py() for x in row)) for row in zip(texts, starts, counts)), pa.string())

    return cut_words
