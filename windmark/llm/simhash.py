"""Near-duplicate documents by SimHash fingerprints and meet-in-the-middle ball hashing.

Two 64-bit fingerprints that differ in at most three bits meet halfway.  One of
three bit blocks holds a differing bit; with that block blanked, at most two
differing bits are left, so flipping one bit on either side gives both the same
key.  Every distinct fingerprint therefore emits its variants within one bit
under each blanked block (131 keys), fingerprints that share a key are compared,
and pairs that really are close enough become links.  Copies share a fingerprint
and are collapsed before any of this.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from windmark.llm.common import DOCUMENT_COLUMNS, durable, read_table
from windmark.operators.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
# Keys shared by more fingerprints than this are linked without comparing pairs.
PAIRWISE_KEY_SIZE = 1000
# Shingles hashed at a time, so that a very long text needs no more memory.
CHUNK = 65536
HASH_SEED = 42
# Bit blocks 0-20, 21-41 and 42-63.
BLOCKS = ((0, 21), (21, 42), (42, 64))


def simhash_udf(shingle_words: int = SHINGLE_WORDS) -> Callable[..., Column]:
    """Column function: text to its 64-bit fingerprint (as a signed long).

    Words are maximal runs of anything but ASCII white space, with A-Z lowered.
    A bit is set if more than half of all shingle hashes (XXH64) have it set.
    A text with fewer words than a shingle is one shingle; no words or a null text
    give zero.
    """

    @F.arrow_udf("long")
    def simhash(texts):
        import numpy as np
        import pyarrow as pa
        from xxhash import xxh64_intdigest

        def fingerprint(text: str | None) -> int:
            words = (text or "").encode("utf-8", "replace").lower().split()
            if not words:
                return 0
            total, counts = max(1, len(words) - shingle_words + 1), np.zeros(64, np.int64)
            for at in range(0, total, CHUNK):
                part = words[at:at + CHUNK + shingle_words - 1]
                grams = map(b" ".join, zip(*(part[i:] for i in range(shingle_words)))) if total > 1 or \
                    len(words) == shingle_words else [b" ".join(words)]
                hashes = np.fromiter((xxh64_intdigest(g, HASH_SEED) for g in grams), np.uint64)
                counts += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
            return int(np.packbits(2 * counts > total).view(">i8")[0])

        return pa.array([fingerprint(t.as_py()) for t in texts], pa.int64())

    return simhash


def link_fingerprints(fingerprints: DataFrame, max_bits: int = MAX_BITS,
                      pairwise_key_size: int = PAIRWISE_KEY_SIZE) -> DataFrame:
    """``src, dst``: links that connect all distinct fingerprints at most ``max_bits`` apart.

    ``fingerprints`` has one distinct value per row in ``fp``.  ``max_bits`` is 1 to 3.
    Every link joins fingerprints within that distance; where very many share one
    key, links form stars that connect the same fingerprints as all pairs would.
    """
    if not 1 <= max_bits <= 3:
        raise ValueError("max_bits must be 1, 2 or 3: a wider ball needs more flipped bits on either side")
    keyed = fingerprints.select("fp", F.explode(_masked_variants()).alias("v")).select(
        "fp", F.col("fp").bitwiseAND(F.col("v.keep")).bitwiseXOR(F.col("v.flip")).alias("key"))
    shared = durable(keyed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1"))
    a, b = shared.where(F.col("n") <= pairwise_key_size), shared.where(F.col("n") <= pairwise_key_size)
    x = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    pairs = (a.alias("a").join(b.alias("b"), (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp"))
                               & (F.bit_count(x) <= max_bits) & (F.col("a.key") == _meeting_key(F.col("a.fp"), x)))
             .select(F.col("a.fp").alias("src"), F.col("b.fp").alias("dst")))
    return pairs.unionByName(_star_links(shared.where(F.col("n") > pairwise_key_size).select("fp").distinct(), max_bits))


def near_duplicate_components(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                              max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (columns ``doc_id, text``).

    ``component_id`` is the smallest ``doc_id`` reachable over links between near
    copies, the document's own included.  Null and empty texts share fingerprint zero.
    Repeated rows come back as often as they occur; other columns are ignored.  Rows
    without an id take part in linking but are never the smallest.
    """
    prints = durable(docs.select("doc_id", simhash_udf(shingle_words)("text").alias("fp")))
    distinct = durable(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    roots = connected_components(link_fingerprints(distinct.select("fp"), max_bits))
    rooted = distinct.join(roots.withColumnRenamed("node", "fp"), "fp", "left").withColumn(
        "root", F.coalesce("component", "fp"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.select("fp", "root").join(smallest, "root").select("fp", "component_id")
    return prints.join(by_print, "fp").select("doc_id", "fp", "component_id")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component and fingerprint (16 hex digits) of every document."""
    found = near_duplicate_components(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each near-duplicate component: the one with the smallest id.

    Repeated rows of it are reduced to one.  Documents without an id all stay, as
    nothing can refer to them.
    """
    kept = near_duplicate_components(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.select(*DOCUMENT_COLUMNS)
    return (named.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(named.where(F.col("doc_id").isNull())))


def _signed(value: int) -> int:
    value &= (1 << 64) - 1
    return value - (1 << 64) if value >> 63 else value


def _masks() -> list[int]:
    return [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in BLOCKS]


def _flips(bits: list[int], most: int) -> list[int]:
    """Xor patterns of up to ``most`` (0 to 2) of the given bits."""
    one = [1 << b for b in bits] if most >= 1 else []
    two = [1 << b | 1 << c for b in bits for c in bits if b < c] if most >= 2 else []
    return [0, *one, *two]


def _masked_variants() -> Column:
    """All (kept bits, flipped bits): a blanked block, and up to one flip outside it."""
    rows = [(_signed(~m), _signed(f)) for m in _masks() for f in _flips([b for b in range(64) if not m >> b & 1], 1)]
    keep, flip = F.lit([k for k, _ in rows]), F.lit([f for _, f in rows])
    return F.arrays_zip(keep.alias("keep"), flip.alias("flip"))


def _meeting_key(fp: Column, x: Column) -> Column:
    """The one key, of all that a pair shares, at which the pair is reported.

    ``x`` is what the two differ in: blank the first block that leaves at most two
    differing bits and, where two are left, flip the lower of them.
    """
    m0, m1, m2 = (F.lit(_signed(~m)) for m in _masks())
    fits = lambda keep: F.bit_count(x.bitwiseAND(keep)) <= 2
    keep = F.when(fits(m0), m0).when(fits(m1), m1).otherwise(m2)
    rest = x.bitwiseAND(keep)
    lowest = rest.bitwiseAND(F.bitwise_not(rest) + F.lit(1))
    return fp.bitwiseAND(keep).bitwiseXOR(F.when(F.bit_count(rest) == 2, lowest).otherwise(F.lit(0)))


def _star_links(crowded: DataFrame, max_bits: int) -> DataFrame:
    """Links among fingerprints of crowded keys, their number linear in the fingerprints.

    Each emits every variant within the larger half of ``max_bits``, over all 64
    bits.  At one variant, those within the smaller half of it are at most
    ``max_bits`` from all others there, so linking everyone to the smallest of those
    loses no connection.
    """
    inner = max_bits // 2
    flips = F.lit([_signed(f) for f in _flips(list(range(64)), max_bits - inner)])
    at = crowded.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("key"), (F.bit_count("flip") <= inner).alias("inner"))
    hubs = at.where("inner").groupBy("key").agg(F.min("fp").alias("hub"))
    return at.join(hubs, "key").where("fp != hub").select(F.col("hub").alias("src"), F.col("fp").alias("dst")).distinct()
