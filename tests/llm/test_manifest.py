"""The dataset manifest against a plain Merkle tree over small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from windmark.llm.manifest import LEAF_COLUMNS, build_manifest, folded_root, leaf_digest, path_digest, with_places

DOCS = "doc_id long, source string, lang string, n_chars long, text string, root string, place string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root over ``nodes`` and, for each, the digests beside its path."""
    beside, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 16, len(nodes))) for i in range(0, len(nodes), 16)]
        for run in runs:
            for i in run:
                for node in below[i]:
                    beside[node] += [nodes[j] for j in run if j != i]
        below = [[node for i in run for node in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], beside


def manifest(spark, rows):
    docs = spark.createDataFrame([(*row, "old", "old") for row in rows], DOCS)
    leaves = docs.select("doc_id", "source", "text", "root", leaf_digest(*LEAF_COLUMNS).alias("leaf"))
    return build_manifest(leaves).withColumns({"folded": folded_root("leaf"), "beside": path_digest()}).collect()


@pytest.mark.parametrize("sizes", [[1], [1, 1], [17, 16, 1, 300], [3] * 40])
def test_digests_equal_a_plain_tree(spark, sizes):
    rng = random.Random(len(sizes))
    names = [None, "", "Z", "a", "é", "𝔘", "~"] + [f"s{i}" for i in range(40)]
    sources = {name: sorted(rng.sample(range(-50, 100_000), size)) for name, size in zip(names, sizes)}
    rows = {name: [(i, name, rng.choice(["en", None]), i % 7, rng.choice(["", None, "text é"])) for i in ids] for name, ids in sources.items()}
    order = sorted(rows, key=lambda name: (name is not None, (name or "").encode()))
    subtrees = [tree(list(map(leaf, rows[name]))) for name in order]
    root, above = tree([subroot for subroot, _ in subtrees])
    want = {(row[0], name): (leaf(row), subroot, root, digest(*beside, *upper), root)
            for name, (subroot, paths), upper in zip(order, subtrees, above) for row, beside in zip(rows[name], paths)}
    got = manifest(spark, [row for name in rng.sample(order, len(order)) for row in rows[name]])
    assert {(r.doc_id, r.source): (r.leaf, r.subroot, r.root, r.beside, r.folded) for r in got} == want
    assert len(got) == len(want)


def test_ids_far_apart_are_placed_in_order(spark):
    ids = [-(1 << 63), -(1 << 40), -65, -64, -1, 0, 63, 64, 65, 1 << 16, 1 << 40, (1 << 63) - 1]
    got = with_places(spark.createDataFrame([("p", i) for i in ids], "part string, id long")).collect()
    assert {r.id: (r.place, r.nodes) for r in got} == {i: (place, len(ids)) for place, i in enumerate(ids)}


def test_repeated_and_unnamed_rows(spark):
    rows = [(1, "a", None, None, "x"), (1, "a", None, None, "x"), (2, "a", None, None, "one"), (2, "a", None, None, "other"),
            (None, "a", None, None, "no id"), (1, None, None, None, None)]
    got = manifest(spark, rows)
    assert len(got) == len(rows) and len({r.root for r in got}) == 1
    # The rows that differ under one id cannot both be in the tree.
    assert sorted((r.text or "") for r in got if r.folded == r.root) == sorted(["x", "x", min("one", "other", key=lambda t: leaf((2, "a", None, None, t))), "no id", ""])


def test_a_changed_row_does_not_fold_to_the_root(spark):
    got = manifest(spark, [(i, "a", None, None, str(i)) for i in range(40)])
    frame = spark.createDataFrame(got).withColumn("changed", folded_root(F.sha2(F.lit("changed").cast("binary"), 256)))
    assert frame.where("changed = root").count() == 0


def test_empty_table_gives_no_rows(spark):
    assert manifest(spark, []) == []
