"""Exact duplicates against a plain grouping of small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from windmark.llm.exact_dedup import exact_duplicates

DOCS = "doc_id long, text string, kept string, run string"


def grouped(rows):
    """``{row number: (keep_id, group_size, kept, digest)}`` by plain search."""
    groups, found = {}, {}
    for number, (doc_id, text) in enumerate(rows):
        normal = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        groups.setdefault(normal, []).append((-len(text or ""), doc_id is None, doc_id or 0, number))
    for normal, members in groups.items():
        best = min(members)
        for *_, number in members:
            found[number] = (rows[best[3]][0], len(members), hashlib.sha256(normal.encode()).hexdigest())
    return [(rows[number][0], *found[number]) for number in range(len(rows))], len(groups)


@pytest.mark.parametrize("fan_in", [2, 16])
def test_groups_equal_plain_grouping(spark, fan_in):
    rng = random.Random(fan_in)
    texts = ["a b c", "a  b\tc", "abc\n", "", None, " \x0b\x0c\r", "é b", "éb", "a bc", "x" * 100_000, "x " * 100_000]
    rows = [(i, rng.choice(texts)) for i in range(300)]
    # One text makes up most of the rows, some rows are repeated, and some have no id.
    rows += [(i, "copied everywhere") for i in range(300, 1000)] + rows[:5] + [(None, "abc"), (None, None), (None, "alone")]
    docs = spark.createDataFrame([(*row, "old", "old") for row in rows], DOCS).repartition(7)
    got = exact_duplicates(docs, fan_in).collect()
    want, groups = grouped(rows)
    order = lambda row: tuple(map(repr, row))
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=order) == sorted(want, key=order)
    # One row of each group stays, whatever is repeated.
    assert sum(r.kept for r in got) == groups
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_empty_table_gives_no_rows(spark):
    empty = exact_duplicates(spark.createDataFrame([], DOCS))
    assert empty.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"] and not empty.collect()
