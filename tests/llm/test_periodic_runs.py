"""Periodic runs against a search over all periods, on small made-up word sequences."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from windmark.llm.periodic_runs import BATCH_WORDS, WaveletTree, find_runs, periodic_runs, strongest


def all_runs(words):
    """Runs by comparing the sequence with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - period + 1):
            if at == len(words) - period or words[at] != words[at + period]:
                if at + period - start >= max(24, 3 * period):
                    found.setdefault((start, at + period - start), period)
                start = at + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def sequence(rng):
    """Loops, loops within loops, Fibonacci words and noise over few or many different words."""
    words, alphabet = [], rng.choice([1, 2, 3, 5, 50])
    for _ in range(rng.randrange(6)):
        kind = rng.randrange(4)
        if kind == 0:
            words += [rng.randrange(alphabet) for _ in range(rng.randrange(40))]
        elif kind == 1:
            loop = [rng.randrange(alphabet) for _ in range(rng.randrange(1, 40))]
            words += (loop * 12)[:rng.randrange(len(loop) * 12)]
        elif kind == 2:
            words += (([0] * rng.randrange(1, 20) + [1] + [0] * rng.randrange(20)) * 8)[:rng.randrange(170)]
        else:
            shorter, longer = [0], [0, 1]
            while len(longer) < rng.randrange(2, 300):
                shorter, longer = longer, longer + shorter
            words += longer
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(11)
    for _ in range(60):
        texts = [sequence(rng) for _ in range(rng.choice([1, 3, 20]))]
        assert find_runs(texts) == [all_runs(text) for text in texts]


def test_successors_equal_a_plain_search():
    rng = random.Random(1)
    values = np.array([rng.randrange(50) for _ in range(200)])
    tree = WaveletTree(values)
    asked = [(first := rng.randrange(200), rng.randrange(first, 201), rng.randrange(70)) for _ in range(300)]
    want = [min((v for v in values[a:b] if v >= least), default=-1) for a, b, least in asked]
    assert tree.successors(*map(np.array, zip(*asked))).tolist() == want


def test_documents_with_odd_texts(spark):
    loop = "one two three "
    texts = ["", None, " \t\n", "word", loop * 10, "a\x0bb " + loop * 8 + "end", "é " * 30, "so " * 100_000, " ".join(map(str, range(50_000)))]
    rows = [(i, text, "old") for i, text in enumerate(texts)] + [(4, texts[4], "old"), (None, loop * 10, "old")]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2))
    got = sorted(found.withColumn("best", strongest(F.col("runs"))).collect(), key=lambda r: (r.doc_id is None, r.doc_id))
    assert len(got) == len(rows)
    for r in got:
        words = (texts[4 if r.doc_id is None else r.doc_id] or "").encode().split()
        runs = all_runs(words) if len(words) < 1000 else [(0, 100_000, 1)] if words[0] == words[1] else []
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.words == len(words) and [tuple(run) for run in r.runs] == runs
        assert r.collapsed == b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert (r.best and tuple(r.best)) == (runs[0] if runs else None)


def test_last_text_fills_a_batch(spark):
    assert find_runs([]) == []
    rows = [(1, "so " * 30), (2, "so " * BATCH_WORDS)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert {r.doc_id: [tuple(run) for run in r.runs] for r in found} == {1: [(0, 30, 1)], 2: [(0, BATCH_WORDS, 1)]}


def test_strongest_breaks_ties_by_start_then_period(spark):
    runs = ("cast(array(struct(0, 30, 10), struct(5, 40, 8), struct(5, 50, 10), struct(9, 100, 20)) "
            "as array<struct<start: long, length: long, period: long>>)")
    assert tuple(spark.range(1).select(strongest(F.expr(runs)).alias("best")).first().best) == (5, 40, 8)


def test_empty_table_gives_no_rows(spark):
    assert not periodic_runs(spark.createDataFrame([], "doc_id long, text string")).collect()
