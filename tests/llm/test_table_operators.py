"""Operators that compare or share out rows of a table, against plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from windmark.llm import inner_products, mixing, redirects, revisits, simhash
from windmark.llm.urls import resolve_url
from windmark.operators.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_chars long, taken string, fp string"


def docs(spark, rows):
    """Documents of (id, text, source), with two extra columns whose names clash with results."""
    return spark.createDataFrame([(i, text, None, source, None, "old", "old") for i, text, source in rows], DOCS)


def smallest_reachable(nodes, linked):
    """Component of every node by plain search."""
    found = {}
    for node in sorted(nodes):
        work = [] if node in found else [node]
        while work:
            at = work.pop()
            if at not in found:
                found[at] = node
                work += [other for other in nodes if linked(at, other)]
    return found


@pytest.mark.parametrize("crowd", [1000, 3])
@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_connect_what_brute_force_connects(spark, max_bits, crowd):
    rng = random.Random(max_bits)
    values = {rng.getrandbits(64) for _ in range(12)}
    for value in list(values):
        for _ in range(6):
            values.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))))
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    differing = lambda a, b: bin((a ^ b) & (1 << 64) - 1).count("1")
    links = simhash.link_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long"), max_bits, crowd)
    assert all(0 < differing(r.src, r.dst) <= max_bits for r in links.collect())
    got = {r.node: r.component for r in connected_components(links).collect()}
    want = smallest_reachable(signed, lambda a, b: differing(a, b) <= max_bits)
    assert {v: got.get(v, v) for v in signed} == want


def test_near_duplicates_with_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text, None), (3, text.upper(), None), (9, text, None), (9, text, None), (1, None, None), (2, "", None),
            (4, "another text altogether", None), (None, "no id", None), (6, "short", None)]
    got = simhash.near_duplicate_components(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got if r.doc_id} == {5: 3, 3: 3, 9: 3, 1: 1, 2: 1, 4: 4, 6: 6}
    kept = simhash.drop_near_duplicates(docs(spark, rows)).collect()
    assert sorted(r.doc_id or 0 for r in kept) == [0, 1, 3, 4, 6]
    assert simhash.near_duplicate_components(docs(spark, rows).limit(0)).count() == 0


def test_sainte_lague_against_handing_out_seats_one_by_one():
    rng = random.Random(2)
    for _ in range(200):
        votes, seats = [rng.choice([0, 1, 5, 5, 53, 1e6]) for _ in range(rng.randrange(1, 8))], rng.randrange(40)
        want = [0] * len(votes)
        for _ in range(seats if any(votes) else 0):
            want[max(range(len(votes)), key=lambda i: (votes[i] / (2 * want[i] + 1), -i))] += 1
        assert mixing.sainte_lague(votes, seats) == want


@pytest.mark.parametrize("section_shards", [5000, 2])
def test_mix_comes_near_targets_and_keeps_limits(spark, monkeypatch, section_shards):
    monkeypatch.setattr(mixing, "SECTION_SHARDS", section_shards)
    rng = random.Random(3)
    rows = [(i, "w " * rng.randrange(200), rng.choice(["a", "a", "a", "a", "b", None])) for i in range(300)]
    rows += [(300, None, "a"), (301, "", "empty"), (302, "x " * 900, "c"), (303, "x " * 900, "c"), (303, "x " * 900, "c")]
    frame = docs(spark, rows)
    got = mixing.mix_plan(frame, shard_words=3000).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.taken <= mixing.MAX_PASSES * r.size for r in got)
    source = {i: s for i, _, s in rows}
    for name in set(source.values()):
        mine = [r for r in got if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 2 * mixing.BLOCK_WORDS
        assert mine[0].source_size == sum(r.size for r in mine)
    assert sorted(map(tuple, got)) == sorted(map(tuple, mixing.mix_plan(frame.repartition(5), shard_words=3000).collect()))
    assert mixing.mix_plan(frame.limit(0)).count() == 0


def test_mixed_texts_hold_the_words_the_plan_takes(spark):
    frame = docs(spark, [(i, " ".join(f"{i}-{j}" for j in range(40 + i)), "ab"[i % 2]) for i in range(30)] + [(99, None, "a")])
    words = {r.doc_id: r.taken for r in mixing.mix_plan(frame).collect() if r.taken}
    got = {}
    for row in mixing.mixed_texts(frame).collect():
        assert all(word.startswith(f"{row.doc_id}-") for word in row.text.split())
        got[row.doc_id] = got.get(row.doc_id, 0) + len(row.text.split())
    assert got == words


def test_inner_products_against_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [list(map(float, v)) for v in rng.integers(-9, 9, (300, 6))]
    vectors[10:60] = [vectors[10]] * 50  # one vector many times, so that ties are common
    table = [(i, v) for i, v in enumerate(vectors)] + [(900, None), (901, [1.0, None]), (902, [float("nan")]), (903, [float("inf")]), (904, [])]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>")
    usable = inner_products.integer_vectors(frame, scale=1)
    got = inner_products.top_inner_products(usable, usable.where("vec_id % 20 = 0"), k=7)
    whole = np.array(vectors + [[0.0] * 6])
    ids = [*range(300), 904]
    want = set()
    for i in range(0, 300, 20):
        scores = sorted((-int(whole[i] @ whole[j]), ids[j]) for j in range(301) if j != i)[:7]
        want |= {(i, n + 1, j, -s) for n, (s, j) in enumerate(scores)}
    assert set(map(tuple, got.collect())) == want
    few = usable.where("vec_id < 3")
    assert inner_products.top_inner_products(few, few.where("vec_id = 0")).count() == 2
    assert inner_products.top_inner_products(few.limit(0), few.limit(0)).count() == 0


def test_repeated_queries_count_once_and_vectors_need_an_id(spark):
    frame = spark.createDataFrame([(i, [float(i)]) for i in range(9)] + [(8, [8.0]), (None, [99.0])], "vec_id long, embedding array<double>")
    usable = inner_products.integer_vectors(frame, scale=1)
    got = inner_products.top_inner_products(usable, usable.where("vec_id in (3, 8)"), k=3).orderBy("query_id", "rank").collect()
    assert [tuple(r) for r in got] == [(3, 1, 8, 24), (3, 2, 8, 24), (3, 3, 7, 21), (8, 1, 7, 56), (8, 2, 6, 48), (8, 3, 5, 40)]


def test_blocks_of_short_vectors_are_not_sent_to_queries(spark, monkeypatch):
    monkeypatch.setattr(inner_products, "CHUNK", 50)
    asked = []
    plain = inner_products.reachable_parts
    monkeypatch.setattr(inner_products, "reachable_parts", lambda *a: asked.append((a[2] + 1, plain(*a))) or asked[-1][1])
    rng = np.random.default_rng(5)
    rows = [(i, (rng.integers(1, 9, 4) * (1000.0 if i < 60 else 1.0)).tolist()) for i in range(800)]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = inner_products.top_inner_products(frame, frame.where("vec_id % 50 = 0")).collect()
    whole = np.array([v for _, v in rows])
    want = {(q, n + 1, j, -s) for q in range(0, 800, 50)
            for n, (s, j) in enumerate(sorted((-int(whole[q] @ whole[j]), j) for j in range(800) if j != q)[:5])}
    assert set(map(tuple, got)) == want
    parts, met = asked[0]
    assert parts > 2 and met.select("part").distinct().count() < parts


def test_links_are_resolved_against_their_page():
    page = "http://a.net/b/c?x=1"
    links = {"//host/x": "http://host/x", "page.html": "http://a.net/b/page.html", "../x": "http://a.net/x", "?id=1&amp;b=2": "http://a.net/b/c?id=1&b=2",
             "/r": "http://a.net/r", "https://o.org/": "https://o.org/", "http://[bad": None}
    assert {link: resolve_url(page, link) for link in links} == links


def test_verdicts_spread_over_aliases_and_allowing_wins(spark):
    link = '<link rel="canonical" href="{}">'.format
    pages = spark.createDataFrame([
        (1, "https://one.net/x?utm_source=a#top", link("http://bad.com/de/1"), 0), (2, "http://www.one.net/x/", None, 0),
        (3, "http://two.net/a", link("http://bad.com/de/2"), 0), (4, "http://good.org/b", link("http://two.net/a"), 0),
        (5, "http://shop.net/q", '<META http-equiv="refresh" content="0; url=/z">', 0), (6, "HTTP://Sub.EXAMPLE.org/es/1?x", "", 0),
        (7, None, None, 0), (8, "no address", link("http://bad.com/de/3"), 0), (9, "http://xorg/y", "", 0), (9, "http://xorg/y", "", 0),
    ], "page_id long, url string, html string, host int")
    got = redirects.judge_urls(pages, redirects.page_aliases(pages)).collect()
    assert len(got) == 10
    assert {r.page_id: (r.rule, r.verdict) for r in got} == {
        1: (None, "block"), 2: (None, "block"), 3: (None, "allow"), 4: ("org/", "allow"), 5: (None, "allow"),
        6: ("example.org/es/", "block"), 7: (None, "allow"), 8: (None, "allow"), 9: (None, "allow")}
    assert {(r.host, r.path) for r in got if r.page_id in (6, 7, 8)} == {("sub.example.org", "/es/1"), ("", "")}
    assert redirects.judge_urls(pages.limit(0), redirects.page_aliases(pages.limit(0))).count() == 0


def test_revisits_join_the_latest_earlier_response(spark):
    at = lambda hours: dt.datetime(2024, 1, 1) + dt.timedelta(hours=hours)
    url = "http://a.net/p"
    rows = [
        (1, url, at(0), 200, {"ETag": '"v1"', "Content-Length": "10", "X": "old"}), (2, url + "/#x", at(1), 304, {"etag": 'W/"v1"', "content-length": "0", "x": "new"}),
        (3, url, at(50), 200, {"ETag": '"v2"', "etag": '"v3"', "ETAG": None}), (4, "https://www.a.net/p", at(90), 304, {"ETag": '"v2"'}), (5, url, at(90), 304, {"ETag": '"v1"'}),
        (6, url, at(-1), 304, {}), (7, None, at(3), 304, {}), (8, url, None, 304, None), (9, url, at(91), 404, None), (10, url, at(50), 304, None),
        (10, url, at(50), 304, None)]
    frame = spark.createDataFrame(rows, "record_id long, url string, fetched_at timestamp, status int, headers map<string,string>")
    got = revisits.resolve_revisits(frame.withColumn("outcome", F.lit("old"))).collect()
    assert len(got) == len(rows)
    assert {r.record_id: (r.outcome, r.refers_to) for r in got} == {
        1: ("response", 1), 2: ("resolved", 1), 3: ("response", 3), 4: ("resolved", 3), 5: ("mismatch", None), 6: ("missing", None),
        7: ("missing", None), 8: ("missing", None), 9: ("other", None), 10: ("resolved", 3)}
    merged = next(r.headers for r in got if r.record_id == 2)
    assert merged == {"etag": 'W/"v1"', "content-length": "10", "x": "new"}
    assert revisits.resolve_revisits(frame.limit(0)).count() == 0
