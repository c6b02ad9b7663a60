"""Connected components against a plain search."""

from __future__ import annotations

import random

import pytest

from windmark.operators import components


@pytest.mark.parametrize("busy_share", [components.BUSY_SHARE, 0.05])
def test_components_of_random_graphs_a_chain_and_a_star(spark, monkeypatch, busy_share):
    monkeypatch.setattr(components, "BUSY_SHARE", busy_share)
    rng = random.Random(1)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(40)]
    edges += [(250, 200 + i) for i in range(100)] + edges[:5] + [(7, 7), (3, None)]
    near = {}
    for a, b in edges:
        if b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    want = {}
    for node in sorted(near):
        work = [node]
        while work:
            at = work.pop()
            if at not in want:
                want[at] = node
                work += near[at]
    got = components.connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert {r.node: r.component for r in got} == {node: root for node, root in want.items() if node != root}


def test_no_edges_give_no_components(spark):
    assert components.connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []
