"""Connected components against a plain search, on random graphs."""

import random

import pytest

from runlens.llm.components import components


def _smallest_reachable(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {}
    for start in sorted(near):
        stack = [start]
        while stack:
            if (x := stack.pop()) not in found:
                found[x] = start
                stack += near[x]
    return found


@pytest.mark.parametrize("last_edges", [0, 20, 50_000])
def test_components_do_not_depend_on_where_the_rounds_end(spark, last_edges):
    rng = random.Random(3)
    edges = [(rng.randrange(400), rng.randrange(400)) for _ in range(190)] + [(1000 + i, 1001 + i) for i in range(60)]
    edges = [(a, b) for a, b in edges if a != b]
    rows = components(spark.createDataFrame(edges + edges[:9], "a long, b long").repartition(6), last_edges).collect()
    expected = _smallest_reachable(edges)
    assert sorted(r.node for r in rows) == sorted(expected)
    groups = {}
    for r in rows:
        groups.setdefault(r.root, set()).add(expected[r.node])
    assert all(len(x) == 1 for x in groups.values()) and len(groups) == len(set(expected.values()))


def test_no_edges_no_components(spark):
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()
