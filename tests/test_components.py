"""Connected components on hand-built graphs."""

from __future__ import annotations

import random

from docpairs.operators.components import connected_components


def _components(spark, pairs):
    edges = spark.createDataFrame(pairs, "doc_a bigint, doc_b bigint").repartition(4)
    return {r.node: r.component for r in connected_components(edges).collect()}


def test_long_path_is_one_component(spark):
    # Falling ids with the smallest id at the far end: the worst case for labels that move one hop a round.
    path = [*range(1000, 0, -1), 0]
    got = _components(spark, list(zip(path, path[1:])))
    assert got == {n: 0 for n in path}


def test_random_graph_equals_union_find(spark):
    rng = random.Random(5)
    pairs = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    root = list(range(300))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    linked = {x for a, b in pairs if a != b for x in (a, b)}
    assert _components(spark, pairs) == {x: find(x) for x in linked}


def test_star_and_odd_edges(spark):
    got = _components(spark, [(7, x) for x in range(8, 200)] + [(3, 3), (None, 5), (7, 8)])
    assert got == {x: 7 for x in range(7, 200)}
    assert _components(spark, []) == {}
