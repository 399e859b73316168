"""Nearest rows and hard negatives against loops over all rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

import docpairs.llm.vector_blocks as blocks
from docpairs.llm.hard_negatives import hard_negatives
from docpairs.llm.nearest import group_cells, nearest_rows

SCHEMA = "vec_id bigint, embedding array<double>, label int, score string, item string"


def _table(seed, clustered):
    """Rows with ties, copies, a third of one vector, odd vectors and repeated or missing ids."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 5)) * (20 if clustered else 0)
    rows = []
    for i in range(400):
        vector = (centres[i % 6] + rng.normal(size=5)).round(1).tolist() if i % 3 else centres[0].round(1).tolist()
        rows.append((i, vector, int(rng.integers(0, 3)), "x", "y"))
    rows += [
        (10, [1.0] * 5, 1, None, None),
        (10, [1.0] * 5, 1, None, None),
        (None, [1.5] * 5, 0, None, None),
        (500, None, 1, None, None),
        (510, [1.0, None, 1.0, 1.0, 1.0], 1, None, None),
        (520, [math.nan] * 5, 1, None, None),
        (530, [math.inf] * 5, 1, None, None),
        (540, [2.0, 2.0], 2, None, None),
        (550, [], 2, None, None),
        (560, [3.0] * 5, None, None, None),
        (570, [1e30] * 5, 1, None, None),
    ]
    return rows


def _whole(rows, scale):
    """Rows that take part, in order of id, with whole components."""
    kept = []
    for i, vector, label, *_ in rows:
        if vector is None or any(x is None or not math.isfinite(x) or abs(x) > 1e9 for x in vector):
            continue
        kept.append((i, label, [math.floor(scale * x) for x in vector] + [0] * (5 - len(vector))))
    return sorted(kept, key=lambda r: (r[0] is None, r[0] or 0))


def _ranked(rows, query):
    """Places of all other rows, best first, with their scores."""
    scores = [sum(a * b for a, b in zip(r[2], rows[query][2])) for r in rows]
    return [(j, scores[j]) for j in sorted(range(len(rows)), key=lambda j: (-scores[j], j)) if j != query]


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=str)


@pytest.fixture(params=[(1, True, 8), (2, False, 8), (3, True, 1 << 14)])
def table(request, monkeypatch):
    seed, clustered, size = request.param
    monkeypatch.setattr(blocks, "QUERY_BLOCK", size)
    monkeypatch.setattr(blocks, "ROW_BLOCK", 10 * size)
    monkeypatch.setattr(blocks, "SCORES", 10 * size)
    return _table(seed, clustered)


def test_nearest(spark, table):
    rows = _whole(table, 10)
    expected = [
        (r[0], rank, rows[j][0], score)
        for q, r in enumerate(rows)
        if r[0] is not None and r[0] % 10 == 0
        for rank, (j, score) in enumerate(_ranked(rows, q)[:4], 1)
    ]
    vectors = spark.createDataFrame(table, SCHEMA).repartition(5)
    got = nearest_rows(vectors, F.col("vec_id") % 10 == 0, k=4, scale=10, pivots=20)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    assert _sorted(got.collect()) == _sorted(expected)


def test_negatives(spark, table):
    rows = [r for r in _whole(table, 10) if r[1] is not None]
    expected = []
    for q, r in enumerate(rows):
        if r[0] is None or r[0] % 20:
            continue
        ranked = _ranked(rows, q)
        for p, positive in [(j, s) for j, s in ranked if rows[j][1] == r[1]][:3]:
            near = [(j, s) for j, s in ranked if rows[j][1] != r[1] and 80 * positive <= 100 * s <= 100 * positive][:4]
            expected += [(r[0], rows[p][0], rank, rows[j][0], positive, s) for rank, (j, s) in enumerate(near, 1)]
    vectors = spark.createDataFrame(table, SCHEMA).repartition(5)
    got = hard_negatives(vectors, F.col("vec_id") % 20 == 0, positives=3, negatives=4, scale=10)
    assert expected and _sorted(got.collect()) == _sorted(expected)


def test_few_rows(spark):
    rows = [(0, [1.0, 2.0], 1, None, None), (1, [1.0, 2.0], 1, None, None), (2, [1.0, 1.9], 2, None, None)]
    asks = F.col("vec_id") == 0
    some = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in nearest_rows(some, asks, scale=10).orderBy("rank").collect()] == [(0, 1, 1, 500), (0, 2, 2, 480)]
    assert [tuple(r) for r in hard_negatives(some, asks, scale=10).collect()] == [(0, 1, 1, 2, 500, 480)]
    for n in (0, 1):
        assert nearest_rows(some.limit(n), asks).collect() == []
        assert hard_negatives(some.limit(n), asks).collect() == []


def test_large_components_stay_exact(spark):
    big = 2**29
    rows = [(i, [float(big), float(big + i % 3)], i % 2, None, None) for i in range(8)]
    got = nearest_rows(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, k=3).collect()
    assert _sorted(got) == _sorted([(0, 1, 2, big * (2 * big + 2)), (0, 2, 5, big * (2 * big + 2)), (0, 3, 1, big * (2 * big + 1))])


def test_cells_are_grouped_by_distance():
    places = np.array([0.0, 1.0, 2.0, 10.0, 11.0])
    distances = np.abs(places[:, None] - places)
    assert group_cells(distances, {0: 3, 1: 2, 2: 2, 3: 9, 4: 1}, 5) == [[3], [0, 1], [2, 4]]
