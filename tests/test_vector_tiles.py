"""The blocks in which vectors are compared: every pair once, whatever the sizes, and no rows for pairs that fall short."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from docpairs.operators import posting_join as PJ
from docpairs.operators import tiles as TL
from docpairs.operators import vector_tiles as VT


def _vectors(n: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    matrix = rng.integers(0, 4, (n, 12)) * (rng.random((n, 12)) < 0.4) + np.eye(n, 12)
    matrix[:, 0] += 1.0  # a term that every vector has
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _weights(spark, matrix: np.ndarray):
    rows = [(f"d{i:03d}", f"t{j}", float(matrix[i, j])) for i, j in zip(*np.nonzero(matrix))]
    return spark.createDataFrame(rows, "doc_id string, term string, weight double")


def _expected(matrix: np.ndarray, t: float) -> dict:
    scores = matrix @ matrix.T
    pairs = itertools.combinations(range(len(matrix)), 2)
    return {(f"d{a:03d}", f"d{b:03d}"): round(scores[a, b], 6) for a, b in pairs if round(scores[a, b], 9) >= t}


def test_pairs_that_only_share_a_term_are_no_rows(spark):
    weights = _weights(spark, _vectors(40, 1))
    plan = PJ.similar_classes(weights, 0.9).pairs._jdf.queryExecution().executedPlan().toString()
    assert "FlatMapGroupsInArrow" in plan and "Join" not in plan


def test_index_holds_one_row_for_each_different_vector(spark):
    matrix = _vectors(20, 4)
    matrix[15:] = matrix[0]
    index = PJ.posting_index(_weights(spark, matrix), 0.7)
    assert index.packed.count() == len(np.unique(matrix.round(9), axis=0))
    assert index.vectors.count() == np.count_nonzero(np.unique(matrix.round(9), axis=0))


@pytest.mark.parametrize("t", [0.3, 0.8])
def test_many_blocks_find_every_pair_once(spark, monkeypatch, t):
    monkeypatch.setattr(VT, "BLOCK_TERMS", 60)
    matrix = _vectors(60, 2)
    weights = _weights(spark, matrix)
    found = PJ.posting_join(weights, t).collect()
    assert len(found) == len({(r.doc_a, r.doc_b) for r in found})
    assert {(r.doc_a, r.doc_b): round(r.similarity, 6) for r in found} == _expected(matrix, t)
    new = {f"d{i:03d}" for i in range(0, 60, 9)}
    matches = PJ.new_document_matches(weights, spark.createDataFrame([(d,) for d in new], "doc_id string"), t).collect()
    pairs = {tuple(sorted((r.new_doc, r.match_doc))): round(r.similarity, 6) for r in matches}
    assert pairs == {p: s for p, s in _expected(matrix, t).items() if new & set(p)}


@pytest.mark.parametrize("posted_from, least", [(0, 0.0), (4, 0.0), (4, 0.3)])
def test_scores_do_not_depend_on_how_many_rows_are_held(monkeypatch, posted_from, least):
    monkeypatch.setattr(VT, "CELLS", 50)
    monkeypatch.setattr(VT, "ROWS", 3)
    matrix = _vectors(30, 3)
    terms = [np.flatnonzero(row) for row in matrix]
    table = pa.table(
        {
            "class_no": np.arange(30),
            "terms": [x.tolist() for x in terms],
            "weights": [row[x].tolist() for row, x in zip(matrix, terms)],
            "posted": [(x >= posted_from).tolist() for x in terms],
            "_block": np.arange(30) % 2,
            "_i": np.zeros(30, dtype=int),
            "_j": np.ones(30, dtype=int),
        }
    )
    got = {(r["class_a"], r["class_b"]): round(r["similarity"], 9) for r in VT._tile(table, [], 0.7, least).to_pylist()}
    part = matrix * (np.arange(12) >= posted_from)
    full, from_posted = matrix @ matrix.T, part @ part.T
    reached = {(a, b): round(full[a, b], 9) for a, b in itertools.combinations(range(30), 2) if (a + b) % 2 and full[a, b] >= 0.7}
    assert {p for p in reached if from_posted[p] >= least} <= got.keys() and got.items() <= reached.items()


def test_tiles_get_one_row_per_document_and_block(spark):
    matrix = _vectors(40, 5)
    assert TL._tiled(_weights(spark, matrix), (), 3).count() == 3 * len(matrix)


@pytest.mark.parametrize("n_left", [25, 60])
def test_portions_of_a_tile_find_the_best_neighbours(monkeypatch, n_left):
    monkeypatch.setattr(TL, "PORTION_DOCS", 7)
    matrix = _vectors(60, 6)
    matrix[50:] = matrix[3]  # more copies than neighbours are asked for
    scores, block = np.round(matrix @ matrix.T, 9), np.arange(60) >= n_left
    tile = pd.DataFrame({"doc_id": [f"d{i:03d}" for i in range(60)], "mass": matrix.sum(axis=1), "_blk": block.astype(int)})
    tile = tile.assign(_ti=0, _tj=int(block.any()), _terms=[np.flatnonzero(v) for v in matrix], _weights=[v[v > 0] for v in matrix])
    found = pd.concat(TL._topk_kernel(tile, (), 4))
    for i in range(60):
        met = [j for j in range(60) if j != i and (n_left == 60 or block[i] != block[j])]
        expected = sorted(met, key=lambda j: (-scores[i, j], j))[:4]
        assert set(found.loc[found.doc_id == f"d{i:03d}", "neighbor_id"]) == {f"d{j:03d}" for j in expected}
