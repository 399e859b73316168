"""Join laws on generated corpora, checked against a NumPy brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from docpairs.operators import posting_join as PJ
from docpairs.operators import similarity as S
from docpairs.operators import tiles as TL

VOCAB = ["ab", "cd", "ef", "gh", "ij", "kl", "mn", "op"]


def _weights_rows(docs: dict[str, dict[str, float]]):
    rows = []
    for doc, vec in docs.items():
        norm = math.sqrt(sum(v * v for v in vec.values()))
        for term, v in vec.items():
            rows.append((doc, term, v / norm))
    return rows


def _brute(rows, t, heuristic=False):
    vecs: dict[str, dict[str, float]] = {}
    for doc, term, w in rows:
        vecs.setdefault(doc, {})[term] = w
    out = {}
    for a, b in itertools.combinations(sorted(vecs), 2):
        sim = sum(w * vecs[b].get(term, 0.0) for term, w in vecs[a].items())
        if round(sim, 9) < t:
            continue
        if heuristic:
            ma, mb = sum(vecs[a].values()), sum(vecs[b].values())
            if abs(ma - mb) >= max(ma, mb) / 2:
                continue
        out[(a, b)] = round(sim, 6)
    return out


corpora = st.dictionaries(
    keys=st.text(alphabet="abcxyzéà", min_size=1, max_size=3),
    values=st.dictionaries(st.sampled_from(VOCAB), st.integers(1, 4).map(float), min_size=1, max_size=5),
    min_size=0,
    max_size=12,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(docs=corpora, t=st.sampled_from([0.3, 0.5, 0.7, 0.9, 1.0]), heuristic=st.booleans())
def test_strategies_equal_brute_force(spark, docs, t, heuristic):
    rows = _weights_rows(docs)
    weights = spark.createDataFrame(rows, "doc_id string, term string, weight double")
    expected = _brute(rows, t, heuristic)
    for strategy in S.STRATEGIES:
        got = S.similarity_join(weights, t, heuristic=heuristic, strategy=strategy).collect()
        assert {(r.doc_a, r.doc_b): round(r.similarity, 6) for r in got} == expected, strategy


@pytest.fixture(scope="module")
def generated(spark):
    rng = np.random.default_rng(7)
    docs = {}
    for i in range(300):
        terms = rng.choice(40, size=rng.integers(1, 8), replace=False)
        docs[f"d{i:03d}"] = {f"t{j}": float(rng.integers(1, 5)) for j in terms}
    # Exact copies under other ids, which must pair with similarity 1.
    docs["copy-a"] = dict(docs["d001"])
    docs["copy-b"] = dict(docs["d001"])
    rows = _weights_rows(docs)
    return rows, spark.createDataFrame(rows, "doc_id string, term string, weight double").cache()


def test_tile_count_does_not_change_results(spark, generated):
    rows, weights = generated
    expected = _brute(rows, 0.5)
    for blocks in (1, 3, 8):
        got = S._qualifying(TL.tile_pairs(weights, 0.5, blocks=blocks), 0.5).collect()
        assert {(r.doc_a, r.doc_b): round(r.similarity, 6) for r in got} == expected
    assert expected[("copy-a", "copy-b")] == 1.0


def test_raising_threshold_only_removes_pairs_and_heuristic_is_subset(spark, generated):
    _, weights = generated
    previous = None
    for t in (0.3, 0.5, 0.7, 0.9):
        exact = {(r.doc_a, r.doc_b) for r in S.similarity_join(weights, t).collect()}
        lossy = {(r.doc_a, r.doc_b) for r in S.length_filtered_join(weights, t).collect()}
        assert lossy <= exact
        if previous is not None:
            assert exact <= previous
        previous = exact


def test_pair_counts_match_listing(spark, generated):
    rows, weights = generated
    counts = {r.threshold: (r.exact_pairs, r.heuristic_pairs) for r in S.pair_counts(weights, [0.3, 0.9]).collect()}
    for t in (0.3, 0.9):
        assert counts[t] == (len(_brute(rows, t)), len(_brute(rows, t, heuristic=True)))


def test_no_key_pairs_more_rows_when_a_term_is_in_every_document(spark, monkeypatch):
    monkeypatch.setattr(PJ, "PIECE_ROWS", 20)
    docs = spark.range(400).select(F.lit("common").alias("term"), F.format_string("d%03d", "id").alias("doc_id"))
    pairs = PJ.pairs_within(docs, ["term"], "doc_id", F.lit(400))
    seen = {tuple(sorted((r.doc_id_a, r.doc_id_b))) for r in pairs.collect()}
    assert len(seen) == pairs.count() == 400 * 399 // 2
    # The join's keys: every piece meets every other one under a key of its own.
    keyed = PJ.placed_pairs(docs, ["term"], "doc_id", F.lit(400)).groupBy("term", "_i", "_j").count()
    assert keyed.agg(F.max("count")).first()[0] < 3 * 20**2
