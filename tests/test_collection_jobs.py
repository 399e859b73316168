"""Jobs on plain collections, own samples, new deliveries and deduplicated test collections."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from compare import dataset
from docpairs.operators import posting_join as PJ
from docpairs.operators import similarity as S
from docpairs.plans.corpus_vectors import  weights_of
from docpairs.sources.feed import read_table

PAIR = ["doc_a", "doc_b"]


def _scores(df, *keys):
    return {tuple(r[k] for k in keys): round(r.similarity, 8) for r in df.collect()}


@pytest.mark.parametrize("piece_rows", [3, 1000])
def test_new_documents_match_as_in_the_full_join(spark, monkeypatch, piece_rows):
    monkeypatch.setattr(PJ, "PIECE_ROWS", piece_rows)
    vectors = {f"d{i:02d}": {f"t{i % 5}": 1.0, f"u{i % 3}": 0.5 + (i % 2)} for i in range(40)}
    rows = []
    for doc, vec in vectors.items():
        norm = sum(w * w for w in vec.values()) ** 0.5
        rows += [(doc, term, w / norm) for term, w in vec.items()]
    weights = spark.createDataFrame(rows, "doc_id string, term string, weight double")
    new = {f"d{i:02d}" for i in range(0, 40, 7)}
    got = PJ.new_document_matches(weights, spark.createDataFrame([(d,) for d in new], "doc_id string"), 0.6).collect()
    want = set()
    for a, b in _scores(S.similarity_join(weights, 0.6), *PAIR):
        want |= {(x, y, y in new) for x, y in ((a, b), (b, a)) if x in new}
    assert len(got) == len(want) and {(r.new_doc, r.match_doc, r.match_is_new) for r in got} == want


def test_contributions_add_up_to_the_similarity(spark):
    weights = weights_of(spark, dataset("sf0.001"))
    pairs = S.similarity_join(weights, 0.3).cache()
    parts = S.shared_terms(pairs, weights, k=10_000).groupBy(*PAIR).agg(F.sum("contribution").alias("similarity"))
    assert _scores(parts, *PAIR) == _scores(pairs, *PAIR) != {}
    assert S.shared_terms(pairs, weights, k=2).groupBy(*PAIR).count().agg(F.max("count")).first()[0] == 2
