"""A six-document corpus whose weights and pairs can be checked by hand.

No word filter, no stop words and no lemmas: N = 6, so idf is 2.252763,
1.847298 and 1.559616 for df 1, 2 and 3.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from docpairs.operators import similarity as S
from docpairs.operators import vectors as V
from docpairs.operators.cleaning import clean_documents

DOCS = [
    ("1", None, "apple banana"),
    ("2", None, "Banana, apple!"),
    ("3", None, "apple"),
    ("4", None, "cherry date elder fig grape"),
    ("5", None, "cherry"),
    ("6", None, "a !"),
]


@pytest.fixture(scope="module")
def model(spark):
    docs = spark.createDataFrame(DOCS, "doc_id string, title string, text string")
    no_words = spark.createDataFrame([], "word string")
    no_lemmas = spark.createDataFrame([], "form string, lemma string")
    cleaned = clean_documents(docs, no_words, no_lemmas).cache()
    weights = V.tfidf(cleaned).cache()
    return cleaned, weights


def _pairs(df):
    return {(r.doc_a, r.doc_b): round(r.similarity, 6) for r in df.collect()}


def test_idf_values(spark, model):
    cleaned, _ = model
    vocab = {r.term: round(r.idf, 6) for r in V.vocabulary(cleaned).collect()}
    assert vocab["apple"] == 1.559616
    assert vocab["banana"] == 1.847298
    assert vocab["cherry"] == 1.847298
    assert vocab["fig"] == 2.252763


def test_weights_and_mass(spark, model):
    cleaned, weights = model
    w = {(r.doc_id, r.term): round(r.weight, 6) for r in weights.collect()}
    assert w[("1", "apple")] == 0.645102
    assert w[("1", "banana")] == 0.764096
    assert w[("4", "cherry")] == 0.379359
    assert w[("4", "elder")] == 0.462625
    assert not any(doc == "6" for doc, _ in w)
    mass = {r.doc_id: round(r.mass, 6) for r in V.document_mass(weights, cleaned).collect()}
    assert mass == {"1": 1.409199, "2": 1.409199, "3": 1.0, "4": 2.229858, "5": 1.0, "6": 0.0}


def test_order_by_mass_differs_from_input_order(spark, model):
    cleaned, weights = model
    ranked = V.order_by_mass(V.document_mass(weights, cleaned)).orderBy("mass_rank").collect()
    assert [r.doc_id for r in ranked] == ["4", "1", "2", "3", "5", "6"]
    assert [r.mass_rank for r in ranked] == [0, 1, 2, 3, 4, 5]


@pytest.mark.parametrize("strategy", S.STRATEGIES)
def test_similarity_join(spark, model, strategy):
    _, weights = model
    assert _pairs(S.similarity_join(weights, 0.3, strategy=strategy)) == {
        ("1", "2"): 1.0,
        ("1", "3"): 0.645102,
        ("2", "3"): 0.645102,
        ("4", "5"): 0.379359,
    }
    assert set(_pairs(S.similarity_join(weights, 0.7, strategy=strategy))) == {("1", "2")}
    # Identical vectors reach t = 1 although their float dot product may fall just short.
    assert set(_pairs(S.similarity_join(weights, 1.0, strategy=strategy))) == {("1", "2")}


@pytest.mark.parametrize("strategy", S.STRATEGIES)
def test_length_filtered_join(spark, model, strategy):
    _, weights = model
    assert set(_pairs(S.length_filtered_join(weights, 0.3, strategy=strategy))) == {
        ("1", "2"),
        ("1", "3"),
        ("2", "3"),
    }


def test_score_pairs_gives_zero_without_common_terms(spark, model):
    _, weights = model
    pairs = spark.createDataFrame([("1", "4"), ("1", "2"), ("1", "2")], "doc_a string, doc_b string")
    assert _pairs(S.score_pairs(pairs, weights)) == {("1", "4"): 0.0, ("1", "2"): 1.0}


def test_invalid_threshold_is_rejected(spark, model):
    _, weights = model
    for bad in (0.0, -0.1, 1.5):
        with pytest.raises(ValueError):
            S.similarity_join(weights, bad)


def test_empty_and_single_document_sets(spark, model):
    _, weights = model
    empty = weights.where(F.lit(False))
    one = weights.where(F.col("doc_id") == "4")
    for strategy in S.STRATEGIES:
        for w in (empty, one):
            out = S.similarity_join(w, 0.3, strategy=strategy)
            assert out.count() == 0
            assert out.columns == ["doc_a", "doc_b", "similarity"]


def test_threshold_sweep_labels_every_reached_threshold(spark, model):
    _, weights = model
    rows = {(r.threshold, r.doc_a, r.doc_b) for r in S.threshold_sweep(weights, [0.3, 0.7]).collect()}
    assert (0.3, "1", "2") in rows and (0.7, "1", "2") in rows
    assert (0.3, "4", "5") in rows and (0.7, "4", "5") not in rows
