"""Edge cases of word counts, tokens, stop words, punctuation, lemmas and terms."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from docpairs.functions import text as T
from docpairs.operators import cleaning as C
from docpairs.operators import corpus as K


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first().r


def test_word_count_uses_python_white_space(spark):
    assert _one(spark, T.word_count, "") == 0
    assert _one(spark, T.word_count, None) == 0
    assert _one(spark, T.word_count, "a b\x1cc\x85d  e\n") == 5
    assert _one(spark, T.word_count, " x　y ") == 2


def test_filter_min_words(spark):
    rows = [
        ("49", " ".join(["w"] * 49)),
        ("50", " ".join(["w"] * 50)),
        ("blank", "   \n\t"),
        ("null", None),
    ]
    current = spark.createDataFrame(rows, "doc_id string, text string").withColumn("title", F.lit(None).cast("string"))
    assert [r.doc_id for r in K.filter_min_words(current, 50).collect()] == ["50"]
    # Values below 1 act as 1, so blank and null texts still never pass.
    assert sorted(r.doc_id for r in K.filter_min_words(current, 0).collect()) == ["49", "50"]


def test_tokenize_example(spark):
    tokens = _one(spark, T.tokenize, "COVID-19 state-of-the-art don't x² 3.14")
    assert tokens == ["covid-19", "state-of-the-art", "do", "n't", "x²", "3.14"]


def test_tokenize_punctuation_runs_and_clitics(spark):
    assert _one(spark, T.tokenize, "It's (a) test... -- ok.") == ["it", "'s", "(", "a", ")", "test", "...", "--", "ok", "."]
    assert _one(spark, T.tokenize, "a..b a.b a-b a--b") == ["a", "..", "b", "a.b", "a-b", "a", "--", "b"]
    assert _one(spark, T.tokenize, "rock'n'roll can't") == ["rock'n", "'roll", "ca", "n't"]
    # A combining accent is a token of its own, a composed letter is part of the word.
    assert _one(spark, T.tokenize, "été") == ["e", "́", "té"]


def test_remove_stopwords_keeps_order_and_repeats(spark):
    tokens = spark.createDataFrame([("d", ["the", "cat", "cat", "state-of-the-art"]), ("e", ["the"])], "doc_id string, tokens array<string>")
    stops = spark.createDataFrame([("the",)], "word string")
    out = {r.doc_id: r.tokens for r in C.remove_stopwords(tokens, stops).collect()}
    assert out == {"d": ["cat", "cat", "state-of-the-art"], "e": []}


def test_remove_punctuation_pieces(spark):
    tokens = spark.createDataFrame(
        [("d", ["(", ")", "()", "...", "--", "''", "!", "ab", "±", "́"])], "doc_id string, tokens array<string>"
    )
    out = C.remove_punctuation(tokens).first().tokens
    assert out == ["...", "--", "''", "ab", "±", "́"]


def test_lemmatize(spark):
    tokens = spark.createDataFrame([("d", ["mice", "cats", "zzz", "cats"])], "doc_id string, tokens array<string>")
    lemmas = spark.createDataFrame([("mice", "mouse"), ("cats", "cat")], "form string, lemma string")
    assert C.lemmatize(tokens, lemmas).first().tokens == ["mouse", "cat", "zzz", "cat"]


def test_clean_documents_keeps_rows_without_tokens(spark):
    docs = spark.createDataFrame([("d", "The", "the the"), ("e", None, None)], "doc_id string, title string, text string")
    stops = spark.createDataFrame([("the",)], "word string")
    lemmas = spark.createDataFrame([("x", "y")], "form string, lemma string")
    out = {r.doc_id: (r.tokens, r.clean_text) for r in C.clean_documents(docs, stops, lemmas).collect()}
    assert out == {"d": ([], ""), "e": ([], "")}


def test_terms_example(spark):
    terms = _one(spark, T.extract_terms, "covid-19 state-of-the-art don a_b x² 3.14 éauç")
    assert terms == ["covid", "19", "state", "of", "the", "art", "don", "a_b", "x²", "14", "éauç"]


def test_compact_document_keeps_white_space(spark):
    docs = spark.createDataFrame([("d", "", " t "), ("e", None, "x")], "doc_id string, title string, text string")
    out = {r.doc_id: r.body for r in C.compact_document(docs).collect()}
    assert out == {"d": "  t ", "e": " x"}


@pytest.mark.parametrize("k", [1, 2, 10])
def test_samples_are_two_ends_of_one_order(spark, k):
    rows = [("a", "xx"), ("b", "xx"), ("c", "xx"), ("d", "x")]
    docs = spark.createDataFrame(rows, "doc_id string, text string").withColumn("n_chars", T.n_chars(F.col("text")))
    longest = [r.doc_id for r in K.sample_longest(docs, k).collect()]
    shortest = [r.doc_id for r in K.sample_shortest(docs, k).collect()]
    order = [r.doc_id for r in K.order_by_length(docs).collect()]
    assert order == ["a", "b", "c", "d"]
    assert sorted(longest) == sorted(order[:k])
    assert sorted(shortest) == sorted(order[-k:])


def test_random_sample_is_exact_and_reproducible(spark):
    docs = spark.range(200).select(F.col("id").cast("string").alias("doc_id"), F.lit(1).cast("long").alias("n_chars"))
    a = {r.doc_id for r in K.sample_random(docs, 50, seed=3).collect()}
    b = {r.doc_id for r in K.sample_random(docs.repartition(7), 50, seed=3).collect()}
    c = {r.doc_id for r in K.sample_random(docs, 50, seed=4).collect()}
    assert len(a) == 50 and a == b and a != c
    assert len(K.sample_random(docs, 500, seed=3).collect()) == 200


def test_index_documents_is_dense(spark):
    docs = spark.range(1000).select(
        F.format_string("d%04d", F.col("id")).alias("doc_id"), (F.col("id") % 7).alias("n_chars")
    )
    idx = K.index_documents(docs.repartition(5))
    got = sorted((r.doc_idx, r.doc_id) for r in idx.collect())
    want = sorted(docs.collect(), key=lambda r: (-r.n_chars, r.doc_id))
    assert [d for _, d in got] == [r.doc_id for r in want]
    assert [i for i, _ in got] == list(range(1000))
