"""Estimates stay within their stated error budgets against exact values."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from compare import dataset
from docpairs.operators.corpus import word_counts
from docpairs.operators.posting_join import posting_index
from docpairs.plans import vector_jobs as VJ
from docpairs.plans.corpus_vectors import current


@pytest.fixture(scope="module")
def folder():
    return dataset("sf0.01")


def test_vocabulary_size_within_two_percent(spark, folder):
    exact = VJ.document_frequency(spark, folder).count()
    estimate = VJ.approx_vocabulary_size(spark, folder).first().n_terms
    assert abs(estimate - exact) <= 0.02 * exact


def test_length_quantiles_within_one_percent_rank(spark, folder):
    values = sorted(r.n_words for r in word_counts(current(spark, folder)).where(F.col("n_words") >= 50).collect())
    n = len(values)

    def exact(q):
        return values[max(math.ceil(q * n), 1) - 1]

    for row in VJ.approx_length_quantiles(spark, folder).collect():
        assert exact(max(row.q - 0.01, 0.0)) <= row.n_words_q <= exact(min(row.q + 0.01, 1.0))


def test_pair_count_and_top_terms(spark, folder):
    from docpairs.operators.similarity import similarity_join

    weights = VJ.tfidf(spark, folder)
    for row in VJ.approx_pair_count(spark, folder).collect():
        exact = similarity_join(weights, row.threshold).count()
        assert abs(row.pairs_estimate - exact) <= max(0.1 * exact, 5)
    dfreq = {r.term: r.df for r in VJ.document_frequency(spark, folder).collect()}
    n_docs = weights.select("doc_id").distinct().count()
    top = VJ.approx_top_terms(spark, folder, 100).collect()
    kth = sorted(dfreq.values(), reverse=True)[99]
    slack = 0.001 * n_docs
    assert len({r.term for r in top}) == len(top) <= 100
    assert all(abs(r.df_estimate - dfreq[r.term]) <= slack and dfreq[r.term] >= kth - slack for r in top)
    returned = {r.term for r in top}
    assert all(t in returned for t, df in dfreq.items() if df > kth + slack)


@pytest.mark.parametrize("t", [0.3, 0.7])
def test_lossy_join_finds_most_pairs(spark, folder, t):
    pairs = lambda df: {(r.doc_a, r.doc_b): round(r.similarity, 9) for r in df.collect()}
    exact, rows = pairs(VJ.similarity_join(spark, folder, t)), VJ.approx_similarity_join(spark, folder, t)
    found = pairs(rows)
    assert rows.count() == len(found) and found.items() <= exact.items()
    assert len(found) >= 0.95 * len(exact) > 0


def test_lossy_join_does_less_work(spark, folder):
    weights = VJ.tfidf(spark, folder)

    def paired(lossy):
        posted = posting_index(weights, 0.7, lossy=lossy).vectors.where("posted").groupBy("term_no").count()
        return posted.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]

    assert paired(True) < paired(False) / 2
