"""Physical plans: no row-at-a-time Python, no cartesian joins, filters pushed to the scan."""

from __future__ import annotations

import pytest

from compare import dataset
from docpairs.operators import tiles as TL
from docpairs.operators.cleaning import clean_documents
from docpairs.operators.corpus import eligible_documents
from docpairs.operators.vectors import tfidf
from docpairs.plans.corpus_vectors import read_inputs
from docpairs.sources.feed import corpus_as_of, current_corpus

FORBIDDEN = ("BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def inputs(spark):
    return read_inputs(spark, dataset("sf0.001"))


def test_cleaning_and_weights_plans(spark, inputs):
    cleaned = clean_documents(eligible_documents(current_corpus(inputs.feed)), inputs.stop_words, inputs.lemma_forms)
    plan = _plan(cleaned)
    assert not any(op in plan for op in FORBIDDEN)
    # One shuffle of documents (the merge by doc_id); the token regroup reuses its partitioning.
    assert plan.count("Exchange hashpartitioning(doc_id") == 1
    weights = tfidf(cleaned.cache())
    assert not any(op in _plan(weights) for op in FORBIDDEN)


def test_tile_kernel_is_one_grouped_arrow_stage(spark, inputs):
    cleaned = clean_documents(eligible_documents(current_corpus(inputs.feed)), inputs.stop_words, inputs.lemma_forms)
    weights = tfidf(cleaned.cache()).cache()
    plan = _plan(TL.tile_pairs(weights, 0.7, blocks=3))
    assert "FlatMapGroupsInPandas" in plan
    assert not any(op in plan for op in FORBIDDEN)


def test_as_of_filter_reaches_the_scan(spark, inputs):
    plan = _plan(corpus_as_of(inputs.feed, "2021-01-01 00:00:00"))
    assert "PushedFilters: [IsNotNull(ingested_at), LessThanOrEqual(ingested_at" in plan
