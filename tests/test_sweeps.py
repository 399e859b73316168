"""Sample stages and sweeps on the smallest tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import dataset, diff, spark_rows
from docpairs.plans import sweeps as SW
from docpairs.session import scratch_path

COLS = ["sample_name", "threshold", "heuristic", "doc_a", "doc_b", "similarity"]


@pytest.fixture(scope="module")
def folder():
    return dataset("sf0.001")


def test_prefix_sweep_equals_brute_force(spark, folder):
    exact = SW.brute_force_sweep(spark, folder)
    prefix = SW.prefix_filter_sweep(spark, folder)
    assert exact.count() > 0
    assert diff(spark_rows(exact, COLS), spark_rows(prefix, COLS)) is None


def test_sweep_cells_match_a_direct_join(spark, folder):
    from docpairs.operators.similarity import similarity_join

    weights = SW.vectorize_samples(spark, folder).where(F.col("sample_name") == "random_docs").drop("sample_name")
    direct = similarity_join(weights, 0.5)
    cell = SW.brute_force_sweep(spark, folder).where(
        (F.col("sample_name") == "random_docs") & (F.col("threshold") == 0.5) & ~F.col("heuristic")
    )
    cols = ["doc_a", "doc_b", "similarity"]
    assert diff(spark_rows(direct, cols), spark_rows(cell, cols)) is None


def test_run_summary_has_every_cell(spark, folder):
    summary = SW.run_summary(spark, folder).collect()
    assert len(summary) == 24
    assert all(r.pairs_count >= 0 and r.total_time is not None for r in summary)


def test_first_pair_covers_the_grid(spark, folder):
    rows = SW.first_pair(spark, folder).collect()
    assert len(rows) == 12
    for r in rows:
        if r.found:
            assert r.doc_a < r.doc_b and r.text_a is not None and r.text_b is not None
        else:
            assert r.doc_a is None and r.similarity is None


def test_load_results_fails_on_missing_store(spark):
    missing = scratch_path(spark, "never_written")
    with pytest.raises(FileNotFoundError, match="never_written"):
        SW.load_results(spark, missing)


def test_stage_weights_are_unit_vectors(spark, folder):
    w = SW.vectorize_samples(spark, folder)
    norms = w.groupBy("sample_name", "doc_id").agg(F.sum(F.col("weight") * F.col("weight")).alias("n2"))
    assert norms.where(F.abs(F.col("n2") - 1) > 1e-9).count() == 0
