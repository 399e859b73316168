"""Streaming jobs: any batch split and a stop with restart end in the batch result."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import dataset, diff, spark_rows
from docpairs.plans.run_reports import unique_runs
from docpairs.sources.feed import current_corpus, read_table
from docpairs.streaming.corpus_stream import current_table, start_corpus_merge
from docpairs.streaming.run_metrics import _day_rows, final_metrics, start_run_metrics, window_metrics


def _split_by(df, column, parts, folder):
    """Write ``df`` as ``parts`` files in ``column`` order, one file per slice."""
    bounds = df.select(F.percentile_approx(column, [i / parts for i in range(1, parts)], 1000)).first()[0]
    edges = [None, *bounds, None]
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col(column) > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col(column) <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{folder}/part={i:03d}")
    return [f"{folder}/part={i:03d}" for i in range(parts)]


def test_corpus_stream_with_restart_equals_batch_merge(spark):
    feed = read_table(spark, dataset("sf0.01"), "corpus")
    work = tempfile.mkdtemp(prefix="docpairs-stream-", dir="/tmp")
    _split_by(feed, "ingested_at", 4, f"{work}/src")
    # First run sees the first two files only, as if stopped there; the restart sees all.
    src_glob = f"{work}/src/part=00[01]"
    q = start_corpus_merge(spark, src_glob, f"{work}/state", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    q = start_corpus_merge(spark, f"{work}/src/part=*", f"{work}/state", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    cols = ["doc_id", "revision", "title", "text", "url", "pubmed_id", "updated_at"]
    assert diff(spark_rows(current_corpus(feed), cols), spark_rows(current_table(spark, f"{work}/state"), cols)) is None


def test_run_metrics_stream_counts_each_run_once(spark):
    log = read_table(spark, dataset("sf0.01"), "run_log")
    work = tempfile.mkdtemp(prefix="docpairs-stream-", dir="/tmp")
    _split_by(log, "logged_at", 3, f"{work}/src")
    q = start_run_metrics(spark, f"{work}/src/part=*", f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    q = start_run_metrics(spark, f"{work}/src/part=*", f"{work}/out", f"{work}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    cols = ["day_start", "strategy", "runs", "failed", "mean_total_time"]
    expected = window_metrics(_day_rows(unique_runs(log)))
    assert diff(spark_rows(expected, cols), spark_rows(final_metrics(spark, f"{work}/out"), cols)) is None
