"""Jobs and operators on a tiny dataset whose results are worked out by hand. All rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from docpairs.operators import corpus as K
from docpairs.plans import corpus_jobs, run_reports, sweeps, vector_jobs

T0 = dt.datetime(2021, 1, 1)
RICH = " ".join(f"rich{i}" for i in range(60))
POOR = " ".join(f"poor{i % 5}" for i in range(60))
RUNS = (
    "run_id bigint, logged_at timestamp, strategy string, sample_name string, threshold double, heuristic boolean,"
    " pairs_count bigint, tfidf_time double, cosine_time double, find_time double, exec_time double,"
    " total_time double, n_slices int, n_executors int"
)
FEED = (
    "doc_id string, revision int, status string, title string, text string,"
    " metadata struct<url:string,pubmed_id:string>, updated_at timestamp, ingested_at timestamp"
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two pairs of copies, one of many terms and one of few, a loner, a short text, its copy and a withdrawn document."""
    root = tmp_path_factory.mktemp("dataset")
    texts = {"a": POOR, "b": f" {POOR}\n", "y": RICH, "z": RICH, "m": " ".join(f"lone{i % 30}" for i in range(55)), "s": "too short", "t": "too short"}
    corpus = [(i, 1, "active", None, t, None, T0, T0) for i, t in texts.items()]
    corpus += [("w", 1, "active", None, RICH, None, T0, T0), ("w", 2, "withdrawn", None, None, None, T0, T0), corpus[0]]
    qrels = [("1", "a", 2, 1), ("1", "a", 0, 2), ("1", "y", 1, 1), ("1", "y", 1, 1), ("1", "gone", 1, 1), ("1", " a", None, 1), ("9", "z", -1, 1)]
    run = lambda i, strategy, sample, t, h, total, slices, execs: (i, T0, strategy, sample, t, h, 1, 0.0, None, None, None, total, slices, execs)
    log = [
        run(1, "mapreduce", "p", 0.3, False, 1.0, 4, 4),
        run(2, "mapreduce", "p", 0.3, False, 3.0, 7, 4),
        run(2, "mapreduce", "p", 0.3, False, 3.0, 7, 4),
        run(3, "mapreduce", "p", 0.3, False, None, 10, 4),
        run(4, "mapreduce", "p", 0.3, False, 8.0, 4, 7),
        run(5, "sequential", "q", 0.5, True, 9.0, None, None),
    ]
    tables = {
        "corpus": (corpus, FEED),
        "queries": ([("1", "rich1", None, None), ("2", "never judged", None, None)], "query_id string, text string, question string, narrative string"),
        "qrels": (qrels, "query_id string, corpus_id string, score int, round int"),
        "run_log": (log, RUNS),
        "stop_words": ([("the",)], "word string"),
        "lemma_forms": ([("foxes", "fox")], "form string, lemma string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*(columns or df.columns)).collect()), key=str)


def test_corpus_jobs(spark, folder):
    assert _rows(corpus_jobs.corpus_size(spark, folder)) == [(7, 5)]
    assert _rows(corpus_jobs.read_queries(spark, folder)) == [("1", "rich1")]
    assert _rows(corpus_jobs.exact_duplicate_texts(spark, folder)) == [
        ("a", "a", 2), ("b", "a", 2), ("s", "s", 2), ("t", "s", 2), ("y", "y", 2), ("z", "y", 2),
    ]
    columns = ["query_id", "known_query", "n_lines", "n_pairs", "n_conflicts", "n_missing_doc", "n_relevant"]
    assert _rows(corpus_jobs.qrels_integrity_report(spark, folder), *columns) == [
        ("1", True, 6, 4, 1, 2, 2), ("9", False, 1, 1, 0, 0, 0),
    ]


def test_samples(spark):
    docs = spark.createDataFrame([("a", 9), ("b", 9), ("c", 5), ("d", 7)], "doc_id string, n_chars int")
    got = {}
    for name, doc_id in _rows(K.named_samples(docs, 2), "sample_name", "doc_id"):
        got.setdefault(name, []).append(doc_id)
    assert got["longest_docs"] == ["a", "b"] and got["shortest_docs"] == ["c", "d"]
    assert len(set(got["random_docs"])) == 2


def test_deduplicated_corpus(spark, folder):
    assert _rows(vector_jobs.deduplicated_corpus(spark, folder), "doc_id", "n_removed") == [("a", 1), ("m", 0), ("y", 1)]


def test_sweep_reports(spark, folder):
    counts = {(r.sample_name, r.threshold, r.heuristic): r.pairs_count for r in sweeps.run_summary(spark, folder).collect()}
    assert len(counts) == 24 and set(counts.values()) == {2}
    shown = sweeps.first_pair(spark, folder).collect()
    assert len(shown) == 12
    for r in shown:  # documents of many terms have the larger mass and come first, whatever their ids
        assert (r.found, r.doc_a, r.doc_b, r.text_a, r.text_b) == (True, "y", "z", RICH, RICH) and math.isclose(r.similarity, 1)


def test_run_reports(spark, folder):
    assert _rows(run_reports.run_series(spark, folder), "run_id", "total_time") == [(1, 1.0), (2, 3.0), (3, None), (4, 8.0), (5, 9.0)]
    assert _rows(run_reports.run_series(spark, folder, sample_name="q", threshold=0.5), "run_id") == [(5,)]
    assert _rows(run_reports.run_series(spark, folder, sample_name="q", threshold=0.3)) == []
    assert _rows(run_reports.mean_time_by_executors(spark, folder)) == [("p", 0.3, False, 4, 2, 2.0), ("p", 0.3, False, 7, 1, 8.0)]
    assert [tuple(r) for r in run_reports.distinct_thresholds(spark, folder).collect()] == [("mapreduce", False, 0.3), ("sequential", True, 0.5)]
    speedup = {(r.sample_name, r.threshold): r.speedup for r in run_reports.strategy_speedup(spark, folder).collect()}
    assert speedup == {("p", 0.3): None, ("q", 0.5): None}
