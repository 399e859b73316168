"""Stores, pair files, run reports and the feed merge rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from docpairs.plans import run_reports as RR
from docpairs.sources import feed as FD
from docpairs.sources import pair_files as PF
from docpairs.sources.tables import load_store, materialize_stage, params_path


def _fresh() -> str:
    return tempfile.mkdtemp(prefix="docpairs-test-", dir="/tmp")


def test_pair_file_quotes_sorts_and_never_overwrites(spark):
    root = _fresh()
    pairs = spark.createDataFrame(
        [('a"b,c', "z", 0.5), ("a", "b", 0.9), ("a", "c", 0.9), ("line\nbreak", "q", 0.7)],
        "doc_a string, doc_b string, similarity double",
    )
    path = PF.pair_file_path(root, "longest_docs", 0.7)
    assert path.endswith("/longest_docs/0.7/results.csv")
    assert PF.write_pairs(pairs, path)
    text = "".join(
        open(os.path.join(path, name), encoding="utf-8").read() for name in sorted(os.listdir(path)) if name.startswith("part-")
    )
    assert '"a""b,c",z,0.5' in text
    lines = [line for line in text.splitlines() if line]
    assert lines[0] == "a,b,0.9" and lines[1] == "a,c,0.9"
    before = {n: os.path.getmtime(os.path.join(path, n)) for n in os.listdir(path)}
    assert not PF.write_pairs(pairs.limit(1), path)
    assert {n: os.path.getmtime(os.path.join(path, n)) for n in os.listdir(path)} == before
    back = {(r.doc_a, r.doc_b, r.similarity) for r in PF.read_pairs(spark, path).collect()}
    assert back == {(r.doc_a, r.doc_b, r.similarity) for r in pairs.collect()}


def test_materialize_stage_builds_once_per_parameters(spark):
    root = _fresh()
    calls = []

    def build():
        calls.append(1)
        return spark.createDataFrame([(len(calls),)], "v int")

    first = materialize_stage(spark, root, "stage", {"k": 1}, build).collect()
    again = materialize_stage(spark, root, "stage", {"k": 1}, build).collect()
    other = materialize_stage(spark, root, "stage", {"k": 2}, build).collect()
    assert first == again and first[0].v == 1 and other[0].v == 2 and len(calls) == 2


def test_store_without_marker_counts_as_absent(spark):
    root = _fresh()
    path = params_path(root, "stage", {"k": 1})
    # A folder left behind by a writer that stopped before its marker.
    spark.createDataFrame([(99,)], "v int").write.parquet(path)
    os.remove(os.path.join(path, "_SUCCESS"))
    rows = materialize_stage(spark, root, "stage", {"k": 1}, lambda: spark.createDataFrame([(1,)], "v int")).collect()
    assert [r.v for r in rows] == [1]
    with pytest.raises(FileNotFoundError, match="stage"):
        load_store(spark, path)


def test_merge_latest_revision_wins_and_tombstones_delete(spark):
    t = dt.datetime(2021, 1, 1)
    schema = (
        "doc_id string, revision int, status string, title string, text string,"
        " metadata struct<url:string,pubmed_id:string>, updated_at timestamp, ingested_at timestamp"
    )
    rows = [
        ("a", 1, "active", "T", "old", None, t, t),
        ("a", 2, "active", " T ", "new ", ("u", None), t, t),
        ("a", 2, "active", " T ", "new ", ("u", None), t, t),
        ("b", 1, "active", None, "x", None, t, t + dt.timedelta(days=3)),
        ("b", 2, "withdrawn", None, None, None, t, t + dt.timedelta(days=1)),
        ("c", 3, "active", "c", "late", None, t, t + dt.timedelta(days=9)),
    ]
    feed = spark.createDataFrame(rows, schema)
    current = {r.doc_id: r for r in FD.current_corpus(feed).collect()}
    assert set(current) == {"a", "c"}
    assert current["a"].text == "new " and current["a"].title == " T " and current["a"].url == "u"
    # Batches applied in any order give the same table.
    halves = [feed.where(F.col("revision") == 2), feed.where(F.col("revision") != 2)]
    state = None
    for part in reversed(halves):
        state = FD.merge_batch(state, part)
    assert {r.doc_id for r in FD.current_from_latest(state).collect()} == {"a", "c"}
    as_of = {r.doc_id for r in FD.corpus_as_of(feed, t + dt.timedelta(days=2)).collect()}
    assert as_of == {"a"}


def _runs(spark, rows):
    schema = (
        "run_id bigint, logged_at timestamp, strategy string, sample_name string, threshold double, heuristic boolean,"
        " pairs_count bigint, tfidf_time double, cosine_time double, find_time double, exec_time double,"
        " total_time double, n_slices int, n_executors int"
    )
    return spark.createDataFrame(rows, schema)


def test_mean_over_slices_and_variant_check(spark):
    t = dt.datetime(2021, 1, 1)
    rows = [
        (1, t, "mapreduce", "s", 0.3, False, 1, 0.5, None, None, 0.5, 1.0, 4, 4),
        (2, t, "mapreduce", "s", 0.3, False, 1, 1.0, None, None, 1.0, 2.0, 7, 4),
        (3, t, "mapreduce", "s", 0.3, False, 1, 3.0, None, None, 3.0, 6.0, 10, 4),
        (3, t, "mapreduce", "s", 0.3, False, 1, 3.0, None, None, 3.0, 6.0, 10, 4),
        (4, t, "mapreduce", "s", 0.5, False, 1, 3.0, None, None, 3.0, 6.0, 10, 4),
        (5, t, "mapreduce", "s", 0.3, True, 1, 3.0, None, None, 3.0, 6.0, 10, 4),
    ]
    runs = RR.unique_runs(_runs(spark, rows))
    table = {(r.threshold, r.heuristic): (r.runs, r.mean_total_time) for r in RR.timing_table(runs).collect()}
    assert table[(0.3, False)] == (3, 3.0)
    with pytest.raises(ValueError, match=r"0\.5 \(exact only\)"):
        RR.check_variant_thresholds(runs)


def _logged(*rows):
    """Run records from ``strategy, sample_name, threshold, heuristic, total_time``."""
    t = dt.datetime(2021, 1, 1)
    return [(i, t, s, name, x, h, None, 0.0, None, None, None, total, None, None) for i, (s, name, x, h, total) in enumerate(rows)]


def test_variants_side_by_side(spark):
    rows = _logged(
        ("mapreduce", "a", 0.3, False, 1.0),
        ("mapreduce", "a", 0.3, False, 3.0),
        ("mapreduce", "b", 0.3, True, 5.0),
        ("mapreduce", "b", 0.5, False, None),
        ("mapreduce", "a", 0.5, True, 4.0),
        ("sequential", "a", 0.9, True, 7.0),
    )
    got = RR.variant_means(_runs(spark, rows)).collect()
    assert {(r.strategy, r.sample_name, r.threshold): (r.exact_mean_time, r.heuristic_mean_time) for r in got} == {
        ("mapreduce", "a", 0.3): (2.0, None),
        ("mapreduce", "b", 0.3): (None, 5.0),
        ("mapreduce", "b", 0.5): (None, None),
        ("mapreduce", "a", 0.5): (None, 4.0),
        ("sequential", "a", 0.9): (None, 7.0),
    }


def test_variants_with_different_thresholds_are_refused(spark):
    rows = _logged(
        ("mapreduce", "a", 0.3, False, 1.0),
        ("mapreduce", "b", 0.3, True, 1.0),
        ("mapreduce", "a", 0.5, False, None),
        ("mapreduce", "b", 0.7, True, 1.0),
        ("sequential", "b", 0.9, True, 1.0),
    )
    with pytest.raises(ValueError, match=r"thresholds: 0\.5 \(exact only\), 0\.7 \(heuristic only\)$"):
        RR.variant_means(_runs(spark, rows))


def test_run_checks(spark):
    t = dt.datetime(2021, 1, 1)
    rows = [
        (1, t, "sequential", "s", 0.3, False, 1, 1.0, 2.0, 3.0, None, 6.0, None, None),
        (2, t, "sequential", "s", 0.3, False, 1, 1.0, 2.0, 3.0, None, 7.0, None, None),
        (3, t, "mapreduce", "s", 0.3, False, 1, 1.0, None, None, 2.0, 3.0, 4, 4),
        (4, t, "mapreduce", "s", 0.3, False, None, 1.0, None, None, None, None, 4, 4),
        (5, t, "mapreduce", "s", 0.3, False, 1, 1.0, 1.0, None, 2.0, 3.0, 4, 4),
    ]
    got = {r.run_id: (r.failed, r.consistent) for r in RR.checked_runs(_runs(spark, rows)).collect()}
    assert got == {1: (False, True), 2: (False, False), 3: (False, True), 4: (True, None), 5: (False, False)}


def test_feed_validation_reasons(spark):
    t = dt.datetime(2021, 1, 1)
    schema = (
        "doc_id string, revision int, status string, title string, text string,"
        " metadata struct<url:string,pubmed_id:string>, updated_at timestamp, ingested_at timestamp"
    )
    long_text = " ".join(["w"] * 50)
    rows = [
        ("a", 1, "ACTIVE", None, long_text, None, t, t),
        ("b", 1, "active", None, "  \n ", None, t, t),
        ("c", 1, "active", None, "too short", None, t, t),
        ("c", 1, "active", None, "too short", None, t, t),
        ("d", 1, "withdrawn", None, None, None, t, t),
        ("e", 1, "active", None, long_text, None, t, t),
        ("f", 1, "active", None, None, None, t, t),
    ]
    accepted, rejected = FD.validate_feed(spark.createDataFrame(rows, schema))
    got = sorted((r.doc_id, r.revision, r.reason) for r in rejected.collect())
    assert got == [("a", 1, "bad_status"), ("b", 1, "empty_text"), ("c", 1, "too_short"), ("f", 1, "empty_text")]
    assert sorted(r.doc_id for r in accepted.collect()) == ["d", "e"]
