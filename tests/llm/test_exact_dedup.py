"""Exact duplicates against grouping by text."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import docpairs.llm.exact_dedup as exact_dedup
from docpairs.llm.exact_dedup import drop_duplicates, duplicate_groups


@pytest.mark.parametrize("bits", [1 << 26, 1 << 15])
def test_groups(spark, monkeypatch, bits):
    monkeypatch.setattr(exact_dedup, "BITMAP_BITS", bits)
    rng = random.Random(4)
    long = "a" * 400
    texts = ["", None, "a", "A", "a ", long + "b", long + "c", "é", "é"] + [str(i) for i in range(40)]
    rows = [(i, rng.choice(texts), "x") for i in range(300)] + [(1000, "only one", None), (None, "no id", None), (None, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, keep_id string")
    groups = defaultdict(list)
    for i, t, _ in rows:
        groups[t or ""].append(i)
    best = lambda ids: max((i for i in ids if i is not None), default=None)
    expected = sorted(((str(i), best(g), len(g), i == best(g)) for g in groups.values() for i in g), key=str)
    got = duplicate_groups(docs, carry=[F.length("text").alias("n")]).collect()
    assert sorted(r.n for r in got) == sorted(len(t or "") for _, t, _ in rows)
    assert sorted(((str(r.doc_id), r.keep_id, r.group_size, r.kept) for r in got), key=str) == expected
    kept = drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted({str(best(g)) for g in groups.values()})


def test_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (0, "a")], "doc_id bigint, text string")
    assert [r.doc_id for r in drop_duplicates(docs).collect()] == [1]
    assert duplicate_groups(docs.where("false")).count() == 0


def test_different_texts_with_one_id_stay(spark):
    rows = [(1, "a"), (1, "b"), (None, "c"), (None, "d"), (None, "a"), (2, "b"), (None, "c")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = sorted(((r.text, r.doc_id) for r in drop_duplicates(docs).collect()))
    assert kept == [("a", 1), ("b", 2), ("c", None), ("d", None)]
