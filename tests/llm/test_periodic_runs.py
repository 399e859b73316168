"""Periodic runs against a plain comparison of all words that are a period apart."""

from __future__ import annotations

import random

import numpy as np
import pytest

import docpairs.llm.periodic_runs as module
from docpairs.llm.periodic_runs import Extensions, find_runs, periodic_runs


def _plain(words, min_length=6, repeats=4):
    smallest = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_length, repeats * period):
                smallest.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in smallest.items()), key=lambda r: (r[0], r[2]))


def _text(rng):
    kinds = rng.choice([1, 2, 3, 30])
    words = [rng.randrange(kinds) for _ in range(rng.randint(0, 50))]
    for _ in range(rng.randint(0, 3)):
        passage = [rng.randrange(kinds) for _ in range(rng.randint(1, 15))]
        words += (passage * 9)[: rng.randint(1, 120)]
    return words


def test_extensions():
    rng = np.random.default_rng(3)
    words = np.r_[rng.integers(0, 2, 300), np.tile([0, 1, 1], 60), 9]
    i, j = (x.ravel() for x in np.meshgrid(np.arange(len(words)), np.arange(len(words))))
    i, j = i[i != j], j[i != j]
    plain = [next(n for n in range(len(words)) if words[a + n] != words[b + n]) for a, b in zip(i, j)]
    assert Extensions(words).common(i, j).tolist() == plain


@pytest.mark.parametrize("block", [7, 1 << 20])
@pytest.mark.parametrize("repeats", [3, 4, 6])
def test_runs_equal_plain_search(monkeypatch, block, repeats):
    monkeypatch.setattr(module, "GRID_BLOCK", block)
    rng = random.Random(block + repeats)
    for _ in range(40):
        texts = [_text(rng) for _ in range(rng.randint(1, 8))]
        texts.append(texts[0])
        found = find_runs([np.array(t, dtype=np.int64) for t in texts], repeats=repeats)
        assert [[tuple(r) for r in runs.tolist()] for runs in found] == [_plain(t, repeats=repeats) for t in texts]


def test_texts(spark, monkeypatch):
    monkeypatch.setattr(module, "BATCH_WORDS", 50)
    rows = [
        (1, "to be or not", 4, [], "to be or not"),
        (2, None, 0, [], ""),
        (3, " \n\t", 0, [], ""),
        (4, "no no no no no no", 6, [(0, 6, 1)], "no"),
        (4, "no no no no no no", 6, [(0, 6, 1)], "no"),
        (None, "a x y\u00a0x y\tx  y x y x y x b", 12, [(3, 8, 2)], "a x y\u00a0x y x b"),
        (5, "go on " * 30_000, 60_000, [(0, 60_000, 2)], "go on"),
    ]
    docs = spark.createDataFrame([r[:2] + ("kept",) for r in rows], "doc_id bigint, text string, runs string")
    got = docs.select("doc_id", "runs", periodic_runs(docs.text).alias("r")).collect()
    for row, (doc_id, _, n_words, runs, collapsed) in zip(got, rows):
        assert (row.doc_id, row.runs, row.r.n_words) == (doc_id, "kept", n_words)
        assert [tuple(r) for r in row.r.runs] == runs
        assert row.r.collapsed == collapsed
    assert docs.where("false").select(periodic_runs(docs.text)).collect() == []
