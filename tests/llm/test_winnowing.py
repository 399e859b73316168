"""Winnowing against a plain loop over windows."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import docpairs.llm.winnowing as winnowing
from docpairs.llm.winnowing import Winnower, fingerprints, likeness


def _slow(winnower, text):
    """Positions kept by looking at each window in turn, rightmost smallest hash first."""
    codes = np.array([ord(c) for c in text], dtype=np.uint64)
    hashes = [int(winnower._gram_hashes(codes[i : i + winnower.gram])[0]) for i in range(len(text) - winnower.gram + 1)]
    last = max(1, len(hashes) - winnower.window + 1)
    kept = {min(range(i, min(i + winnower.window, len(hashes))), key=lambda j: (hashes[j], -j)) for i in range(last)}
    return [(hashes[i], i) for i in sorted(kept)]


@pytest.mark.parametrize("chunk", [1 << 20, 50])
def test_kept_hashes(monkeypatch, chunk):
    monkeypatch.setattr(winnowing, "CHUNK", chunk)
    rng = random.Random(1)
    winnower = Winnower(gram=5, window=6)
    for _ in range(200):
        text = "".join(rng.choices("abé", k=rng.randint(5, 260)))
        hashes, positions = winnower.select(text)
        assert list(zip(hashes.tolist(), positions.tolist())) == _slow(winnower, text)


def test_shared_passage_is_always_found():
    rng = random.Random(2)
    letters = "abcdefghijklmnop "
    winnower = Winnower()
    for _ in range(100):
        passage = "".join(rng.choices(letters, k=winnower.gram + winnower.window - 1))
        a, b = ("".join(rng.choices(letters, k=rng.randint(0, 99))) + passage + "".join(rng.choices(letters, k=70)) for _ in "ab")
        assert set(winnower.select(a)[0].tolist()) & set(winnower.select(b)[0].tolist())


def test_columns_with_odd_texts(spark):
    long = "another text that is long enough to have several windows of hashes"
    texts = ["", None, "short", "short", "x" * 300_000, long]
    rows = spark.createDataFrame([(i, t, long) for i, t in enumerate(texts)], "id int, text string, other string")
    done = rows.select("id", fingerprints(F.col("text"), F.col("other"), compared=[F.col("text")]).alias("f")).select("id", "f.*")
    got = {r.id: r for r in done.withColumn("near", likeness("hashes_0", "hashes_1")).collect()}
    assert got[0].hashes_0 == got[1].hashes_0 == b"" and got[2].hashes_0 == got[3].hashes_0 and len(got[2].hashes_0) == 4
    assert len(got[4].positions_0) // 4 == 300_000 - winnowing.GRAM - winnowing.WINDOW + 2
    assert [got[i].near for i in range(6)] == [got[i].near_1 for i in range(6)] == [0, 0, 0, 0, 0, 1]
    assert all(got[i].near_2 == 1 for i in range(6))
    pack = lambda *hashes: b"".join(h.to_bytes(4) for h in hashes)
    pairs = spark.createDataFrame([(b"", b""), (pack(1), b""), (pack(1, 2, 2), pack(2, 3))], "a binary, b binary")
    assert [r[0] for r in pairs.select(likeness("a", "b")).collect()] == [1.0, 0.0, 0.5]
