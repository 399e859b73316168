"""The whole pipeline on small, empty and odd tables. Texts, labels and ids are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from docpairs.session import require_checkpoint_dir

corpus_pipeline = pytest.importorskip("corpus_pipeline")

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _write(spark, folder, rows, labels):
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def _good(rng):
    words = ["river", "garden", "window", "morning", "letter", "quiet", "road", "under", "between", "little", "house"]
    return " ".join(rng.choices(words, k=rng.randint(30, 300)))


def _working_tables(spark):
    root = require_checkpoint_dir(spark).removeprefix("file:") + "/docpairs"
    return {(name, table) for name in os.listdir(root) for table in os.listdir(f"{root}/{name}")} if os.path.isdir(root) else set()


def test_small_tables(spark, tmp_path):
    rng = random.Random(1)
    rows = [(i, _good(rng), "en", "ab"[i % 2], 0) for i in range(200)]
    rows += [(200 + i, "$$$ BUY!!! " * rng.randint(20, 90), "en", "a", 0) for i in range(100)]
    rows += [(300, rows[0][1], "en", "a", 0), (301, None, None, None, None), (None, _good(rng), None, None, None), (7, _good(rng), "en", "b", 0)]
    folder = _write(spark, tmp_path, rows, [(i, int(i < 200), 0) for i in range(300)])
    before = _working_tables(spark)
    packed = corpus_pipeline.run(spark, folder)
    assert len(_working_tables(spark) - before) == 1  # only the result is left
    pieces = packed.collect()
    junk = {i for i in range(200, 300)}
    assert pieces and not junk & {p.doc_id for p in pieces}
    assert not {0, 300} <= {p.doc_id for p in pieces}
    places = {}
    for p in pieces:
        places.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for inside in places.values():
        inside.sort()
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        assert sum(n for _, n in inside) <= 2048


@pytest.mark.parametrize("rows", [[], [(None, None, None, None, None)] * 3 + [(1, "", "en", "a", 0), (1, "", "en", "a", 0)]])
def test_empty_and_odd_tables(spark, tmp_path, rows):
    packed = corpus_pipeline.run(spark, _write(spark, tmp_path, rows, []))
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed.columns)
    assert packed.count() <= len(rows) * 2
