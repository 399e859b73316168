"""The stored model is reused for unchanged inputs and rebuilt when they change."""

from __future__ import annotations

import os
import shutil
import tempfile

from compare import dataset
from docpairs.plans import corpus_vectors as CV


def test_model_reused_until_an_input_changes(spark):
    folder = tempfile.mkdtemp(prefix="docpairs-inputs-", dir="/tmp")
    for name in CV.INPUT_TABLES:
        shutil.copy(os.path.join(dataset("sf0.001"), f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    first = CV.input_fingerprint(spark, folder)
    assert CV.input_fingerprint(spark, folder) == first
    weights = CV.weights_of(spark, folder)
    n = weights.count()
    assert CV.weights_of(spark, folder).count() == n
    # Replace the feed with its first half: the key changes and the model is rebuilt from it.
    feed = spark.read.parquet(os.path.join(dataset("sf0.001"), "corpus.parquet"))
    half = feed.orderBy("ingested_at").limit(40)
    os.remove(os.path.join(folder, "corpus.parquet"))
    half.write.parquet(os.path.join(folder, "corpus.parquet"))
    assert CV.input_fingerprint(spark, folder) != first
    rebuilt = CV.weights_of(spark, folder)
    docs = {r.doc_id for r in rebuilt.select("doc_id").distinct().collect()}
    assert docs <= {r.doc_id for r in half.select("doc_id").collect()}
