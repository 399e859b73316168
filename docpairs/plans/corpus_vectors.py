"""From the raw feed to TF-IDF weights of the eligible documents.

This is the shared front half of most jobs:

    feed -> current corpus -> eligible (>= 50 words) -> cleaned text -> weights

The cleaned documents and the weights are stored once per input and
parameters as stages in the session's checkpoint folder: every job over the
same tables reloads them instead of cleaning and fitting again, and no later
stage depends on their lineage after an executor loss. The stage key includes
the size and modification time of every input file, so changed inputs never
reuse stale rows.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from docpairs.operators.cleaning import clean_documents
from docpairs.operators.corpus import eligible_documents
from docpairs.operators.vectors import tfidf
from docpairs.session import checkpoint_dir, cut_lineage
from docpairs.sources.feed import current_corpus, read_table
from docpairs.sources.tables import materialize_stage

MIN_WORDS = 50


INPUT_TABLES = ("corpus", "stop_words", "lemma_forms")


@dataclass
class CorpusInputs:
    feed: DataFrame
    stop_words: DataFrame
    lemma_forms: DataFrame
    folder: str | None = None


def read_inputs(spark: SparkSession, folder: str) -> CorpusInputs:
    """The feed and the two word lists of a dataset folder."""
    return CorpusInputs(
        feed=read_table(spark, folder, "corpus"),
        stop_words=read_table(spark, folder, "stop_words"),
        lemma_forms=read_table(spark, folder, "lemma_forms"),
        folder=folder,
    )


def input_fingerprint(spark: SparkSession, folder: str) -> str:
    """A key of the input tables' paths, sizes and modification times."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    parts = []
    for name in INPUT_TABLES:
        path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        status = fs.getFileStatus(path)
        parts.append(f"{path.toString()}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}")
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def _stage_root(spark: SparkSession) -> str | None:
    folder = checkpoint_dir(spark)
    return None if folder is None else f"{folder.rstrip('/')}/docpairs/model"


def current(spark: SparkSession, folder: str) -> DataFrame:
    """The current corpus of a dataset folder."""
    return current_corpus(read_table(spark, folder, "corpus"))


def eligible(spark: SparkSession, folder: str, min_words: int = MIN_WORDS) -> DataFrame:
    """Eligible documents of a dataset folder, with title, text, n_words and n_chars."""
    return eligible_documents(current(spark, folder), min_words)


def _stored(inputs: CorpusInputs, name: str, min_words: int, build) -> DataFrame:
    spark = inputs.feed.sparkSession
    root = _stage_root(spark)
    if root is None or inputs.folder is None:
        return cut_lineage(build())
    params = {"input": input_fingerprint(spark, inputs.folder), "min_words": int(min_words)}
    return materialize_stage(spark, root, name, params, build)


def cleaned_eligible(inputs: CorpusInputs, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, tokens, clean_text`` of every eligible document, stored."""

    def build() -> DataFrame:
        docs = eligible_documents(current_corpus(inputs.feed), min_words)
        return clean_documents(docs, inputs.stop_words, inputs.lemma_forms)

    return _stored(inputs, "cleaned", min_words, build)


def eligible_weights(inputs: CorpusInputs, min_words: int = MIN_WORDS) -> tuple[DataFrame, DataFrame]:
    """(cleaned, weights) of the eligible documents, both stored."""
    cleaned = cleaned_eligible(inputs, min_words)
    return cleaned, _stored(inputs, "weights", min_words, lambda: tfidf(cleaned))


def weights_of(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF weights ``doc_id, term, weight`` fitted on the eligible documents of a folder."""
    return eligible_weights(read_inputs(spark, folder))[1]
