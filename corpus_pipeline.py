"""From raw documents to packed training sequences.

Every stage takes the documents that the stage before it kept, ``(spark, docs,
folder)``, and returns the documents that go on, with the same columns; the last
one returns the packed pieces. ``run`` writes each stage's result as Parquet to
the shared checkpoint folder and reads it back for the next. The tables that a
stage works with are deleted when the next one starts, since its result is written by then.

All stages work on empty tables and on documents with null or empty texts. Rows
that repeat a ``doc_id`` or have none are documents of their own; the duplicate
stages drop only rows with equal or nearly equal texts.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpairs.llm import jobs
from docpairs.llm.compression_quality import quality_score
from docpairs.llm.exact_dedup import drop_duplicates
from docpairs.llm.mixing import cycled_weights, mix
from docpairs.llm.simhash import drop_near_duplicates
from docpairs.session import WorkingTables, stored

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_last = threading.local()  # the working tables of the stage that ran before in this thread


def _clearing(stage: Stage) -> Stage:
    """``stage``, deleting the tables of the stage before it unless the new documents still read them."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        before = getattr(_last, "tables", None)
        if before and not before.read_by(docs):
            before.delete()
        with WorkingTables() as _last.tables:
            return stage(spark, docs, folder)

    return run_stage


@_clearing
def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the compression classifier finds more likely bad than good."""
    return docs.where(quality_score(F.col("text"), jobs.quality_model(spark, folder)) >= 0.5)


@_clearing
def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each text, the one with the largest id."""
    return drop_duplicates(docs)


@_clearing
def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group of near duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.NEAR_BITS)


@_clearing
def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Takes documents by source weight, some twice and some not at all, shuffled."""
    return mix(docs, cycled_weights(docs, jobs.SOURCE_WEIGHTS), share=jobs.MIX_SHARE, max_repeats=jobs.MIX_REPEATS)


@_clearing
def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents' tokens into sequences; a document that is there twice is packed twice."""
    return jobs.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of ``folder``."""
    docs, before = jobs.read_table(spark, folder, "documents"), None
    for name, stage in STAGES:
        with WorkingTables() as result:
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
        if before:
            before.delete()
        before = result
    _last.tables.delete()
    return docs
