"""Selecting documents: word counts, the eligibility filter, orders and samples.

``eligible`` documents are current documents whose text has at least
``min_words`` words (title excluded). Samples are fixed-size: the longest, the
shortest and a seeded random set. All three are ``ORDER BY ... LIMIT k``, which
Spark runs as a per-task top-k followed by one merge of at most ``k`` rows per
task, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpairs.functions.text import n_chars, word_count
from docpairs.operators.numbering import dense_index

LONGEST = "longest_docs"
SHORTEST = "shortest_docs"
RANDOM = "random_docs"
SAMPLE_NAMES = (LONGEST, SHORTEST, RANDOM)


def word_counts(current: DataFrame) -> DataFrame:
    """``doc_id, n_words`` for every document; null text counts 0."""
    return current.select("doc_id", word_count(F.col("text")).alias("n_words"))


def eligible_documents(current: DataFrame, min_words: int = 50) -> DataFrame:
    """Documents with at least ``max(min_words, 1)`` words, with their text.

    Columns: ``doc_id, title, text, n_words, n_chars``.
    """
    n = max(int(min_words), 1)
    return (
        current.select("doc_id", "title", "text", word_count(F.col("text")).alias("n_words"))
        .where(F.col("n_words") >= F.lit(n))
        .withColumn("n_chars", n_chars(F.col("text")))
    )


def filter_min_words(current: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, n_words`` of the eligible documents."""
    return eligible_documents(current, min_words).select("doc_id", "n_words")


def corpus_size(current: DataFrame, min_words: int = 50) -> DataFrame:
    """One row: ``n_current`` documents and ``n_docs`` eligible ones."""
    n = max(int(min_words), 1)
    words = word_count(F.col("text"))
    return current.agg(
        F.countDistinct("doc_id").alias("n_current"),
        F.countDistinct(F.when(words >= F.lit(n), F.col("doc_id"))).alias("n_docs"),
    )


def _longest_first():
    return [F.col("n_chars").desc(), F.col("doc_id").asc()]


def order_by_length(eligible: DataFrame) -> DataFrame:
    """``doc_id, n_chars`` from longest to shortest text, ties by ``doc_id``."""
    return eligible.select("doc_id", "n_chars").orderBy(*_longest_first())


def index_documents(eligible: DataFrame) -> DataFrame:
    """``doc_id, doc_idx``: zero-based position in longest-first order."""
    numbered = dense_index(eligible.select("doc_id", "n_chars"), _longest_first(), "doc_idx")
    return numbered.select("doc_id", "doc_idx")


def sample_longest(eligible: DataFrame, k: int = 1000) -> DataFrame:
    """The first ``k`` documents of the longest-first order."""
    return eligible.select("doc_id", "n_chars").orderBy(*_longest_first()).limit(int(k))


def sample_shortest(eligible: DataFrame, k: int = 1000) -> DataFrame:
    """The last ``k`` documents of the longest-first order (both keys reversed)."""
    return (
        eligible.select("doc_id", "n_chars")
        .orderBy(F.col("n_chars").asc(), F.col("doc_id").desc())
        .limit(int(k))
    )


def random_key(seed: int):
    """A seeded pseudo-random sort key that depends only on the seed and the id."""
    return F.xxhash64(F.lit(int(seed)), F.col("doc_id"))


def sample_random(eligible: DataFrame, k: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly ``min(k, n)`` documents, uniform without replacement.

    Documents are ordered by a 64-bit hash of (seed, doc_id), ties by id, and
    the first ``k`` are kept, so the set is independent of partitioning and
    row order. ``DataFrame.sample`` gives no exact count and is not used.
    """
    return (
        eligible.select("doc_id", "n_chars")
        .orderBy(random_key(seed), F.col("doc_id"))
        .limit(int(k))
    )


def named_samples(eligible: DataFrame, k: int = 1000, seed: int = 0) -> DataFrame:
    """The three samples labelled ``sample_name``: ``sample_name, doc_id, n_chars``."""
    parts = [
        (LONGEST, sample_longest(eligible, k)),
        (SHORTEST, sample_shortest(eligible, k)),
        (RANDOM, sample_random(eligible, k, seed)),
    ]
    out = None
    for name, part in parts:
        labelled = part.select(F.lit(name).alias("sample_name"), "doc_id", "n_chars")
        out = labelled if out is None else out.unionByName(labelled)
    return out
