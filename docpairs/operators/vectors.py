"""TF-IDF vectors as a long table ``(groups..., doc_id, term, weight)``.

The weighting is the smoothed, L2-normalised TF-IDF::

    tf(d, t)     = occurrences of term t in document d
    idf(t)       = ln((1 + N) / (1 + df(t))) + 1
    weight(d, t) = tf * idf / sqrt(sum over d's terms of (tf * idf)^2)

``N`` counts every document of the set, including documents without terms.
Spark ML's ``IDF`` omits the ``+ 1`` and is not used. Every operator takes
optional ``groups`` columns (for example ``sample_name``) so that several
document sets are fitted independently in one job; group columns join every
key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpairs.functions.text import extract_terms
from docpairs.operators.numbering import dense_index
from docpairs.session import broadcast_if_small, scalar, stored

GROUP_BROADCAST_ROWS = 100_000
VOCABULARY_BROADCAST_ROWS = 1_000_000
DOCS_PER_TASK = 5000  # whose terms a task counts together


def with_group_value(df: DataFrame, values: DataFrame, column: str, groups: Sequence[str]) -> DataFrame:
    """Attach a per-group scalar (one row per group in ``values``) to ``df``."""
    if not groups:
        return df.withColumn(column, F.lit(scalar(values, column)))
    return df.join(F.broadcast(values) if values.count() <= GROUP_BROADCAST_ROWS else values, list(groups))


def document_counts(docs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, n_docs``: documents per group, documents without terms included."""
    return docs.groupBy(*groups).agg(F.countDistinct("doc_id").alias("n_docs"))


def term_counts(cleaned: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, doc_id, term, tf`` from ``clean_text``, partitioned by document.

    What is shuffled is the texts, which take less room than a row for each of their terms.
    """
    keys = [*groups, "doc_id"]
    tasks = max(cleaned.sparkSession.sparkContext.defaultParallelism, math.ceil(cleaned.count() / DOCS_PER_TASK))
    return (
        cleaned.select(*keys, "clean_text")
        .repartition(tasks, *keys)
        .select(*keys, F.explode(extract_terms(F.col("clean_text"))).alias("term"))
        .groupBy(*keys, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequency(tf: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, term, df``: documents containing each term."""
    return tf.groupBy(*groups, "term").agg(F.count(F.lit(1)).alias("df"))


def idf_from_df(dfreq: DataFrame, n_docs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, term, df, idf`` given ``n_docs`` per group."""
    with_n = with_group_value(dfreq, n_docs, "n_docs", groups)
    idf = F.log((F.lit(1.0) + F.col("n_docs")) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)
    return with_n.select(*groups, "term", "df", idf.alias("idf"))


def weights_from_counts(tf: DataFrame, vocab: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, doc_id, term, weight`` from term counts and a vocabulary with ``idf``."""
    known = broadcast_if_small(vocab.select(*groups, "term", "idf"), VOCABULARY_BROADCAST_ROWS)
    raw = tf.join(known, [*groups, "term"]).select(
        *groups, "doc_id", "term", (F.col("tf") * F.col("idf")).alias("_raw")
    )
    per_doc = Window.partitionBy(*groups, "doc_id")
    norm = F.sqrt(F.sum(F.col("_raw") * F.col("_raw")).over(per_doc))
    return raw.select(*groups, "doc_id", "term", (F.col("_raw") / norm).alias("weight"))


def vocabulary(cleaned: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, term, df, idf`` of a cleaned document set."""
    tf = term_counts(cleaned, groups)
    return idf_from_df(document_frequency(tf, groups), document_counts(cleaned, groups), groups)


def tfidf(cleaned: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, doc_id, term, weight`` for a cleaned document set.

    Documents without terms have no rows; each other document's squared
    weights sum to 1. Terms are extracted twice, for the vocabulary and for the
    weights: their counts take far more room than the texts and are not stored.
    """
    return weights_from_counts(term_counts(cleaned, groups), stored(vocabulary(cleaned, groups), "vocabulary"), groups)


def rank_terms(dfreq: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, term, df, term_rank``: most frequent first, ties by term."""
    ranked = dense_index(
        dfreq.select(*groups, "term", "df"),
        [F.col("df").desc(), F.col("term").asc()],
        "term_rank",
        groups=groups,
    )
    return ranked.select(*groups, "term", "df", "term_rank")


def weight_document_frequency(weights: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, term, df`` counted from a weights table."""
    return weights.groupBy(*groups, "term").agg(F.count(F.lit(1)).alias("df"))


def document_mass(weights: DataFrame, docs: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, doc_id, mass``: sum of weights, 0 for documents without terms."""
    keys = [*groups, "doc_id"]
    sums = weights.groupBy(*keys).agg(F.sum("weight").alias("mass"))
    return (
        docs.select(*keys)
        .distinct()
        .join(sums, keys, "left")
        .select(*keys, F.coalesce(F.col("mass"), F.lit(0.0)).alias("mass"))
    )


def order_by_mass(mass: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, doc_id, mass, mass_rank``: largest mass first (rounded to 9 places), ties by id."""
    ranked = dense_index(
        mass,
        [F.round(F.col("mass"), 9).desc(), F.col("doc_id").asc()],
        "mass_rank",
        groups=groups,
    )
    return ranked.select(*groups, "doc_id", "mass", "mass_rank")


def document_vectors(weights: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, doc_id, vec``: one ``map<term, weight>`` per document with terms."""
    return weights.groupBy(*groups, "doc_id").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("vec")
    )


def term_max_weight(weights: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, term, max_weight``: the maximal vector d*."""
    return weights.groupBy(*groups, "term").agg(F.max("weight").alias("max_weight"))
