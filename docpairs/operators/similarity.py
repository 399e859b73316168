"""Thresholded cosine self-joins over TF-IDF weights.

Contract of every join: each unordered pair of distinct documents appears once
as ``doc_a < doc_b``; it qualifies when its similarity rounded to 9 decimals is
at least ``t``; the similarity column is the unrounded dot product. Documents
without terms never pair. Results do not depend on the strategy:

``postings``  the default, for any size: only the rarer terms of each document
              are joined, copies once, long posting lists in pieces
              (``docpairs.operators.posting_join``).
``tiles``     compares all documents in dense blocks (``docpairs.operators.tiles``);
              quadratic, and somewhat faster on a few thousand documents.

``most_similar_pairs`` trades completeness for speed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpairs.operators import tiles as TL
from docpairs.operators.posting_join import posting_join, similar_classes

STRATEGIES = ("postings", "tiles")


def validate_threshold(t: float) -> float:
    t = float(t)
    if not (0.0 < t <= 1.0):
        raise ValueError(f"threshold must satisfy 0 < t <= 1, got {t}")
    return t


def _qualifying(pairs: DataFrame, t: float) -> DataFrame:
    return pairs.where(F.round(F.col("similarity"), 9) >= F.lit(t))


def pairwise_cosine(weights: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, doc_a, doc_b, similarity`` for every pair with at least one common term."""
    return TL.tile_pairs(weights, 0.0, groups)


def mass_filter(pairs: DataFrame, mass: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Drop pairs whose masses satisfy ``abs(ma - mb) >= max(ma, mb) / 2``."""
    gs = list(groups)
    ma = mass.select(*gs, F.col("doc_id").alias("doc_a"), F.col("mass").alias("_ma"))
    mb = mass.select(*gs, F.col("doc_id").alias("doc_b"), F.col("mass").alias("_mb"))
    joined = pairs.join(ma, [*gs, "doc_a"]).join(mb, [*gs, "doc_b"])
    skip = F.abs(F.col("_ma") - F.col("_mb")) >= F.greatest("_ma", "_mb") / F.lit(2.0)
    return joined.where(~skip).select(*pairs.columns)


def similarity_join(
    weights: DataFrame,
    t: float = 0.7,
    groups: Sequence[str] = (),
    heuristic: bool = False,
    strategy: str = "postings",
) -> DataFrame:
    """``groups, doc_a, doc_b, similarity``: every pair with rounded similarity >= ``t``.

    With ``heuristic`` the lossy length rule of ``length_filtered_join`` is
    applied as well.
    """
    t = validate_threshold(t)
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}; expected one of {STRATEGIES}")
    if strategy == "tiles":
        return _qualifying(TL.tile_pairs(weights, t, groups, heuristic=heuristic), t)
    return posting_join(weights, t, groups, heuristic)


def most_similar_pairs(weights: DataFrame, t: float = 0.7, groups: Sequence[str] = ()) -> DataFrame:
    """Most rows of ``similarity_join``, with the same scores, for a fraction of its work."""
    return posting_join(weights, validate_threshold(t), groups, lossy=True)


def length_filtered_join(
    weights: DataFrame, t: float = 0.7, groups: Sequence[str] = (), strategy: str = "postings"
) -> DataFrame:
    """Pairs of ``similarity_join`` whose weight masses are within a factor of two.

    Lossy: qualifying pairs of very different mass are skipped.
    """
    return similarity_join(weights, t, groups, heuristic=True, strategy=strategy)


def score_pairs(pairs: DataFrame, weights: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, doc_a, doc_b, similarity`` for given pairs; 0 when no term is shared."""
    gs = list(groups)
    distinct = pairs.select(*gs, "doc_a", "doc_b").distinct()
    wa = weights.select(*gs, F.col("doc_id").alias("doc_a"), "term", F.col("weight").alias("_wa"))
    wb = weights.select(*gs, F.col("doc_id").alias("doc_b"), "term", F.col("weight").alias("_wb"))
    products = (
        distinct.join(wa, [*gs, "doc_a"])
        .join(wb, [*gs, "doc_b", "term"])
        .groupBy(*gs, "doc_a", "doc_b")
        .agg(F.sum(F.col("_wa") * F.col("_wb")).alias("_dot"))
    )
    return distinct.join(products, [*gs, "doc_a", "doc_b"], "left").select(
        *gs, "doc_a", "doc_b", F.coalesce(F.col("_dot"), F.lit(0.0)).alias("similarity")
    )


def threshold_sweep(
    weights: DataFrame,
    thresholds: Sequence[float] = (0.3, 0.5, 0.7, 0.9),
    groups: Sequence[str] = (),
    heuristic: bool = False,
    strategy: str = "postings",
) -> DataFrame:
    """``groups, threshold, doc_a, doc_b, similarity``: pairs at every listed threshold.

    Pairs are scored once at the lowest threshold and labelled with every
    threshold they reach.
    """
    ts = sorted({validate_threshold(t) for t in thresholds})
    pairs = similarity_join(weights, ts[0], groups, heuristic=heuristic, strategy=strategy)
    labelled = pairs.withColumn("threshold", F.explode(F.array(*[F.lit(t) for t in ts])))
    gs = list(groups)
    return _qualifying(labelled, 0.0).where(F.round("similarity", 9) >= F.col("threshold")).select(
        *gs, "threshold", "doc_a", "doc_b", "similarity"
    )


def shared_terms(pairs: DataFrame, weights: DataFrame, k: int = 10) -> DataFrame:
    """``doc_a, doc_b, term, term_position, contribution``: the ``k`` terms that add most to each pair's similarity."""
    a = weights.select(F.col("doc_id").alias("doc_a"), "term", F.col("weight").alias("_wa"))
    b = weights.select(F.col("doc_id").alias("doc_b"), "term", F.col("weight").alias("_wb"))
    best_first = Window.partitionBy("doc_a", "doc_b").orderBy(F.round("contribution", 9).desc(), F.col("term").asc())
    return (
        pairs.select("doc_a", "doc_b")
        .join(a, "doc_a")
        .join(b, ["doc_b", "term"])
        .withColumn("contribution", F.col("_wa") * F.col("_wb"))
        .withColumn("term_position", F.row_number().over(best_first))
        .where(F.col("term_position") <= F.lit(int(k)))
        .select("doc_a", "doc_b", "term", "term_position", "contribution")
    )


def pair_counts(weights: DataFrame, thresholds: Sequence[float], lossy: bool = False) -> DataFrame:
    """``threshold, exact_pairs, heuristic_pairs``: pairs that reach each threshold, and those the length rule keeps.

    No pair of documents is listed: two classes of equal vectors count with the
    product of their sizes. ``lossy`` counts are slightly low and take much less work.
    """
    ts = sorted({validate_threshold(t) for t in thresholds})
    found = similar_classes(weights, ts[0], lossy=lossy)
    classes = found.members.where(F.col("doc_id") == F.col("first_id")).select("class_no", "class_size", "mass", "norm2")
    apart = F.abs(F.col("_ma") - F.col("_mb")) >= F.greatest("_ma", "_mb") / F.lit(2.0)
    across = (
        found.pairs.join(classes.select("class_no", "class_size", "mass").toDF("class_a", "_na", "_ma"), "class_a")
        .join(classes.select("class_no", "class_size", "mass").toDF("class_b", "_nb", "_mb"), "class_b")
        .select("similarity", (F.col("_na") * F.col("_nb")).alias("n"), (~apart).alias("kept"))
    )
    inside = classes.where(F.col("class_size") > 1).select(
        F.col("norm2").alias("similarity"),
        F.expr("class_size * (class_size - 1) div 2").alias("n"),
        F.lit(True).alias("kept"),
    )

    def total(t: float, rule: Column) -> Column:
        return F.coalesce(F.sum(F.when((F.round("similarity", 9) >= F.lit(t)) & rule, F.col("n"))), F.lit(0))

    rows = [
        F.struct(
            F.lit(t).alias("threshold"),
            total(t, F.lit(True)).alias("exact_pairs"),
            total(t, F.col("kept")).alias("heuristic_pairs"),
        )
        for t in ts
    ]
    return across.unionByName(inside).agg(F.array(*rows).alias("_rows")).select(F.inline("_rows"))


def resolve_pair_ids(indexed_pairs: DataFrame, doc_index: DataFrame) -> DataFrame:
    """Replace ``idx_a, idx_b`` positions by document ids, ordered ``doc_a < doc_b``."""
    ia = doc_index.select(F.col("doc_idx").alias("idx_a"), F.col("doc_id").alias("_ida"))
    ib = doc_index.select(F.col("doc_idx").alias("idx_b"), F.col("doc_id").alias("_idb"))
    joined = indexed_pairs.join(ia, "idx_a").join(ib, "idx_b")
    return joined.select(
        F.least("_ida", "_idb").alias("doc_a"), F.greatest("_ida", "_idb").alias("doc_b"), "similarity"
    )
