"""The exact similarity join: prefix-filtered postings, copies joined once, vectors compared in blocks.

1. Documents with the same vector form a class; only one vector per class is
   joined. Copies are paired afterwards, from the class's members.
2. Each vector's terms are walked from the most frequent to the rarest. As long
   as the terms passed can add less than ``UNPOSTED_SHARE * t`` to any score,
   they stay out of the postings; the rarer rest is posted.
3. A pair that reaches ``t`` therefore gets at least ``(1 - UNPOSTED_SHARE) * t``
   from terms that both sides post. Adding up these products finds the pairs; few
   others get that far.
4. The full score of those pairs decides. Both steps run inside tasks that each
   compare two blocks of vectors (``docpairs.operators.vector_tiles``), so pairs that
   only share a term are never shuffled.

A class with many copies is cut into pieces of about ``PIECE_ROWS``, and
each two pieces meet under a key of their own (``pairs_within``), so no key
pairs more than about ``PIECE_ROWS`` squared rows however many copies there are.

The lossy join posts fewer terms. It does not ask what the terms passed can add at
most, but what they usually add: their share of the vector's squared length. Its
pairs are right and have exact scores; a pair that owes its score to frequent terms
can be missing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpairs.operators.numbering import dense_index
from docpairs.operators.vector_tiles import similar_vectors
from docpairs.operators.vectors import VOCABULARY_BROADCAST_ROWS
from docpairs.session import broadcast_if_small, stored

PIECE_ROWS = 1000
UNPOSTED_SHARE = 0.75
LOSSY_UNPOSTED = 0.6  # share of a vector's squared length that the lossy join leaves out of the postings
LOSSY_LEAST = 0.1  # least part of the score expected from posted terms for a pair to be scored in full
SLACK = 1e-9


def pairs_within(rows: DataFrame, keys: Sequence[str], item: str, size: Column) -> DataFrame:
    """Every two rows with equal ``keys``, once: the keys and all other columns, ending in ``_a`` and ``_b``.

    ``item`` tells the rows of a key apart; ``item_a < item_b`` holds only
    inside a piece. ``size`` is at least the number of rows of the row's key.
    """
    return placed_pairs(rows, keys, item, size).drop("_i", "_j")


def placed_pairs(rows: DataFrame, keys: Sequence[str], item: str, size: Column) -> DataFrame:
    """``pairs_within`` with ``_i, _j``, the two pieces that each pair comes from."""
    values = [c for c in rows.columns if c not in keys]
    placed = rows.withColumn("_pieces", F.ceil(size / F.lit(PIECE_ROWS)).cast("int")).withColumn(
        "_piece", F.pmod(F.xxhash64(item), F.col("_pieces")).cast("int")
    )
    a = placed.select(
        *keys,
        F.col("_piece").alias("_i"),
        F.explode(F.sequence(F.col("_piece"), F.col("_pieces") - 1)).alias("_j"),
        *[F.col(c).alias(f"{c}_a") for c in values],
    )
    b = placed.select(
        *keys,
        F.explode(F.sequence(F.lit(0), F.col("_piece"))).alias("_i"),
        F.col("_piece").alias("_j"),
        *[F.col(c).alias(f"{c}_b") for c in values],
    )
    once = (F.col("_i") < F.col("_j")) | (F.col(f"{item}_a") < F.col(f"{item}_b"))
    return a.join(b, [*keys, "_i", "_j"]).where(once)


def pairs_with(marked: Column, rows: DataFrame, keys: Sequence[str], item: str, size: Column) -> DataFrame:
    """``pairs_within``, but only pairs with a marked row; two unmarked rows never meet.

    The marked row is the one ending in ``_a``; of two marked rows it is the smaller ``item``.
    """
    values = [c for c in rows.columns if c not in keys]
    placed = (
        rows.withColumn("_marked", marked)
        .withColumn("_pieces", F.ceil(size / F.lit(PIECE_ROWS)).cast("int"))
        .withColumn("_piece", F.pmod(F.xxhash64(item), F.col("_pieces")).cast("int"))
    )
    every_piece = F.explode(F.sequence(F.lit(0), F.col("_pieces") - 1))
    a = placed.where("_marked").select(
        *keys, F.col("_piece").alias("_i"), every_piece.alias("_j"), *[F.col(c).alias(f"{c}_a") for c in values]
    )
    b = placed.select(
        *keys, every_piece.alias("_i"), F.col("_piece").alias("_j"), "_marked", *[F.col(c).alias(f"{c}_b") for c in values]
    )
    once = ~F.col("_marked") | (F.col(f"{item}_a") < F.col(f"{item}_b"))
    return a.join(b, [*keys, "_i", "_j"]).where(once).drop("_i", "_j", "_marked")


@dataclass
class SimilarClasses:
    """Classes of equal vectors and the pairs of classes that reach the threshold.

    ``members``: ``groups, doc_id, class_no, class_size, first_id, mass, norm2, new, class_new``;
    ``pairs``: ``groups, class_a, class_b, similarity``.
    """

    members: DataFrame
    pairs: DataFrame


def vector_classes(weights: DataFrame, groups: Sequence[str] = (), new: DataFrame | None = None) -> DataFrame:
    """The ``members`` of ``SimilarClasses``: every document with its class of equal vectors."""
    # Copies may differ in the last bits of a weight, which rounding removes.
    entry = [F.col("term"), F.round("weight", 12)]
    digests = (
        weights.groupBy(*groups, "doc_id").agg(
            F.bit_xor(F.xxhash64(*entry)).alias("_h1"),
            F.bit_xor(F.xxhash64(F.lit("second"), *entry)).alias("_h2"),
            F.count(F.lit(1)).alias("_terms"),
            F.sum("weight").alias("mass"),
            F.sum(F.col("weight") * F.col("weight")).alias("norm2"),
        )
    )
    if new is None:
        digests = digests.withColumn("new", F.lit(True))
    else:
        marks = new.select("doc_id").distinct().withColumn("_new", F.lit(True))
        digests = digests.join(marks, "doc_id", "left").withColumn("new", F.col("_new").isNotNull()).drop("_new")
    docs = stored(digests, "vector_digests")
    same = [*groups, "_h1", "_h2", "_terms"]
    classes = stored(
        docs.groupBy(*same)
        .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("class_size"), F.max("new").alias("class_new"))
        .withColumn("class_no", F.monotonically_increasing_id()),
        "vector_classes",
    )
    return docs.join(classes, same).drop("_h1", "_h2", "_terms")


@dataclass
class PostingIndex:
    """What the join reads: the ``members`` of classes, and the classes' vectors, ``packed`` into one row each.

    An index built at one threshold also serves higher ones. ``least_share`` is the part of
    the threshold that a pair must reach with posted terms alone.
    """

    members: DataFrame
    packed: DataFrame
    least_share: float = 1 - UNPOSTED_SHARE

    @property
    def vectors(self) -> DataFrame:
        """The vectors with a row for each term: ``groups, class_no, class_new, mass, term_no, weight, posted``."""
        lists = {"terms": "term_no", "weights": "weight", "posted": "posted"}
        entries = F.arrays_zip(*[F.col(c).alias(name) for c, name in lists.items()])
        return self.packed.select(*[c for c in self.packed.columns if c not in lists], F.inline(entries))


def _posting_marks(t: float, lossy: bool) -> Callable[[pa.Array], pa.Array]:
    """A function of vectors that sorts their entries, the most frequent terms first, and marks the posted ones."""

    def mark(vectors: pa.Array) -> pa.Array:
        ends = np.append(0, np.cumsum(pc.list_value_length(vectors).to_numpy(zero_copy_only=False)))
        term, weight, most = (column.to_numpy(zero_copy_only=False) for column in vectors.flatten().flatten())
        in_order = np.lexsort((term, np.repeat(np.arange(len(vectors)), np.diff(ends))))
        term, weight, most = term[in_order], weight[in_order], most[in_order]
        posted = np.empty(len(term), dtype=bool)
        for begin, end in zip(ends[:-1], ends[1:]):
            w = weight[begin:end]
            passed_square = np.cumsum(w * w)
            if lossy:
                posted[begin:end] = passed_square >= LOSSY_UNPOSTED
            else:
                reach = np.minimum(np.cumsum(w * most[begin:end]), np.sqrt(passed_square))
                posted[begin:end] = reach >= UNPOSTED_SHARE * t - SLACK
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x)) for x in (term, weight, posted)]
        return pa.StructArray.from_arrays(lists, ["terms", "weights", "posted"])

    return mark


def posting_index(
    weights: DataFrame, t: float, groups: Sequence[str] = (), new: DataFrame | None = None, lossy: bool = False
) -> PostingIndex:
    """The index of ``weights`` for joins at ``t``; ``new`` marks documents as in ``similar_classes``.

    A ``lossy`` index serves every threshold, but joins miss some pairs. The weights are
    shuffled once, gathered by document; terms of a single document are in no product and left out.
    """
    gs = list(groups)
    members = vector_classes(weights, gs, new)
    firsts = members.where(F.col("doc_id") == F.col("first_id")).select(*gs, "doc_id", "class_no", "class_new", "mass")
    shared = weights.groupBy(*gs, "term").agg(F.count(F.lit(1)).alias("df"), F.max("weight").alias("max_weight")).where("df > 1")
    ranked = dense_index(shared, [F.col("df").desc(), F.col("term").asc()], "term_no", gs)
    terms = broadcast_if_small(ranked.select(*gs, "term", F.col("term_no").cast("int"), "max_weight"), VOCABULARY_BROADCAST_ROWS)
    marked = F.arrow_udf(_posting_marks(t, lossy), "struct<terms: array<int>, weights: array<double>, posted: array<boolean>>")
    packed = stored(
        weights.join(terms, [*gs, "term"])
        .groupBy(*gs, "doc_id")
        .agg(F.collect_list(F.struct("term_no", "weight", "max_weight")).alias("_entries"))
        .join(firsts, [*gs, "doc_id"])
        .select(*gs, "class_no", "class_new", "mass", marked("_entries").alias("_vector"))
        .select(*gs, "class_no", "class_new", "mass", "_vector.*"),
        "posted_vectors",
    )
    return PostingIndex(members, packed, LOSSY_LEAST * (1 - LOSSY_UNPOSTED) if lossy else 1 - UNPOSTED_SHARE)


def similar_classes(
    weights: DataFrame,
    t: float,
    groups: Sequence[str] = (),
    heuristic: bool = False,
    new: DataFrame | None = None,
    lossy: bool = False,
) -> SimilarClasses:
    """The join at ``t`` between classes of equal vectors; ``heuristic`` adds the length rule.

    With ``new`` (``doc_id``), classes without a new document are not compared with each other.
    """
    return join_index(posting_index(weights, t, groups, new, lossy), t, groups, heuristic)


def join_index(index: PostingIndex, t: float, groups: Sequence[str] = (), heuristic: bool = False) -> SimilarClasses:
    """``similar_classes`` from an index."""
    pairs = similar_vectors(index.packed, t, index.least_share * t - 2 * SLACK, groups, heuristic)
    return SimilarClasses(index.members, pairs)


def posting_join(
    weights: DataFrame, t: float, groups: Sequence[str] = (), heuristic: bool = False, lossy: bool = False
) -> DataFrame:
    """``groups, doc_a, doc_b, similarity`` for every pair of documents that reaches ``t``, or most if ``lossy``."""
    return document_pairs(similar_classes(weights, t, groups, heuristic, lossy=lossy), t, groups)


def document_pairs(found: SimilarClasses, t: float, groups: Sequence[str] = ()) -> DataFrame:
    """``groups, doc_a, doc_b, similarity``: the pairs of documents behind pairs of classes, and the copies' pairs."""
    gs = list(groups)
    ids = found.members.select(*gs, "class_no", "doc_id")
    across = (
        found.pairs.join(ids.withColumnsRenamed({"class_no": "class_a", "doc_id": "doc_id_a"}), [*gs, "class_a"])
        .join(ids.withColumnsRenamed({"class_no": "class_b", "doc_id": "doc_id_b"}), [*gs, "class_b"])
        .select(*gs, "doc_id_a", "doc_id_b", "similarity")
    )
    copies = found.members.where(F.col("class_size") > 1).select(*gs, "class_no", "doc_id", "norm2", "class_size")
    inside = (
        pairs_within(copies, [*gs, "class_no"], "doc_id", F.col("class_size"))
        .where(F.round("norm2_a", 9) >= F.lit(t))
        .select(*gs, "doc_id_a", "doc_id_b", F.col("norm2_a").alias("similarity"))
    )
    return across.unionByName(inside).select(
        *gs,
        F.least("doc_id_a", "doc_id_b").alias("doc_a"),
        F.greatest("doc_id_a", "doc_id_b").alias("doc_b"),
        "similarity",
    )


def similarity_links(weights: DataFrame, t: float) -> DataFrame:
    """``doc_a, doc_b``: links that connect the same documents as all pairs at ``t`` do.

    Copies are linked to the first of them only, so ``n`` copies give ``n - 1``
    links and not the square.
    """
    found = similar_classes(weights, t)
    firsts = found.members.where(F.col("doc_id") == F.col("first_id")).select("class_no", "first_id")
    across = (
        found.pairs.join(firsts.toDF("class_a", "doc_a"), "class_a")
        .join(firsts.toDF("class_b", "doc_b"), "class_b")
        .select("doc_a", "doc_b")
    )
    copies = found.members.where((F.col("doc_id") != F.col("first_id")) & (F.round("norm2", 9) >= F.lit(t)))
    return across.unionByName(copies.select(F.col("first_id").alias("doc_a"), F.col("doc_id").alias("doc_b")))


def new_document_matches(weights: DataFrame, new: DataFrame, t: float) -> DataFrame:
    """``new_doc, match_doc, match_is_new, similarity``: every pair at ``t`` with a document of ``new``.

    Two new documents that match give two rows. Old documents are not compared
    with each other.
    """
    found = similar_classes(weights, t, new=new)
    ids = found.members.select("class_no", "doc_id", "new")
    ways = F.array(F.struct("class_a", "class_b"), F.struct(F.col("class_b").alias("class_a"), F.col("class_a").alias("class_b")))
    both_ways = found.pairs.select(F.inline(ways), "similarity")
    across = (
        both_ways.join(ids.where("new").select(F.col("class_no").alias("class_a"), F.col("doc_id").alias("new_doc")), "class_a")
        .join(ids.toDF("class_b", "match_doc", "match_is_new"), "class_b")
        .select("new_doc", "match_doc", "match_is_new", "similarity")
    )
    copies = found.members.where((F.col("class_size") > 1) & F.col("class_new") & (F.round("norm2", 9) >= F.lit(t)))
    inside = pairs_with(
        F.col("new"), copies.select("class_no", "doc_id", "new", "norm2", "class_size"), ["class_no"], "doc_id", F.col("class_size")
    )
    one_way = inside.select(
        F.col("doc_id_a").alias("new_doc"), F.col("doc_id_b").alias("match_doc"), F.col("new_b").alias("match_is_new"),
        F.col("norm2_a").alias("similarity"),
    )
    other_way = inside.where("new_b").select(
        F.col("doc_id_b").alias("new_doc"), F.col("doc_id_a").alias("match_doc"), F.lit(True).alias("match_is_new"),
        F.col("norm2_a").alias("similarity"),
    )
    return across.unionByName(one_way).unionByName(other_way)
