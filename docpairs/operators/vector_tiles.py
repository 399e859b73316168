"""Scores of sparse vectors against each other, in tiles: pairs that fall short never leave the task.

Vectors are dealt into blocks, and each two blocks meet in one task, which adds up
the products of their posted terms with NumPy. Pairs that get ``least`` from posted
terms are scored in full on the spot. What is shuffled is the vectors, once for each
block, packed into one row each; what is written is the pairs that reach the threshold.
Pairs sharing a term are many more, however rare the terms are: their number grows with
the square of the corpus, so they are never rows of a table.

A block holds about ``BLOCK_TERMS`` terms, so the memory of a task does not grow with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_TERMS = 9_000_000  # a task with two such blocks takes about 1.3 GB
SPREAD_TERMS = 100_000  # vectors with fewer terms in all are not spread over the cluster
CELLS = 4_000_000  # scores, or products, that are held at once
ROWS = 128  # vectors of the left block that are scored at once, at most
SLACK = 1e-8


class _Block:
    """Vectors one after the other: those of row ``i`` lie from ``begins[i]`` to ``begins[i + 1]``."""

    def __init__(self, table: pa.Table, term: np.ndarray):
        lengths = pc.list_value_length(table["terms"]).to_numpy()
        self.ids = table["class_no"].to_numpy()
        self.mass = table["mass"].to_numpy() if "mass" in table.column_names else None
        self.begins = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        self.row = np.repeat(np.arange(len(lengths)), lengths)
        self.term = term
        self.weight = pc.list_flatten(table["weights"]).to_numpy()
        self.posted = pc.list_flatten(table["posted"]).to_numpy()


def _spans(begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``begins[i]`` up to ``begins[i] + lengths[i]``, for one ``i`` after the other."""
    return np.arange(lengths.sum()) + np.repeat(begins - np.cumsum(lengths) + lengths, lengths)


def _portions(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of ``sizes`` that add up to ``CELLS`` at most, or hold one item."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + CELLS, side="right"))
        yield slice(start, stop := max(stop, start + 1))
        start = stop


def _full_scores(left: _Block, right: _Block, i: np.ndarray, j: np.ndarray, n_terms: int) -> np.ndarray:
    """The dot products of the left rows ``i``, which are close together, with the right rows ``j``."""
    first, last = i.min(), i.max() + 1
    part = slice(left.begins[first], left.begins[last])
    terms, place = np.unique(left.term[part], return_inverse=True)
    places = np.full(n_terms, len(terms))  # terms that no left row has meet zeros
    places[terms] = np.arange(len(terms))
    width = len(terms) + 1
    table = np.bincount((left.row[part] - first) * width + place, left.weight[part], (last - first) * width)
    lengths = np.diff(right.begins)[j]
    scores = np.empty(len(i))
    for some in _portions(lengths):
        at, n = _spans(right.begins[j[some]], lengths[some]), lengths[some]
        products = table[np.repeat((i[some] - first) * width, n) + places[right.term[at]]] * right.weight[at]
        scores[some] = np.bincount(np.repeat(np.arange(len(n)), n), products, len(n))
    return scores


class _Postings:
    """The chosen entries of a block in the order of their terms, to be multiplied with rows of another block."""

    def __init__(self, block: _Block, chosen: np.ndarray, n_terms: int):
        chosen = chosen[np.argsort(block.term[chosen], kind="stable")]
        self.row, self.weight, self.n = block.row[chosen], block.weight[chosen], len(block.ids)
        self.counts = np.bincount(block.term[chosen], minlength=n_terms)
        self.begins = np.cumsum(self.counts) - self.counts

    def scores(self, left: _Block, first: int, last: int, entries: np.ndarray) -> np.ndarray:
        """The sums of products of ``entries`` of the left rows from ``first`` up to ``last``, row after row."""
        scores = np.zeros((last - first) * self.n)
        sizes = self.counts[left.term[entries]]
        for some in _portions(sizes):
            own, times = entries[some], sizes[some]
            at = _spans(self.begins[left.term[own]], times)
            cells = np.repeat((left.row[own] - first) * self.n, times) + self.row[at]
            scores += np.bincount(cells, np.repeat(left.weight[own], times) * self.weight[at], len(scores))
        return scores


def _similar(left: _Block, right: _Block, n_terms: int, t: float, least: float) -> Iterator[tuple]:
    """``i, j, similarity`` of rows that reach ``t``, from few left rows at a time.

    Once the pairs found with posted terms take more products than all terms together, all terms are added up at once.
    """
    posted, every = _Postings(right, np.flatnonzero(right.posted), n_terms), None
    n, step = len(right.ids), min(ROWS, max(1, CELLS // len(right.ids)))
    counts, mean_terms = np.bincount(right.term, minlength=n_terms), len(right.term) / n
    for first in range(0, len(left.ids), step):
        last = min(first + step, len(left.ids))
        mine = np.arange(left.begins[first], left.begins[last])
        if every is None:
            likely = np.flatnonzero(posted.scores(left, first, last, mine[left.posted[mine]]) >= least)
            if len(likely) * mean_terms > counts[left.term[mine]].sum():
                every = _Postings(right, np.arange(len(right.term)), n_terms)
        if every is not None:
            scores = every.scores(left, first, last, mine)
            likely = np.flatnonzero(scores >= t - SLACK)
        i, j = first + likely // n, likely % n
        keep = i < j if left is right else np.ones(len(i), dtype=bool)
        if left.mass is not None:
            a, b = left.mass[i], right.mass[j]
            keep &= np.abs(a - b) < np.maximum(a, b) / 2
        i, j, likely = i[keep], j[keep], likely[keep]
        if len(i):
            similarity = _full_scores(left, right, i, j, n_terms) if every is None else scores[likely]
            reached = similarity >= t - SLACK
            yield i[reached], j[reached], similarity[reached]


def _tile(table: pa.Table, groups: Sequence[str], t: float, least: float) -> pa.Table:
    pair = [("class_a", pa.int64()), ("class_b", pa.int64()), ("similarity", pa.float64())]
    schema = pa.schema([*(table.schema.field(g) for g in groups), *pair])
    block = table["_block"].to_numpy()
    ends = table["_i"][0].as_py(), table["_j"][0].as_py()
    sides = [table.filter(pa.array(block == end)) for end in dict.fromkeys(ends)]
    if len(set(ends)) > len([s for s in sides if s.num_rows]):
        return schema.empty_table()
    terms = [pc.list_flatten(s["terms"]).to_numpy() for s in sides]
    codes, distinct = pd.factorize(np.concatenate(terms))
    blocks = [_Block(s, c) for s, c in zip(sides, np.split(codes, [len(terms[0])]))]
    found = list(_similar(blocks[0], blocks[-1], len(distinct), t, least))
    if not found:
        return schema.empty_table()
    i, j, similarity = (np.concatenate(x) for x in zip(*found))
    a, b = blocks[0].ids[i], blocks[-1].ids[j]
    same = [pa.repeat(table[g][0], len(a)) for g in groups]
    return pa.table([*same, np.minimum(a, b), np.maximum(a, b), similarity], schema=schema)


def _blocks(vectors: DataFrame, groups: Sequence[str]) -> tuple[int, int]:
    """The numbers of blocks of new and of old vectors: bounded memory, and tiles for the whole cluster."""
    size = F.size("terms")
    sizes = vectors.groupBy(*groups).agg(
        F.sum(F.when(F.col("class_new"), size)).alias("new"), F.sum(F.when(~F.col("class_new"), size)).alias("old")
    )
    new, old = sizes.agg(F.max("new"), F.max("old")).first()
    new, old = new or 0, old or 0
    tiles = 2 * vectors.sparkSession.sparkContext.defaultParallelism if new + old > SPREAD_TERMS else 1
    for_old = max(math.ceil(old / BLOCK_TERMS), tiles) if old else 0
    for_new = max(math.ceil(new / BLOCK_TERMS), 1 if old else math.ceil((math.sqrt(8 * tiles + 1) - 1) / 2))
    return for_new, for_old


def similar_vectors(
    vectors: DataFrame, t: float, least: float, groups: Sequence[str] = (), heuristic: bool = False
) -> DataFrame:
    """``groups, class_a, class_b, similarity``: pairs that reach ``t``, and ``least`` with posted terms alone.

    ``vectors``: ``groups, class_no, class_new, mass, terms, weights, posted``, the last three lists of equal
    length. Two vectors of which neither is new are not compared. With ``heuristic``, pairs whose masses lie
    apart by half the larger one or more are left out.
    """
    gs = list(groups)
    new, old = _blocks(vectors, gs)
    dealt = lambda n: F.pmod(F.xxhash64("class_no"), F.lit(max(n, 1))).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("class_new"), F.lit(new + old - 1)).otherwise(F.lit(new - 1)))
    tiles = (
        (vectors if heuristic else vectors.drop("mass"))
        .withColumn("_block", F.when(F.col("class_new"), dealt(new)).otherwise(dealt(old) + F.lit(new)))
        .withColumn("_other", F.explode(others))
        .withColumns({"_i": F.least("_block", "_other"), "_j": F.greatest("_block", "_other")})
        .drop("_other", "class_new")
        .repartition(new * (new + 1) + 2 * new * old, *gs, "_i", "_j")
    )
    kinds = [f"{g} {vectors.schema[g].dataType.simpleString()}" for g in gs]
    result = ", ".join([*kinds, "class_a long", "class_b long", "similarity double"])
    found = tiles.groupBy(*gs, "_i", "_j").applyInArrow(lambda table: _tile(table, gs, t, least), result)
    return found.where(F.round("similarity", 9) >= F.lit(t))
