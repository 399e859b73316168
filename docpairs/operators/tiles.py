"""Exact all-pairs cosine by document tiles.

Documents are hashed into ``B`` blocks of about ``BLOCK_WEIGHTS`` weights at most. The
vectors of block ``i`` are sent to the ``B`` tiles ``(min(i, j), max(i, j))``, so every
unordered pair of documents meets in exactly one tile, and each tile is one group of
``groupBy(tile).applyInPandas``. A vector is packed into one row, with numbers in the
place of terms: what is shuffled is ``B`` times these rows.

A task cuts its two blocks into portions and compares two portions at a time with NumPy:

* terms that are frequent in both go through a dense matrix product
  (BLAS), in term chunks of bounded memory;
* the remaining terms are expanded to their cross postings and scatter-added
  with ``bincount``, in chunks of bounded size.

Results leave the task portion by portion, so its memory does not grow with the number of pairs.
Work is quadratic in the documents of a group. This suits results that need every
pair; joins at a threshold are the business of ``docpairs.operators.posting_join``.

Modes:

``pairs``   ``doc_a < doc_b`` and similarity for every pair with similarity at
            least ``t_min - 1e-9`` (or above zero when ``t_min`` is 0).
``topk``    for every document, its ``k`` best neighbours inside the tile, in both
            directions; the global top ``k`` is a per-document window over the
            union of tiles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpairs.operators.vectors import VOCABULARY_BROADCAST_ROWS
from docpairs.session import broadcast_if_small, stored

BLOCK_WEIGHTS = 6_000_000  # weights of a block, of which a task holds two
PORTION_DOCS = 2500  # documents that are compared with as many others at once
PORTION_WEIGHTS = 400_000
DENSE_FRACTION = 0.004
DENSE_CELLS = 8_000_000
SPARSE_CHUNK = 4_000_000
SLACK = 1e-9


class _Block:
    """Postings of some documents: per posting the document's place, term code and weight."""

    def __init__(self, docs: pd.DataFrame, term_codes: np.ndarray, first: int):
        self.ids, self.n, self.first = docs["doc_id"].to_numpy(dtype=object), len(docs), first
        self.doc = np.repeat(np.arange(self.n), docs["_terms"].map(len))
        self.term = term_codes
        self.weight = np.concatenate(docs["_weights"].to_list())
        self.mass = docs["mass"].to_numpy()


def _products(left: _Block, right: _Block, n_terms: int) -> np.ndarray:
    """Dense ``left.n x right.n`` matrix of dot products."""
    result = np.zeros((left.n, right.n))
    cl = np.bincount(left.term, minlength=n_terms).astype(np.float64)
    cr = np.bincount(right.term, minlength=n_terms).astype(np.float64)
    cross = cl * cr
    dense = cross >= max(DENSE_FRACTION * left.n * right.n, 1.0)
    dense_terms = np.flatnonzero(dense)
    if len(dense_terms):
        chunk = max(1, DENSE_CELLS // max(left.n, right.n))
        local = np.full(n_terms, -1, dtype=np.int64)
        for start in range(0, len(dense_terms), chunk):
            part = dense_terms[start : start + chunk]
            local[:] = -1
            local[part] = np.arange(len(part))
            a = np.zeros((left.n, len(part)))
            b = np.zeros((right.n, len(part)))
            sel = local[left.term] >= 0
            a[left.doc[sel], local[left.term[sel]]] = left.weight[sel]
            sel = local[right.term] >= 0
            b[right.doc[sel], local[right.term[sel]]] = right.weight[sel]
            result += a @ b.T
    sparse = (cross > 0) & ~dense
    if sparse.any():
        order = np.argsort(right.term, kind="stable")
        starts = np.zeros(n_terms, dtype=np.int64)
        starts[1:] = np.cumsum(np.bincount(right.term, minlength=n_terms))[:-1]
        sel = sparse[left.term]
        lt, ld, lw = left.term[sel], left.doc[sel], left.weight[sel]
        reps = cr[lt].astype(np.int64)
        ends = np.cumsum(reps)
        flat_result = result.reshape(-1)
        begin = 0
        while begin < len(lt):
            limit = (ends[begin - 1] if begin else 0) + SPARSE_CHUNK
            stop = max(begin + 1, int(np.searchsorted(ends, limit, side="right")))
            r = reps[begin:stop]
            total = int(r.sum())
            src = np.repeat(np.arange(begin, stop), r)
            within = np.arange(total) - np.repeat(np.cumsum(r) - r, r)
            pos = order[starts[lt[src]] + within]
            flat = ld[src] * right.n + right.doc[pos]
            flat_result += np.bincount(flat, weights=lw[src] * right.weight[pos], minlength=left.n * right.n)
            begin = stop
    return result


def _length_rule(ma: np.ndarray, mb: np.ndarray) -> np.ndarray:
    """True where the length heuristic keeps a pair."""
    return ~(np.abs(ma - mb) >= np.maximum(ma, mb) / 2)


def _portions(docs: pd.DataFrame, term_codes: np.ndarray, first: int) -> list[_Block]:
    """``docs`` cut into blocks that are small enough to be compared at once; ``first`` is the first document's number."""
    ends, blocks, start = np.append(0, np.cumsum(docs["_terms"].map(len))), [], 0
    while start < len(docs):
        fitting = int(np.searchsorted(ends, ends[start] + PORTION_WEIGHTS, side="right")) - 1
        stop = min(max(fitting, start + 1), start + PORTION_DOCS, len(docs))
        blocks.append(_Block(docs.iloc[start:stop], term_codes[ends[start] : ends[stop]], first + start))
        start = stop
    return blocks


def _compared(tile: pd.DataFrame) -> Iterator[tuple[_Block, _Block, np.ndarray]]:
    """Every two portions of the tile that have pairs to find, with their products; a portion meets itself too.

    Documents are numbered as they stand in ``tile``, which is sorted by ``_blk``.
    """
    codes, terms = pd.factorize(np.concatenate(tile["_terms"].to_list()))
    n_left = int((tile["_blk"] == tile["_ti"]).sum())
    cut = int(tile["_terms"].iloc[:n_left].map(len).sum())
    left = _portions(tile.iloc[:n_left], codes[:cut], 0)
    right = _portions(tile.iloc[n_left:], codes[cut:], n_left)
    same = tile["_ti"].iat[0] == tile["_tj"].iat[0]
    for i, a in enumerate(left):
        for b in left[i:] if same else right:
            yield a, b, _products(a, b, len(terms))


def _pairs_kernel(tile: pd.DataFrame, groups: Sequence[str], t_min: float, heuristic: bool) -> Iterator[pd.DataFrame]:
    for left, right, sims in _compared(tile):
        mask = sims > 0 if t_min <= 0 else sims >= t_min - SLACK
        if left is right:
            mask = np.triu(mask, k=1)
        i, j = np.nonzero(mask)
        if heuristic and len(i):
            keep = _length_rule(left.mass[i], right.mass[j])
            i, j = i[keep], j[keep]
        a, b = left.ids[i], right.ids[j]
        swap = a > b
        same = {g: tile[g].iat[0] for g in groups}
        found = {"doc_a": np.where(swap, b, a), "doc_b": np.where(swap, a, b), "similarity": sims[i, j]}
        yield pd.DataFrame(same | found, index=range(len(i)))


class _Best:
    """The ``k`` best neighbours that each document of a tile has met so far, best first, ties by ``order``."""

    def __init__(self, n: int, k: int, order: np.ndarray):
        self.k, self.order = k, order
        self.least = np.full(n, np.finfo(float).tiny)  # a neighbour that scores less is none of the k best
        self.found: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def add(self, block: _Block, others: _Block, sims: np.ndarray) -> None:
        least = self.least[block.first : block.first + block.n]
        if others.n > self.k and np.count_nonzero(sims >= least[:, None]) > 4 * self.k * block.n:
            kth = np.partition(sims, others.n - self.k, axis=1)[:, others.n - self.k]
            np.maximum(least, kth - SLACK, out=least)
        i, j = np.nonzero(sims >= least[:, None])
        new = i, j + others.first, sims[i, j]
        before = self.found.get(block.first, tuple(x[:0] for x in new))
        doc, other, score = map(np.concatenate, zip(before, new))
        best_first = np.lexsort((self.order[other], -np.round(score, 9), doc))
        doc, other, score = doc[best_first], other[best_first], score[best_first]
        counts = np.bincount(doc, minlength=block.n)
        begins = np.cumsum(counts) - counts
        full = np.flatnonzero(counts >= self.k)
        least[full] = np.maximum(least[full], score[begins[full] + self.k - 1] - SLACK)
        keep = np.arange(len(doc)) - begins[doc] < self.k
        self.found[block.first] = doc[keep], other[keep], score[keep]


def _topk_kernel(tile: pd.DataFrame, groups: Sequence[str], k: int) -> Iterator[pd.DataFrame]:
    ids = tile["doc_id"].to_numpy(dtype=object)
    order = np.empty(len(ids), dtype=np.int64)
    order[np.argsort(ids)] = np.arange(len(ids))
    best = _Best(len(ids), k, order)
    for left, right, sims in _compared(tile):
        if left is right:
            np.fill_diagonal(sims, 0.0)
        else:
            best.add(right, left, sims.T)
        best.add(left, right, sims)
    for first, (doc, other, score) in best.found.items():
        same = {g: tile[g].iat[0] for g in groups}
        found = {"doc_id": ids[first + doc], "neighbor_id": ids[other], "similarity": score}
        yield pd.DataFrame(same | found, index=range(len(doc)))


def choose_blocks(weights: DataFrame, groups: Sequence[str] = ()) -> int:
    """Number of document blocks: bounded task memory and enough tiles for the cluster."""
    stats = (
        weights.groupBy(*groups)
        .agg(F.countDistinct("doc_id").alias("docs"), F.count(F.lit(1)).alias("rows"))
        .agg(F.max("docs").alias("docs"), F.max("rows").alias("rows"), F.count(F.lit(1)).alias("groups"))
        .first()
    )
    if stats is None or stats["docs"] is None:
        return 1
    docs, rows, n_groups = stats["docs"], stats["rows"], max(stats["groups"], 1)
    parallelism = weights.sparkSession.sparkContext.defaultParallelism
    wanted_tiles = max(1, math.ceil(2 * parallelism / n_groups))
    by_parallelism = math.ceil((math.sqrt(8 * wanted_tiles + 1) - 1) / 2)
    return max(1, min(max(math.ceil(rows / BLOCK_WEIGHTS), by_parallelism), max(docs, 1)))


def _tiled(weights: DataFrame, groups: Sequence[str], blocks: int) -> DataFrame:
    """One row for each document and tile: ``groups, doc_id, mass, _terms, _weights, _blk, _ti, _tj``."""
    terms = stored(
        weights.groupBy("term").agg(F.count(F.lit(1)).alias("_df")).withColumn("_no", F.monotonically_increasing_id()),
        "tile_terms",
    )
    shared = F.when(F.col("_df") > 1, F.struct("_no", "weight"))  # other terms are in no product
    packed = (
        weights.join(broadcast_if_small(terms, VOCABULARY_BROADCAST_ROWS), "term")
        .groupBy(*groups, "doc_id")
        .agg(F.sum("weight").alias("mass"), F.collect_list(shared).alias("_entries"))
        .where(F.size("_entries") > 0)
        .select(*groups, "doc_id", "mass", F.col("_entries._no").alias("_terms"), F.col("_entries.weight").alias("_weights"))
        .withColumn("_blk", F.pmod(F.xxhash64(F.col("doc_id")), F.lit(blocks)).cast("int"))
    )
    ends = {"_ti": F.least("_blk", "_other"), "_tj": F.greatest("_blk", "_other")}
    tiles = packed.withColumn("_other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns(ends).drop("_other")
    return tiles.repartition(blocks * (blocks + 1), *groups, "_ti", "_tj")


def _in_tiles(weights: DataFrame, groups: Sequence[str], blocks: int | None, kernel, result: str) -> DataFrame:
    """The rows that ``kernel`` yields for each tile."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from kernel(pd.concat(batches, ignore_index=True).sort_values("_blk", kind="stable", ignore_index=True))

    tiles = _tiled(weights, groups, blocks or choose_blocks(weights, groups))
    return tiles.groupBy(*groups, "_ti", "_tj").applyInPandas(run, _schema(groups, weights, result))


def _schema(groups: Sequence[str], weights: DataFrame, body: str) -> str:
    fields = [f"{g} {weights.schema[g].dataType.simpleString()}" for g in groups]
    return ", ".join(fields + [body])


def tile_pairs(
    weights: DataFrame,
    t_min: float,
    groups: Sequence[str] = (),
    heuristic: bool = False,
    blocks: int | None = None,
) -> DataFrame:
    """``groups, doc_a, doc_b, similarity`` for pairs with similarity >= ``t_min`` (minus slack).

    With ``t_min == 0`` every pair sharing a term is returned. With
    ``heuristic`` the length rule on document mass removes pairs.
    """
    gs = list(groups)
    kernel = lambda tile: _pairs_kernel(tile, gs, float(t_min), heuristic)
    return _in_tiles(weights, gs, blocks, kernel, "doc_a string, doc_b string, similarity double")


def tile_top_k(weights: DataFrame, k: int, groups: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """``groups, doc_id, neighbor_id, similarity``: each document's ``k`` best neighbours in every tile."""
    gs = list(groups)
    kernel = lambda tile: _topk_kernel(tile, gs, int(k))
    return _in_tiles(weights, gs, blocks, kernel, "doc_id string, neighbor_id string, similarity double")
