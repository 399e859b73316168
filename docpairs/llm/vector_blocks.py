"""Exact scores between queries and rows, block by block.

Components are whole numbers, so scores are exact and ties are real. Queries and
rows that belong together carry the same key; both are cut into blocks, and each
two blocks of a key meet in a task of their own. No key, however frequent, makes
a task larger, and only a few best rows of every block pair are passed on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUERY_BLOCK = 1 << 14
ROW_BLOCK = 1 << 15
SCORES = 1 << 22  # scores held at a time
LOWEST = np.iinfo(np.int64).min  # below every score


def whole_components(vector: Column, scale: float = 1.0) -> Column:
    """``floor(scale * x)`` of every component, packed as 32-bit numbers.

    Null for vectors that are null or hold a null or non-finite component, and for
    those whose squared length reaches 2**62, as a bigint could not hold their scores.
    """

    @F.pandas_udf("binary")
    def pack(vectors: pd.Series) -> pd.Series:
        packed = []
        for vector in vectors:
            whole = None if vector is None else np.floor(scale * np.asarray(vector, dtype=float))
            with np.errstate(over="ignore", invalid="ignore"):
                fits = whole is not None and whole @ whole < 2.0**62
            packed.append(whole.astype("<i4").tobytes() if fits else None)
        return pd.Series(packed, dtype=object)

    return pack(vector)


def matrix(packed: list[bytes]) -> np.ndarray:
    """One row per packed vector; components that shorter vectors lack are 0."""
    width = max(map(len, packed), default=0)
    return np.frombuffer(b"".join(v.ljust(width, b"\0") for v in packed), dtype="<i4").reshape(len(packed), width // 4)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``a`` with all rows of ``b``."""
    width = min(a.shape[1], b.shape[1])
    a, b = (m[:, :width].astype(float) for m in (a, b))
    longest = [np.einsum("ij,ij->i", m, m).max(initial=0) for m in (a, b)]
    if longest[0] * longest[1] < 2.0**104:
        return a @ b.T
    return a.astype(np.int64) @ b.astype(np.int64).T


def scored(queries: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Scores of all queries with the next few rows, and the number of the first of these."""
    step = max(1, SCORES // max(1, len(queries)))
    for begin in range(0, len(rows), step):
        yield begin, products(queries, rows[begin : begin + step])


def keep_best(found: list[np.ndarray], k: int) -> list[np.ndarray]:
    """Of ``owner, row, score`` the ``k`` highest scores of every owner, ties to the smaller row; sorted that way."""
    owner, row, score = found
    order = np.lexsort((row, -score, owner))
    owner = owner[order]
    first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]][: len(owner)])
    rank = np.arange(len(owner)) - np.repeat(first, np.diff(np.r_[first, len(owner)]))
    order = order[rank < k]
    return [x[order] for x in found]


def raise_floors(floors: np.ndarray, best: list[np.ndarray], k: int) -> None:
    """Lets only scores above the ``k``-th pass for owners that already have ``k`` rows, which come first in ties."""
    owner, _, score = best
    full = np.flatnonzero(owner[k - 1 :] == owner[: len(owner) - k + 1]) + k - 1
    floors[owner[full]] = np.maximum(floors[owner[full]], score[full])


def best_rows(
    queries: np.ndarray, rows: np.ndarray, k: int, allowed: Callable[[int, int], np.ndarray], floors: np.ndarray
) -> list[np.ndarray]:
    """``query, row, score`` of each query's ``k`` best rows among those ``allowed``.

    ``allowed(begin, end)`` says which queries may have which of these rows. Only
    scores above the whole numbers ``floors`` are of interest.
    """
    floors = floors.copy()
    best = [np.empty(0, dtype=np.int64)] * 3
    for begin, scores in scored(queries, rows):
        passing = allowed(begin, begin + scores.shape[1]) & (scores > floors[:, None])
        if scores.shape[1] > k:
            # Nothing below a query's k-th best score of this part can stay.
            hopeful = np.where(passing, scores, LOWEST)
            passing &= hopeful >= np.partition(hopeful, -k, axis=1)[:, -k, None]
        query, row = np.nonzero(passing)
        if len(query):
            new = [query, row + begin, scores[query, row].astype(np.int64)]
            best = keep_best([np.concatenate(pair) for pair in zip(best, new)], k)
            raise_floors(floors, best, k)
    return best


def in_blocks(
    queries: DataFrame, rows: DataFrame, key: str, solve: Callable[[pa.Table, pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Calls ``solve(queries, rows)`` so that every query meets every row with its ``key`` exactly once.

    Both sides have a stored ``item`` that tells their rows apart. The keys are whole
    numbers, at most a few hundred. A call gets about ``QUERY_BLOCK`` queries and ``ROW_BLOCK`` rows.
    """

    def blocks(side: DataFrame, size: int) -> dict[int, int]:
        return {r[key]: -(-r["count"] // size) for r in side.groupBy(key).count().collect()}

    query_blocks, row_blocks = blocks(queries, QUERY_BLOCK), blocks(rows, ROW_BLOCK)
    shared = sorted(query_blocks.keys() & row_blocks.keys())
    if not shared:
        return queries.sparkSession.createDataFrame([], schema)
    tasks = sum(query_blocks[g] * row_blocks[g] for g in shared)

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        counts = {"query_block": query_blocks, "row_block": row_blocks}
        of_own, of_other = (F.create_map(*(F.lit(x) for g in shared for x in (g, counts[name][g])))[F.col(key)] for name in (own, other))
        place = F.pmod(F.xxhash64("item"), of_own).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), of_other - 1)).alias(other)
        # Both sides may come from one table: new column ids keep them apart.
        return side.where(of_own.isNotNull()).select(*(F.col(c).alias(c) for c in side.columns), place, copies)

    meeting = [key, "query_block", "row_block"]
    left = dealt(queries, "query_block", "row_block").repartition(tasks, *meeting)
    right = dealt(rows, "row_block", "query_block").repartition(tasks, *meeting)

    def meet(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return solve(queries, rows)

    return left.groupBy(*meeting).cogroup(right.groupBy(*meeting)).applyInArrow(meet, schema)
