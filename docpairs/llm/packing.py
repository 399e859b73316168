"""Packing documents into as few training sequences as possible.

Documents become token pieces no longer than a sequence. Placing pieces in
sequences is bin packing, solved here by a grouping genetic algorithm: a
solution is a set of filled sequences, and crossover hands on whole sequences
rather than single placements. The best-filled sequences of one parent are put
into the other, sequences there that hold the same pieces are broken up, and
the pieces set free are placed again: first in exchange for smaller ones, where
that fills a sequence better, then by best fit.

Pieces are dealt into groups of bounded size. Several islands evolve each
group, every island in a task of its own, and hand their best solution to the
next island between epochs. Sequences that stay clearly below full are opened
again and packed together with those of other groups, so that what a group
leaves over does not add up.
"""

from __future__ import annotations

import base64
import math
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docpairs.session import stored

GROUP_PIECES = 4096  # expected pieces of a group; bounds a task's memory and work
ISLANDS = 2
EPOCHS = 2
POPULATION = 4
GENERATIONS = 3
EXCHANGED = 32  # pieces on each side that are tried in an exchange
WELL_FILLED = 0.995  # sequences below this share are packed again across groups

_SPLIT = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def rank_file_encoder(
    ranks_file: str, tokenizer_file: str, special: dict[str, int] | None = None
) -> Callable[[str], np.ndarray]:
    """An encoder for a byte-level rank file (one base64 token and its id per line).

    tiktoken cannot split texts with about a million spaces in a row. Those are
    encoded by the slower tokenizers library with ``tokenizer_file``, the same
    vocabulary in JSON.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_file, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    encoding = tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=special or {})
    tokenizer = None

    def encode(text: str) -> np.ndarray:
        nonlocal tokenizer
        try:
            return encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:
            tokenizer = tokenizer or Tokenizer.from_file(tokenizer_file)
            return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    return encode


def token_pieces(
    docs: DataFrame,
    make_encoder: Callable[[], Callable[[str], np.ndarray]],
    size: int = 2048,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, piece, start, length, ids``: each document's token ids, cut to sequences.

    A document is its ids followed by ``end_id``. Only documents longer than
    ``size`` are cut: the first piece takes what does not fill a whole sequence,
    every other piece is exactly ``size`` long. ``ids`` holds the piece's ids as
    unsigned little-endian 32-bit numbers. Null and empty texts are the end id
    alone; repeated rows give repeated pieces; other columns are ignored.
    """

    @F.pandas_udf("array<struct<piece: int, start: bigint, length: bigint, ids: binary>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = make_encoder()
        for texts in batches:
            rows = []
            for text in texts:
                ids = np.append(encode(text), end_id).astype("<u4")
                first = len(ids) % size or min(size, len(ids))
                edges = [0, *range(first, len(ids) + 1, size)]
                rows.append(
                    [
                        {"piece": i, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
                        for i, (a, b) in enumerate(zip(edges, edges[1:]))
                    ]
                )
            yield pd.Series(rows)

    pieces = docs.select(
        F.col(id_col).alias("id"), F.explode(cut(F.coalesce(F.col(text_col), F.lit("")))).alias("p")
    )
    return pieces.select(F.col("id").alias(id_col), "p.piece", "p.start", "p.length", "p.ids")


def _best_fit(sizes: np.ndarray, items: list[int], bins: list[list[int]], loads: list[int], capacity: int) -> None:
    """Place ``items``, longest first, each into the fullest bin that still holds it."""
    free = sorted((capacity - load, b) for b, load in enumerate(loads) if load < capacity)
    for item in sorted(items, key=lambda i: -sizes[i]):
        need = int(sizes[item])
        at = bisect_left(free, (need, -1))
        if at == len(free):
            bins.append([item])
            loads.append(need)
            room, b = capacity - need, len(bins) - 1
        else:
            room, b = free.pop(at)
            bins[b].append(item)
            loads[b] += need
            room -= need
        if room:
            insort(free, (room, b))


def _exchange(
    sizes: np.ndarray, items: list[int], bins: list[list[int]], loads: list[int], capacity: int, rng: np.random.Generator
) -> list[int]:
    """Fills bins better by exchanging one or two of their pieces for one or two of ``items``; returns those left over.

    Every bin with room is offered a random choice of ``EXCHANGED`` items. What comes out
    is smaller than what goes in, so the pieces left over get easier to place.
    """
    items = list(items)
    for b in rng.permutation(np.flatnonzero(np.asarray(loads) < capacity)):
        offered = rng.permutation(len(items))[:EXCHANGED]
        if not len(offered):
            break
        i, j = np.triu_indices(len(offered))
        ins = sizes[[items[x] for x in offered]]
        ins = np.where(i == j, ins[i], ins[i] + ins[j])
        order = np.argsort(ins, kind="stable")
        inside = rng.permutation(bins[b])[:EXCHANGED]
        u, v = np.triu_indices(len(inside))
        outs = np.where(u == v, sizes[inside[u]], sizes[inside[u]] + sizes[inside[v]])
        at = np.searchsorted(ins[order], outs + capacity - loads[b], side="right") - 1
        gains = np.where(at >= 0, ins[order[at]] - outs, 0)
        best = int(np.argmax(gains))
        if gains[best] <= 0:
            continue
        pair = order[at[best]]
        into = {int(offered[i[pair]]), int(offered[j[pair]])}
        out = {int(inside[u[best]]), int(inside[v[best]])}
        bins[b] = [x for x in bins[b] if x not in out] + [items[x] for x in into]
        loads[b] += int(gains[best])
        items = [x for n, x in enumerate(items) if n not in into] + sorted(out)
    return items


def _fitness(bins: list[list[int]], loads: list[int], capacity: int) -> tuple[int, float]:
    """Fewer bins first, then fuller ones: the mean square of fill rewards uneven loads."""
    return -len(bins), sum((x / capacity) ** 2 for x in loads)


def _cross(sizes, mother, father, capacity: int, rng: np.random.Generator):
    """A child with some of the father's best-filled bins inside the mother's solution."""
    father_bins, father_loads = father
    best = np.argsort([-x for x in father_loads], kind="stable")[: max(1, len(father_bins) // 2)]
    taken = [father_bins[b] for b in best if rng.random() < 0.5] or [father_bins[best[0]]]
    inside = {i for bin_ in taken for i in bin_}
    bins = [list(b) for b in taken]
    displaced = []
    for bin_ in mother[0]:
        if inside.isdisjoint(bin_):
            bins.append(list(bin_))
        else:
            displaced.extend(i for i in bin_ if i not in inside)
    loads = [int(sizes[b].sum()) for b in bins]
    _best_fit(sizes, _exchange(sizes, displaced, bins, loads, capacity, rng), bins, loads, capacity)
    return bins, loads


def _mutate(sizes, solution, capacity: int, rng: np.random.Generator):
    """Breaks up the emptiest bins and a few others, and places their pieces again."""
    bins, loads = solution
    opened = set(np.argsort(loads, kind="stable")[:2]) | set(rng.integers(0, len(bins), 3))
    kept = [list(b) for i, b in enumerate(bins) if i not in opened]
    kept_loads = [x for i, x in enumerate(loads) if i not in opened]
    displaced = _exchange(sizes, [i for b in opened for i in bins[b]], kept, kept_loads, capacity, rng)
    _best_fit(sizes, displaced, kept, kept_loads, capacity)
    return kept, kept_loads


def evolve(
    sizes: np.ndarray, capacity: int, seed: int, start: list[np.ndarray] = (), generations: int = GENERATIONS
) -> np.ndarray:
    """The bin number of each piece in the best packing found.

    The population starts from the packings in ``start`` (bin numbers per piece),
    filled up with best-fit packings of increasingly disturbed order. Later
    generations hold only different packings. Evolution ends early when the packing
    needs no more bins than the total size does.
    """
    rng = np.random.default_rng(seed)
    population = []
    for numbers in start:
        order = np.argsort(numbers, kind="stable")
        bins = [list(b) for b in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)]
        population.append((bins, [int(sizes[b].sum()) for b in bins]))
    while len(population) < POPULATION:
        bins, loads = [], []
        if population:  # a random share goes first, so that solutions differ
            early = rng.random(len(sizes)) < 0.1 * len(population)
            _best_fit(sizes, list(np.flatnonzero(early)), bins, loads, capacity)
            _best_fit(sizes, list(np.flatnonzero(~early)), bins, loads, capacity)
        else:
            _best_fit(sizes, list(range(len(sizes))), bins, loads, capacity)
        population.append((bins, loads))
        if len(bins) <= math.ceil(sizes.sum() / capacity):
            break
    rank = lambda s: _fitness(*s, capacity)
    for _ in range(generations):
        population.sort(key=rank, reverse=True)
        if len(population[0][0]) <= math.ceil(sizes.sum() / capacity):
            break
        mother, father = population[0], population[int(rng.integers(min(1, len(population) - 1), len(population)))]
        children = [_cross(sizes, mother, father, capacity, rng), _cross(sizes, father, mother, capacity, rng)]
        children.append(_mutate(sizes, children[0], capacity, rng))
        different = {frozenset(map(frozenset, bins)): (bins, loads) for bins, loads in [*population, *children]}
        population = sorted(different.values(), key=rank, reverse=True)[:POPULATION]
    best = max(population, key=rank)
    numbers = np.empty(len(sizes), dtype=np.int32)
    for b, items in enumerate(best[0]):
        numbers[items] = b
    return numbers


def _pack_groups(pieces: DataFrame, capacity: int, groups: int, seed: int) -> DataFrame:
    """``item, length, group, bin, load``: one packing of ``item, length`` in groups of bounded size."""
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64("item", F.lit(seed)), F.lit(groups)))
    problems = dealt.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("item", "length"))).alias("pieces"))
    islands = problems.select(
        "group",
        "pieces",
        F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))).alias("island"),
        F.array().cast("array<array<int>>").alias("elites"),
    )
    for epoch in range(EPOCHS):

        @F.pandas_udf("array<int>")
        def evolve_island(lengths: pd.Series, group: pd.Series, island: pd.Series, elites: pd.Series) -> pd.Series:
            return pd.Series(
                [
                    evolve(np.asarray(x, dtype=np.int64), capacity, hash((seed, epoch, int(g), int(i))) % 2**32, [np.asarray(e) for e in best])
                    for x, g, i, best in zip(lengths, group, island, elites)
                ]
            )

        evolved = islands.repartition("group", "island").withColumn(
            "bins", evolve_island("pieces.length", "group", "island", "elites")
        )
        if epoch < EPOCHS - 1:
            ring = Window.partitionBy("group").orderBy("island")
            arrived = F.coalesce(F.lag("bins").over(ring), F.last("bins").over(ring.rowsBetween(0, Window.unboundedFollowing)))
            islands = evolved.select("group", "pieces", "island", F.array("bins", arrived).alias("elites"))
    best = evolved.groupBy("group").agg(
        F.min_by(F.struct("pieces", "bins"), F.struct(F.array_max("bins"), "island")).alias("best")
    )
    placed = best.select("group", F.explode(F.arrays_zip("best.pieces", "best.bins")).alias("p")).select(
        F.col("p.pieces.item").alias("item"), F.col("p.pieces.length").alias("length"), "group", F.col("p.bins").alias("bin")
    )
    return placed.withColumn("load", F.sum("length").over(Window.partitionBy("group", "bin")))


def pack_pieces(pieces: DataFrame, capacity: int = 2048, length_col: str = "length", seed: int = 0) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each piece stands, gapless from 0.

    Every row is placed exactly once, repeated rows too. All columns are kept;
    columns named ``sequence_id`` or ``offset`` are replaced. A piece without
    length (null or 0) takes no room and gets a null place; one longer than
    ``capacity`` is an error.

    Pieces that fill a sequence need no search. The rest is packed in groups,
    then the sequences left clearly below full are packed again together.
    """
    given = [F.col(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = stored(
        pieces.select(
            F.struct(*given).alias("row"),
            F.coalesce(F.col(length_col), F.lit(0)).cast("bigint").alias("length"),
            F.monotonically_increasing_id().alias("item"),
        ),
        "pieces",
    )
    longest, open_pieces = rows.agg(
        F.coalesce(F.max("length"), F.lit(0)), F.count_if((F.col("length") > 0) & (F.col("length") < capacity))
    ).first()
    if longest > capacity:
        raise ValueError(f"a piece of length {longest} does not fit into sequences of {capacity}")
    sized = rows.select("item", "length")
    search = sized.where((F.col("length") > 0) & (F.col("length") < capacity))
    first = stored(_pack_groups(search, capacity, math.ceil(open_pieces / GROUP_PIECES) or 1, seed), "packed")
    loose = first.where(F.col("load") < int(WELL_FILLED * capacity))
    again = stored(
        _pack_groups(loose.select("item", "length"), capacity, math.ceil(loose.count() / GROUP_PIECES) or 1, seed + 1),
        "repacked",
    )
    full = sized.where(F.col("length") == capacity)
    placed = (
        first.where(F.col("load") >= int(WELL_FILLED * capacity))
        .select("item", "length", F.struct(F.lit(1).alias("part"), "group", "bin").alias("bin"))
        .unionByName(again.select("item", "length", F.struct(F.lit(2).alias("part"), "group", "bin").alias("bin")))
    )
    in_bin = Window.partitionBy("bin").orderBy(F.desc("length"), "item")
    places = placed.select(
        "item",
        F.first("item").over(in_bin).alias("sequence_id"),
        (F.sum("length").over(in_bin.rowsBetween(Window.unboundedPreceding, 0)) - F.col("length")).alias("offset"),
    ).unionByName(full.select("item", F.col("item").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")))
    return rows.join(places, "item", "left").select("row.*", "sequence_id", "offset")
