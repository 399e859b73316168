"""Periodic runs of words: passages that repeat the same few words over and over.

A run is a longest possible stretch in which words ``period`` apart are equal.
Two positions that far apart inside one have a long common extension, so runs
are found by asking for the extensions of (i, i + period) on a grid that is
coarser the longer the period: about n log n questions for n words.

Extensions are answered with a difference cover. Of every 13 positions, 4 are
sampled such that any two positions reach sampled ones together within 12 steps.
Only the suffixes that start at samples are sorted; a question compares words up
to the samples and reads the rest as a minimum over the sorted suffixes' common
prefixes.

Texts of one batch are searched together, each closed by a word of its own, which
no stretch can cross.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MODULUS = 13
COVER = (0, 1, 3, 9)  # every difference modulo 13 is one between two of these
MIN_LENGTH = 6
REPEATS = 4
BATCH_WORDS = 1 << 20  # words searched together; a longer text is searched alone
GRID_BLOCK = 1 << 20  # extensions asked for at a time


def _meeting_steps() -> np.ndarray:
    """``[i, j]``: the fewest steps after which i and j are both in the cover, modulo 13."""
    steps = np.zeros((MODULUS, MODULUS), dtype=np.int64)
    for i in range(MODULUS):
        for j in range(MODULUS):
            steps[i, j] = next(s for s in range(MODULUS) if (i + s) % MODULUS in COVER and (j + s) % MODULUS in COVER)
    return steps


_STEPS = _meeting_steps()
_PLACE = np.zeros(MODULUS, dtype=np.int64)
_PLACE[list(COVER)] = range(len(COVER))


class Extensions:
    """Answers how many words from position i on equal those from position j on.

    ``words`` holds one number per word. Its last word must be found nowhere else.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        periods = -(-n // MODULUS)
        # Every sampled position has all its words: the end is filled with numbers found nowhere else.
        self.words = np.concatenate([words, np.arange(-1, -2 * MODULUS - 1, -1)]).astype(np.int64)
        samples = (np.arange(periods)[:, None] * MODULUS + np.array(COVER)).ravel()
        ranks = self._sort(samples)
        self._order(samples, ranks)

    def _sort(self, samples: np.ndarray) -> list[np.ndarray]:
        """Ranks of the samples by their first 13, 26, 52, ... words, until all differ."""
        words = self.words - self.words.min()
        n_words = int(words.max()) + 1
        key, bound = np.zeros(len(samples), dtype=np.int64), 1
        for step in range(MODULUS):
            if bound * n_words >= 1 << 62:
                found, key = np.unique(key, return_inverse=True)
                bound = len(found)
            key, bound = key * n_words + words[samples + step], bound * n_words
        _, rank = np.unique(key, return_inverse=True)
        levels = [rank]
        ahead = len(COVER)  # a sample's place moves by this for every 13 words
        while rank.max() + 1 < len(rank):
            following = np.zeros_like(rank)
            following[:-ahead] = rank[ahead:] + 1
            _, rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)
            levels.append(rank)
            ahead *= 2
        return levels

    def _order(self, samples: np.ndarray, levels: list[np.ndarray]) -> None:
        """Keeps every sample's rank and a sparse table over the common prefixes of neighbours in order.

        A common prefix ends before the last word, which is unique, so there is always a sample behind it.
        """
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        left, right = order[:-1], order[1:]
        common = np.zeros(len(left), dtype=np.int64)
        for level in range(len(levels) - 2, -1, -1):
            same = levels[level][left] == levels[level][right]
            common += same * (MODULUS << level)
            left = left + same * (len(COVER) << level)
            right = right + same * (len(COVER) << level)
        rest, a, b = np.arange(len(left)), samples[left], samples[right]
        for step in range(MODULUS):
            rest = rest[self.words[a[rest] + step] == self.words[b[rest] + step]]
            common[rest] += 1
        self.table = [common]
        width = 1
        while 2 * width <= len(common):
            last = self.table[-1]
            self.table.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def _of_samples(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        a, b = (self.rank[p // MODULUS * len(COVER) + _PLACE[p % MODULUS]] for p in (i, j))
        low, high = np.minimum(a, b), np.maximum(a, b)
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(i), dtype=np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.table[k][low[at]], self.table[k][high[at] - (1 << k)])
        return found

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """For every pair of different positions the number of equal words from there on."""
        found = np.zeros(len(i), dtype=np.int64)
        alive = np.flatnonzero(self.words[i] == self.words[j])
        steps = _STEPS[i[alive] % MODULUS, j[alive] % MODULUS]
        found[alive] = steps
        step = 1
        while len(alive) and step < steps.max(initial=0):
            differs = (step < steps) & (self.words[i[alive] + step] != self.words[j[alive] + step])
            found[alive[differs]] = step
            alive, steps = alive[~differs], steps[~differs]
            step += 1
        if len(alive):
            found[alive] += self._of_samples(i[alive] + steps, j[alive] + steps)
        return found


def _grid(begins: np.ndarray, lengths: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods to ask for, text by text and period by period, in blocks.

    Words ``period`` apart are equal at ``repeats - 1`` periods of positions or more, so
    every ``repeats - 2`` periods one is asked for, which has a period or more ahead of it.
    """
    periods = lengths // repeats
    text = np.repeat(np.arange(len(lengths)), periods)
    period = np.arange(len(text)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    spacing = period * (repeats - 2)
    points = -(-(lengths[text] - period) // spacing)
    ends = np.cumsum(points)
    first = 0
    while first < len(text):
        last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + GRID_BLOCK, "right")))
        block = slice(first, last)
        n = points[block]
        number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        yield np.repeat(begins[text[block]], n) + number * np.repeat(spacing[block], n), np.repeat(period[block], n)
        first = last


def find_runs(
    texts: Sequence[np.ndarray], min_length: int = MIN_LENGTH, repeats: int = REPEATS
) -> list[np.ndarray]:
    """For every text (one non-negative number a word) an array of rows ``start, length, period``.

    A run has at least ``min_length`` words and ``repeats`` (3 or more) times its
    smallest period, and no neighbouring word continues it. Rows are in order of
    start, then period.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    begins = np.cumsum(lengths + 1) - lengths - 1
    if not lengths.sum():
        return [np.empty((0, 3), dtype=np.int64) for _ in texts]
    ends = [np.array([-2 * MODULUS - 1 - i]) for i in range(len(texts))]
    extensions = Extensions(np.concatenate([part for pair in zip(texts, ends) for part in pair]))
    found = [np.empty((0, 3), dtype=np.int64)]
    for position, period in _grid(begins, lengths, repeats):
        ahead = extensions.common(position, position + period)
        spacing = period * (repeats - 2)
        # Of the grid positions in one stretch only the first counts.
        again = np.zeros(len(position), dtype=bool)
        again[1:] = (ahead[:-1] >= spacing[:-1]) & (period[1:] == period[:-1]) & (position[1:] - position[:-1] == spacing[1:])
        hit = np.flatnonzero((ahead > period) & ~again)
        position, period, end = position[hit], period[hit], (position + ahead)[hit]
        # The stretch starts less than one grid step back; the place is found by halving.
        text_begin = begins[np.searchsorted(begins, position, "right") - 1]
        low, high = np.maximum(position - spacing[hit] + 1, text_begin), position.copy()
        while (low < high).any():
            middle = (low + high) // 2
            reaches = middle + extensions.common(middle, middle + period) >= position
            high = np.where(reaches, middle, high)
            low = np.where(reaches, low, np.minimum(middle + 1, high))
        length = end + period - high
        long_enough = length >= np.maximum(min_length, repeats * period)
        found.append(np.column_stack([high, length, period])[long_enough])
    runs = np.concatenate(found)
    # A multiple of a run's period finds the same stretch again.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    fresh = np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]
    runs = runs[fresh]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(begins, runs[:, 0], "right") - 1
    runs[:, 0] -= begins[text]
    return np.split(runs, np.searchsorted(text, np.arange(1, len(texts))))


def collapsed(words: Sequence[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, without those that a run holds after its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return b" ".join(map(words.__getitem__, kept.tolist()))


def _batches(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    batch, size = [], 0
    for text in texts:
        words = text.encode("utf-8", "surrogatepass").split()
        if batch and size + len(words) > BATCH_WORDS:
            yield batch
            batch, size = [], 0
        batch.append(words)
        size += len(words)
    if batch:
        yield batch


def periodic_runs(text: Column, min_length: int = MIN_LENGTH, repeats: int = REPEATS) -> Column:
    """A struct ``n_words, runs, collapsed`` for a column of texts.

    Words stand between ASCII white space and are numbered from 0. ``runs`` lists
    ``start, length, period`` of every run, by start, then period; ``collapsed`` is
    the text's words joined by single spaces, each run cut to its first period.
    Null counts as empty: no words, no runs, an empty ``collapsed``. The whole text
    is searched, whatever its length.
    """

    @F.pandas_udf("n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")
    def search(texts: pd.Series) -> pd.DataFrame:
        out = []
        for batch in _batches(texts):
            numbers: dict[bytes, int] = {}
            coded = [np.array([numbers.setdefault(w, len(numbers)) for w in words], dtype=np.int64) for words in batch]
            for words, runs in zip(batch, find_runs(coded, min_length, repeats)):
                rows = [{"start": s, "length": n, "period": p} for s, n, p in runs.tolist()]
                out.append((len(words), rows, collapsed(words, runs).decode("utf-8", "surrogatepass")))
        return pd.DataFrame(out, columns=["n_words", "runs", "collapsed"])

    return search(F.coalesce(text, F.lit("")))
