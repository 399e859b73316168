"""Document fingerprints by winnowing.

Every run of ``gram`` characters is hashed, and of every ``window`` consecutive
hashes the smallest is kept, the rightmost one among equals. Texts that share a
passage of at least ``gram + window - 1`` characters are sure to share a kept
hash, and the kept positions tell where the passage is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM = 20
WINDOW = 32
CHUNK = 1 << 20  # characters hashed at a time, so that memory does not follow the longest text

_BASE = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


class Winnower:
    """Selects (hash, position) pairs from texts."""

    def __init__(self, gram: int = GRAM, window: int = WINDOW):
        self.gram, self.window = gram, window
        self.up = self.down = np.empty(0, dtype=np.uint64)

    def _gram_hashes(self, codes: np.ndarray) -> np.ndarray:
        """32-bit hashes of all runs of ``gram`` characters: differences of one running sum."""
        n = len(codes)
        if n > len(self.up):
            size = 1 << (n - 1).bit_length()
            self.up, self.down = _powers(_BASE, size), _powers(_INVERSE, size)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum((codes + np.uint64(1)) * self.down[:n], dtype=np.uint64, out=sums[1:])
        h = (sums[self.gram :] - sums[: -self.gram]) * self.up[: n - self.gram + 1]
        h ^= h >> np.uint64(29)
        h *= np.uint64(0xBF58476D1CE4E5B9)
        return h >> np.uint64(32)

    def _smallest(self, keys: np.ndarray) -> np.ndarray:
        """Minimum of every window, by doubling the width that each entry covers."""
        width = 1
        while width < self.window:
            step = min(width, self.window - width)
            keys = np.minimum(keys[:-step], keys[step:])
            width += step
        return keys

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Kept hashes and their positions in code points, in order of position.

        A text shorter than ``gram`` is hashed as a whole; the empty text has no hash.
        """
        if not text:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        if len(codes) < self.gram:
            codes = np.concatenate([codes, np.full(self.gram - len(codes), 0x110000, np.uint64)])
        overlap = self.gram + self.window - 2
        kept = []
        for begin in range(0, max(1, len(codes) - overlap), CHUNK):
            hashes = self._gram_hashes(codes[begin : begin + CHUNK + overlap])
            # One key orders by hash, then from right to left.
            order = np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64)
            keys = hashes << np.uint64(32) | order
            least = self._smallest(keys) if len(keys) > self.window else keys.min(keepdims=True)
            least = least[np.r_[True, least[1:] != least[:-1]]]
            at = (np.uint64(0xFFFFFFFF) - (least & np.uint64(0xFFFFFFFF))).astype(np.int64)
            kept.append(((least >> np.uint64(32)).astype(np.uint32), at + begin))
        hashes, positions = (np.concatenate(x) for x in zip(*kept))
        fresh = np.r_[True, positions[1:] != positions[:-1]]
        return hashes[fresh], positions[fresh]


@cache
def _winnower(gram: int, window: int) -> Winnower:
    return Winnower(gram, window)


def _alike(a: bytes, b: bytes) -> float:
    x, y = (set(np.frombuffer(h, dtype=">u4").tolist()) for h in (a, b))
    return 2 * len(x & y) / (len(x) + len(y)) if x or y else 1.0


def fingerprints(*texts: Column, compared: Sequence[Column] = (), gram: int = GRAM, window: int = WINDOW) -> Column:
    """One struct with ``hashes_0, positions_0, hashes_1, ...`` for one or more text columns.

    ``hashes`` holds the kept hashes as big-endian 32-bit numbers, so that
    ``hex`` writes them out; ``positions`` says in the same form where in the
    text, in code points, each stands. ``near_1, near_2, ...`` is the likeness of the
    first text to each of the others, and then to the texts in ``compared``, whose own
    fingerprints are not returned.

    Null counts as empty. Equal texts have equal fingerprints and are worked on once
    per batch, in whatever column they are.
    """
    n_returned = len(texts)
    fields = [f"hashes_{i} binary, positions_{i} binary" for i in range(n_returned)]
    fields += [f"near_{i} double" for i in range(1, n_returned + len(compared))]

    @F.pandas_udf(", ".join(fields))
    def winnow(*columns: pd.Series) -> pd.DataFrame:
        winnower = _winnower(gram, window)
        done: dict[str, tuple[bytes, bytes]] = {}
        for text in (t for column in columns for t in column):
            if text not in done:
                hashes, at = winnower.select(text)
                done[text] = hashes.astype(">u4").tobytes(), at.astype(">u4").tobytes()
        out = {}
        for i, column in enumerate(columns[:n_returned]):
            out[f"hashes_{i}"] = [done[t][0] for t in column]
            out[f"positions_{i}"] = [done[t][1] for t in column]
        for i, column in enumerate(columns[1:], 1):
            out[f"near_{i}"] = np.array([_alike(done[a][0], done[b][0]) for a, b in zip(columns[0], column)], dtype=float)
        return pd.DataFrame(out)

    return winnow(*(F.coalesce(t, F.lit("")) for t in (*texts, *compared)))


def likeness(a: Column, b: Column) -> Column:
    """Shared part of two stored ``hashes``, 0 to 1: twice the common hashes by the hashes of both. Two empty ones are alike."""

    @F.pandas_udf("double")
    def compare(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([_alike(x, y) for x, y in zip(a, b)], dtype=float)

    return compare(a, b)
