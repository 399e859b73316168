"""Token counts by greedy longest match, in one pass over the text.

Greedy word-piece tokenization takes the longest vocabulary piece at the start
of a word, then the longest continuation piece, and so on. Building the pieces
means reading characters again whenever a long candidate fails. The automaton
here never steps back: it walks a trie of all pieces, and every trie node knows

* how many finished pieces greedy matching takes off its string when the next
  character does not fit (``popped``), and
* the node of what then remains (``link``).

So a word of n characters costs O(n) steps and only the number of pieces is kept.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CACHED_WORDS = 200_000  # word counts remembered per task, then forgotten together
CACHED_LENGTH = 32  # longer words are rare and counted anew, so that memory does not follow their length

_DEAD = -1


class PieceCounter:
    """Counts the pieces of a word for a vocabulary of initial and continuation pieces.

    ``continuations=None`` lets the same pieces start and continue a word. A
    word that the pieces cannot spell counts as one unknown token.
    """

    def __init__(self, initial: Iterable[str], continuations: Iterable[str] | None = None):
        self.next: list[dict[str, int]] = [{}]
        self.popped = [0]
        self.link = [_DEAD]
        starts = list(initial)
        self.root = 0
        self.inner = 0 if continuations is None else self._node()
        ends = {self._insert(self.root, p) for p in starts if p}
        if continuations is not None:
            ends |= {self._insert(self.inner, p) for p in continuations if p}
        self._set_links(ends)

    def _node(self) -> int:
        self.next.append({})
        self.popped.append(0)
        self.link.append(_DEAD)
        return len(self.next) - 1

    def _insert(self, node: int, piece: str) -> int:
        for ch in piece:
            child = self.next[node].get(ch)
            if child is None:
                child = self.next[node][ch] = self._node()
            node = child
        return node

    def _set_links(self, ends: set[int]) -> None:
        """Breadth first, so that shorter strings are finished before longer ones need them."""
        queue = deque((self.root, ch, child) for ch, child in self.next[self.root].items())
        if self.inner != self.root:
            queue.extend((self.inner, ch, child) for ch, child in self.next[self.inner].items())
        while queue:
            parent, ch, node = queue.popleft()
            if node in ends:
                self.link[node], self.popped[node] = self.inner, 1
            else:
                at, count = self.link[parent], self.popped[parent]
                while at != _DEAD and ch not in self.next[at]:
                    count += self.popped[at]
                    at = self.link[at]
                if at != _DEAD:
                    self.link[node], self.popped[node] = self.next[at][ch], count
            queue.extend((node, c, child) for c, child in self.next[node].items())

    def count(self, word: str) -> int:
        """Number of greedy pieces of ``word``: 0 for the empty word, 1 for an unknown one."""
        if not word:
            return 0
        steps, link, popped = self.next, self.link, self.popped
        node, total = self.root, 0
        for ch in word:
            child = steps[node].get(ch)
            while child is None:
                total += popped[node]
                node = link[node]
                if node == _DEAD:
                    return 1
                child = steps[node].get(ch)
            node = child
        while node != self.inner:
            total += popped[node]
            node = link[node]
            if node == _DEAD:
                return 1
        return total


def byte_alphabet() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


def byte_level_counter(tokenizer_file: str) -> Callable[[str], int]:
    """A counter of pieces of one word for a byte-level vocabulary file (``model.vocab`` in JSON).

    Pieces may start or continue a word. Every byte is a piece, so no word is unknown.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec.get("added_tokens", [])}
    pieces = PieceCounter(p for p in spec["model"]["vocab"] if p not in special)
    shown = "".join(byte_alphabet()[b] for b in range(256))

    def count(word: str) -> int:
        return pieces.count(word.encode("utf-8", "surrogatepass").decode("latin-1").translate(shown))

    return count


def count_tokens(
    docs: DataFrame,
    make_counter: Callable[[], Callable[[str], int]],
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, n_words, n_tokens`` for every row of ``docs``.

    Words are what lies between single spaces; a word keeps the space before
    it, as byte-level vocabularies expect, so a further space is a word of its
    own and every character of the text is counted. ``make_counter`` runs once
    per task and returns the function that counts one word.

    Null and empty texts have 0 words and 0 tokens. Repeated rows give repeated
    results; other columns are ignored.
    """

    @F.pandas_udf("n_words bigint, n_tokens bigint")
    def count_texts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        count = make_counter()
        known: dict[str, int] = {}
        for texts in batches:
            words, tokens = [], []
            for text in texts:
                first, *rest = text.split(" ")
                n = count(first)
                for word in rest:
                    pieces = known.get(word)
                    if pieces is None:
                        pieces = count(" " + word)
                        if len(word) <= CACHED_LENGTH:
                            if len(known) >= CACHED_WORDS:
                                known.clear()
                            known[word] = pieces
                    n += pieces
                words.append(len(rest) + bool(first))
                tokens.append(n)
            yield pd.DataFrame({"n_words": words, "n_tokens": tokens})

    counted = docs.select(
        F.col(id_col).alias("id"), count_texts(F.coalesce(F.col(text_col), F.lit(""))).alias("counts")
    )
    return counted.select(F.col("id").alias(id_col), "counts.n_words", "counts.n_tokens")
