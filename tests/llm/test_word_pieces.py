"""Greedy piece counts against a matcher that builds the pieces."""

from __future__ import annotations

import os
import random

import pytest

from docpairs.llm.word_pieces import PieceCounter, byte_alphabet, byte_level_counter, count_tokens


def _greedy(word, initial, inner):
    pieces, at = 0, 0
    while at < len(word):
        known = inner if at else initial
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return 1
        pieces, at = pieces + 1, end
    return pieces


@pytest.mark.parametrize("separate", [True, False])
def test_counts_equal_longest_match(separate):
    rng = random.Random(3)
    for _ in range(40):
        make = lambda n: {"".join(rng.choices("abc", k=rng.randint(1, 5))) for _ in range(n)}
        initial, inner = make(12), make(12)
        counter = PieceCounter(initial, inner if separate else None)
        for _ in range(300):
            word = "".join(rng.choices("abcd", weights=(9, 9, 9, 1), k=rng.randint(0, 14)))
            assert counter.count(word) == _greedy(word, initial, inner if separate else initial), (word, initial, inner)


def test_table_with_odd_rows(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["hello world", "", None, "  two  spaces ", "é\n日本", "x" * 100_000, "hello world"]
    docs = spark.createDataFrame(
        [(i, t, 5) for i, t in enumerate(texts)] + [(None, "hello world", 5)], "doc_id bigint, text string, n_tokens int"
    )
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(docs, lambda: byte_level_counter(path)).collect()}
    assert got[0] == got[6] == got[None] == (2, 2)
    assert got[1] == got[2] == (0, 0)

    import json

    shown = byte_alphabet()
    vocabulary = set(json.load(open(path, encoding="utf-8"))["model"]["vocab"])
    for i in (3, 4):
        first, *rest = texts[i].split(" ")
        words = ["".join(shown[b] for b in w.encode()) for w in (first, *(" " + w for w in rest))]
        assert got[i][1] == sum(_greedy(w, vocabulary, vocabulary) for w in words)
    assert 0 < got[5][1] < 100_000
    empty = docs.where("false")
    assert count_tokens(empty, lambda: byte_level_counter(path)).count() == 0
