"""Packed token pieces against the tokenizer's own output."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

import docpairs.llm.packing as packing
from docpairs.llm.jobs import document_encoder, pack_documents, tokenizer_path
from docpairs.llm.packing import pack_pieces


def test_packed_documents_hold_their_tokens(spark):
    texts = {1: "Some words to pack.", 2: "word " * 3000, 3: None}
    packed = pack_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    for i, text in texts.items():
        pieces = sorted((r for r in packed if r.doc_id == i), key=lambda r: r.piece)
        ids = np.concatenate([np.frombuffer(r.ids, dtype="<u4") for r in pieces]).tolist()
        assert ids == [*tokenizer.encode(text or "").ids, 0]
        assert all(len(r.ids) == 4 * r.length and r.sequence_id is not None for r in pieces)


def test_a_million_spaces_are_encoded():
    text = "before" + " " * 1_100_000 + "after"
    encode = document_encoder()
    assert encode(text).tolist() == Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json")).encode(text).ids
    assert len(encode("after")) == 1


def _places(spark, lengths, capacity):
    rows = spark.createDataFrame([(i, n, "kept") for i, n in enumerate(lengths)], "doc_id bigint, length bigint, offset string")
    sequences = {}
    packed = pack_pieces(rows, capacity).collect()
    assert sorted(r.doc_id for r in packed) == list(range(len(lengths)))
    for r in packed:
        if r.length:
            sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        else:
            assert r.sequence_id is None and r.offset is None
    for inside in sequences.values():
        inside.sort()
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:i]) for i in range(len(inside))]
        assert sum(n for _, n in inside) <= capacity
    return len(sequences)


def test_every_piece_has_one_place(spark, monkeypatch):
    rng = random.Random(1)
    for group, lengths in [(4096, [rng.randint(1, 100) for _ in range(500)]), (50, [7] * 200 + [100] * 9 + [None, 0, 1])]:
        monkeypatch.setattr(packing, "GROUP_PIECES", group)
        used = _places(spark, lengths, 100)
        total = sum(n or 0 for n in lengths)
        assert -(-total // 100) <= used <= 1.1 * total / 100 + 1
    assert _places(spark, [], 100) == 0


def _fewest(lengths, capacity):
    """The fewest bins, trying every bin for every piece."""
    best = len(lengths)

    def place(i, loads):
        nonlocal best
        if len(loads) >= best:
            return
        if i == len(lengths):
            best = len(loads)
            return
        for b in {load: b for b, load in enumerate(loads)}.values():
            if loads[b] + lengths[i] <= capacity:
                place(i + 1, [*loads[:b], loads[b] + lengths[i], *loads[b + 1 :]])
        place(i + 1, [*loads, lengths[i]])

    place(0, [])
    return best


def test_small_packings_are_the_best_possible():
    rng = random.Random(2)
    reached = 0
    for trial in range(60):
        lengths = sorted((rng.randint(15, 60) for _ in range(10)), reverse=True)
        bins = packing.evolve(np.array(lengths), 100, trial)
        assert np.bincount(bins, weights=lengths).max() <= 100
        reached += len(set(bins.tolist())) == _fewest(lengths, 100)
    assert reached == 60


@pytest.mark.parametrize("full", [60, 300])
def test_search_beats_best_fit_on_exact_triples(full):
    """Pieces that fill sequences exactly, three by three, which best fit alone does not find."""
    rng = np.random.default_rng(full)
    first, second = rng.integers(500, 900, full), rng.integers(500, 700, full)
    sizes = rng.permutation(np.concatenate([first, second, 2048 - first - second]))
    bins, loads = [], []
    packing._best_fit(sizes, list(range(len(sizes))), bins, loads, 2048)
    found = packing.evolve(sizes, 2048, seed=1)
    assert np.bincount(found, weights=sizes).max() <= 2048
    assert full <= len(set(found)) <= full * 1.02 + 1 < len(bins)
