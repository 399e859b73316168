"""SimHash fingerprints and components against plain loops."""

from __future__ import annotations

import random

import pytest
import xxhash

import docpairs.llm.simhash as simhash_module
from docpairs.llm.simhash import drop_near_duplicates, fingerprints, linked_roots, near_duplicates, simhash


def _plain(text, n=3):
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).translate({9: 32, 10: 32, 11: 32, 12: 32, 13: 32}).split(" ") if w]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def _components(pairs, radius):
    """Smallest id per component, comparing all pairs."""
    root = list(range(len(pairs)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (_, a) in enumerate(pairs):
        for j in range(i):
            if (a ^ pairs[j][1]).bit_count() <= radius:
                root[find(i)] = find(j)
    smallest = {}
    for i, (name, _) in enumerate(pairs):
        smallest[find(i)] = min(smallest.get(find(i), name), name)
    return {name: smallest[find(i)] for i, (name, _) in enumerate(pairs)}


def test_fingerprint_of_words():
    texts = ["", " \n", "One", "one two", "a b c d a b c", "É\x85é x y Z", "w " * 50_000, "A\x0bB\x0cC d"]
    assert [simhash(t) for t in texts] == [_plain(t) for t in texts]


@pytest.mark.parametrize("tree_size", [2048, 5])
def test_components_equal_all_pairs(spark, monkeypatch, tree_size):
    monkeypatch.setattr(simhash_module, "TREE_SIZE", tree_size)
    rng = random.Random(6)
    values = [0]
    for _ in range(15):
        at = rng.getrandbits(64)
        for _ in range(rng.randint(1, 25)):
            values.append(at)
            for _ in range(rng.randint(0, 3)):
                at ^= 1 << rng.randrange(64)
    rows = [(i * 7 % 1009, v) for i, v in enumerate(values)]
    signed = [(i, v - (1 << 64) if v >> 63 else v) for i, v in rows]
    table = spark.createDataFrame(signed, "id bigint, fingerprint bigint")
    got = {r.id: r.component_id for r in near_duplicates(table).collect()}
    assert got == _components(rows, 2)
    near = {v: r for v, r in zip(dict.fromkeys(values), linked_roots(list(dict.fromkeys(values)), 2))}
    assert len(set(near.values())) == len(set(got.values()))


def test_documents_with_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " more"), (4, None), (8, ""), (8, ""), (None, "alone here"), (2, "something else entirely")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, fingerprint string")
    assert fingerprints(docs).count() == len(rows)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    close = (simhash(text) ^ simhash(text + " more")).bit_count() <= 2
    assert sorted(str(r.doc_id) for r in kept.collect()) == sorted(["3", "4", "None", "2"] + ([] if close else ["9"]))
    assert drop_near_duplicates(docs.where("false")).count() == 0


def test_different_texts_with_one_id_stay(spark):
    texts = [" ".join(f"{name}{i}" for i in range(50)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (None, texts[0]), (2, texts[1].upper())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = {r.text: r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == {texts[0]: 1, texts[1]: 1, texts[2]: None, texts[3]: None}
