"""Mixtures against a plain computation of targets, and the splitting tree against its distribution."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from docpairs.llm.mixing import _hypergeometric, _uniform, cycled_weights, mix, plan_mixture, shard_quotas, word_count


def _targets(sizes, weights, share, repeats):
    """Share by weight, cut at the limit, share the rest again."""
    target = dict.fromkeys(sizes, 0.0)
    left, open_ = share * sum(sizes.values()), {s for s in sizes if weights[s] > 0}
    while left > 1e-9 and open_:
        total = sum(weights[s] for s in open_)
        part = {s: left * weights[s] / total for s in open_}
        left = 0.0
        for s, x in part.items():
            target[s] += x
            if target[s] >= repeats * sizes[s]:
                left += target[s] - repeats * sizes[s]
                target[s] = repeats * sizes[s]
                open_.discard(s)
    return target


def test_mixture_meets_targets(spark):
    rng = random.Random(2)
    sources = ["b", "a", "B", None, "é"]
    rows = [
        (i, " ".join(["w"] * rng.randint(1, 400)), rng.choices(sources, weights=(50, 20, 5, 5, 2))[0], "x")
        for i in range(3000)
    ]
    rows += [(9000, None, "a", "x"), (9001, "", "only empty", "x"), rows[0], (None, "some words", None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    weights = cycled_weights(docs, (3, 1, 2))
    in_order = ["B", "a", "b", "only empty", "é", None]
    assert {r.source: r.weight for r in weights.collect()} == dict(zip(in_order, (3, 1, 2, 3, 1, 2)))
    planned = plan_mixture(docs, weights).collect()
    assert len(planned) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in planned:
        assert r.size == len((r.row.text or "").split()) and len(r.places) <= 2
        sizes[r.row.source] += r.size
        taken[r.row.source] += r.size * len(r.places)
    expected = _targets(sizes, {s: w for s, w in zip(in_order, (3, 1, 2, 3, 1, 2))}, 1.5, 2)
    for r in planned:
        assert r.target == pytest.approx(expected[r.row.source]) and r.source_size == sizes[r.row.source]
    for s in sizes:
        assert abs(taken[s] - expected[s]) <= 400, s
    key = lambda r: (str(r.row), str(r.places))
    assert sorted(map(key, planned)) == sorted(map(key, plan_mixture(docs, weights).collect()))

    mixed = mix(docs, weights)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter(
        {k: n for k, n in Counter(r.row.doc_id for r in planned for _ in r.places).items()}
    )
    assert mix(docs.where("false"), weights).count() == 0


def test_room_left_by_a_huge_document_is_filled(spark):
    """Each source has a document that often does not fit; the others can always make up for it."""
    rng = random.Random(8)
    rows = [(s, n) for s in "abcdefgh" for n in [60_000, *(rng.randint(1, 400) for _ in range(700))]]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id bigint, source string, n bigint")
    planned = plan_mixture(docs, cycled_weights(docs, (1,)), share=0.45, size=F.col("n")).collect()
    target, taken = {r.row.source: r.target for r in planned}, Counter()
    for r in planned:
        taken[r.row.source] += r.size * len(r.places)
    for s in target:
        assert 0 <= target[s] - taken[s] <= 0.001 * target[s], s


def test_mixture_does_not_depend_on_the_layout(spark):
    rows = [(i // 2 if i < 100 else i, "ab"[i % 2], i * 37 % 400) for i in range(1000)] + [(5000, "a", 50)] * 3
    plans = []
    for given, parts in ((rows, 2), (rows[::-1], 5)):
        docs = spark.createDataFrame(given, "doc_id bigint, source string, n bigint").coalesce(parts)
        planned = plan_mixture(docs, cycled_weights(docs, (3, 1)), share=0.6, size=F.col("n")).collect()
        plans.append(sorted((*r.row, [tuple(p) for p in r.places]) for r in planned))
    assert plans[0] == plans[1]


def test_tree_keeps_quotas(spark):
    quotas = {1: 700, 2: 41, 3: 1, 4: 0, 5: 258}
    table = spark.createDataFrame(list(quotas.items()), "source_no int, quota bigint")
    got = shard_quotas(table, 13, seed=4).collect()
    per_source, per_shard = Counter(), Counter()
    for r in got:
        assert r.quota >= 0
        per_source[r.source_no] += r.quota
        per_shard[r.shard] += r.quota
    assert dict(per_source) == quotas
    assert len(per_shard) == 13 and max(per_shard.values()) - min(per_shard.values()) <= 1


def test_draws_follow_the_hypergeometric_distribution(spark):
    n = 20_000
    draws = spark.range(n).select(_hypergeometric(*map(F.lit, (30, 12, 9)), _uniform("id")).alias("x"))
    seen = {r.x: r["count"] for r in draws.groupBy("x").count().collect()}
    from math import comb

    for x in range(10):
        p = comb(12, x) * comb(18, 9 - x) / comb(30, 9)
        assert abs(seen.get(x, 0) - n * p) < 5 * (n * p) ** 0.5 + 3


def test_word_count(spark):
    texts = ["a b", " a\x0bb\x0c ", "a b  ", None, "", " \t"]
    got = [r.n for r in spark.createDataFrame([(t,) for t in texts], "t string").select(word_count(F.col("t")).alias("n")).collect()]
    assert got == [2, 2, 2, 0, 0, 0]
