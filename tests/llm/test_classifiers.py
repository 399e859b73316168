"""Language and quality classifiers on made-up languages and junk: held-out accuracy and odd rows."""

from __future__ import annotations

import math
import random

import numpy as np
import zstandard
from pyspark.sql import functions as F

from docpairs.llm.compression_quality import LEVEL, QualityModel, fit_logistic, fit_quality, quality_score
from docpairs.llm.language_id import EVIDENCE, codewords, fit_languages, language, trigrams
from docpairs.llm.samples import labelled_sample


def _texts(rng, syllables, n):
    return [" ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(12, 200))) for _ in range(n)]


def test_languages(spark):
    rng = random.Random(1)
    spoken = {f"l{i}": ["".join(rng.choices("abcdefghijklmnopqrstuvwxyzéöñ", k=3)) for _ in range(25)] for i in range(8)}
    train = [(t, name) for name, s in spoken.items() for t in _texts(rng, s, 60)] + [(None, "l1"), ("abc", None)]
    for n in (3, 8):
        model = fit_languages(spark.createDataFrame([r for r in train if r[1] is None or int(r[1][1]) < n], "text string, label string"))
        test = [(t, name) for name, s in list(spoken.items())[:n] for t in _texts(rng, s, 30)]
        rows = spark.createDataFrame(test, "text string, name string").select("name", language(F.col("text"), model).alias("l")).collect()
        assert sum(r.name == r.l.lang for r in rows) / len(rows) > 0.97
        assert all(0 <= r.l.score <= 1 for r in rows)
    odd = spark.createDataFrame([(None,), ("",), ("12 ++ \n",), ("é",), ("ab" * 400_000,)], "text string")
    got = [r.l.lang for r in odd.select(language(F.col("text"), model).alias("l")).collect()]
    assert got[:3] == ["und"] * 3 and "und" not in got[3:]
    none = fit_languages(spark.createDataFrame([], "text string, label string"))
    assert odd.select(language(F.col("text"), none).alias("l")).collect()[3].l.lang == "und"
    one = fit_languages(spark.createDataFrame([("abc", "x")], "text string, label string"))
    assert one.predict("anything")[:2] == ("x", 1.0)


def test_a_language_of_copies_is_learned(spark):
    copies = [(i, "mana tola rima", "copied") for i in range(3000)]
    others = [(i, t, "other") for i, t in enumerate(_texts(random.Random(5), ["dre", "sku", "vlo"], 50))]
    table = spark.createDataFrame(copies + others, "doc_id int, text string, label string")
    for id_col in (None, "doc_id"):
        model = fit_languages(table, per_language=40, id_col=id_col)
        assert model.predict("tola mana")[0] == "copied" and model.predict("dresku vlodre")[0] == "other"


def _decoded(model, text):
    """The language whose codeword's signs cost least, bit by bit, and its score."""
    found = trigrams(text).tolist()
    losses = []
    for code in model.codes:
        loss = 0.0
        for bit, sign in enumerate(code):
            evidence = sum(float(model.weights[t, bit]) for t in found) / len(found) * min(len(found), EVIDENCE)
            loss += float(model.trust[bit]) * math.log1p(math.exp(-sign * evidence))
        losses.append(loss / len(code))
    best = min(range(len(losses)), key=losses.__getitem__)
    return model.languages[best], 1 / sum(math.exp(losses[best] - x) for x in losses)


def test_decoding_equals_a_plain_loop(spark):
    rng = random.Random(7)
    spoken = {f"l{i}": ["".join(rng.choices("abcdefghij", k=3)) for _ in range(12)] for i in range(5)}
    train = [(t, name) for name, s in spoken.items() for t in _texts(rng, s, 20)]
    model = fit_languages(spark.createDataFrame(train, "text string, label string"))
    for text in _texts(rng, ["ab", "cde", "fgh", "ij"], 40):
        name, score, _ = model.predict(text)
        plain_name, plain_score = _decoded(model, text)
        assert name == plain_name and abs(score - plain_score) < 1e-4


def test_codewords_differ():
    for n in (2, 4, 6, 9, 40):
        codes = codewords(n)
        apart = [(a != b).sum() for i, a in enumerate(codes) for b in codes[:i]]
        assert len(codes) == n and min(apart) >= (1 if n == 2 else 3 if n > 6 else 1 << (n - 2))


def test_quality(spark):
    rng = random.Random(2)
    syllables = ["the", "an", "ti", "on", "re", "sh", "ed", "ing", "or"]
    junk = lambda t: t.upper().replace(" ", "!! ") if rng.random() < 0.5 else t.replace(" ", "$$$ ")
    make = lambda n: [(t, 1) for t in _texts(rng, syllables, n)] + [(junk(t), 0) for t in _texts(rng, syllables, n // 3)]
    train = [(i, *r, "x") for i, r in enumerate([*make(300), (None, 1), ("", 0), ("x", None)])]
    table = spark.createDataFrame([*train, (None, "y", 0, None)], "doc_id int, text string, label int, id string")
    model = fit_quality(table.drop("label"), table.drop("text"))
    rows = spark.createDataFrame(make(100), "text string, label int").select("label", quality_score(F.col("text"), model).alias("s")).collect()
    assert sum((r.s >= 0.5) == bool(r.label) for r in rows) / len(rows) > 0.97
    odd = spark.createDataFrame([(None,), ("",), ("z" * 3_000_000,)], "text string").select(quality_score(F.col("text"), model).alias("s"))
    scores = [r.s for r in odd.collect()]
    assert scores[0] == scores[1] and all(0 <= s <= 1 for s in scores)
    empty = fit_quality(table.where("false"), table)
    assert 0 <= empty.probability(0.0) <= 1


def test_score_follows_the_compressed_sizes(spark):
    good, bad = b"the good words of a good text " * 9, b"$$$ BUY !!! NOW $$$ " * 9
    model = QualityModel(good, bad, scale=0.1, slope=2.0, shift=-0.5)

    def plain(text):
        sizes = []
        for content in (good, bad):
            compressor = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content), write_content_size=False, write_dict_id=False
            )
            sizes.append(len(compressor.compress(text.encode())))
        return 1 / (1 + math.exp(-(2.0 * (sizes[1] - sizes[0]) / len(text.encode()) / 0.1 - 0.5)))

    texts = ["the good words of a text", "BUY !!! NOW", "é" * 50, "x"]
    got = spark.createDataFrame([(t,) for t in texts], "text string").select(quality_score(F.col("text"), model)).collect()
    assert np.allclose([r[0] for r in got], [plain(t) for t in texts])


def test_curve():
    rng = np.random.default_rng(0)
    x = rng.normal(size=20_000)
    y = rng.random(20_000) < 1 / (1 + np.exp(-(2 * x - 1)))
    scale, slope, shift = fit_logistic(x, y.astype(float))
    assert abs(slope / scale - 2) < 0.1 and abs(shift + 1) < 0.1


def test_sample_is_bounded_and_stable(spark):
    rows = spark.range(20_000).select(F.when(F.col("id") % 100 == 0, "rare").otherwise("common").alias("label"), F.col("id").cast("string").alias("text"))
    sample = labelled_sample(rows, 500, F.col("text"))
    sizes = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    assert sizes["rare"] == 200 and 400 < sizes["common"] < 600
    assert sample.exceptAll(labelled_sample(rows, 500, F.col("text"))).count() == 0
