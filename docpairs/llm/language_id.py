"""Language identification with error-correcting output codes.

Every language has a codeword of bits. Each bit is predicted by a binary
classifier on letter trigrams, which tells the languages with a 1 from those
with a 0. The language whose codeword loses least against all predictions wins,
so a few wrong bits are corrected. When a second codeword is about as near, the
prediction is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpairs.llm.samples import labelled_sample

SAMPLE_PER_LANGUAGE = 3_000  # labelled documents per language that the classifiers are fitted on
BUCKETS = 1 << 15  # hashed trigrams
FIT_TASKS = 16
EVIDENCE = 60  # trigrams overlap, so a long text counts as this many independent ones
AMBIGUOUS = 0.75  # scores below are flagged
UNDETERMINED = "und"
_CHUNK = 1 << 18


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def trigrams(text: str) -> np.ndarray:
    """Buckets of the lower-cased text's trigrams around each letter; whatever is no letter reads as a space."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    return (mixed[letter[1:-1]] >> np.uint32(17)).astype(np.int64)


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """``n`` codewords of +1 and -1, one row each, as far apart as was found.

    Up to 6 languages get every way of telling some languages from the others;
    more get the best of many random codes.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 6:
        splits = [[1 if (s >> i) & 1 else -1 for i in range(n)] for s in range(1, 1 << (n - 1))]
        return np.array(splits, dtype=float).T
    rng = np.random.default_rng(seed)
    bits = 4 * int(np.ceil(np.log2(n))) + 7
    codes = [rng.choice([-1.0, 1.0], size=(n, bits)) for _ in range(200)]
    return max(codes, key=lambda c: -(c @ c.T - np.eye(n) * 2 * bits).max())


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    codes: np.ndarray  # languages x bits
    weights: np.ndarray  # trigram buckets x bits: log odds of a 1
    trust: np.ndarray  # per bit: how well its classifier separates, mean 1

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, its share of the evidence (0 to 1), and whether another is about as near."""
        total, n = np.zeros(self.codes.shape[1]), 0
        for begin in range(0, len(text), _CHUNK):
            found = trigrams(text[begin : begin + _CHUNK])
            total += self.weights[found].sum(axis=0, dtype=np.float64)
            n += len(found)
        if not n or not self.languages:
            return UNDETERMINED, 0.0, True
        margins = total / n * min(n, EVIDENCE)
        losses = (self.trust * np.logaddexp(0, -self.codes * margins)).mean(axis=1)
        shares = np.exp(losses.min() - losses)
        best = int(shares.argmax())
        score = float(1 / shares.sum())
        return self.languages[best], score, score < AMBIGUOUS


def fit_languages(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, id_col: str | None = None
) -> LanguageModel:
    """Fits the classifiers to ``text, label``; rows without either are left out.

    At most about ``per_language`` documents of each language are read. Their
    trigrams are counted by the executors; the driver gets one count per
    language and bucket.

    Documents are picked by ``id_col``, which only decides who is in the sample, or by
    their place in the input without one. Repeated texts are documents of their own,
    so a language that consists of copies is learned like any other.
    """
    place = F.monotonically_increasing_id() if id_col is None else F.col(id_col)
    rows = labelled.select("text", F.col("label").cast("string").alias("label"), place.alias("place")).where(F.col("text").isNotNull())
    sample = labelled_sample(rows, per_language, key=F.xxhash64("place", "label"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"]):
                own = counts.setdefault(label, np.zeros(BUCKETS, dtype=np.int64))
                own += np.bincount(trigrams(text), minlength=BUCKETS)
        for label, own in counts.items():
            used = np.flatnonzero(own)
            yield pd.DataFrame({"label": label, "bucket": used, "n": own[used]})

    counted = (
        sample.select("label", "text")
        .repartition(FIT_TASKS)
        .mapInPandas(count, "label string, bucket int, n bigint")
        .groupBy("label", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = tuple(sorted(counted["label"].unique()))
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, counted["label"].to_numpy(dtype=str)) if languages else [], counted["bucket"]] = counted["n"]
    shares = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    weights, trust = np.zeros((BUCKETS, codes.shape[1])), np.ones(codes.shape[1])
    for bit in range(codes.shape[1] if len(languages) > 1 else 0):
        ones, zeros = (shares[codes[:, bit] == side].mean(axis=0) for side in (1, -1))
        weights[:, bit] = np.log(ones / zeros)
        trust[bit] = ((ones - zeros) * weights[:, bit]).sum()
    return LanguageModel(languages, codes, weights.astype(np.float32), trust / max(trust.mean(), 1e-12))


def language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang string, score double, ambiguous boolean>``; texts without a letter, null too, are ``und`` with score 0."""

    @F.pandas_udf("lang string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score", "ambiguous"])

    return predict(F.coalesce(text, F.lit("")))
