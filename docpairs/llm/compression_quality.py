"""Text quality by compression.

Two zstandard dictionaries are built, one from text labelled good and one from
text labelled bad. A text that compresses better with the good one resembles
good text. The difference of the two compressed sizes, per byte of text, is
turned into a probability by a logistic curve fitted on labelled documents that
neither dictionary has seen.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docpairs.llm.samples import labelled_sample
from docpairs.session import stored

SAMPLE_PER_LABEL = 4_000  # labelled documents of each class that the model is fitted on, half per step
DICTIONARY_BYTES = 112_640
LEVEL = 3
PASSAGE = 2_048  # bytes of the passages that dictionaries are built from
DICTIONARY_PASSAGES = 5_500  # per dictionary, a hundred times its size
PART = 1 << 20  # bytes compressed at a time


def passages(text: str) -> list[bytes]:
    """A text's UTF-8 bytes in pieces of ``PASSAGE``."""
    data = text.encode("utf-8", "surrogatepass")
    return [data[i : i + PASSAGE] for i in range(0, len(data), PASSAGE)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary from passages; the passages themselves where there is too little to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:]


class SizeDifference:
    """How many bytes per byte of text the bad dictionary needs more than the good one."""

    def __init__(self, good: bytes, bad: bytes):
        self.compressors = []
        for content in (good, bad):
            dictionary = zstandard.ZstdCompressionDict(content) if content else None
            if dictionary:
                dictionary.precompute_compress(level=LEVEL)
            self.compressors.append(
                zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False, write_dict_id=False)
            )

    def __call__(self, text: str) -> float:
        data = text.encode("utf-8", "surrogatepass")
        if not data:
            return 0.0
        parts = [data[i : i + PART] for i in range(0, len(data), PART)]
        good, bad = (sum(len(c.compress(p)) for p in parts) for c in self.compressors)
        return (bad - good) / len(data)


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """``scale, slope, shift`` of the curve for 0/1 labels, by Newton steps with a slight pull to a flat curve."""
    scale = float(np.std(x) if len(x) else 0) or 1.0
    features = np.column_stack([x / scale, np.ones(len(x))])
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - y) + 0.01 * weights
        curvature = (features * (p * (1 - p))[:, None]).T @ features + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights -= np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return scale, float(weights[0]), float(weights[1])


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    scale: float
    slope: float
    shift: float

    def probability(self, difference: float) -> float:
        z = self.slope * difference / self.scale + self.shift
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def fit_quality(
    docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL, id_col: str = "doc_id", text_col: str = "text"
) -> QualityModel:
    """Fits the model to the texts of ``docs`` and the ``label`` (1 good, 0 bad) that ``labels`` has for their ids.

    About ``per_label`` documents of each label are used, one half for the
    dictionaries, the other for the curve. They are picked from ``labels`` before
    any text is read, so their ids are few enough to broadcast. At most
    ``DICTIONARY_PASSAGES`` passages of each label and one number per document pass
    through the driver. Documents without text or label are left out. With a
    single label the score is the same for all texts.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col("label").cast("int").alias("label"))
    picked = labelled_sample(known, per_label, key=F.col("id"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    half = F.xxhash64("text", F.lit(1)) >= 0  # copies of a text fall into the same half
    sample = stored(texts.join(F.broadcast(picked), "id").select("text", "label", half.alias("for_curve")), "labelled-texts")

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series) -> pd.Series:
        return texts.map(passages)

    pieces = sample.where(~F.col("for_curve")).select("label", F.explode(cut("text")).alias("passage"))

    def dictionary(label: int) -> bytes:
        chosen = pieces.where(F.col("label") == label).select("passage").orderBy(F.xxhash64("passage"), "passage")
        return build_dictionary([bytes(r["passage"]) for r in chosen.limit(DICTIONARY_PASSAGES).collect()])

    good, bad = dictionary(1), dictionary(0)

    @F.pandas_udf("double")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        difference = SizeDifference(good, bad)
        for texts in batches:
            yield pd.Series([difference(t) for t in texts], dtype=float)

    unseen = sample.where("for_curve").select(measure("text").alias("x"), "label").toPandas().sort_values(["x", "label"])
    return QualityModel(good, bad, *fit_logistic(unseen["x"].to_numpy(dtype=float), unseen["label"].to_numpy(dtype=float)))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability, 0 to 1, that a text is good. Null counts as empty, and empty texts get the curve's value at 0."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        difference = SizeDifference(model.good, model.bad)
        for texts in batches:
            yield pd.Series([model.probability(difference(t)) for t in texts], dtype=float)

    return score(F.coalesce(text, F.lit("")))
