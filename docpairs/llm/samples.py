"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(labelled: DataFrame, per_label: int, key: Column, seed: int = 0) -> DataFrame:
    """About ``per_label`` rows of each ``label``, or all of a rarer one, with their columns.

    Rows are picked by a hash of ``key``, so reruns pick the same ones. It should
    tell rows apart: rows with equal keys are picked or left out together. Rows
    without a label or key are left out. One count per label passes through the
    driver.
    """
    rows = labelled.where(F.col("label").isNotNull() & key.isNotNull())
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if not counts:
        return rows.limit(0)
    shares = F.create_map(*(F.lit(x) for label, n in sorted(counts.items()) for x in (label, min(1.0, per_label / n))))
    place = F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 11) / F.lit(float(1 << 53))
    return rows.where(place < shares[F.col("label")])
