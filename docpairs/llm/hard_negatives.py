"""Hard negatives: rows of other labels that score almost as high as an anchor's positives.

Every positive of an anchor opens a window of scores, from its own downwards, and
asks for the best rows of other labels in it. The windows overlap. Their upper
limits cut the scores into slots that do not: a row belongs to exactly one slot,
and each task keeps only the few best rows per slot. A positive's answer is then
read from its own slot and the slots below, in falling order, down to its lower limit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpairs.llm.vector_blocks import (
    LOWEST,
    best_rows,
    in_blocks,
    keep_best,
    matrix,
    raise_floors,
    scored,
    whole_components,
)
from docpairs.session import stored

LABEL_GROUPS = 64  # labels are searched for positives in this many groups


def best_in_slots(
    anchors: np.ndarray,
    rows: np.ndarray,
    upper: np.ndarray,
    lower: np.ndarray,
    k: int,
    other_label: np.ndarray,
    labels: np.ndarray,
) -> list[np.ndarray]:
    """``anchor * slots + slot, row, score``: each anchor's ``k`` best rows of other labels in every slot.

    ``upper`` and ``lower`` have the limits of each anchor's windows in falling order.
    Slot i reaches from its own upper limit down to the next, and no lower than its own lower limit,
    below which no window that covers it can reach.
    """
    slots = upper.shape[1]
    floors = (lower - 1).ravel()
    best = [np.empty(0, dtype=np.int64)] * 3
    for begin, scores in scored(anchors, rows):
        lowest = floors.reshape(-1, slots).min(axis=1)
        anchor, row = np.nonzero((scores <= upper[:, :1]) & (scores > lowest[:, None]))
        score = scores[anchor, row].astype(np.int64)
        slot = anchor * slots + (upper[anchor] >= score[:, None]).sum(axis=1) - 1
        stays = (score > floors[slot]) & (other_label[anchor] != labels[row + begin])
        if stays.any():
            new = [slot[stays], row[stays] + begin, score[stays]]
            best = keep_best([np.concatenate(pair) for pair in zip(best, new)], k)
            raise_floors(floors, best, k)
    return best


def _in_order(rows: pa.Table) -> pa.Table:
    return rows.take(pc.sort_indices(rows, sort_keys=[("id", "ascending"), ("item", "ascending")]))


def hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    window: tuple[int, int] = (80, 100),
    scale: float = 1.0,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    Components become ``floor(scale * x)``, a score is the inner product with the
    anchor. Higher scores come first, ties go to the smaller id, null ids last. For
    every row that ``anchors`` holds for, its first ``positives`` other rows of the
    same label are taken, and for each of these the first ``negatives`` rows of other
    labels whose score is between ``window`` percent of the positive's.

    Rows without a label and vectors that ``whole_components`` cannot take have no
    part. Components that a shorter vector lacks count as 0. Labels are compared by a
    64-bit hash. Rows that repeat an id are rows of their own. Anchors without positives, and positives without negatives
    in their window, give no rows.
    """
    rows = stored(
        vectors.select(
            F.monotonically_increasing_id().alias("item"),
            F.col(id_col).alias("id"),
            F.xxhash64(label_col).alias("label"),
            F.coalesce(anchors, F.lit(False)).alias("asks"),
            whole_components(F.when(F.col(label_col).isNotNull(), F.col(vector_col)), scale).alias("vector"),
        ).where(F.col("vector").isNotNull()),
        "labelled-vectors",
    )
    kind = vectors.schema[id_col].dataType.simpleString()

    def search_positives(asking: pa.Table, rows: pa.Table) -> pa.Table:
        rows = _in_order(rows)
        items, own, labels, own_label = (t[c].to_numpy() for c in ("item", "label") for t in (rows, asking))
        anchor, row, score = best_rows(
            matrix(asking["vector"].to_pylist()),
            matrix(rows["vector"].to_pylist()),
            positives,
            lambda begin, end: (own[:, None] != items[begin:end]) & (own_label[:, None] == labels[begin:end]),
            np.full(len(own), LOWEST),
        )
        found = rows.select(["id", "item"]).take(row)
        return pa.table([asking["item"].take(anchor), found["id"], found["item"], pa.array(score)], names=["anchor", "id", "item", "score"])

    by_label = rows.withColumn("group", F.pmod("label", F.lit(LABEL_GROUPS)).cast("int"))
    same_label = in_blocks(
        by_label.where("asks").select("group", "item", "label", "vector"),
        by_label.select("group", "item", "id", "label", "vector"),
        "group",
        search_positives,
        f"anchor bigint, id {kind}, item bigint, score bigint",
    )
    first = Window.partitionBy("anchor").orderBy(F.desc("score"), F.asc_nulls_last("id"), "item")
    chosen = (
        same_label.withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= positives)
        .groupBy("anchor")
        .agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("positives"))
    )
    asking = stored(
        rows.where("asks").join(chosen, F.col("item") == F.col("anchor")).select("item", F.col("id").alias("anchor_id"), "label", "vector", "positives"),
        "anchors",
    )
    low, high = window

    def limits(asking: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Upper and lower limits of the windows; anchors with fewer positives get windows without scores."""
        upper, lower = np.full((2, len(asking), positives), LOWEST + 1)
        for i, scores in enumerate(asking["scores"].to_pylist()):
            upper[i, : len(scores)] = [high * s // 100 for s in scores]
            lower[i, : len(scores)] = [-(-low * s // 100) for s in scores]
            lower[i, len(scores) :] = -LOWEST - 1
        return upper, lower

    def search_slots(asking: pa.Table, rows: pa.Table) -> pa.Table:
        rows = _in_order(rows)
        slot, row, score = best_in_slots(
            matrix(asking["vector"].to_pylist()),
            matrix(rows["vector"].to_pylist()),
            *limits(asking),
            negatives,
            asking["label"].to_numpy(),
            rows["label"].to_numpy(),
        )
        found = rows.select(["id", "item"]).take(row)
        return pa.table(
            [asking["item"].take(slot // positives), pa.array((slot % positives).astype(np.int32)), found["id"], found["item"], pa.array(score)],
            names=["anchor", "slot", "id", "item", "score"],
        )

    everywhere = F.lit(0).alias("group")
    in_slots = in_blocks(
        asking.select(everywhere, "item", "label", "vector", F.col("positives.score").alias("scores")),
        rows.select(everywhere, "item", "id", "label", "vector"),
        "group",
        search_slots,
        f"anchor bigint, slot int, id {kind}, item bigint, score bigint",
    )
    best = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), F.asc_nulls_last("id"), "item")
    # Slots follow each other in falling order, so the whole list is in order of score.
    falling = (
        in_slots.withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= negatives)
        .groupBy("anchor")
        .agg(F.sort_array(F.collect_list(F.struct("slot", "place", "id", "score"))).alias("negatives"))
    )
    windows = asking.join(falling, F.col("item") == F.col("anchor")).select(
        "anchor_id", "negatives", F.explode("positives").alias("positive")
    )
    own_slot = F.col("positive.place") - 1
    wide = "decimal(20,0)"  # a hundred times a score may not fit a bigint
    lower_limit = F.col("positive.score").cast(wide) * low
    reached = F.filter("negatives", lambda n: (n["slot"] >= own_slot) & (n["score"].cast(wide) * 100 >= lower_limit))
    return windows.select("anchor_id", "positive", F.posexplode(F.slice(reached, 1, negatives)).alias("rank", "negative")).select(
        "anchor_id",
        F.col("positive.id").alias("positive_id"),
        (F.col("rank") + 1).alias("rank"),
        F.col("negative.id").alias("negative_id"),
        F.col("positive.score").alias("positive_score"),
        F.col("negative.score").alias("negative_score"),
    )
