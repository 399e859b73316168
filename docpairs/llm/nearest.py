"""Exact nearest rows by inner product, as a Voronoi join.

A few rows serve as pivots. Every row belongs to the cell of its closest pivot,
and queries of neighbouring cells form a group. Summaries of the cells bound the
score that a row can reach with any query of a group: the distance between their
pivots, less how far both lie from these, is a distance that stays between them.
A row goes only to the groups where it can beat what their queries already have,
which is their k-th best score among the pivots. Groups are then solved by
themselves.

The bounds are exact, so no result is lost. They save work where the vectors form
clusters; where all directions are equally frequent, every row goes to every group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpairs.llm.vector_blocks import LOWEST, QUERY_BLOCK, best_rows, in_blocks, matrix, products, whole_components
from docpairs.session import stored

PIVOTS = 256
SLACK = 1e-6  # share of a score that rounding may cost in the bounds


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Euclidean distances; components that one side lacks are 0."""
    squares = [(m.astype(float) ** 2).sum(axis=1) for m in (a, b)]
    return np.sqrt(np.maximum(squares[0][:, None] + squares[1] - 2.0 * products(a, b), 0))


def _place(vector: Column, pivots: np.ndarray, k: int) -> Column:
    """``cell, distance, square, sure``: closest pivot, distance to it, squared length, ``k``-th best score among other pivots."""

    @F.pandas_udf("cell int, distance double, square double, sure double")
    def place(packed: pd.Series) -> pd.DataFrame:
        vectors = matrix(packed.tolist())
        distances, scores = _distances(vectors, pivots), products(vectors, pivots).astype(float)
        cell = distances.argmin(axis=1)
        distance = distances[np.arange(len(cell)), cell]
        # The closest pivot may be the row itself.
        scores[np.arange(len(cell)), cell] = -np.inf
        scores[distances == 0] = -np.inf
        sure = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(cell), -np.inf)
        return pd.DataFrame({"cell": cell, "distance": distance, "square": (vectors.astype(float) ** 2).sum(axis=1), "sure": sure})

    return place(vector)


def group_cells(distances: np.ndarray, sizes: dict[int, int], limit: int) -> list[list[int]]:
    """Cells gathered around the largest one left, nearest first, as long as they have ``limit`` queries or fewer together."""
    left, groups = dict(sizes), []
    while left:
        centre = max(left, key=lambda c: (left[c], -c))
        group, total = [centre], left.pop(centre)
        for cell in sorted(left, key=lambda c: (distances[centre, c], c)):
            if total + left[cell] <= limit:
                group.append(cell)
                total += left.pop(cell)
        groups.append(group)
    return groups


def nearest_rows(
    vectors: DataFrame,
    queries: Column,
    k: int = 5,
    scale: float = 1.0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    pivots: int = PIVOTS,
) -> DataFrame:
    """``query_id, rank, id_col, score``: the ``k`` best other rows for every row that ``queries`` holds for.

    Components become ``floor(scale * x)``, the score is the inner product of the
    results. Higher scores come first, ties go to the smaller id, null ids last.
    A query with fewer than ``k`` other rows gets all of them.

    Vectors that ``whole_components`` cannot take have no part, neither as queries
    nor as results. Components that a shorter vector lacks count as 0. Rows that
    repeat an id are rows of their own: each is a query and can be found by the others.
    """
    spark = vectors.sparkSession
    packed = vectors.select(
        F.col(id_col).alias("id"),
        F.coalesce(queries, F.lit(False)).alias("asks"),
        whole_components(F.col(vector_col), scale).alias("vector"),
    ).where(F.col("vector").isNotNull())
    chosen = packed.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(pivots).collect()
    centres = matrix(sorted({bytes(r["vector"]) for r in chosen})) if chosen else np.zeros((1, 0), dtype="<i4")
    placed = stored(
        packed.select("*", _place(F.col("vector"), centres, k).alias("at"), F.monotonically_increasing_id().alias("item")).select(
            "item", "id", "asks", "vector", "at.*"
        ),
        "vector-cells",
    )
    asking = placed.where("asks")
    summaries = {
        r["cell"]: r
        for r in asking.groupBy("cell")
        .agg(F.count(F.lit(1)).alias("n"), F.max("distance").alias("reach"), F.max("square").alias("longest"), F.min("sure").alias("sure"))
        .collect()
    }
    kind = vectors.schema[id_col].dataType.simpleString()
    if not summaries:
        return spark.createDataFrame([], f"query_id {kind}, rank int, `{id_col}` {kind}, score bigint")
    between = _distances(centres, centres)
    groups = group_cells(between, {c: r["n"] for c, r in summaries.items()}, QUERY_BLOCK)
    group_of = F.create_map(*(F.lit(x) for g, cells in enumerate(groups) for c in cells for x in (c, g)))
    bounds = spark.createDataFrame(
        [
            (cell, g, [(float(between[cell, c] - summaries[c]["reach"]), summaries[c]["longest"], summaries[c]["sure"]) for c in cells])
            for cell in range(len(centres))
            for g, cells in enumerate(groups)
        ],
        "cell int, group int, cells array<struct<gap: double, longest: double, sure: double>>",
    )

    def can_matter(cell: Column) -> Column:
        apart = F.greatest(cell["gap"] - F.col("distance"), F.lit(0.0))
        lengths = cell["longest"] + F.col("square")
        return (lengths * (1 + SLACK) - apart * apart) / 2 + 1 >= cell["sure"]

    needed = placed.join(bounds, "cell").where(F.exists("cells", can_matter)).select("group", "item", "id", "vector")
    asked = asking.select(group_of[F.col("cell")].alias("group"), "item", F.col("id").alias("query_id"), "vector", "sure")

    def solve(queries: pa.Table, rows: pa.Table) -> pa.Table:
        rows = rows.take(pc.sort_indices(rows, sort_keys=[("id", "ascending"), ("item", "ascending")]))
        query_items, row_items = (t["item"].to_numpy() for t in (queries, rows))
        sure = queries["sure"].to_numpy()
        floors = np.where(np.isfinite(sure), np.floor(sure - np.abs(sure) * SLACK) - 1, LOWEST).astype(np.int64)
        query, row, score = best_rows(
            matrix(queries["vector"].to_pylist()),
            matrix(rows["vector"].to_pylist()),
            k,
            lambda begin, end: query_items[:, None] != row_items[begin:end],
            floors,
        )
        found = queries.select(["item", "query_id"]).take(query)
        other = rows.select(["id", "item"]).take(row)
        return pa.table(
            [found["item"], found["query_id"], other["id"], other["item"], pa.array(score)],
            names=["query", "query_id", "id", "item", "score"],
        )

    found = in_blocks(asked, needed, "group", solve, f"query bigint, query_id {kind}, id {kind}, item bigint, score bigint")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"), "item")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
