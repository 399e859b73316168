"""Connected components of an edge list by alternating star contractions.

Label propagation moves a small label one hop per round, so a long chain needs
as many rounds as it has links. Star contractions hang whole neighbourhoods
under their smallest member instead: the *large star* links every larger
neighbour of a node to the smallest node around it, the *small star* does the
same for the smaller neighbours. Alternating both halves the depth of the trees
again and again, and the edges end as one star per component. The number of
edges never grows by more than the number of nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docpairs.session import WorkingTables, stored


def _large_star(edges: DataFrame) -> DataFrame:
    around = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = around.groupBy("u").agg(F.min("v").alias("m"))
    return (
        around.join(smallest, "u")
        .where(F.col("v") > F.col("u"))
        .select(F.least("m", "u").alias("a"), F.col("v").alias("b"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("b").agg(F.min("a").alias("m"))
    moved = (
        edges.join(smallest, "b")
        .where(F.col("a") != F.col("m"))
        .select(F.col("m").alias("a"), F.col("a").alias("b"))
    )
    return moved.unionByName(smallest.select(F.col("m").alias("a"), "b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")), F.bit_xor(F.xxhash64("b", "a"))
    ).first()
    return tuple(row)


def connected_components(edges: DataFrame, left: str = "doc_a", right: str = "doc_b") -> DataFrame:
    """``node, component``: the smallest node of the component of every linked node.

    Runs until a round changes nothing; the edges of a finished round are deleted. Edges with a null end and edges from a
    node to itself are ignored, so a node without another partner is not listed.
    """
    ends = edges.select(F.col(left).alias("_l"), F.col(right).alias("_r")).where(F.col("_l") != F.col("_r"))
    edges_of = lambda df: stored(df, "components")
    current = edges_of(ends.select(F.least("_l", "_r").alias("a"), F.greatest("_l", "_r").alias("b")).distinct())
    before, last = _signature(current), None
    while before[0]:
        with WorkingTables() as tables:
            contracted = edges_of(_small_star(_large_star(current)))
        after = _signature(contracted)
        if after == before:
            tables.delete()
            break
        if last:
            last.delete()
        current, before, last = contracted, after, tables
    roots = current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(roots)
