"""Gap-free zero-based positions in a total order, without a one-task window.

An unpartitioned ``row_number()`` pulls every row into a single task. Instead
the rows are range-partitioned on the sort key and sorted within partitions;
each row's position inside its partition comes from
``monotonically_increasing_id`` and each partition's offset from a running sum
over the per-partition counts. The counts table has one row per (partition,
group), so it is bounded by the partition count times the group count, and is
the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docpairs.session import stored


def dense_index(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    groups: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the zero-based position of each row in ``order`` within its group.

    ``order`` must be a total order (end it with a unique key) so that the
    numbering is deterministic.
    """
    spark = df.sparkSession
    n = num_partitions or max(spark.sparkContext.defaultParallelism, 1)
    keys = [F.col(g) for g in groups] + list(order)
    # Written once: evaluated again, the ranges could be sampled differently and the offsets would not fit.
    ranged = stored(
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id()),
        "numbering",
    )
    stats = ranged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.select(
        "_part",
        *groups,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    return (
        ranged.join(F.broadcast(offsets), ["_part", *groups])
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
        .drop("_part", "_mid", "_first", "_offset")
    )
