"""Pair files: headerless ``doc_a,doc_b,similarity`` CSV, sorted, never overwritten.

A pair file is a Spark CSV folder named like the file (``results.csv``), whose
part files, read in name order, hold the rows in descending similarity, ties
by ``doc_a`` then ``doc_b``. The rows are range-partitioned by that order, so
no single task sorts or writes all pairs. Fields with a comma, quote or line
break are quoted with inner quotes doubled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docpairs.sources.tables import publish, publish_cells

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("doc_a", T.StringType()),
        T.StructField("doc_b", T.StringType()),
        T.StructField("similarity", T.DoubleType()),
    ]
)


def _format_threshold(threshold: float) -> str:
    return repr(float(threshold))


# RFC-4180 quoting; ids keep their leading and trailing white space.
CSV_OPTIONS = {
    "header": False,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def pair_file_path(root: str, sample: str, threshold: float, heuristic: bool = False, name: str = "results") -> str:
    """``root/<sample>/<threshold>/<name>[_h].csv``."""
    suffix = "_h" if heuristic else ""
    return f"{root.rstrip('/')}/{sample}/{_format_threshold(threshold)}/{name}{suffix}.csv"


def write_pairs(pairs: DataFrame, path: str) -> bool:
    """Write ``pairs`` as a sorted headerless CSV at ``path`` unless it already exists.

    Returns True when the file was written, False when an existing complete
    file was left untouched.
    """
    spark = pairs.sparkSession
    ordered = pairs.select("doc_a", "doc_b", "similarity").orderBy(
        F.col("similarity").desc(), F.col("doc_a").asc(), F.col("doc_b").asc()
    )

    def write(staging: str) -> None:
        ordered.write.options(**CSV_OPTIONS).csv(staging)

    return publish(spark, path, write)


def _ordered(pairs: DataFrame, leading=()):
    keys = [*[F.col(c) for c in leading], F.col("similarity").desc(), F.col("doc_a").asc(), F.col("doc_b").asc()]
    n = max(pairs.sparkSession.sparkContext.defaultParallelism, 1)
    return pairs.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_pair_cells(pairs: DataFrame, cell_cols, cells, path_of) -> list[tuple]:
    """Write the pair file of every cell (values of ``cell_cols``) in one job.

    Rows are range-partitioned by cell and descending similarity, so each
    cell's part files, in name order, are sorted. Complete files are left
    untouched; returns the cells written.
    """
    cols = list(cell_cols)

    def write(df: DataFrame, staging: str) -> None:
        (
            _ordered(df.select(*cols, "doc_a", "doc_b", "similarity"), cols)
            .write.partitionBy(*cols)
            .options(**CSV_OPTIONS)
            .csv(staging)
        )

    return publish_cells(pairs, cols, cells, path_of, write)


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read a pair file back as ``doc_a, doc_b, similarity``."""
    return (
        spark.read.schema(PAIR_SCHEMA)
        .options(**CSV_OPTIONS)
        .option("multiLine", True)
        .csv(path)
    )
