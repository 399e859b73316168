"""Pair files, dense positions and sweep cells in odd situations."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from docpairs.functions.text import tokenize
from docpairs.operators.numbering import dense_index
from docpairs.sources.pair_files import read_pairs, write_pairs
from docpairs.sources.tables import is_complete, publish_cells


def test_padded_ids_survive_a_pair_file(spark, tmp_path):
    rows = [(" a ", "b\t", 0.9), ('q"', "x,y", 0.8)]
    path = str(tmp_path / "pairs.csv")
    write_pairs(spark.createDataFrame(rows, "doc_a string, doc_b string, similarity double"), path)
    assert [tuple(r) for r in read_pairs(spark, path).collect()] == rows


def test_positions_are_dense_with_extra_columns(spark):
    n = 400_000
    table = spark.range(n).select((F.col("id") * 7919 % n).alias("key"), F.sha2(F.col("id").cast("string"), 256).alias("extra"))
    numbered = dense_index(table, [F.col("key").asc()], "position").repartition(3)
    assert numbered.where("position != key").count() == 0
    assert numbered.select("position").distinct().count() == n


def test_small_thresholds_and_partial_cells(spark, tmp_path):
    rows = spark.createDataFrame([(0.0005, "a"), (0.5, "b")], "t double, x string")
    path_of = lambda cell: str(tmp_path / f"cell-{cell[0]!r}")
    os.makedirs(path_of((0.5,)))  # a cell without its completion marker
    publish_cells(rows, ["t"], [(0.0005,), (0.5,)], path_of, lambda df, staging: df.write.partitionBy("t").parquet(staging))
    for t, x in ((0.0005, "a"), (0.5, "b")):
        assert is_complete(spark, path_of((t,)))
        assert [r.x for r in spark.read.parquet(path_of((t,))).collect()] == [x]


def test_lone_negation_stays_whole(spark):
    got = spark.createDataFrame([("n't don't it's",)], "t string").select(tokenize(F.col("t")).alias("w")).first().w
    assert got == ["n't", "do", "n't", "it", "'s"]
