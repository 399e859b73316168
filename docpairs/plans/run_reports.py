"""Reports over logged benchmark runs of the similarity join.

``run_log`` holds one row per logged run, with verbatim repeats; rows equal in
``run_id`` are copies, so every report first keeps one row per ``run_id``
(a map-side combined aggregate, not a sort). A run failed when its
``total_time`` is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpairs.session import scratch_path
from docpairs.sources.feed import read_table
from docpairs.sources.tables import write_table

SEQUENTIAL = "sequential"
MAPREDUCE = "mapreduce"
TOLERANCE = 1e-6


def unique_runs(run_log: DataFrame) -> DataFrame:
    """One row per ``run_id``."""
    return run_log.dropDuplicates(["run_id"])


def _runs(spark: SparkSession, folder: str) -> DataFrame:
    return unique_runs(read_table(spark, folder, "run_log"))


def timing_table(runs: DataFrame) -> DataFrame:
    """Runs and mean total time per strategy, sample, threshold, heuristic and executor label."""
    return (
        runs.where(F.col("total_time").isNotNull())
        .groupBy("strategy", "sample_name", "threshold", "heuristic", "n_executors")
        .agg(F.count(F.lit(1)).alias("runs"), F.avg("total_time").alias("mean_total_time"))
    )


def run_report(spark: SparkSession, folder: str) -> DataFrame:
    return timing_table(_runs(spark, folder))


def run_series(spark: SparkSession, folder: str, sample_name: str | None = None, threshold: float | None = None) -> DataFrame:
    """Run records matching an optional sample and threshold, projected for charts."""
    runs = _runs(spark, folder)
    if sample_name is not None:
        runs = runs.where(F.col("sample_name") == F.lit(sample_name))
    if threshold is not None:
        runs = runs.where(F.col("threshold") == F.lit(float(threshold)))
    return runs.select(
        "run_id", "strategy", "sample_name", "threshold", "heuristic", "n_executors", "n_slices", "total_time"
    )


def mean_time_by_executors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean mapreduce total time per setting, over all slice counts."""
    runs = _runs(spark, folder).where((F.col("strategy") == MAPREDUCE) & F.col("total_time").isNotNull())
    return runs.groupBy("sample_name", "threshold", "heuristic", "n_executors").agg(
        F.count(F.lit(1)).alias("runs"), F.avg("total_time").alias("mean_total_time")
    )


def distinct_thresholds(spark: SparkSession, folder: str) -> DataFrame:
    """Thresholds run per strategy and heuristic setting, sorted."""
    return (
        read_table(spark, folder, "run_log")
        .select("strategy", "heuristic", "threshold")
        .distinct()
        .orderBy("strategy", "heuristic", "threshold")
    )


def check_variant_thresholds(runs: DataFrame) -> None:
    """Raise ``ValueError`` when mapreduce runs with and without the heuristic cover different thresholds.

    The runs of all samples count together, failed ones too. Sequential runs don't matter.
    """
    logged = (
        runs.where(F.col("strategy") == MAPREDUCE)
        .groupBy("threshold")
        .agg(F.bool_or(~F.col("heuristic")).alias("exact"), F.bool_or("heuristic").alias("heuristic"))
    )
    one_sided = logged.where(F.col("exact") != F.col("heuristic")).orderBy("threshold").collect()
    if one_sided:
        found = ", ".join(f"{r['threshold']} ({'exact' if r['exact'] else 'heuristic'} only)" for r in one_sided)
        raise ValueError(f"exact and heuristic mapreduce runs cover different thresholds: {found}")


def compare_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Exact and heuristic mean times side by side; refuses unequal threshold sets."""
    return variant_means(_runs(spark, folder))


def variant_means(runs: DataFrame) -> DataFrame:
    """``strategy, sample_name, threshold, exact_mean_time, heuristic_mean_time`` of distinct runs, failed ones included."""
    check_variant_thresholds(runs)
    return runs.groupBy("strategy", "sample_name", "threshold").agg(
        F.avg(F.when(~F.col("heuristic"), F.col("total_time"))).alias("exact_mean_time"),
        F.avg(F.when(F.col("heuristic"), F.col("total_time"))).alias("heuristic_mean_time"),
    )


def strategy_speedup(spark: SparkSession, folder: str) -> DataFrame:
    """Brute-force over prefix-filter mean time per sample, threshold and heuristic."""
    runs = _runs(spark, folder).where(F.col("total_time").isNotNull())
    means = runs.groupBy("sample_name", "threshold", "heuristic").agg(
        F.avg(F.when(F.col("strategy") == SEQUENTIAL, F.col("total_time"))).alias("seq_mean_time"),
        F.avg(F.when(F.col("strategy") == MAPREDUCE, F.col("total_time"))).alias("mr_mean_time"),
    )
    return means.withColumn("speedup", F.try_divide(F.col("seq_mean_time"), F.col("mr_mean_time")))


def checked_runs(runs: DataFrame) -> DataFrame:
    """``run_id, failed, consistent`` for one row per run."""
    c = F.col
    total = c("total_time")

    def close(expected):
        return F.abs(total - expected) <= F.lit(TOLERANCE)

    sequential = (
        c("tfidf_time").isNotNull()
        & c("cosine_time").isNotNull()
        & c("find_time").isNotNull()
        & close(c("tfidf_time") + c("cosine_time") + c("find_time"))
        & c("exec_time").isNull()
        & c("n_slices").isNull()
        & c("n_executors").isNull()
    )
    mapreduce = (
        c("tfidf_time").isNotNull()
        & c("exec_time").isNotNull()
        & c("n_slices").isNotNull()
        & c("n_executors").isNotNull()
        & close(c("tfidf_time") + c("exec_time"))
        & c("cosine_time").isNull()
        & c("find_time").isNull()
    )
    consistent = (
        F.when(total.isNull(), F.lit(None).cast("boolean"))
        .when(c("strategy") == SEQUENTIAL, F.coalesce(sequential, F.lit(False)))
        .when(c("strategy") == MAPREDUCE, F.coalesce(mapreduce, F.lit(False)))
        .otherwise(F.lit(False))
    )
    return runs.select("run_id", total.isNull().alias("failed"), consistent.alias("consistent"))


def run_records_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the checked run records, one per run."""
    checked = checked_runs(_runs(spark, folder))
    return write_table(checked, scratch_path(spark, "run_records"), key="run_id")
