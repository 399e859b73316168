"""Daily run counts and mean times per strategy from the run log read as a stream.

Repeats are removed by Spark's ``dropDuplicatesWithinWatermark`` on
``run_id`` with a 4-day watermark on ``logged_at``: records arrive at most 3
days late, so none is dropped, and the de-duplication state only holds the
last few days of run ids. As every run passes once, counts and sums add up: each
micro-batch publishes, as one epoch, what it adds to the days it touches, in one
partition per day, and reads nothing. A replayed batch finds its epoch complete and
changes nothing. The windows are the sums over all epochs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpairs.session import scratch_path
from docpairs.sources.tables import is_complete, publish
from docpairs.streaming.epochs import complete_epochs, epoch_path, stream_path

LATENESS = "4 days"


def utc_day_start(ts):
    """Midnight UTC of the day of ``ts``, independent of the session time zone."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000))
    return F.timestamp_seconds(day * F.lit(86_400))


def _day_rows(runs: DataFrame) -> DataFrame:
    return runs.select(
        "run_id",
        utc_day_start(F.col("logged_at")).alias("day_start"),
        "strategy",
        F.col("total_time").isNull().alias("failed"),
        "total_time",
    )


def window_metrics(runs: DataFrame) -> DataFrame:
    """``day_start, strategy, runs, failed, mean_total_time`` from distinct runs."""
    return runs.groupBy("day_start", "strategy").agg(
        F.countDistinct("run_id").alias("runs"),
        F.countDistinct(F.when(F.col("failed"), F.col("run_id"))).alias("failed"),
        F.avg("total_time").alias("mean_total_time"),
    )


def window_sums(runs: DataFrame) -> DataFrame:
    """``day_start, strategy, runs, failed, timed, total_time``: what distinct runs add to their windows."""
    return runs.groupBy("day_start", "strategy").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if("failed").alias("failed"),
        F.count("total_time").alias("timed"),
        F.sum("total_time").alias("total_time"),
    )


def start_run_metrics(
    spark: SparkSession,
    source: str,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
):
    """Start the metrics stream over the run log at ``source``; return the query."""
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = (
        reader.parquet(stream_path(spark, source))
        .withWatermark("logged_at", LATENESS)
        .dropDuplicatesWithinWatermark(["run_id"])
    )
    def update(batch: DataFrame, epoch: int) -> None:
        if not is_complete(spark, epoch_path(root, epoch)):
            added = window_sums(_day_rows(batch))
            publish(spark, epoch_path(root, epoch), added.repartition("day_start").write.partitionBy("day_start").parquet)

    return (
        stream.writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def final_metrics(spark: SparkSession, root: str) -> DataFrame:
    """All windows as of the last batch. A filter on ``day_start`` reads only these days."""
    epochs = complete_epochs(spark, root)
    if not epochs:
        raise FileNotFoundError(f"no metric windows under {root}")
    columns = "strategy string, runs bigint, failed bigint, timed bigint, total_time double, epoch bigint, day_start timestamp"
    added = spark.read.schema(columns).parquet(root).where(F.col("epoch") <= epochs[-1])
    return (
        added.groupBy("day_start", "strategy")
        .agg(*(F.sum(c).alias(c) for c in ("runs", "failed", "timed", "total_time")))
        .select("day_start", "strategy", "runs", "failed", F.try_divide("total_time", "timed").alias("mean_total_time"))
    )


def stream_run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Run the metrics stream over ``folder``'s run log to the end and return the windows."""
    root = scratch_path(spark, "run_metrics")
    query = start_run_metrics(spark, f"{folder.rstrip('/')}/run_log.parquet", f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    return final_metrics(spark, f"{root}/out")
