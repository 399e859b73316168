"""Maintain the current corpus from the document feed read as a stream.

Each micro-batch is merged into a ``CorpusTable``, which rewrites only the buckets
that the batch touches. The highest revision wins whatever the arrival order and
late rows are never dropped: the merge is keyed by revision, not by event time, and
needs no watermark. After a stop, Spark replays at most the unfinished batch, and
merging rows again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docpairs.session import scratch_path
from docpairs.sources.corpus_table import CorpusTable
from docpairs.streaming.epochs import stream_path


def feed_schema(spark: SparkSession, source: str):
    return spark.read.parquet(source).schema


def start_corpus_merge(
    spark: SparkSession,
    source: str,
    state_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the streaming merge of the feed at ``source`` into ``state_root``; return the query."""
    reader = spark.readStream.schema(feed_schema(spark, source))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    stream = reader.parquet(stream_path(spark, source))

    table = CorpusTable(spark, state_root)

    def upsert(batch: DataFrame, epoch: int) -> None:
        table.merge(batch)

    writer = stream.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_table(spark: SparkSession, state_root: str) -> DataFrame:
    """The current corpus of the table at ``state_root``."""
    return CorpusTable(spark, state_root).current()


def corpus_stream_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming merge over ``folder``'s feed to the end and return the current corpus."""
    root = scratch_path(spark, "corpus_stream")
    query = start_corpus_merge(spark, f"{folder.rstrip('/')}/corpus.parquet", f"{root}/state", f"{root}/checkpoint")
    query.awaitTermination()
    return current_table(spark, f"{root}/state")
