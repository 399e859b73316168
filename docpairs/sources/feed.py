"""The versioned document feed and the current corpus derived from it.

The feed holds one row per delivered document version: revisions, tombstones
(``status = 'withdrawn'``) and verbatim re-deliveries. The current corpus keeps,
per ``doc_id``, the row with the highest revision, and drops the document when
that row is a tombstone.

The merge takes each column from the row with the highest revision of its document.
The same rows merged in any batch order, or twice, give the same table. Columns that
a query does not use are not read, and Spark combines rows map-side before the
shuffle: a document with millions of re-deliveries still sends at most one row per
map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpairs.functions.text import is_blank, word_count

ACTIVE = "active"
WITHDRAWN = "withdrawn"

# Columns of a feed row, in table order.
FEED_COLUMNS = ["doc_id", "revision", "status", "title", "text", "metadata", "updated_at", "ingested_at"]
# Columns of the current corpus.
CURRENT_COLUMNS = ["doc_id", "revision", "title", "text", "url", "pubmed_id", "updated_at"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored in ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def latest_revisions(feed: DataFrame) -> DataFrame:
    """Per ``doc_id`` the feed row with the highest revision, tombstones kept.

    Rows equal in ``(doc_id, revision)`` must be copies, so it does not matter
    which of them a column comes from.
    """
    rest = [c for c in FEED_COLUMNS if c not in ("doc_id", "revision")]
    return feed.groupBy("doc_id").agg(F.max("revision").alias("revision"), *(F.max_by(c, "revision").alias(c) for c in rest))


def current_from_latest(latest: DataFrame) -> DataFrame:
    """The current corpus from a table of latest revisions."""
    return latest.where(~F.col("status").eqNullSafe(F.lit(WITHDRAWN))).select(
        "doc_id",
        "revision",
        "title",
        "text",
        F.col("metadata.url").alias("url"),
        F.col("metadata.pubmed_id").alias("pubmed_id"),
        "updated_at",
    )


def current_corpus(feed: DataFrame) -> DataFrame:
    """Merge the feed into the current corpus: latest revision wins, tombstones delete."""
    return current_from_latest(latest_revisions(feed))


def merge_batch(latest: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Upsert a batch of feed rows into a table of latest revisions.

    The result keeps tombstones, so a late, lower revision that arrives after
    a withdrawal cannot bring the document back.
    """
    rows = batch.select(*FEED_COLUMNS)
    if latest is not None:
        rows = latest.select(*FEED_COLUMNS).unionByName(rows)
    return latest_revisions(rows)


def corpus_as_of(feed: DataFrame, as_of) -> DataFrame:
    """The current corpus as it stood when the feed had delivered rows up to ``as_of``.

    The filter on ``ingested_at`` reaches the Parquet scan as a pushed filter.
    """
    delivered = feed.where(F.col("ingested_at") <= F.lit(as_of).cast("timestamp"))
    return current_corpus(delivered).select("doc_id", "revision", "title", "text", "updated_at")


def validate_feed(feed: DataFrame, min_words: int = 50) -> tuple[DataFrame, DataFrame]:
    """Split feed rows into (accepted, rejected).

    ``rejected`` has one row per distinct failing row: ``doc_id, revision,
    reason``, the reason being the first failing check of ``bad_status``,
    ``empty_text`` and ``too_short``. ``accepted`` holds the passing rows
    unchanged.
    """
    status = F.col("status")
    active = status == ACTIVE
    reason = (
        F.when(status.isNull() | ~status.isin(ACTIVE, WITHDRAWN), F.lit("bad_status"))
        .when(active & is_blank(F.col("text")), F.lit("empty_text"))
        .when(active & (word_count(F.col("text")) < F.lit(min_words)), F.lit("too_short"))
    )
    checked = feed.withColumn("_reason", reason)
    accepted = checked.where(F.col("_reason").isNull()).drop("_reason")
    rejected = (
        checked.where(F.col("_reason").isNotNull())
        .select("doc_id", "revision", F.col("_reason").alias("reason"))
        .distinct()
    )
    return accepted, rejected


def read_corpus(current: DataFrame) -> DataFrame:
    """The corpus as ``doc_id, title, text`` with null title or text as ''."""
    return current.select(
        "doc_id",
        F.coalesce(F.col("title"), F.lit("")).alias("title"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
