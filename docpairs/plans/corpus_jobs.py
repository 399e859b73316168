"""Jobs over the current corpus: merge, readers, word counts, samples and cleaning.

Every job takes ``(spark, folder)``, where ``folder`` holds the Parquet tables
``corpus`` (the versioned feed), ``queries``, ``qrels``, ``stop_words`` and
``lemma_forms``, and returns a DataFrame. Jobs that store tables write them
under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpairs.functions.text import is_blank, strip_whitespace
from docpairs.operators import cleaning as C
from docpairs.operators import corpus as K
from docpairs.plans.corpus_vectors import MIN_WORDS, current, eligible, input_fingerprint
from docpairs.session import require_checkpoint_dir, scratch_path
from docpairs.sources import feed as FD
from docpairs.sources import judgments as J
from docpairs.sources.corpus_table import CorpusTable
from docpairs.sources.tables import write_table

DEFAULT_K = 1000
DEFAULT_SEED = 0


def corpus_upsert_merge(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge the feed into the corpus table at ``target`` and return the current corpus.

    Latest revision per document, tombstones delete. Running it again changes nothing
    and writes nothing. Without a ``target`` the table lies in the checkpoint folder,
    one for each state of the input files.
    """
    if target is None:
        target = f"{require_checkpoint_dir(spark)}/docpairs/current_corpus/{input_fingerprint(spark, folder)}"
    table = CorpusTable(spark, target)
    table.merge(FD.read_table(spark, folder, "corpus"))
    return table.current()


def corpus_as_of(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """The current corpus as of ``as_of`` (default: the midpoint of the feed's delivery times)."""
    feed = FD.read_table(spark, folder, "corpus")
    if as_of is None:
        bounds = feed.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
        as_of = bounds["lo"] + (bounds["hi"] - bounds["lo"]) / 2
    return FD.corpus_as_of(feed, as_of)


def corpus_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write rejected feed rows with their reason to a quarantine table and return them."""
    feed = FD.read_table(spark, folder, "corpus")
    accepted, rejected = FD.validate_feed(feed, MIN_WORDS)
    root = scratch_path(spark, "feed_validation")
    write_table(accepted, f"{root}/accepted")
    return write_table(rejected, f"{root}/quarantine", key="doc_id")


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return FD.read_corpus(current(spark, folder))


def read_queries(spark: SparkSession, folder: str) -> DataFrame:
    return J.judged_queries(FD.read_table(spark, folder, "queries"), FD.read_table(spark, folder, "qrels"))


def read_qrels(spark: SparkSession, folder: str) -> DataFrame:
    return J.resolve_judgments(FD.read_table(spark, folder, "qrels"))


def load_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Write the current corpus, judged queries and judgments; return their row counts."""
    root = scratch_path(spark, "dataset")
    tables = {
        "corpus": (current(spark, folder), "doc_id"),
        "queries": (read_queries(spark, folder), "query_id"),
        "qrels": (read_qrels(spark, folder), "query_id"),
    }
    counts = None
    for name, (df, key) in tables.items():
        stored = write_table(df, f"{root}/{name}", key=key)
        row = stored.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        counts = row if counts is None else counts.unionByName(row)
    return counts


def qrels_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per judged query: repeated, conflicting and dangling judgments."""
    qrels = FD.read_table(spark, folder, "qrels")
    queries = FD.read_table(spark, folder, "queries").select("query_id").distinct()
    docs = current(spark, folder).select(F.col("doc_id").alias("corpus_id"))
    per_pair = (
        qrels.groupBy("query_id", "corpus_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.countDistinct("score").alias("_scores"))
        .join(docs.withColumn("_known_doc", F.lit(True)), "corpus_id", "left")
    )
    relevant = (
        J.resolve_judgments(qrels)
        .where(F.col("score") >= 1)
        .groupBy("query_id")
        .agg(F.count(F.lit(1)).alias("n_relevant"))
    )
    report = per_pair.groupBy("query_id").agg(
        F.sum("_lines").alias("n_lines"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.count(F.when(F.col("_scores") >= 2, True)).alias("n_conflicts"),
        F.count(F.when(F.col("_known_doc").isNull(), True)).alias("n_missing_doc"),
    )
    return (
        report.join(queries.withColumn("known_query", F.lit(True)), "query_id", "left")
        .join(relevant, "query_id", "left")
        .select(
            "query_id",
            F.coalesce(F.col("known_query"), F.lit(False)).alias("known_query"),
            F.col("n_lines").cast("long"),
            F.col("n_pairs").cast("long"),
            F.col("n_conflicts").cast("long"),
            F.col("n_missing_doc").cast("long"),
            F.coalesce(F.col("n_relevant"), F.lit(0)).cast("long").alias("n_relevant"),
        )
    )


def exact_duplicate_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Current documents whose text (edge white space removed) is shared with another document.

    Documents are grouped by the SHA-256 digest and length of their stripped
    text rather than by the text itself, so the shuffle carries a few dozen
    bytes per document instead of whole texts.
    """
    docs = current(spark, folder).where(~is_blank(F.col("text")))
    stripped = strip_whitespace(F.col("text"))
    keyed = docs.select(
        "doc_id", F.sha2(stripped, 256).alias("_digest"), F.octet_length(stripped).alias("_bytes")
    )
    groups = (
        keyed.groupBy("_digest", "_bytes")
        .agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("group_size"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, ["_digest", "_bytes"]).select("doc_id", "group_id", "group_size")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    return K.word_counts(current(spark, folder))


def filter_min_words(spark: SparkSession, folder: str, n: int = MIN_WORDS) -> DataFrame:
    return K.filter_min_words(current(spark, folder), n)


def order_by_length(spark: SparkSession, folder: str) -> DataFrame:
    return K.order_by_length(eligible(spark, folder))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    return K.corpus_size(current(spark, folder), MIN_WORDS)


def index_documents(spark: SparkSession, folder: str) -> DataFrame:
    return K.index_documents(eligible(spark, folder))


def sample_longest(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    return K.sample_longest(eligible(spark, folder), k)


def sample_shortest(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    return K.sample_shortest(eligible(spark, folder), k)


def sample_random(spark: SparkSession, folder: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return K.sample_random(eligible(spark, folder), k, seed)


def named_samples(spark: SparkSession, folder: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    return K.named_samples(eligible(spark, folder), k, seed).select("sample_name", "doc_id")


def compact_document(spark: SparkSession, folder: str) -> DataFrame:
    return C.compact_document(current(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    return C.tokenize(C.compact_document(current(spark, folder)))


def remove_stopwords(spark: SparkSession, folder: str) -> DataFrame:
    tokens = C.tokenize(C.compact_document(current(spark, folder)))
    return C.remove_stopwords(tokens, FD.read_table(spark, folder, "stop_words"))


def remove_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    tokens = C.tokenize(C.compact_document(current(spark, folder)))
    return C.edit_tokens(tokens, stop_words=FD.read_table(spark, folder, "stop_words"), drop_punctuation=True)


def lemmatize(spark: SparkSession, folder: str) -> DataFrame:
    tokens = C.tokenize(C.compact_document(current(spark, folder)))
    return C.edit_tokens(
        tokens,
        stop_words=FD.read_table(spark, folder, "stop_words"),
        drop_punctuation=True,
        lemma_forms=FD.read_table(spark, folder, "lemma_forms"),
    )


def clean_documents(spark: SparkSession, folder: str) -> DataFrame:
    return C.clean_documents(
        current(spark, folder),
        FD.read_table(spark, folder, "stop_words"),
        FD.read_table(spark, folder, "lemma_forms"),
    )
