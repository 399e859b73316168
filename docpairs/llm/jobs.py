"""The training-data operators applied to the tables of a dataset folder.

Every job is a function ``(spark, folder)`` that reads whole tables and returns
one result. Tables: ``documents`` (doc_id, text, lang, source), ``labels``
(doc_id, quality), ``pages`` (page_id, url), ``conversations`` (conv_id, turn,
role, text). Tokenizer files come from the folder that the environment variable
``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docpairs.llm.compression_quality import fit_quality, quality_score
from docpairs.llm.exact_dedup import duplicate_groups
from docpairs.llm.hard_negatives import hard_negatives
from docpairs.llm.language_id import fit_languages, language
from docpairs.llm.mixing import cycled_weights, plan_mixture, word_count
from docpairs.llm.nearest import nearest_rows
from docpairs.llm.packing import pack_pieces, rank_file_encoder, token_pieces
from docpairs.llm.periodic_runs import periodic_runs
from docpairs.llm.simhash import fingerprints, near_duplicates
from docpairs.llm.url_rules import match_urls
from docpairs.llm.winnowing import fingerprints as winnowing_fingerprints
from docpairs.llm.word_pieces import byte_level_counter, count_tokens

SEQUENCE_TOKENS = 2048
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MIX_REPEATS = 2
SHINGLE_WORDS = 3
NEAR_BITS = 2
VECTOR_STEPS = 256  # steps between 0 and 1 that vector components are rounded down to
NEGATIVES_EVERY = 100
NEAREST_EVERY = 50
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_encoder():
    """Encoder of the byte-level 50k vocabulary, with its end-of-text mark read as one token."""
    return rank_file_encoder(
        tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("byte_bpe_50k.json"), {"<|endoftext|>": 50256}
    )


def held_out(doc_id: Column) -> Column:
    """A third of the documents, never used for fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, n_words, n_tokens``: greedy piece counts with the byte-level 50k vocabulary."""
    return count_tokens(
        read_table(spark, folder, "documents"), lambda: byte_level_counter(tokenizer_path("byte_bpe_50k.json"))
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``: all documents in sequences of 2,048 tokens."""
    pieces = token_pieces(read_table(spark, folder, "documents"), document_encoder, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS
    )


def pack_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, piece, start, length, ids, sequence_id, offset``: the token ids of ``docs`` and their places in sequences."""
    return pack_pieces(token_pieces(docs, document_encoder, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: how many words of each document the mixture takes."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("words"))
    planned = plan_mixture(
        docs, cycled_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MIX_REPEATS, size=F.col("words")
    )
    taken = (F.col("size") * F.size("places")).cast("bigint")
    return planned.select("row.doc_id", "size", "source_size", "target", taken.alias("taken"))


def compare_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprints of texts and of edited versions, compared with each other and with a further text.

    ``texts`` has ``doc_id, text, edited, next_text``; null texts count as empty.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, positions, edited_positions``. ``near_edited`` and
    ``near_next`` are the likeness of the text's fingerprint to those of ``edited``
    and ``next_text``; the positions say, eight hex digits each, where the hashes of
    the two fingerprints stand.
    """
    done = texts.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        winnowing_fingerprints(F.col("text"), F.col("edited"), compared=[F.col("next_text")]).alias("f"),
    )
    return done.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.lower(F.hex("f.hashes_0")).alias("fingerprint"),
        F.lower(F.hex("f.hashes_1")).alias("edited_fingerprint"),
        F.col("f.near_1").alias("near_edited"),
        F.col("f.near_2").alias("near_next"),
        F.lower(F.hex("f.positions_0")).alias("positions"),
        F.lower(F.hex("f.positions_1")).alias("edited_positions"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document."""
    docs = read_table(spark, folder, "documents")
    return duplicate_groups(docs, carry=[F.sha2("text", 256).alias("text_sha256")])


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, lang_pred, score, ambiguous``, learned from the labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out(F.col("doc_id"))).withColumn("label", F.col("lang")), id_col="doc_id")
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language(F.col("text"), model).alias("l")).select(
        "doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.ambiguous"
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, fingerprint, component_id``: documents linked by fingerprints at most 2 bits apart."""
    prints = fingerprints(read_table(spark, folder, "documents"), SHINGLE_WORDS)
    return near_duplicates(prints, NEAR_BITS).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every page."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    return match_urls(read_table(spark, folder, "pages"), rules)


def quality_model(spark: SparkSession, folder: str):
    """The quality classifier, learned from the labelled documents that are not held out."""
    labels = read_table(spark, folder, "labels").where(~held_out(F.col("doc_id")))
    return fit_quality(read_table(spark, folder, "documents"), labels.withColumn("label", F.col("quality")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, held_out, score, predicted``: how likely each document is good text."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        quality_score(F.col("text"), quality_model(spark, folder)).alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def mined_negatives(vectors: DataFrame) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``: 5 negatives for 5 positives.

    Every hundredth id is an anchor; negatives score 80 to 100 percent of the positive.
    """
    return hard_negatives(vectors, F.col("vec_id") % NEGATIVES_EVERY == 0, scale=VECTOR_STEPS)


def run_digests(docs: DataFrame) -> DataFrame:
    """Periodic runs of words in every document: their number, the longest one, and digests.

    ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256``. The longest run is the first among equals, with the
    shorter period if both start together. ``runs_sha256`` is taken over one line
    ``start,length,period`` per run, ``collapsed_sha256`` over the words that stay
    when every run is cut to its first period.
    """
    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("r"))
    order = lambda r: F.struct((-r["length"]).alias("l"), r["start"].alias("start"), r["period"].alias("period"))
    longest = F.array_min(F.transform("r.runs", order))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    return found.select("doc_id", F.size("r.runs").cast("bigint").alias("n_runs"), longest.alias("longest"), "r.*").select(
        "doc_id",
        "n_runs",
        "longest.start",
        (-F.col("longest.l")).alias("length"),
        "longest.period",
        F.expr("1000 * -longest.l div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """``query_id, rank, vec_id, score``: the 5 best other vectors for every fiftieth id."""
    return nearest_rows(read_table(spark, folder, "embeddings"), F.col("vec_id") % NEAREST_EVERY == 0, scale=VECTOR_STEPS)
