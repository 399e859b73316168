"""Jobs over the TF-IDF model of the eligible corpus.

The document set is the eligible current corpus (at least 50 words), cleaned
and fitted once; ``N`` counts its documents, those without terms included.
Each job takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docpairs.operators import neighbours as NB
from docpairs.operators import prefix as P
from docpairs.operators import retrieval as R
from docpairs.operators import similarity as S
from docpairs.operators import vectors as V
from docpairs.operators.corpus import word_counts
from docpairs.operators.posting_join import similarity_links
from docpairs.plans.corpus_vectors import MIN_WORDS, cleaned_eligible, current, eligible_weights, read_inputs
from docpairs.session import cut_lineage, scratch_path
from docpairs.sources import feed as FD
from docpairs.sources import judgments as J
from docpairs.sources.tables import write_table

THRESHOLDS = (0.3, 0.5, 0.7, 0.9)


def _model(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return eligible_weights(read_inputs(spark, folder))


def term_counts(spark: SparkSession, folder: str) -> DataFrame:
    return V.term_counts(cleaned_eligible(read_inputs(spark, folder)))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return V.document_frequency(V.term_counts(cleaned_eligible(read_inputs(spark, folder))))


def idf(spark: SparkSession, folder: str) -> DataFrame:
    return V.vocabulary(cleaned_eligible(read_inputs(spark, folder)))


def tfidf(spark: SparkSession, folder: str) -> DataFrame:
    return _model(spark, folder)[1]


def rank_terms(spark: SparkSession, folder: str) -> DataFrame:
    return V.rank_terms(V.document_frequency(V.term_counts(cleaned_eligible(read_inputs(spark, folder)))))


def document_mass(spark: SparkSession, folder: str) -> DataFrame:
    cleaned, weights = _model(spark, folder)
    return V.document_mass(weights, cleaned)


def order_by_mass(spark: SparkSession, folder: str) -> DataFrame:
    cleaned, weights = _model(spark, folder)
    return V.order_by_mass(V.document_mass(weights, cleaned))


def document_vectors(spark: SparkSession, folder: str) -> DataFrame:
    return V.document_vectors(_model(spark, folder)[1])


def term_max_weight(spark: SparkSession, folder: str) -> DataFrame:
    return V.term_max_weight(_model(spark, folder)[1])


def prefix_boundary(spark: SparkSession, folder: str, t: float = 0.7) -> DataFrame:
    return P.prefix_boundary(_model(spark, folder)[1], t)


def prefix_postings(spark: SparkSession, folder: str, t: float = 0.7) -> DataFrame:
    return P.prefix_postings(_model(spark, folder)[1], t)


def inverted_index(spark: SparkSession, folder: str, t: float = 0.7) -> DataFrame:
    return P.inverted_index(P.prefix_postings(_model(spark, folder)[1], t))


def candidate_pairs(spark: SparkSession, folder: str, t: float = 0.7) -> DataFrame:
    return P.candidate_pairs(_model(spark, folder)[1], t)


def pairwise_cosine(spark: SparkSession, folder: str) -> DataFrame:
    return S.pairwise_cosine(_model(spark, folder)[1])


def score_pairs(spark: SparkSession, folder: str, t: float = 0.7) -> DataFrame:
    """Exact cosine of the prefix-filter candidates at ``t``."""
    weights = _model(spark, folder)[1]
    return S.score_pairs(P.candidate_pairs(weights, t), weights)


def similarity_join(spark: SparkSession, folder: str, t: float = 0.7, strategy: str = "postings") -> DataFrame:
    return S.similarity_join(_model(spark, folder)[1], t, strategy=strategy)


def length_filtered_join(spark: SparkSession, folder: str, t: float = 0.7, strategy: str = "postings") -> DataFrame:
    return S.length_filtered_join(_model(spark, folder)[1], t, strategy=strategy)


def prefix_filtered_join(spark: SparkSession, folder: str, t: float = 0.7, heuristic: bool = False) -> DataFrame:
    return S.similarity_join(_model(spark, folder)[1], t, heuristic=heuristic, strategy="postings")


def threshold_sweep(
    spark: SparkSession, folder: str, thresholds: Sequence[float] = THRESHOLDS, heuristic: bool = False
) -> DataFrame:
    return S.threshold_sweep(_model(spark, folder)[1], thresholds, heuristic=heuristic)


def length_heuristic_loss(spark: SparkSession, folder: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Per threshold: exact pairs, pairs kept by the length rule, and pairs lost."""
    counts = S.pair_counts(_model(spark, folder)[1], thresholds)
    return counts.select(
        "threshold",
        F.col("exact_pairs").cast("long"),
        F.col("heuristic_pairs").cast("long"),
        (F.col("exact_pairs") - F.col("heuristic_pairs")).cast("long").alias("lost"),
    )


def top_k_similar_documents(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return NB.top_k_similar(_model(spark, folder)[1], k).select(
        "doc_id", "neighbor_id", F.col("neighbor_rank").cast("int"), "similarity"
    )


def near_duplicate_clusters(spark: SparkSession, folder: str, t: float = 0.9) -> DataFrame:
    return NB.near_duplicate_clusters(similarity_links(_model(spark, folder)[1], S.validate_threshold(t)))


def deduplicated_corpus(spark: SparkSession, folder: str, t: float = 0.9) -> DataFrame:
    """Write and return the eligible corpus with one representative per near-duplicate cluster."""
    cleaned, weights = _model(spark, folder)
    clusters = NB.near_duplicate_clusters(similarity_links(weights, S.validate_threshold(t)))
    kept = NB.deduplicate(cleaned, clusters)
    return write_table(kept, scratch_path(spark, "deduplicated_corpus"), key="doc_id")


def _retrieval(spark: SparkSession, folder: str):
    inputs = read_inputs(spark, folder)
    cleaned, weights = eligible_weights(inputs)
    queries = J.judged_queries(FD.read_table(spark, folder, "queries"), FD.read_table(spark, folder, "qrels"))
    qw = cut_lineage(R.query_weights(queries, V.vocabulary(cleaned), inputs.stop_words, inputs.lemma_forms))
    return queries, R.query_scores(qw, weights)


def query_document_matches(spark: SparkSession, folder: str, t: float = 0.3) -> DataFrame:
    return R.query_matches(_retrieval(spark, folder)[1], t)


def retrieval_top_k(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    return R.top_k_documents(_retrieval(spark, folder)[1], k).select(
        "query_id", "doc_id", F.col("doc_rank").cast("int"), "similarity"
    )


def retrieval_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    queries, scores = _retrieval(spark, folder)
    ranked = R.top_k_documents(scores, 100)
    judgments = J.resolve_judgments(FD.read_table(spark, folder, "qrels"))
    return R.evaluate(ranked, judgments, queries)


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate (0.5% relative standard deviation) of the distinct terms."""
    tf = V.term_counts(cleaned_eligible(read_inputs(spark, folder)))
    return tf.agg(F.approx_count_distinct("term", rsd=0.005).cast("double").alias("n_terms"))


def approx_length_quantiles(spark: SparkSession, folder: str, qs: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Greenwald-Khanna quantiles of eligible word counts (rank error 1e-4)."""
    counts = word_counts(current(spark, folder)).where(F.col("n_words") >= MIN_WORDS)
    est = counts.agg(F.percentile_approx("n_words", list(qs), 10_000).alias("_v"))
    return est.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("_v").alias("v"))).alias("_z")
    ).select(F.col("_z.q").alias("q"), F.col("_z.v").cast("long").alias("n_words_q"))


def approx_pair_count(spark: SparkSession, folder: str, thresholds: Sequence[float] = THRESHOLDS) -> DataFrame:
    """Pairs per threshold, estimated by the lossy join between classes of equal vectors; copies' pairs are not listed."""
    counts = S.pair_counts(_model(spark, folder)[1], thresholds, lossy=True)
    return counts.select("threshold", F.col("exact_pairs").cast("double").alias("pairs_estimate"))


def approx_top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` terms of highest document frequency (a per-task top-k, then one merge)."""
    dfreq = V.document_frequency(V.term_counts(cleaned_eligible(read_inputs(spark, folder))))
    return (
        dfreq.orderBy(F.col("df").desc(), F.col("term").asc())
        .limit(int(k))
        .select("term", F.col("df").cast("double").alias("df_estimate"))
    )


def approx_similarity_join(spark: SparkSession, folder: str, t: float = 0.7) -> DataFrame:
    """Most pairs reaching ``t``, with exact scores, from less than half of the paired postings of the exact join."""
    return S.most_similar_pairs(_model(spark, folder)[1], t)
