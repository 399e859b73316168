"""Reference SQL (DuckDB dialect) for the jobs whose results SQL can state.

Each constant computes the result of one job over the raw tables registered
as views under their table names (``corpus``, ``queries``, ``qrels``,
``run_log``, ``stop_words``, ``lemma_forms``). They restate the same rules
independently of the Spark code (RE2 regular expressions, window functions
and a plain term self-join), and the tests compare the two.

Jobs with open or estimated results (random samples, timings, estimates,
clusters) have no constant.
"""

from __future__ import annotations

# Python's str.isspace set, spelled out for RE2 (whose \s is ASCII-only).
_WS = r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
_W = r"[\p{L}\p{N}_]"
_TOKEN = rf"{_W}+(?:[-./'']{_W}+)*|\.{{2,}}|-{{2,}}|[^{_WS}]"
_PUNCT = "!\"#$%&''()*+,-./:;<=>?@[\\]^_`{|}~"

_CURRENT = """
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC) AS _rn FROM corpus
  ) WHERE _rn = 1
),
current_corpus AS (
  SELECT doc_id, revision, title, text, metadata.url AS url, metadata.pubmed_id AS pubmed_id, updated_at
  FROM latest WHERE status = 'active'
)"""

_ELIGIBLE = (
    _CURRENT
    + f""",
counted AS (
  SELECT *, len(regexp_extract_all(coalesce(text, ''), '[^{_WS}]+'))::BIGINT AS n_words,
         length(coalesce(text, ''))::BIGINT AS n_chars
  FROM current_corpus
),
eligible AS (SELECT * FROM counted WHERE n_words >= 50)"""
)


def _clean(source: str, p: str = "") -> str:
    """CTEs ``{p}bodies``, ``{p}tokenized``, ``{p}no_stop``, ``{p}no_punct`` and ``{p}cleaned`` over ``source``."""
    return f"""
{p}bodies AS (SELECT doc_id, coalesce(title, '') || ' ' || coalesce(text, '') AS body FROM {source}),
{p}raw_tokens AS (SELECT doc_id, regexp_extract_all(lower(body), '{_TOKEN}') AS raw FROM {p}bodies),
{p}tokenized AS (
  SELECT doc_id, flatten(list_transform(raw, lambda x:
    CASE WHEN regexp_matches(x, '.n''t$') THEN [regexp_extract(x, '^(.+)n''t$', 1), 'n''t']
         WHEN regexp_matches(x, '^.+''\\p{{L}}+$')
           THEN [regexp_extract(x, '^(.+)(''\\p{{L}}+)$', 1), regexp_extract(x, '^(.+)(''\\p{{L}}+)$', 2)]
         ELSE [x] END)) AS tokens
  FROM {p}raw_tokens
),
{p}exploded AS (
  SELECT doc_id, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS pos FROM {p}tokenized
),
{p}no_stop AS (
  SELECT e.* FROM {p}exploded e LEFT JOIN stop_words s ON e.tok = s.word WHERE s.word IS NULL
),
{p}no_punct AS (SELECT * FROM {p}no_stop WHERE strpos('{_PUNCT}', tok) = 0),
{p}lemmatized AS (
  SELECT n.doc_id, n.pos, coalesce(l.lemma, n.tok) AS tok FROM {p}no_punct n LEFT JOIN lemma_forms l ON n.tok = l.form
),
{p}edited AS (SELECT doc_id, list(tok ORDER BY pos) AS tokens FROM {p}lemmatized GROUP BY doc_id),
{p}cleaned AS (
  SELECT b.doc_id, coalesce(e.tokens, []::VARCHAR[]) AS tokens,
         array_to_string(coalesce(e.tokens, []::VARCHAR[]), ' ') AS clean_text
  FROM {p}bodies b LEFT JOIN {p}edited e USING (doc_id)
)"""


_MODEL = (
    _ELIGIBLE
    + ","
    + _clean("eligible")
    + f""",
tf AS (
  SELECT doc_id, term, count(*)::BIGINT AS tf
  FROM (SELECT doc_id, unnest(regexp_extract_all(clean_text, '{_W}{{2,}}')) AS term FROM cleaned)
  GROUP BY doc_id, term
),
n AS (SELECT count(*) AS n_docs FROM eligible),
dfreq AS (SELECT term, count(*)::BIGINT AS df FROM tf GROUP BY term),
vocab AS (SELECT term, df, ln((1 + n_docs) / (1 + df)) + 1 AS idf FROM dfreq, n),
raw AS (SELECT tf.doc_id, tf.term, tf.tf * v.idf AS x FROM tf JOIN vocab v USING (term)),
weights AS (
  SELECT doc_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY doc_id)) AS weight FROM raw
),
mass AS (
  SELECT e.doc_id, coalesce(sum(w.weight), 0.0) AS mass
  FROM eligible e LEFT JOIN weights w USING (doc_id) GROUP BY e.doc_id
),
scores AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, sum(a.weight * b.weight) AS similarity
  FROM weights a JOIN weights b ON a.term = b.term AND a.doc_id < b.doc_id
  GROUP BY a.doc_id, b.doc_id
),
ranks AS (SELECT term, df, (row_number() OVER (ORDER BY df DESC, term) - 1)::BIGINT AS term_rank FROM dfreq),
dmax AS (SELECT term, max(weight) AS max_weight FROM weights GROUP BY term)"""
)


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


def _pairs_at(t: float, heuristic: bool = False) -> str:
    where = f"round(s.similarity, 9) >= {t}"
    if heuristic:
        return f"""SELECT s.doc_a, s.doc_b, s.similarity FROM scores s
JOIN mass ma ON ma.doc_id = s.doc_a JOIN mass mb ON mb.doc_id = s.doc_b
WHERE {where} AND NOT (abs(ma.mass - mb.mass) >= greatest(ma.mass, mb.mass) / 2)"""
    return f"SELECT s.doc_a, s.doc_b, s.similarity FROM scores s WHERE {where}"


def _scan(t: float) -> str:
    return f""",
scan AS (
  SELECT w.doc_id, w.term, w.weight, r.term_rank,
         sum(w.weight * d.max_weight) OVER (PARTITION BY w.doc_id ORDER BY r.term_rank
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bound
  FROM weights w JOIN ranks r USING (term) JOIN dmax d USING (term)
),
postings AS (SELECT term, doc_id, weight, term_rank FROM scan WHERE bound >= {t} - 1e-9),
candidates AS (
  SELECT a.doc_id AS doc_a, b.doc_id AS doc_b, arg_max(a.term, a.term_rank) AS owner_term
  FROM postings a JOIN postings b ON a.term = b.term AND a.doc_id < b.doc_id
  GROUP BY a.doc_id, b.doc_id
)"""


SIMILAR_PAIRS_SQL = _with(_MODEL, _pairs_at(0.7))
CURRENT_CORPUS_SQL = _with(_CURRENT, "SELECT * FROM current_corpus")
CORPUS_AS_OF_MIDPOINT_SQL = _with(
    """bounds AS (SELECT min(ingested_at) + (max(ingested_at) - min(ingested_at)) / 2 AS as_of FROM corpus),
latest AS (
  SELECT * FROM (
    SELECT c.*, row_number() OVER (PARTITION BY doc_id ORDER BY revision DESC) AS _rn
    FROM corpus c, bounds WHERE c.ingested_at <= bounds.as_of
  ) WHERE _rn = 1
)""",
    "SELECT doc_id, revision, title, text, updated_at FROM latest WHERE status = 'active'",
)
DOCUMENT_COLLECTION_SQL = _with(
    _CURRENT, "SELECT doc_id, coalesce(title, '') AS title, coalesce(text, '') AS text FROM current_corpus"
)
JUDGED_QUERIES_SQL = """
SELECT query_id, min(text) AS text FROM queries
WHERE query_id IN (SELECT query_id FROM qrels) GROUP BY query_id"""
RESOLVED_JUDGMENTS_SQL = """
SELECT query_id, corpus_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id, corpus_id
                               ORDER BY coalesce(round, -2147483648) DESC, score DESC) AS _rn
  FROM qrels WHERE score IS NOT NULL
) WHERE _rn = 1"""
QRELS_INTEGRITY_SQL = _with(
    _CURRENT
    + f""",
resolved AS ({RESOLVED_JUDGMENTS_SQL}),
per_pair AS (
  SELECT query_id, corpus_id, count(*) AS lines, count(DISTINCT score) AS scores FROM qrels GROUP BY 1, 2
)""",
    """SELECT p.query_id,
       p.query_id IN (SELECT query_id FROM queries) AS known_query,
       sum(lines)::BIGINT AS n_lines,
       count(*)::BIGINT AS n_pairs,
       count(*) FILTER (WHERE scores >= 2)::BIGINT AS n_conflicts,
       count(*) FILTER (WHERE corpus_id NOT IN (SELECT doc_id FROM current_corpus))::BIGINT AS n_missing_doc,
       (SELECT count(*) FROM resolved r WHERE r.query_id = p.query_id AND r.score >= 1)::BIGINT AS n_relevant
FROM per_pair p GROUP BY p.query_id""",
)
EXACT_DUPLICATE_TEXTS_SQL = _with(
    _CURRENT
    + f""",
stripped AS (
  SELECT doc_id, regexp_replace(text, '^[{_WS}]+|[{_WS}]+$', '', 'g') AS t FROM current_corpus
  WHERE text IS NOT NULL AND regexp_matches(text, '[^{_WS}]')
),
grouped AS (SELECT t, min(doc_id) AS group_id, count(*)::BIGINT AS group_size FROM stripped GROUP BY t HAVING count(*) >= 2)""",
    "SELECT s.doc_id, g.group_id, g.group_size FROM stripped s JOIN grouped g USING (t)",
)
FEED_QUARANTINE_SQL = f"""
SELECT DISTINCT doc_id, revision,
  CASE WHEN status IS NULL OR status NOT IN ('active', 'withdrawn') THEN 'bad_status'
       WHEN status = 'active' AND (text IS NULL OR NOT regexp_matches(text, '[^{_WS}]')) THEN 'empty_text'
       WHEN status = 'active' AND len(regexp_extract_all(text, '[^{_WS}]+')) < 50 THEN 'too_short'
  END AS reason
FROM corpus
WHERE status IS NULL OR status NOT IN ('active', 'withdrawn')
   OR (status = 'active' AND (text IS NULL OR len(regexp_extract_all(text, '[^{_WS}]+')) < 50))"""
DATASET_COUNTS_SQL = _with(
    _CURRENT + f", jq AS ({JUDGED_QUERIES_SQL}), rj AS ({RESOLVED_JUDGMENTS_SQL})",
    """SELECT 'corpus' AS table_name, count(*)::BIGINT AS n_rows FROM current_corpus
UNION ALL SELECT 'queries', count(*)::BIGINT FROM jq
UNION ALL SELECT 'qrels', count(*)::BIGINT FROM rj""",
)
WORD_COUNTS_SQL = _with(_ELIGIBLE, "SELECT doc_id, n_words FROM counted")
ELIGIBLE_SQL = _with(_ELIGIBLE, "SELECT doc_id, n_words FROM eligible")
LONGEST_FIRST_SQL = _with(_ELIGIBLE, "SELECT doc_id, n_chars FROM eligible ORDER BY n_chars DESC, doc_id")
CORPUS_SIZE_SQL = _with(
    _ELIGIBLE,
    "SELECT (SELECT count(*) FROM counted)::BIGINT AS n_current, (SELECT count(*) FROM eligible)::BIGINT AS n_docs",
)
DOCUMENT_INDEX_SQL = _with(
    _ELIGIBLE, "SELECT doc_id, (row_number() OVER (ORDER BY n_chars DESC, doc_id) - 1)::BIGINT AS doc_idx FROM eligible"
)
LONGEST_SAMPLE_SQL = _with(_ELIGIBLE, "SELECT doc_id, n_chars FROM eligible ORDER BY n_chars DESC, doc_id LIMIT 1000")
SHORTEST_SAMPLE_SQL = _with(
    _ELIGIBLE, "SELECT doc_id, n_chars FROM eligible ORDER BY n_chars ASC, doc_id DESC LIMIT 1000"
)
BODIES_SQL = _with(_CURRENT + "," + _clean("current_corpus"), "SELECT doc_id, body FROM bodies")
TOKENS_SQL = _with(_CURRENT + "," + _clean("current_corpus"), "SELECT doc_id, tokens FROM tokenized")
TOKENS_WITHOUT_STOPWORDS_SQL = _with(
    _CURRENT + "," + _clean("current_corpus"),
    """SELECT t.doc_id, coalesce(list(s.tok ORDER BY s.pos) FILTER (WHERE s.tok IS NOT NULL), []::VARCHAR[]) AS tokens
FROM tokenized t LEFT JOIN no_stop s USING (doc_id) GROUP BY t.doc_id""",
)
TOKENS_WITHOUT_PUNCTUATION_SQL = _with(
    _CURRENT + "," + _clean("current_corpus"),
    """SELECT t.doc_id, coalesce(list(s.tok ORDER BY s.pos) FILTER (WHERE s.tok IS NOT NULL), []::VARCHAR[]) AS tokens
FROM tokenized t LEFT JOIN no_punct s USING (doc_id) GROUP BY t.doc_id""",
)
LEMMATIZED_TOKENS_SQL = _with(
    _CURRENT + "," + _clean("current_corpus"), "SELECT doc_id, tokens FROM cleaned"
)
CLEANED_DOCUMENTS_SQL = _with(
    _CURRENT + "," + _clean("current_corpus"), "SELECT doc_id, tokens, clean_text FROM cleaned"
)
TERM_COUNTS_SQL = _with(_MODEL, "SELECT doc_id, term, tf FROM tf")
DOCUMENT_FREQUENCY_SQL = _with(_MODEL, "SELECT term, df FROM dfreq")
IDF_SQL = _with(_MODEL, "SELECT term, df, idf FROM vocab")
TFIDF_SQL = _with(_MODEL, "SELECT doc_id, term, weight FROM weights")
TERM_RANKS_SQL = _with(_MODEL, "SELECT term, df, term_rank FROM ranks")
DOCUMENT_MASS_SQL = _with(_MODEL, "SELECT doc_id, mass FROM mass")
MASS_ORDER_SQL = _with(
    _MODEL,
    "SELECT doc_id, mass, (row_number() OVER (ORDER BY round(mass, 9) DESC, doc_id) - 1)::BIGINT AS mass_rank FROM mass",
)
TERM_MAX_WEIGHT_SQL = _with(_MODEL, "SELECT term, max_weight FROM dmax")
PAIRWISE_COSINE_SQL = _with(_MODEL, "SELECT doc_a, doc_b, similarity FROM scores")
LENGTH_FILTERED_PAIRS_SQL = _with(_MODEL, _pairs_at(0.7, heuristic=True))
THRESHOLD_SWEEP_SQL = _with(
    _MODEL,
    """SELECT t.threshold, s.doc_a, s.doc_b, s.similarity
FROM scores s JOIN (VALUES (0.3), (0.5), (0.7), (0.9)) AS t(threshold) ON round(s.similarity, 9) >= t.threshold""",
)
HEURISTIC_LOSS_SQL = _with(
    _MODEL,
    """SELECT t.threshold,
       count(*)::BIGINT AS exact_pairs,
       count(*) FILTER (WHERE NOT (abs(ma.mass - mb.mass) >= greatest(ma.mass, mb.mass) / 2))::BIGINT AS heuristic_pairs,
       count(*) FILTER (WHERE abs(ma.mass - mb.mass) >= greatest(ma.mass, mb.mass) / 2)::BIGINT AS lost
FROM scores s JOIN mass ma ON ma.doc_id = s.doc_a JOIN mass mb ON mb.doc_id = s.doc_b
JOIN (VALUES (0.3), (0.5), (0.7), (0.9)) AS t(threshold) ON round(s.similarity, 9) >= t.threshold
GROUP BY t.threshold""",
)
TOP_NEIGHBOURS_SQL = _with(
    _MODEL
    + """,
both_ways AS (SELECT doc_a AS doc_id, doc_b AS neighbor_id, similarity FROM scores
              UNION ALL SELECT doc_b, doc_a, similarity FROM scores)""",
    """SELECT * FROM (
  SELECT doc_id, neighbor_id,
         row_number() OVER (PARTITION BY doc_id ORDER BY round(similarity, 9) DESC, neighbor_id)::INTEGER AS neighbor_rank,
         similarity
  FROM both_ways WHERE similarity > 0
) WHERE neighbor_rank <= 10""",
)
PREFIX_BOUNDARY_SQL = _with(
    _MODEL + _scan(0.7),
    """SELECT doc_id, coalesce(min(term_rank) FILTER (WHERE bound >= 0.7 - 1e-9) - 1,
                         (SELECT count(*) FROM dfreq) - 1)::BIGINT AS boundary
FROM scan GROUP BY doc_id""",
)
PREFIX_POSTINGS_SQL = _with(_MODEL + _scan(0.7), "SELECT term, doc_id, weight FROM postings")
INVERTED_INDEX_SQL = _with(_MODEL + _scan(0.7), "SELECT term, list_sort(list(DISTINCT doc_id)) AS doc_ids FROM postings GROUP BY term")
CANDIDATE_PAIRS_SQL = _with(_MODEL + _scan(0.7), "SELECT doc_a, doc_b, owner_term FROM candidates")
CANDIDATE_SCORES_SQL = _with(
    _MODEL + _scan(0.7),
    """SELECT c.doc_a, c.doc_b, coalesce(s.similarity, 0.0) AS similarity
FROM candidates c LEFT JOIN scores s USING (doc_a, doc_b)""",
)
_QUERY_MODEL = (
    _MODEL
    + f""",
judged AS ({JUDGED_QUERIES_SQL}),
q_source AS (SELECT query_id AS doc_id, NULL::VARCHAR AS title, text FROM judged)"""
)


def _query_vectors() -> str:
    return (
        _clean("q_source", "q_")
        + f""",
q_tf AS (
  SELECT doc_id AS query_id, term, count(*) AS tf
  FROM (SELECT doc_id, unnest(regexp_extract_all(clean_text, '{_W}{{2,}}')) AS term FROM q_cleaned)
  GROUP BY 1, 2
),
q_raw AS (SELECT q.query_id, q.term, q.tf * v.idf AS x FROM q_tf q JOIN vocab v USING (term)),
q_weights AS (SELECT query_id, term, x / sqrt(sum(x * x) OVER (PARTITION BY query_id)) AS weight FROM q_raw),
q_scores AS (
  SELECT q.query_id, w.doc_id, sum(q.weight * w.weight) AS similarity
  FROM q_weights q JOIN weights w USING (term) GROUP BY 1, 2
)"""
    )


QUERY_MATCHES_SQL = _with(
    _QUERY_MODEL + "," + _query_vectors(),
    "SELECT query_id, doc_id, similarity FROM q_scores WHERE round(similarity, 9) >= 0.3",
)
QUERY_TOP_DOCUMENTS_SQL = _with(
    _QUERY_MODEL + "," + _query_vectors(),
    """SELECT * FROM (
  SELECT query_id, doc_id,
         row_number() OVER (PARTITION BY query_id ORDER BY round(similarity, 9) DESC, doc_id)::INTEGER AS doc_rank,
         similarity
  FROM q_scores WHERE similarity > 0
) WHERE doc_rank <= 100""",
)

_RUNS = "runs AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id) AS _rn FROM run_log) WHERE _rn = 1)"
RUN_TIMINGS_SQL = _with(
    _RUNS,
    """SELECT strategy, sample_name, threshold, heuristic, n_executors, count(*)::BIGINT AS runs,
       avg(total_time) AS mean_total_time
FROM runs WHERE total_time IS NOT NULL GROUP BY ALL""",
)
RUN_SERIES_SQL = _with(
    _RUNS, "SELECT run_id, strategy, sample_name, threshold, heuristic, n_executors, n_slices, total_time FROM runs"
)
EXECUTOR_MEANS_SQL = _with(
    _RUNS,
    """SELECT sample_name, threshold, heuristic, n_executors, count(*)::BIGINT AS runs, avg(total_time) AS mean_total_time
FROM runs WHERE strategy = 'mapreduce' AND total_time IS NOT NULL GROUP BY ALL""",
)
RUN_THRESHOLDS_SQL = "SELECT DISTINCT strategy, heuristic, threshold FROM run_log ORDER BY strategy, heuristic, threshold"
STRATEGY_SPEEDUP_SQL = _with(
    _RUNS,
    """SELECT sample_name, threshold, heuristic,
       avg(total_time) FILTER (WHERE strategy = 'sequential') AS seq_mean_time,
       avg(total_time) FILTER (WHERE strategy = 'mapreduce') AS mr_mean_time,
       avg(total_time) FILTER (WHERE strategy = 'sequential') / avg(total_time) FILTER (WHERE strategy = 'mapreduce') AS speedup
FROM runs WHERE total_time IS NOT NULL GROUP BY ALL""",
)
RUN_CHECKS_SQL = _with(
    _RUNS,
    """SELECT run_id, total_time IS NULL AS failed,
  CASE WHEN total_time IS NULL THEN NULL
       WHEN strategy = 'sequential' THEN coalesce(tfidf_time IS NOT NULL AND cosine_time IS NOT NULL AND find_time IS NOT NULL
            AND abs(total_time - (tfidf_time + cosine_time + find_time)) <= 1e-6
            AND exec_time IS NULL AND n_slices IS NULL AND n_executors IS NULL, false)
       WHEN strategy = 'mapreduce' THEN coalesce(tfidf_time IS NOT NULL AND exec_time IS NOT NULL
            AND n_slices IS NOT NULL AND n_executors IS NOT NULL
            AND abs(total_time - (tfidf_time + exec_time)) <= 1e-6
            AND cosine_time IS NULL AND find_time IS NULL, false)
       ELSE false END AS consistent
FROM runs""",
)
DAILY_RUN_METRICS_SQL = _with(
    _RUNS,
    """SELECT make_timestamptz(year(logged_at AT TIME ZONE 'UTC'), month(logged_at AT TIME ZONE 'UTC'),
                          day(logged_at AT TIME ZONE 'UTC'), 0, 0, 0, 'UTC') AS day_start,
       strategy, count(*)::BIGINT AS runs, count(*) FILTER (WHERE total_time IS NULL)::BIGINT AS failed,
       avg(total_time) AS mean_total_time
FROM runs GROUP BY ALL""",
)

# Job name -> reference SQL.
REFERENCE_SQL = {
    "similarity_join": SIMILAR_PAIRS_SQL,
    "prefix_filtered_join": SIMILAR_PAIRS_SQL,
    "approx_similarity_join": SIMILAR_PAIRS_SQL,
    "resolve_pair_ids": SIMILAR_PAIRS_SQL,
    "length_filtered_join": LENGTH_FILTERED_PAIRS_SQL,
    "corpus_upsert_merge": CURRENT_CORPUS_SQL,
    "corpus_stream_merge": CURRENT_CORPUS_SQL,
    "corpus_as_of": CORPUS_AS_OF_MIDPOINT_SQL,
    "corpus_validation_quarantine": FEED_QUARANTINE_SQL,
    "load_dataset": DATASET_COUNTS_SQL,
    "read_corpus": DOCUMENT_COLLECTION_SQL,
    "read_queries": JUDGED_QUERIES_SQL,
    "read_qrels": RESOLVED_JUDGMENTS_SQL,
    "qrels_integrity_report": QRELS_INTEGRITY_SQL,
    "exact_duplicate_texts": EXACT_DUPLICATE_TEXTS_SQL,
    "word_count": WORD_COUNTS_SQL,
    "filter_min_words": ELIGIBLE_SQL,
    "order_by_length": LONGEST_FIRST_SQL,
    "corpus_size": CORPUS_SIZE_SQL,
    "index_documents": DOCUMENT_INDEX_SQL,
    "sample_longest": LONGEST_SAMPLE_SQL,
    "sample_shortest": SHORTEST_SAMPLE_SQL,
    "compact_document": BODIES_SQL,
    "tokenize": TOKENS_SQL,
    "remove_stopwords": TOKENS_WITHOUT_STOPWORDS_SQL,
    "remove_punctuation": TOKENS_WITHOUT_PUNCTUATION_SQL,
    "lemmatize": LEMMATIZED_TOKENS_SQL,
    "clean_documents": CLEANED_DOCUMENTS_SQL,
    "term_counts": TERM_COUNTS_SQL,
    "document_frequency": DOCUMENT_FREQUENCY_SQL,
    "idf": IDF_SQL,
    "tfidf": TFIDF_SQL,
    "rank_terms": TERM_RANKS_SQL,
    "document_mass": DOCUMENT_MASS_SQL,
    "order_by_mass": MASS_ORDER_SQL,
    "term_max_weight": TERM_MAX_WEIGHT_SQL,
    "pairwise_cosine": PAIRWISE_COSINE_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "length_heuristic_loss": HEURISTIC_LOSS_SQL,
    "top_k_similar_documents": TOP_NEIGHBOURS_SQL,
    "prefix_boundary": PREFIX_BOUNDARY_SQL,
    "prefix_postings": PREFIX_POSTINGS_SQL,
    "inverted_index": INVERTED_INDEX_SQL,
    "candidate_pairs": CANDIDATE_PAIRS_SQL,
    "score_pairs": CANDIDATE_SCORES_SQL,
    "query_document_matches": QUERY_MATCHES_SQL,
    "retrieval_top_k": QUERY_TOP_DOCUMENTS_SQL,
    "run_report": RUN_TIMINGS_SQL,
    "run_series": RUN_SERIES_SQL,
    "mean_time_by_executors": EXECUTOR_MEANS_SQL,
    "distinct_thresholds": RUN_THRESHOLDS_SQL,
    "strategy_speedup": STRATEGY_SPEEDUP_SQL,
    "run_records_clean": RUN_CHECKS_SQL,
    "stream_run_metrics": DAILY_RUN_METRICS_SQL,
}
