"""Queries that evaluate the stored model against the request log."""

from pyspark.sql import DataFrame, SparkSession

from phrasecast.jobs import serving
from phrasecast.operators import history, request_reports
from phrasecast.plans import dataset, sql
from phrasecast.sources.tables import read_table


def suggest_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each past request's top suggestion from the model as of the request time."""
    cells = dataset.table(spark, data_dir, "model_cells")
    return history.suggest_as_of(cells, dataset.read_requests(spark, data_dir))


SUGGEST_AS_OF_SQL = f"""
WITH {sql.REQUESTS},
seen AS (
    SELECT request_id, word, arg_max(probability, written_at) AS probability
    FROM requests LEFT JOIN model_cells ON prefix = typed AND written_at <= requested_at
    GROUP BY request_id, word)
SELECT request_id, count(word) AS n_words, first(word ORDER BY probability DESC, word) AS label,
       max(probability) AS probability
FROM seen GROUP BY request_id
"""


def daily_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day by outcome: a hit in the stored model, or the failure reason."""
    cells = dataset.table(spark, data_dir, "model_cells")
    return request_reports.daily_outcomes(cells, dataset.read_requests(spark, data_dir))


DAILY_REQUEST_OUTCOMES_SQL = f"""
WITH {sql.REQUESTS},
outcomes AS (
    SELECT {sql.utc_date('requested_at')} AS request_day, visitor_id,
           CASE WHEN term IS NULL THEN 'error'
                WHEN typed {sql.IS_STORED} THEN 'hit'
                WHEN len(words) = 0 THEN 'no_words'
                WHEN len(words) > 4 THEN 'too_long'
                WHEN array_to_string(words, ' ') {sql.IS_STORED} THEN 'separators'
                ELSE 'unknown' END AS outcome
    FROM (SELECT *, {sql.letter_words('term')} AS words FROM requests))
SELECT request_day, outcome, count(*) AS requests, count(DISTINCT visitor_id) AS visitors,
       count(*) / sum(count(*)) OVER (PARTITION BY request_day) AS share
FROM outcomes GROUP BY request_day, outcome
"""


def top_missed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 100 requested terms missing from the model; flag those a rebuild would add."""
    return request_reports.top_missed_terms(
        dataset.table(spark, data_dir, "model_cells"),
        dataset.read_requests(spark, data_dir),
        dataset.count_corpus_ngrams(spark, data_dir, selective=True),
    )


TOP_MISSED_TERMS_SQL = f"""
WITH {sql.REQUESTS}, {sql.COUNTS},
missed AS (
    SELECT typed, count(*) AS requests, count(DISTINCT visitor_id) AS visitors
    FROM requests WHERE typed <> '' AND typed NOT {sql.IS_STORED} GROUP BY typed)
SELECT row_number() OVER (ORDER BY visitors DESC, requests DESC, typed) AS rank, missed.*,
       coalesce(cnt, 0) AS corpus_cnt,
       typed IN (SELECT prefix FROM ({sql.model_query('counts')})) AS rebuild_answers
FROM missed LEFT JOIN counts ON phrase = typed QUALIFY rank <= 100
"""


def suggestion_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the observed acceptance rate with the predicted probability, by suggestion rank."""
    model = dataset.model(spark, data_dir)
    requests = dataset.read_requests(spark, data_dir)
    return request_reports.acceptance_by_rank(model, requests)


SUGGESTION_ACCEPTANCE_SQL = f"""
WITH {sql.REQUESTS}, {sql.LIVE}
SELECT len(string_split(prefix, ' ')) AS context_words, rank, count(*) AS offered,
       count(*) FILTER (word = next_word) AS accepted, accepted / offered AS acceptance,
       avg(probability) AS mean_probability
FROM requests JOIN live ON prefix = typed WHERE next_word IS NOT NULL GROUP BY context_words, rank
"""


def hot_prefix_cache(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cache and return the smallest set of prefixes that covers 80 percent of hits."""
    model_path = dataset.path(data_dir, "model_cells")
    requests_path = dataset.path(data_dir, "term_requests")
    output_path = dataset.new_output_path(spark, "cache")
    serving.cache_hot_prefixes(spark, model_path, requests_path, output_path)
    return read_table(spark, output_path, serving.CACHED_PREFIXES)


HOT_PREFIX_CACHE_SQL = f"""
WITH {sql.REQUESTS}
SELECT prefix, hits, row_number() OVER hotter AS rank,
       sum(hits) OVER hotter / sum(hits) OVER () AS coverage
FROM (SELECT typed AS prefix, count(*) AS hits
      FROM requests WHERE typed {sql.IS_STORED} GROUP BY typed)
WINDOW hotter AS (ORDER BY hits DESC, prefix)
QUALIFY 5 * (sum(hits) OVER hotter - hits) < 4 * sum(hits) OVER ()
"""
