"""Queries that generate multi-word completions for a prefix."""

from pyspark.sql import DataFrame, SparkSession

from phrasecast.operators import completion
from phrasecast.plans import dataset, sql


def _context_words_sql(texts: str) -> str:
    """Build SQL that left joins each text to the next words of its longest live context."""
    return f"""
    SELECT t.* EXCLUDE (size), word, probability, live.rank AS word_rank
    FROM (SELECT *, unnest(range(1, least(4, len(string_split(text, ' '))) + 1)) AS size
          FROM {texts}) t
    LEFT JOIN live ON prefix = {sql.last_words('text', 'size')}
    QUALIFY 1 = dense_rank() OVER (PARTITION BY typed, text ORDER BY word IS NULL, size DESC)"""


def greedy_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend every live prefix by up to ten words, taking the most likely word at each step."""
    return completion.greedy_completions(dataset.model(spark, data_dir))


GREEDY_COMPLETION_SQL = f"""
WITH RECURSIVE {sql.LIVE},
walks AS (
    SELECT prefix AS typed, prefix AS text, 0::BIGINT AS n_words, 1::DOUBLE AS score
    FROM live WHERE rank = 1
    UNION ALL
    SELECT typed, text || ' ' || word, n_words + 1, score * probability
    FROM ({_context_words_sql('walks')}) WHERE word_rank = 1 AND n_words < 10)
SELECT typed AS prefix, text[length(typed) + 2:] AS completion, n_words, score AS probability
FROM walks QUALIFY n_words = max(n_words) OVER (PARTITION BY typed)
"""


def beam_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three four-word completions for every requested prefix, using beam search."""
    model = dataset.model(spark, data_dir)
    requests = dataset.read_requests(spark, data_dir)
    return completion.beam_completions(model, requests)


_BEAM_STEPS = ",".join(f"""
beam{step + 1} AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY typed ORDER BY score DESC, text) AS rank
    FROM (SELECT typed, concat_ws(' ', text, word) AS text,
                 score * coalesce(probability, 1) AS score
          FROM ({_context_words_sql(f'beam{step}')}))
    QUALIFY rank <= 3)""" for step in range(4))
BEAM_COMPLETION_SQL = f"""
WITH {sql.LIVE}, {sql.REQUESTS},
beam0 AS (
    SELECT DISTINCT typed, typed AS text, 1::DOUBLE AS score
    FROM requests WHERE typed {sql.IS_STORED}),{_BEAM_STEPS}
SELECT typed, rank, text[length(typed) + 2:] AS completion, score FROM beam4
"""


def generate_text(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """Sample a reproducible random completion of up to ten words for every live prefix."""
    return completion.random_completions(dataset.model(spark, data_dir), seed=seed)
