"""Queries that build next-word models, both end to end and one step at a time."""

from pyspark.sql import DataFrame, SparkSession

from phrasecast.jobs import modeling
from phrasecast.defaults import THRESHOLD
from phrasecast.operators import model, model_tuning, ngrams
from phrasecast.plans import dataset, sql
from phrasecast.sources import models

_MODEL_COLUMNS = "prefix, word, cnt, total, probability, rank"


def language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model of the top five next words per prefix directly from the document text."""
    return model.model_from_texts(
        dataset.read_text_for_counting(spark, data_dir, "documents"), "text"
    )


LANGUAGE_MODEL_SQL = f"""
WITH lines AS ({sql.lines_query('documents', 'text')}),
counts AS (SELECT phrase, count(*) AS cnt FROM ({sql.phrases_query('lines')}) GROUP BY phrase)
SELECT {_MODEL_COLUMNS} FROM ({sql.model_query('counts')})
"""


def language_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a model from count files, quarantining invalid lines, and read it back."""
    counts_path = dataset.export_text_files(
        dataset.table(spark, data_dir, "count_lines")
    )
    output_path = dataset.new_output_path(spark, "model")
    modeling.build_model(spark, counts_path, output_path)
    return models.read_model(spark, output_path).drop("written_at")


LANGUAGE_MODEL_JOB_SQL = f"""
WITH {sql.MERGED_COUNTS} SELECT {_MODEL_COLUMNS} FROM ({sql.model_query('merged')})
"""


def write_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus model for lookup by prefix, and read it back."""
    output_path = dataset.new_output_path(spark, "model")
    models.write_model(
        model.model_from_lines(dataset.read_text_for_counting(spark, data_dir)),
        output_path,
    )
    return models.read_model(spark, output_path).drop("written_at")


WRITE_MODEL_SQL = (
    f"WITH {sql.COUNTS} SELECT {_MODEL_COLUMNS} FROM ({sql.model_query('counts')})"
)


def filter_min_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the corpus n-grams that occur more than twice."""
    return model.filter_min_count(dataset.count_corpus_ngrams(spark, data_dir))


FILTER_MIN_COUNT_SQL = f"WITH {sql.COUNTS} SELECT phrase, cnt FROM counts WHERE cnt > 2"


def drop_unigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop unigrams from the frequent corpus n-grams, as they have no prefix to predict from."""
    return model.drop_unigrams(filter_min_count(spark, data_dir))


DROP_UNIGRAMS_SQL = f"{FILTER_MIN_COUNT_SQL} AND n > 1"


def split_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each frequent multi-word corpus n-gram into its prefix and next word."""
    return model.split_prefix(drop_unigrams(spark, data_dir))


SPLIT_PREFIX_SQL = f"SELECT {sql.PREFIX_AND_WORD}, cnt FROM ({DROP_UNIGRAMS_SQL})"


def prefix_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the total count per prefix to each frequent (prefix, word) pair."""
    return model.prefix_total(split_prefix(spark, data_dir))


_DISTRIBUTION = (
    f"WITH {sql.COUNTS}, distribution AS ({sql.distribution_query('counts')})"
)
PREFIX_TOTAL_SQL = f"{_DISTRIBUTION} SELECT prefix, word, cnt, total FROM distribution"


def next_word_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prefix's next-word distribution after thresholding, with no top-N limit."""
    return model.next_word_probability(split_prefix(spark, data_dir))


NEXT_WORD_PROBABILITY_SQL = f"""
{_DISTRIBUTION} SELECT prefix, word, cnt, total, probability FROM distribution
"""


def top_per_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each prefix's five most frequent next words."""
    return model.top_per_prefix(split_prefix(spark, data_dir))


TOP_PER_PREFIX_SQL = f"""
{_DISTRIBUTION} SELECT prefix, word, cnt, rank FROM distribution WHERE rank <= 5
"""


def folder_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a separate model for each corpus folder, and read them all back."""
    output_path = dataset.new_output_path(spark, "models")
    models_df = model.model_from_lines(
        dataset.read_text_for_counting(spark, data_dir), by=["folder"]
    )
    models.write_folder_models(models_df, output_path)
    return models.read_folder_models(spark, output_path).drop("total")


FOLDER_MODELS_SQL = f"""
WITH {sql.CORPUS_PHRASES},
counts AS (SELECT folder, phrase, count(*) AS cnt FROM corpus_phrases GROUP BY ALL)
SELECT folder, prefix, word, cnt, probability, rank
FROM ({sql.model_query('counts', 'folder, prefix')})
"""


def recency_weighted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a model whose n-gram weights decay exponentially with a one-week half-life."""
    return model.recency_weighted_model(dataset.read_corpus(spark, data_dir))


RECENCY_WEIGHTED_MODEL_SQL = f"""
WITH {sql.CORPUS_PHRASES},
aged AS (
    SELECT phrase,
           ((SELECT epoch_us(max(written_at)) FROM corpus_lines) - epoch_us(written_at))
           // epoch_us(INTERVAL 168 HOUR) AS age
    FROM corpus_phrases WHERE written_at IS NOT NULL AND n > 1),
weights AS (
    SELECT {sql.PREFIX_AND_WORD}, sum(pow(0.5, least(age, 12))) AS weight
    FROM aged GROUP BY phrase HAVING count(*) > 2)
SELECT *, weight / sum(weight) OVER (PARTITION BY prefix) AS probability,
       row_number() OVER (PARTITION BY prefix ORDER BY weight DESC, word) AS rank
FROM weights QUALIFY rank <= 5
"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model size and text coverage over a grid of count thresholds and top-N limits."""
    return model_tuning.sweep_settings(dataset.count_corpus_ngrams(spark, data_dir))


_ALL_CONTINUATIONS = f"""
WITH {sql.COUNTS},
pairs AS (
    SELECT *, sum(cnt) OVER (PARTITION BY prefix) AS total,
           row_number() OVER (PARTITION BY prefix ORDER BY cnt DESC, word) AS rank
    FROM (SELECT {sql.PREFIX_AND_WORD}, cnt FROM counts WHERE n > 1))"""

THRESHOLD_SWEEP_SQL = f"""{_ALL_CONTINUATIONS},
grid AS (
    SELECT threshold, unnest([1, 3, 5, 10])::BIGINT AS top_n
    FROM (SELECT unnest([0, 1, 2, 3, 5, 10])::BIGINT AS threshold))
SELECT threshold, top_n, count(DISTINCT prefix) AS prefixes, count(word) AS cells,
       coalesce(sum(cnt), 0) / (SELECT sum(cnt) FROM pairs) AS coverage
FROM grid LEFT JOIN pairs ON cnt > threshold AND rank <= top_n GROUP BY threshold, top_n
"""


def prefix_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prefix's next-word entropy and the share covered by its top five words."""
    lines = dataset.read_text_for_counting(spark, data_dir)
    counts = ngrams.count_ngrams(lines, prefix_needed_above=THRESHOLD)
    return model_tuning.prefix_entropy(counts, THRESHOLD)


PREFIX_ENTROPY_SQL = f"""{_ALL_CONTINUATIONS}
SELECT prefix, total::BIGINT AS total, count(*) AS next_words,
       sum(cnt / total * log2(total / cnt)) AS entropy,
       sum(cnt) FILTER (rank <= 5) / total AS top_share
FROM pairs WHERE total > 2 GROUP BY prefix, total
"""
