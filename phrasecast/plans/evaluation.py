"""Queries that evaluate counts and models on the held-out fresh texts."""

from pyspark.sql import DataFrame, SparkSession

from phrasecast.operators import evaluation
from phrasecast.plans import dataset, sql
from phrasecast.scaling.sizes import ensure_min_partitions


def next_word_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often the corpus model suggests the actual next word, by context length."""
    counts = dataset.count_corpus_ngrams(spark, data_dir, selective=True)
    lines = dataset.read_fresh_lines(spark, data_dir)
    return evaluation.next_word_accuracy(counts, lines)


NEXT_WORD_ACCURACY_SQL = f"""
WITH {sql.COUNTS}, {sql.FRESH_PHRASES}, built AS ({sql.model_query('counts')}),
tests AS (SELECT n - 1 AS context_words, {sql.PREFIX_AND_WORD} FROM fresh_phrases WHERE n > 1)
SELECT context_words, count(*) AS trials,
       count(*) FILTER (prefix IN (SELECT prefix FROM built)) AS answered,
       count(*) FILTER (rank = 1) AS top1, count(rank) AS top5, avg(coalesce(1 / rank, 0)) AS mrr
FROM tests LEFT JOIN built USING (prefix, word) GROUP BY context_words
"""


def keystroke_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many keystrokes the live model's suggestions would save on each fresh text."""
    texts = ensure_min_partitions(dataset.table(spark, data_dir, "fresh_texts"))
    return evaluation.keystroke_savings(dataset.model(spark, data_dir), texts)


KEYSTROKE_SAVINGS_SQL = f"""
WITH {sql.LIVE}, {sql.FRESH_PHRASES},
typed_words AS (
    SELECT text_id, word, prefix
    FROM (SELECT *, {sql.PREFIX_AND_WORD} FROM fresh_phrases)
    WHERE n = 1 OR prefix {sql.IS_STORED}
    QUALIFY n = max(n) OVER (PARTITION BY line_id, word_no + n))
SELECT text_id, count(word) AS n_words, count(rank) AS predicted,
       coalesce(sum(length(word) + 1), 0)::BIGINT AS plain_keys,
       coalesce(sum(length(word)) FILTER (rank IS NOT NULL), 0)::BIGINT AS saved_keys
FROM fresh_texts
LEFT JOIN typed_words USING (text_id)
LEFT JOIN (SELECT * FROM live WHERE rank <= 5 AND prefix <> '') USING (prefix, word)
GROUP BY text_id
"""


def unseen_phrase_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the rate of fresh phrases missing from the corpus, per folder and phrase length."""
    counts = dataset.count_corpus_ngrams(spark, data_dir, selective=True)
    lines = dataset.read_fresh_lines(spark, data_dir)
    return evaluation.unseen_phrase_rates(counts, lines, "folder")


UNSEEN_PHRASE_RATES_SQL = f"""
WITH {sql.COUNTS}, {sql.FRESH_PHRASES}
SELECT folder, n, count(*) AS occurrences, count(*) - count(cnt) AS unseen_occurrences,
       count(DISTINCT phrase) AS phrases,
       count(DISTINCT phrase) FILTER (cnt IS NULL) AS unseen_phrases,
       unseen_occurrences / occurrences AS unseen_rate
FROM fresh_phrases LEFT JOIN counts USING (phrase, n) GROUP BY folder, n
"""
