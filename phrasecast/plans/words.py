"""Word count queries over whitespace-delimited tokens, with optional skip patterns."""

import logging

from pyspark.sql import DataFrame, SparkSession

from phrasecast.jobs.counting import count_words_in_files
from phrasecast.operators.words import (
    clean_lines,
    count_words,
    measure_pattern_impact,
    total_input_words,
)
from phrasecast.plans import dataset, sql
from phrasecast.sources.count_files import read_written_counts

log = logging.getLogger(__name__)

_FILTERED_WORDS = sql.whitespace_words(sql.strip_patterns(sql.unicode_lower("line")))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the corpus, preserving case and punctuation."""
    return count_words(dataset.read_corpus(spark, data_dir))


WORD_COUNT_SQL = f"""
SELECT word, count(*) AS cnt
FROM (SELECT unnest({sql.whitespace_words('line')}) AS word FROM corpus_lines) GROUP BY word
"""


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on text files and read back its output."""
    output_path = dataset.new_output_path(spark, "counts")
    count_words_in_files(
        spark,
        dataset.export_text_files(dataset.read_corpus(spark, data_dir)),
        output_path,
    )
    return read_written_counts(spark, output_path, key="word")


WORD_COUNT_JOB_SQL = WORD_COUNT_SQL


def word_count_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in the corpus after lowercasing and removing skip pattern matches."""
    patterns = dataset.skip_patterns(spark, data_dir)
    return count_words(
        dataset.read_corpus(spark, data_dir), case_sensitive=False, patterns=patterns
    )


WORD_COUNT_FILTERED_SQL = f"""
WITH {sql.PATTERNS}
SELECT word, count(*) AS cnt
FROM (SELECT unnest({_FILTERED_WORDS}) AS word FROM corpus_lines) GROUP BY word
"""


def word_count_skip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the case-insensitive word count job with skip pattern files and read back its output."""
    corpus_path = dataset.export_text_files(dataset.read_corpus(spark, data_dir))
    patterns_df = dataset.table(spark, data_dir, "skip_patterns").withColumnRenamed(
        "pattern", "line"
    )
    skip_files = [dataset.export_text_files(patterns_df.dropna())]
    output_path = dataset.new_output_path(spark, "counts")
    report = count_words_in_files(
        spark, corpus_path, output_path, case_sensitive=False, skip_files=skip_files
    )
    log.info("%s", report)
    return read_written_counts(spark, output_path, key="word")


WORD_COUNT_SKIP_JOB_SQL = WORD_COUNT_FILTERED_SQL


def remove_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus line with skip pattern matches removed, preserving case."""
    patterns = dataset.skip_patterns(spark, data_dir)
    cleaned_df = clean_lines(dataset.read_corpus(spark, data_dir), patterns=patterns)
    return cleaned_df.select("file_id", "byte_offset", "cleaned", "n_words")


REMOVE_PATTERNS_SQL = f"""
WITH {sql.PATTERNS}
SELECT *, len({sql.whitespace_words('cleaned')}) AS n_words
FROM (SELECT file_id, byte_offset, {sql.strip_patterns('line')} AS cleaned FROM corpus_lines)
"""


def input_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per folder before and after lowercasing and applying the skip patterns."""
    patterns = dataset.skip_patterns(spark, data_dir)
    lines_df = dataset.read_corpus(spark, data_dir)
    return total_input_words(
        lines_df, case_sensitive=False, patterns=patterns, by=["folder"]
    )


INPUT_WORDS_SQL = f"""
WITH {sql.PATTERNS}
SELECT folder, count(line) AS n_lines, coalesce(sum(raw), 0)::BIGINT AS raw_words,
       coalesce(sum(kept), 0)::BIGINT AS input_words
FROM (SELECT *, len({sql.whitespace_words('line')}) AS raw, len({_FILTERED_WORDS}) AS kept
      FROM corpus_lines)
GROUP BY folder
"""


def skip_pattern_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each skip pattern removes, to find unused, shadowed or overly broad ones."""
    patterns = dataset.skip_patterns(spark, data_dir)
    return measure_pattern_impact(
        dataset.read_corpus(spark, data_dir), patterns, case_sensitive=False
    )


SKIP_PATTERN_IMPACT_SQL = f"""
WITH RECURSIVE {sql.PATTERNS},
steps AS (
    SELECT 0::BIGINT AS step, 0::BIGINT AS before, {sql.unicode_lower('line')} AS rest
    FROM corpus_lines WHERE line IS NOT NULL
    UNION ALL
    SELECT p.step, length(rest), regexp_replace(rest, pattern, '', 'g')
    FROM steps s JOIN patterns p ON p.step = s.step + 1)
SELECT pattern, step, count(*) FILTER (before > length(rest)) AS lines_changed,
       coalesce(sum(before - length(rest)), 0)::BIGINT AS chars_removed
FROM patterns LEFT JOIN steps USING (step) GROUP BY ALL
"""
