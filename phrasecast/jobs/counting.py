"""Jobs that compute, merge and rank counts."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from phrasecast.defaults import MAX_WORDS, TOP_PHRASES
from phrasecast.functions.text import tokenize_letters
from phrasecast.operators.counts import merge_counts, filter_top_k_candidates
from phrasecast.operators.ngrams import count_ngrams
from phrasecast.operators.words import count_words
from phrasecast.scaling.sizes import ensure_min_partitions
from phrasecast.sources.batch_tables import find_table
from phrasecast.sources.catalog import read_aggregated_counts, temporary_counts_table
from phrasecast.sources.count_files import export_top, write_counts
from phrasecast.sources.counts import (
    PHRASE_COUNTS,
    read_count_records,
    get_malformed_records,
    open_count_table,
)
from phrasecast.sources.tables import publish_table
from phrasecast.sources.text import read_lines, read_skip_patterns


class WordCountReport(NamedTuple):
    """Total number of words counted, after applying case folding and skip patterns."""

    input_words: int


class MergeReport(NamedTuple):
    """Number of lines merged, and number skipped because they had no valid count."""

    merged_lines: int
    skipped_lines: int


def count_phrases_in_files(
    spark: SparkSession,
    corpus: str,
    output: str,
    max_words: int = MAX_WORDS,
    lower_first: bool = False,
    keep_empty: bool = False,
) -> None:
    """Count the phrases in text files and write ``phrase<TAB>count`` files to a new directory."""
    words = tokenize_letters("line", lower_first, keep_empty)
    lines = ensure_min_partitions(read_lines(spark, corpus))
    write_counts(count_ngrams(lines, max_n=max_words, words=words), output)


def count_words_in_files(
    spark: SparkSession,
    corpus: str,
    output: str,
    case_sensitive: bool = True,
    skip_files: Sequence[str] = (),
) -> WordCountReport:
    """Count the words in text files and write ``word<TAB>count`` files to a new directory.

    Matches of the patterns in ``skip_files`` are removed from each line before tokenization.
    """
    patterns = read_skip_patterns(spark, *skip_files)
    counts = count_words(
        ensure_min_partitions(read_lines(spark, corpus)), case_sensitive, patterns
    )
    observation = Observation()
    write_counts(
        counts.observe(observation, F.sum("cnt").alias("input_words")),
        output,
        key="word",
    )
    return WordCountReport(_get_observed_metric(observation, "input_words"))


def merge_count_files(
    spark: SparkSession, inputs: Sequence[str], output: str
) -> MergeReport:
    """Merge count files from multiple runs into a new directory, skipping malformed lines."""
    # Malformed lines are grouped under the null phrase, so one pass yields both output and metrics.
    merged_df = (
        reduce(DataFrame.union, [read_count_records(spark, path) for path in inputs])
        .groupBy("phrase")
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("lines"))
    )
    is_valid = F.col("phrase").isNotNull()
    observation = Observation()
    observed_df = merged_df.observe(
        observation,
        F.sum(F.when(is_valid, F.col("lines"))).alias("merged"),
        F.sum(F.when(~is_valid, F.col("lines"))).alias("skipped"),
    )
    write_counts(observed_df.filter(is_valid), output)
    return MergeReport(
        _get_observed_metric(observation, "merged"),
        _get_observed_metric(observation, "skipped"),
    )


def export_top_phrases(
    spark: SparkSession, counts: str, output: str, k: int = TOP_PHRASES
) -> None:
    """Export the top ``k`` phrases from count files or a count table to a single file."""
    if stored_table := find_table(spark, counts, PHRASE_COUNTS):
        candidates_df = filter_top_k_candidates(
            open_count_table(spark, stored_table).unmerged(), k
        )
        export_top(merge_counts(candidates_df), output, k)
    else:
        with temporary_counts_table(spark, counts) as table_name:
            export_top(read_aggregated_counts(spark, table_name), output, k)


def add_count_files(
    spark: SparkSession, path: str, batch: int, counts: str, quarantine: str
) -> bool:
    """Append count files to a count table and publish malformed lines to a quarantine table.

    ``batch`` has the same semantics as in ``add_to_counts``.
    """
    table = open_count_table(spark, path)
    records = read_count_records(spark, counts)
    last_batch = table.last_number()
    if last_batch is None or last_batch < batch:
        publish_table(get_malformed_records(records), quarantine)
    return table.append(batch, merge_counts(records.filter("cnt IS NOT NULL")))


def add_to_counts(spark: SparkSession, path: str, batch: int, lines: DataFrame) -> bool:
    """Append phrase counts for new lines to a count table without reading the existing counts.

    ``batch`` must increase with each call. The append is idempotent: a batch that was already
    added is skipped and False is returned.
    """
    return open_count_table(spark, path, bucket_batches=False).append(
        batch, count_ngrams(lines)
    )


def _get_observed_metric(observation: Observation, name: str) -> int:
    return observation.get.get(name) or 0
