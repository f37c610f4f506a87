"""Quality filtering with heuristic rules and a likelihood ratio against trusted documents.

Two multinomial models over hashed n-grams are fitted: one on the trusted documents and one on the
whole raw corpus. A document's score is its mean log-likelihood ratio per n-gram, so it does not
depend on length. The threshold is the midpoint between the scores of held-out trusted text and
random words, so it adapts to the amount of trusted text. Keyword spam, menus, all-caps text and
symbol noise fall below it.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.llm.batches import (
    Columns,
    Words,
    add_text_columns,
    configure_arrow_batch_size,
)
from phrasecast.llm.columns import (
    text_or_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from phrasecast.llm.ngram_ratios import (
    RatioTable,
    count_ngrams,
    estimate_bucket_count,
    calibrate_threshold,
    collect_frequent_gains,
    extract_hashed_ngrams,
    compute_mean_log_ratios,
    text_digest,
)
from phrasecast.llm.text_statistics import compute_basic_counts
from phrasecast.scaling.joins import broadcast_if_small, broadcast_limit, skew_join

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

_RULES_SCHEMA = (
    "n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, "
    "n_repeat_words BIGINT, base_failed BOOLEAN"
)
_VERDICT_SCHEMA = f"{_RULES_SCHEMA}, kept BOOLEAN, log_ratio DOUBLE"


class LogRatios(NamedTuple):
    """Per-bucket log ratios, and the minimum mean log ratio required to keep a document."""

    by_bucket: np.ndarray | RatioTable
    """A NumPy array if small enough to broadcast; otherwise a distributed ``RatioTable``."""
    threshold: float


def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, buckets: int | None = None
) -> LogRatios:
    """Fit the log ratio of each bucket's probability in trusted documents versus all ``docs``.

    ``trusted`` lists ``doc_id`` values; null, duplicate and unknown IDs are ignored. It must include
    documents in every language that should be kept. Every row of ``docs`` is counted, including
    duplicates. With no trusted text, all ratios and the threshold are 0. By default, ``buckets``
    scales with the number of distinct n-grams in the trusted texts, not with the raw corpus.
    """
    configure_arrow_batch_size(docs.sparkSession)
    trusted_ids = trusted.select("doc_id", F.lit(True).alias("mark")).distinct()
    texts_df = (
        docs.select("doc_id", text_or_empty("text").alias("text"))
        .join(broadcast_if_small(trusted_ids, row_bytes=16), "doc_id", "left")
        .select("text", F.col("mark").isNotNull().alias("trusted"))
    )
    table = count_ngrams(
        texts_df, buckets or estimate_bucket_count(texts_df.filter("trusted"))
    )
    if 8 * table.buckets > broadcast_limit(docs.sparkSession):
        return LogRatios(table, calibrate_threshold(table))
    bucket_ids, gains = collect_frequent_gains(table, min_count=1)
    by_bucket = np.full(table.buckets, table.totals.unseen)
    by_bucket[bucket_ids] += gains
    return LogRatios(by_bucket, calibrate_threshold(table))


def evaluate_quality(
    docs: DataFrame, model: LogRatios, threshold: float | None = None
) -> DataFrame:
    """Add a ``kept`` flag and the underlying quality metrics to every document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` are counts
    over the whole text. ``base_failed`` is true if the text has fewer than 20 words, or if over 30%
    of its words are in repeated eight-word windows. ``kept`` is true for the remaining documents if
    ``log_ratio >= threshold``; ``threshold`` defaults to the model's.

    A null or empty text gets 0 for all metrics and fails. All rows are preserved, identical texts
    get identical results, and empty input gives empty output. Other columns pass through unchanged,
    unless an added column of the same name replaces them. A very long text needs about 50 bytes of
    memory per input byte.
    """
    log_ratios, threshold = model.by_bucket, (
        model.threshold if threshold is None else threshold
    )
    if isinstance(log_ratios, RatioTable):
        return _evaluate_quality_by_join(docs, log_ratios, threshold)

    def evaluate_batch(texts: pa.Array) -> Columns:
        words = Words.split(texts)
        rule_results = _apply_rules(texts, words)
        log_ratio = _mean_log_ratio(words, log_ratios)
        is_kept = ~rule_results["base_failed"] & (log_ratio >= threshold)
        return rule_results | {"kept": is_kept, "log_ratio": log_ratio}

    return add_text_columns(docs, _VERDICT_SCHEMA, evaluate_batch)


def _evaluate_quality_by_join(
    docs: DataFrame, table: RatioTable, threshold: float
) -> DataFrame:
    rule_results_df = add_text_columns(
        docs, _RULES_SCHEMA, lambda texts: _apply_rules(texts, Words.split(texts))
    )
    mean_ratios_df = broadcast_if_small(
        compute_mean_log_ratios(docs, table), row_bytes=64
    )
    keyed_df = rule_results_df.select(
        *alias_passthrough_columns(rule_results_df), text_digest(), "base_failed"
    )
    scored_df = skew_join(
        keyed_df, mean_ratios_df, ["key"], keys_from=docs.select(text_digest())
    )
    is_kept = ~F.col("base_failed") & (F.col("log_ratio") >= threshold)
    return restore_passthrough_columns(
        scored_df.withColumn("kept", is_kept), rule_results_df, "kept", "log_ratio"
    )


def _apply_rules(texts: pa.Array, words: Words) -> Columns:
    counts = compute_basic_counts(texts, words)
    is_repetitive = 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * words.counts
    return counts | {"base_failed": (words.counts < MIN_WORDS) | is_repetitive}


def _mean_log_ratio(words: Words, log_ratios: np.ndarray) -> np.ndarray:
    n_texts = len(words.counts)
    log_ratio_sum, n_ngrams = np.zeros((2, n_texts))
    for row_indices, codes, bucket_ids in extract_hashed_ngrams(words, len(log_ratios)):
        log_ratio_sum += np.bincount(
            row_indices, log_ratios[bucket_ids][codes], n_texts
        )
        n_ngrams += np.bincount(row_indices, minlength=n_texts)
    return log_ratio_sum / np.maximum(n_ngrams, 1)
