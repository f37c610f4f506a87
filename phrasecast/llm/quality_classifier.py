"""Score document quality with boosted trees that use only text statistics as features."""

import math
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.llm.batches import (
    Columns,
    Words,
    add_text_columns,
    to_list_array,
    to_numpy,
)
from phrasecast.llm.boosting import Forest, fit_forest
from phrasecast.llm.columns import with_struct_fields
from phrasecast.llm.text_statistics import (
    compute_basic_counts,
    count_characters,
    assign_word_ids_per_text,
)
from phrasecast.scaling.scratch import materialize

STATISTIC_NAMES = (
    "words",
    "words_per_line",
    "duplicate_line_share",
    "characters_per_word",
    "symbols_per_word",
    "digits_per_word",
    "exclamations_per_word",
    "full_stops_per_word",
    "commas_per_word",
    "capitals_share",
    "letters_only_share",
    "short_word_share",
    "distinct_word_share",
    "commonest_word_share",
    "echoed_word_share",
    "repeated_window_share",
)


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` array in ``STATISTIC_NAMES`` order; all 0 for a null or empty text.

    All rows are preserved, including duplicates. Other columns pass through unchanged, except that
    an existing ``statistics`` column is replaced. A very long text needs about 30 bytes of memory
    per input byte.
    """
    return add_text_columns(docs, "statistics ARRAY<DOUBLE>", _compute_statistics)


def fit_quality_model(
    features_df: DataFrame,
    labels: DataFrame,
    max_rows: int = 100_000,
    n_trees: int = 40,
    depth: int = 4,
) -> Forest:
    """Fit the classifier on ``with_statistics`` output and ``labels`` (``doc_id``, ``quality``).

    At most ``max_rows`` labeled rows are used. They are sampled by ID hash for reproducibility,
    before any statistics are shuffled. Labels other than 0 and 1, null IDs and unknown IDs are
    ignored. Labels are deduplicated, and if several rows share an ID, the one with the most words
    is used. With no labels, the model scores every document 0.5.
    """
    valid_labels = (
        labels.select("doc_id", "quality")
        .filter(F.col("quality").isin(0, 1))
        .distinct()
    )
    sampled_labels = _sample_labels_by_hash(
        materialize(valid_labels.join(features_df, "doc_id", "left_semi")), max_rows
    )
    training_data = (
        features_df.select("doc_id", "statistics")
        .join(F.broadcast(sampled_labels), "doc_id")  # broadcast is bounded by max_rows
        .groupBy("doc_id", "quality")
        .agg(F.max("statistics").alias("statistics"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
    )
    feature_matrix = _to_feature_matrix(training_data["statistics"].combine_chunks())
    return fit_forest(
        feature_matrix, training_data["quality"].to_numpy(), n_trees, depth
    )


def score_quality(features_df: DataFrame, model: Forest) -> DataFrame:
    """Add ``score``, the predicted probability of good quality, to ``with_statistics`` output.

    Identical texts get identical scores, including null and empty texts. Empty input gives empty
    output. An existing ``score`` column is replaced.
    """

    @F.arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_to_feature_matrix(statistics)))

    return with_struct_fields(
        features_df, F.struct(predict_probability("statistics").alias("score"))
    )


def _sample_labels_by_hash(labels: DataFrame, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` labels by ID hash, prefiltering so few extra rows are sorted."""
    fraction = (sample_size + 10 * math.sqrt(sample_size) + 30) / max(labels.count(), 1)
    normalized_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    return (
        labels.filter(normalized_hash <= fraction)
        .orderBy(normalized_hash, "doc_id", "quality")
        .limit(sample_size)
    )


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return to_numpy(statistics.flatten()).reshape(-1, len(STATISTIC_NAMES))


def _compute_statistics(texts: pa.Array) -> Columns:
    words = Words.split(texts)
    counts = compute_basic_counts(texts, words)
    n_words = np.maximum(words.counts, 1)
    n_lines = to_numpy(pc.count_substring(texts, "\n")) + 1

    def word_fraction(mask: pa.Array) -> np.ndarray:
        return words.total(to_numpy(mask)) / n_words

    word_ids = assign_word_ids_per_text(words)
    word_freqs = np.bincount(word_ids)
    row_by_word_id = np.zeros(len(word_freqs), np.intp)
    row_by_word_id[word_ids] = words.rows
    max_word_freq = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freq, row_by_word_id, word_freqs)

    statistics = {
        "words": words.counts,
        "words_per_line": words.counts / n_lines,
        "duplicate_line_share": counts["n_dup_lines"] / n_lines,
        "characters_per_word": counts["word_chars"] / n_words,
        "symbols_per_word": counts["n_symbols"] / n_words,
        "digits_per_word": count_characters(words, string.digits.encode()) / n_words,
        "exclamations_per_word": count_characters(words, b"!?") / n_words,
        "full_stops_per_word": count_characters(words, b".") / n_words,
        "commas_per_word": count_characters(words, b",;") / n_words,
        "capitals_share": word_fraction(pc.utf8_is_upper(words.distinct)),
        "letters_only_share": word_fraction(pc.utf8_is_alpha(words.distinct)),
        "short_word_share": word_fraction(
            pc.less_equal(pc.utf8_length(words.distinct), 3)
        ),
        "distinct_word_share": np.bincount(row_by_word_id, minlength=len(texts))
        / n_words,
        "commonest_word_share": max_word_freq / n_words,
        "echoed_word_share": words.tally(np.flatnonzero(word_ids[1:] == word_ids[:-1]))
        / n_words,
        "repeated_window_share": counts["n_repeat_words"] / n_words,
    }
    matrix = np.column_stack([statistics[name] for name in STATISTIC_NAMES])
    return {
        "statistics": to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTIC_NAMES)
        )
    }
