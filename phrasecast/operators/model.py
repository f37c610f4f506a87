"""Build the next-word model: the words that follow each prefix and their probabilities."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import THRESHOLD, WORDS_PER_PREFIX, require_int
from phrasecast.functions.phrases import drop_last_word, last_words
from phrasecast.functions.times import micros_between, count_whole_periods
from phrasecast.operators.ngrams import count_ngrams, summarize_ngrams, text_lines
from phrasecast.scaling.groups import top_weighted_per_group, top_per_group, with_totals
from phrasecast.scaling.scratch import materialize_if_large


def filter_min_count(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Keep phrases whose count is strictly greater than ``threshold``."""
    require_int("threshold", threshold)
    return counts.filter(F.col("cnt") > threshold)


def drop_unigrams(counts: DataFrame) -> DataFrame:
    """Keep phrases of two or more words; a unigram has no prefix to predict from."""
    return counts.filter(F.col("phrase").contains(" "))


def split_prefix(counts: DataFrame) -> DataFrame:
    """Replace ``phrase`` with ``prefix`` and ``word``, the text before and after its last space."""
    other_cols = [name for name in counts.columns if name != "phrase"]
    return counts.select(
        drop_last_word("phrase").alias("prefix"),
        last_words("phrase").alias("word"),
        *other_cols
    )


def continuations(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Return ``prefix``, ``word`` and ``cnt`` for every multi-word phrase above the threshold."""
    return split_prefix(drop_unigrams(filter_min_count(counts, threshold)))


def prefix_total(pairs: DataFrame) -> DataFrame:
    """Add the ``total`` count of each row's prefix.

    Only the input rows are summed, so after thresholding it is less than the prefix's own count.
    """
    return with_totals(materialize_if_large(pairs), ["prefix"], total=F.sum("cnt"))


def next_word_probability(pairs: DataFrame) -> DataFrame:
    """Add ``total`` and the unsmoothed ``probability`` of each word given its prefix."""
    return prefix_total(pairs).withColumn("probability", F.try_divide("cnt", "total"))


def top_per_prefix(pairs: DataFrame, top_n: int = WORDS_PER_PREFIX) -> DataFrame:
    """Return each prefix's ``top_n`` most frequent words with ``rank``, breaking ties by word."""
    require_int("top_n", top_n, minimum=1)
    return top_per_group(pairs, ["prefix"], [F.desc("cnt"), "word"], top_n)


def language_model(
    counts: DataFrame,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top_n`` most likely next words of every prefix, one model per ``by`` group.

    ``counts`` must have one row per phrase and group. The total is computed after thresholding and
    before truncating to ``top_n``, so a prefix's probabilities can sum to less than 1.
    """
    require_int("top_n", top_n, minimum=1)
    pairs = continuations(counts, threshold)
    top_words = top_weighted_per_group(pairs, [*by, "prefix"], "word", "cnt", top_n)
    probability = F.try_divide("cnt", "total").alias("probability")
    return top_words.select(*by, "prefix", "word", "cnt", "total", probability, "rank")


def model_from_lines(
    lines: DataFrame,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the n-grams in corpus lines and build the model, without intermediate files."""
    require_int("threshold", threshold)
    counts = count_ngrams(lines, by, min_n=2, needed_above=threshold)
    return language_model(counts, threshold, top_n, by)


def model_from_texts(
    texts: DataFrame,
    column: str,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
) -> DataFrame:
    """Build the model from a text column. Phrases do not span line breaks within a text."""
    return model_from_lines(text_lines(texts, column), threshold, top_n)


def recency_weighted_model(
    lines: DataFrame,
    half_life: timedelta = timedelta(weeks=1),
    max_halvings: int = 12,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
) -> DataFrame:
    """Build a time-decayed model: an occurrence's ``weight`` halves per full ``half_life`` of age.

    Age is measured from a line's ``written_at`` to the latest ``written_at``; lines with a null
    timestamp are dropped. The threshold still applies to unweighted counts. Weights are powers of
    two, so their sums are exact.
    """
    require_int("top_n", top_n, minimum=1)
    max_written_at = lines.select(F.max("written_at")).scalar()
    half_lives = count_whole_periods(
        micros_between("written_at", max_written_at), half_life
    )
    n_halvings = F.least(half_lives, F.lit(max_halvings))
    weighted_lines = lines.filter(F.col("written_at").isNotNull()).withColumn(
        "weight", F.pow(0.5, n_halvings)
    )

    def aggregate_weights(occurrences: DataFrame, phrase_cols: list[str]) -> DataFrame:
        aggregates = F.count("*").alias("cnt"), F.sum("weight").alias("weight")
        return occurrences.groupBy(*phrase_cols).agg(*aggregates)

    pairs = continuations(
        summarize_ngrams(weighted_lines, aggregate_weights, ["weight"], min_n=2),
        threshold,
    )
    top_words = top_weighted_per_group(pairs, ["prefix"], "word", "weight", top_n)
    probability = (F.col("weight") / F.col("total")).alias("probability")
    return top_words.select("prefix", "word", "weight", probability, "rank")
