"""Evaluating counts and suggestions on held-out text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import THRESHOLD, WORDS_PER_PREFIX
from phrasecast.functions.numbers import sum_if
from phrasecast.functions.phrases import drop_last_word, phrase_length
from phrasecast.functions.text import tokenize_letters
from phrasecast.operators.model import continuations, split_prefix, top_per_prefix
from phrasecast.operators.ngrams import count_ngrams, expand_ngrams, text_lines
from phrasecast.operators.suggest import collect_top_words
from phrasecast.scaling.joins import expand_and_skew_join, skew_join, bloom_prefilter
from phrasecast.scaling.scratch import materialize
from phrasecast.scaling.sizes import disable_broadcast


def next_word_accuracy(
    counts: DataFrame,
    test_lines: DataFrame,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
) -> DataFrame:
    """Compute the next-word accuracy of the model built from ``counts``, by ``context_words``.

    Every multi-word phrase occurrence in the test lines is one of the ``trials``. It is
    ``answered`` if its prefix is in the model, and counts toward ``top1`` or ``top<n>`` by its
    word's rank. ``mrr`` is the mean reciprocal rank. Only the prefixes under test are modelled.
    """
    test_ngrams = materialize(split_prefix(count_ngrams(test_lines, min_n=2)))
    filtered_counts = bloom_prefilter(
        counts, drop_last_word("phrase"), test_ngrams.select("prefix")
    )
    suggestions = (
        top_per_prefix(continuations(filtered_counts, threshold), top_n)
        .groupBy("prefix")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("word", "rank"))).alias("ranks")
        )
    )
    cnt = F.col("cnt")
    rank = F.try_element_at("ranks", F.col("word"))
    return (
        skew_join(test_ngrams, disable_broadcast(suggestions), ["prefix"])
        .groupBy(phrase_length("prefix").alias("context_words"))
        .agg(
            F.sum(cnt).alias("trials"),
            sum_if(F.col("ranks").isNotNull(), cnt).alias("answered"),
            sum_if(rank == 1, cnt).alias("top1"),
            sum_if(rank.isNotNull(), cnt).alias(f"top{top_n}"),
            (F.sum(F.zeroifnull(cnt / rank)) / F.sum(cnt)).alias("mrr"),
        )
    )


def keystroke_savings(
    model: DataFrame, texts: DataFrame, top_n: int = WORDS_PER_PREFIX
) -> DataFrame:
    """Count the keystrokes that suggestions would save per text, given as ``text_id`` and ``body``.

    A word is ``predicted`` if it is among the ``top_n`` words of the longest stored prefix before
    it. Typing a word costs its length plus a space; accepting a suggestion costs one keystroke.
    """

    def extract_ngrams(lines: DataFrame) -> DataFrame:
        return split_prefix(expand_ngrams(lines, ["text_id", "line_no"], min_n=2))

    suggestions = collect_top_words(model, top_n).select(
        "prefix", F.col("offers.word").alias("offered")
    )
    saved_keys = F.when(F.array_contains("offered", F.col("word")), F.length("word"))
    savings = (
        expand_and_skew_join(
            text_lines(texts, "body", ["text_id"]),
            extract_ngrams,
            suggestions,
            ["prefix"],
        )
        .select("*", F.when(F.col("offered").isNotNull(), F.col("n")).alias("known_n"))
        .groupBy("text_id", "line_no", F.col("word_no") + F.col("n"))
        .agg(F.max_by(saved_keys, "known_n").alias("saved"))
        .groupBy("text_id")
        .agg(F.count("saved").alias("predicted"), F.sum("saved").alias("saved_keys"))
    )
    n_words = F.array_size("words").cast("long")
    baseline = texts.select("text_id", tokenize_letters("body").alias("words")).select(
        "text_id",
        n_words.alias("n_words"),
        (n_words + F.length(F.concat_ws("", "words"))).alias("plain_keys"),
    )
    return (
        baseline.join(disable_broadcast(savings), "text_id", "left")
        .select("text_id", "n_words", "predicted", "plain_keys", "saved_keys")
        .fillna(0)
    )


def unseen_phrase_rates(
    counts: DataFrame, test_lines: DataFrame, group_col: str
) -> DataFrame:
    """Compute the rate of test phrases missing from ``counts``, per group and length ``n``."""
    test_counts = materialize(count_ngrams(test_lines, by=[group_col]))
    seen_phrases = bloom_prefilter(counts, "phrase", test_counts.select("phrase"))
    seen_phrases = disable_broadcast(
        seen_phrases.select("phrase", F.lit(True).alias("seen"))
    )
    is_unseen = F.isnull("seen")
    return (
        skew_join(test_counts, seen_phrases, ["phrase"])
        .groupBy(group_col, phrase_length("phrase").alias("n"))
        .agg(
            F.sum("cnt").alias("occurrences"),
            sum_if(is_unseen, "cnt").alias("unseen_occurrences"),
            F.count("*").alias("phrases"),
            F.count_if(is_unseen).alias("unseen_phrases"),
        )
        .withColumn("unseen_rate", F.col("unseen_occurrences") / F.col("occurrences"))
    )
