"""Answer autocomplete requests from a model with one row per prefix and word."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import MAX_CONTEXT_WORDS, WORDS_PER_PREFIX
from phrasecast.functions.encoding import (
    probability_text,
    build_reply_entry,
    build_reply_json,
)
from phrasecast.functions.phrases import phrase_suffixes
from phrasecast.functions.text import normalize_letters, normalize_term
from phrasecast.operators.cells import top_words_per_prefix, rank_suggestions
from phrasecast.operators.requests import requested_prefixes
from phrasecast.scaling.joins import expand_and_skew_join, skew_join, filter_by_keys

# Replies for a missing term and for a term that is not in the model, respectively.
ERROR_REPLY = "error"
EMPTY_REPLY = "[]"


def lookup_term(model: DataFrame, term: str) -> DataFrame:
    """Return the model rows that match a term exactly. The filter is pushed down to the scan."""
    if term is None:
        raise ValueError("a term is required")
    return model.filter(F.col("prefix") == normalize_term(F.lit(term)))


def suggest(model: DataFrame, term: str) -> DataFrame:
    """Return a term's next words as ``label``, ``probability`` and ``rank``; empty if unknown."""
    suggestions = rank_suggestions(lookup_term(model, term))
    return suggestions.select(F.col("word").alias("label"), "probability", "rank")


def suggest_batch(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Return ``status``, ``label``, ``probability`` and ``rank`` for every request row.

    A ``hit`` produces one row per word. A ``miss``, or an ``error`` for a missing term, produces a
    single row with a null label, so no request is dropped. Only requested prefixes are ranked.
    """
    return rank_answers(filter_by_keys(model, requested_prefixes(requests)), requests)


def rank_answers(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Like ``suggest_batch``, for a model already filtered to the requested prefixes."""
    normalized_requests = requests.select(
        "request_id", normalize_term("term").alias("prefix")
    )
    suggestions = rank_suggestions(model.select("prefix", "word", "probability"))
    status = (
        F.when(F.isnull("prefix"), "error")
        .when(F.isnull("rank"), "miss")
        .otherwise("hit")
    )
    return skew_join(normalized_requests, suggestions, ["prefix"]).select(
        "request_id",
        status.alias("status"),
        F.col("word").alias("label"),
        "probability",
        "rank",
    )


def suggestions_json(model: DataFrame) -> DataFrame:
    """Build the JSON ``reply`` to serve for each ``prefix``."""
    probability = F.col("probability")
    entry = build_reply_entry(F.col("word"), probability, probability_text(probability))
    return model.groupBy("prefix").agg(
        build_reply_json(F.collect_list(entry)).alias("reply")
    )


def reply_to_requests(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``reply`` text for every request row, rendering each requested prefix once."""
    return rendered_replies(
        filter_by_keys(model, requested_prefixes(requests)), requests
    )


def rendered_replies(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Like ``reply_to_requests``, for a model already filtered to the requested prefixes."""
    normalized_requests = requests.select(
        "request_id", normalize_term("term").alias("prefix")
    )
    fallback = F.when(F.isnull("prefix"), ERROR_REPLY).otherwise(EMPTY_REPLY)
    return skew_join(normalized_requests, suggestions_json(model), ["prefix"]).select(
        "request_id", F.coalesce("reply", fallback).alias("reply")
    )


def join_longest_context(
    df: DataFrame, text_col: Column | str, contexts: DataFrame
) -> DataFrame:
    """Join each distinct row on the longest suffix of its text that is a known ``prefix``.

    ``contexts`` has one row per prefix, and its columns are appended. Unmatched rows are dropped.
    """
    suffixes = F.posexplode(phrase_suffixes(text_col, MAX_CONTEXT_WORDS)).alias(
        "_size", "prefix"
    )
    return (
        expand_and_skew_join(
            df, lambda x: x.select("*", suffixes), contexts, ["prefix"], "inner"
        )
        .groupBy(*df.columns)
        .agg(F.max_by(F.struct(*contexts.columns), "_size").alias("_context"))
        .select(*df.columns, "_context.*")
    )


def collect_top_words(model: DataFrame, top_n: int = WORDS_PER_PREFIX) -> DataFrame:
    """Collect the top ``top_n`` words of each ``prefix`` into ``offers``, ordered by rank."""
    top_words = F.sort_array(F.collect_list(F.struct("rank", "word", "probability")))
    return (
        top_words_per_prefix(model, top_n)
        .groupBy("prefix")
        .agg(top_words.alias("offers"))
    )


def suggest_with_backoff(
    model: DataFrame, requests: DataFrame, top_n: int = WORDS_PER_PREFIX
) -> DataFrame:
    """Suggest next words for each request, backing off to its longest suffix in the model.

    Terms are tokenized like the corpus, so punctuation and spacing do not affect matching.
    Requests with no matching suffix produce no rows.
    """
    normalized_requests = requests.filter(F.col("term").rlike("[a-zA-Z]")).select(
        "request_id", normalize_letters("term").alias("words")
    )
    return (
        join_longest_context(
            normalized_requests, "words", collect_top_words(model, top_n)
        )
        .select("request_id", "prefix", F.inline("offers"))
        .select(
            "request_id", "rank", "prefix", F.col("word").alias("label"), "probability"
        )
    )
