"""Reports on how well the stored model serves real visitor requests."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasecast.defaults import MAX_CONTEXT_WORDS, THRESHOLD
from phrasecast.functions.numbers import exact_product, sum_if
from phrasecast.functions.phrases import drop_last_word, phrase_length
from phrasecast.functions.text import normalize_letters
from phrasecast.functions.times import utc_date
from phrasecast.operators.cells import CELL_KEY, rank_suggestions, distinct_prefixes
from phrasecast.operators.requests import (
    flag_stored,
    count_requests_per_term,
    deduplicate_requests,
)
from phrasecast.scaling.groups import sum_before, top_overall, with_running_aggregates
from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import materialize, materialize_if_large


def daily_outcomes(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Compute ``requests``, ``visitors`` and the daily ``share`` per UTC day and ``outcome``.

    A request is an ``error`` if its term is null and a ``hit`` if its term is stored. Misses are
    classified as ``no_words``, ``too_long``, ``separators`` (differs from a stored prefix only in
    spacing or punctuation) or ``unknown``.
    """
    unique_requests = materialize_if_large(
        deduplicate_requests(requests, "visitor_id", "requested_at").select(
            utc_date("requested_at").alias("request_day"),
            "visitor_id",
            "typed",
            normalize_letters("term").alias("words"),
        )
    )
    unique_requests = flag_stored(
        unique_requests, model, F.col("typed"), "typed_is_stored"
    )
    unique_requests = flag_stored(
        unique_requests, model, F.col("words"), "words_are_stored"
    )
    outcome = (
        F.when(F.isnull("typed"), "error")
        .when(F.col("typed_is_stored"), "hit")
        .when(F.col("words") == "", "no_words")
        .when(phrase_length("words") > MAX_CONTEXT_WORDS, "too_long")
        .when(F.col("words_are_stored"), "separators")
        .otherwise("unknown")
    )
    daily_total = F.sum("requests").over(Window.partitionBy("request_day"))
    return (
        unique_requests.groupBy("request_day", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
        .withColumn("share", F.col("requests") / daily_total)
    )


def top_missed_terms(
    model: DataFrame,
    requests: DataFrame,
    counts: DataFrame,
    k: int = 100,
    threshold: int = THRESHOLD,
) -> DataFrame:
    """Return the top ``k`` missed terms by distinct visitors, checked against phrase counts.

    ``corpus_cnt`` is the term's own count, and ``rebuild_answers`` indicates whether a model built
    from ``counts`` would have a next word for it.
    """
    missed = (
        deduplicate_requests(requests, "visitor_id")
        .filter(F.col("typed") != "")
        .groupBy("typed")
        .agg(
            F.count("*").alias("requests"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
        .join(distinct_prefixes(model).toDF("typed"), "typed", "left_anti")
    )
    top_missed = materialize(
        top_overall(missed, [F.desc("visitors"), F.desc("requests"), "typed"], k)
    )

    # Inline the k terms as literals so the filter is pushed down before phrases are counted or read.
    terms = [F.lit(row.typed) for row in top_missed.select("typed").collect()]
    phrase = F.col("phrase")
    prefix = drop_last_word("phrase")
    is_exact_match = F.col("typed") == phrase
    corpus_stats = (
        counts.filter(phrase.isin(terms) | prefix.isin(terms))
        .withColumn("typed", F.explode(F.array(phrase, prefix)))
        .filter(F.col("typed").isin(terms))
        .groupBy("typed")
        .agg(
            sum_if(is_exact_match, "cnt").alias("corpus_cnt"),
            F.bool_or(~is_exact_match & (F.col("cnt") > threshold)).alias(
                "rebuild_answers"
            ),
        )
    )
    return (
        top_missed.join(corpus_stats, "typed", "left")
        .fillna({"corpus_cnt": 0, "rebuild_answers": False})
        .select(
            "rank", "typed", "requests", "visitors", "corpus_cnt", "rebuild_answers"
        )
    )


def count_accepted_words(requests: DataFrame) -> DataFrame:
    """Count how often visitors typed each ``word`` next after each ``prefix``, as ``accepted``."""
    return (
        deduplicate_requests(requests, "next_word")
        .dropna(subset=["term", "next_word"])
        .groupBy(F.col("typed").alias("prefix"), F.col("next_word").alias("word"))
        .agg(F.count("*").alias("accepted"))
    )


def acceptance_by_rank(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Compare suggestion acceptance rates with predicted probabilities, by prefix length and rank.

    Requests are aggregated per prefix first, which avoids creating one row per impression.
    """
    accepted = count_accepted_words(requests)
    impressions = accepted.groupBy("prefix").agg(F.sum("accepted").alias("offered"))
    total_offered = F.sum("offered")
    total_accepted = F.zeroifnull(F.sum("accepted"))
    return (
        skew_join(rank_suggestions(model), impressions, ["prefix"], "inner")
        .join(accepted, CELL_KEY, "left")
        .groupBy(phrase_length("prefix").alias("context_words"), "rank")
        .agg(
            total_offered.alias("offered"),
            total_accepted.alias("accepted"),
            (total_accepted / total_offered).alias("acceptance"),
            (F.sum(F.col("offered") * F.col("probability")) / total_offered).alias(
                "mean_probability"
            ),
        )
    )


def hottest_prefixes(
    model: DataFrame, requests: DataFrame, share: Fraction = Fraction(4, 5)
) -> DataFrame:
    """Return the fewest prefixes whose ``hits`` cover ``share`` of all hits, with ``rank``."""
    request_counts = count_requests_per_term(requests).toDF("prefix", "hits")
    hits = materialize(
        request_counts.join(distinct_prefixes(model), "prefix", "left_semi")
    )
    total_hits = hits.select(F.sum("hits")).scalar()
    ranked = with_running_aggregates(
        hits,
        keys=[],
        order=[F.desc("hits"), "prefix"],
        prefixes_before=sum_before(F.lit(1)),
        hits_before=sum_before(F.col("hits")),
    )
    is_below_target = exact_product(
        F.col("hits_before"), share.denominator
    ) < exact_product(total_hits, share.numerator)
    return ranked.filter(is_below_target).select(
        "prefix",
        "hits",
        (F.col("prefixes_before") + 1).alias("rank"),
        ((F.col("hits_before") + F.col("hits")) / total_hits).alias("coverage"),
    )
