"""Merging, ranking, validating and summarizing count tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasecast.defaults import THRESHOLD, TOP_PHRASES, require_int
from phrasecast.functions.phrases import drop_first_word, drop_last_word, phrase_length
from phrasecast.operators.sorted_runs import sum_sorted_phrases
from phrasecast.scaling.groups import top_overall
from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import materialize_if_large
from phrasecast.scaling.sizes import is_small

_TALLY_MARGIN = 8
_MAX_TALLIES = 1 << 20
_LEADING_ROWS_PER_PLACE = (16, 512)
_MAX_LEADING_ROWS = 100_000


def merge_counts(
    *counts: DataFrame, key: str = "phrase", by: Sequence[str] = ()
) -> DataFrame:
    """Sum partial counts into one row per key. Always merge before applying a threshold."""
    combined = reduce(DataFrame.union, [df.select(*by, key, "cnt") for df in counts])
    return combined.groupBy(*by, key).agg(F.sum("cnt").alias("cnt"))


def merge_stored_counts(partials: DataFrame) -> DataFrame:
    """Merge counts like ``merge_counts``, for a stored table that is cheap to scan repeatedly.

    A large table is shuffled in blocks of phrases that share a prefix.
    """
    return (
        merge_counts(partials) if is_small(partials) else sum_sorted_phrases(partials)
    )


def filter_top_k_candidates(partials: DataFrame, k: int = TOP_PHRASES) -> DataFrame:
    """Keep all partial counts of the phrases whose sum could be in the top ``k``.

    The ``k``-th largest partial count of distinct phrases is a lower bound on the ``k``-th sum. The
    total of a phrase's hash bucket is an upper bound on its sum, and most buckets can be pruned
    because they fall below the lower bound.
    """
    require_int("k", k, minimum=1)
    if is_small(partials):
        return partials
    min_cnt, total = partials.agg(F.min("cnt"), F.try_sum("cnt")).first()
    if not total or min_cnt < 0:
        return partials
    sorted_partials = (
        partials.filter(F.col("cnt") > 0).select("phrase", "cnt").orderBy(F.desc("cnt"))
    )
    for rows_per_rank in _LEADING_ROWS_PER_PLACE:
        by_phrase = sorted_partials.limit(
            min(k * rows_per_rank, _MAX_LEADING_ROWS)
        ).groupBy("phrase")
        top_phrases = top_ngrams(by_phrase.agg(F.max("cnt").alias("cnt")), k)
        if kth_row := top_phrases.filter(F.col("rank") == k).first():
            break
    else:
        return partials
    n_buckets = min(_TALLY_MARGIN * total // kth_row.cnt, _MAX_TALLIES)
    bucket = F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
    bucket_totals = partials.groupBy(bucket.alias("_tally")).agg(
        F.sum("cnt").alias("_sum")
    )
    candidate_buckets = bucket_totals.filter(F.col("_sum") >= kth_row.cnt)
    return partials.join(
        F.broadcast(candidate_buckets), bucket == F.col("_tally"), "left_semi"
    )


def count_runs_per_phrase(counts: DataFrame) -> DataFrame:
    """Count the distinct ``run_id`` values of each phrase as ``runs``."""
    return counts.groupBy("phrase").agg(F.count_distinct("run_id").alias("runs"))


def top_ngrams(counts: DataFrame, k: int = TOP_PHRASES) -> DataFrame:
    """Return the top ``k`` phrases as ``rank``, ``phrase`` and ``cnt``, breaking ties by phrase."""
    require_int("k", k, minimum=1)
    return top_overall(counts, [F.desc("cnt"), "phrase"], k).select(
        "rank", "phrase", "cnt"
    )


def find_inconsistent_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Find phrases counted more often than their own ``prefix`` or ``suffix``.

    This cannot happen in a valid count table. The result has the ``by`` columns, ``phrase``,
    ``side``, ``cnt`` and ``side_cnt``.
    """
    merged = materialize_if_large(merge_counts(counts, by=by))
    subphrase_by_side = F.create_map(
        F.lit("prefix"),
        drop_last_word("phrase"),
        F.lit("suffix"),
        drop_first_word("phrase"),
    )
    subphrases = merged.filter(F.col("phrase").contains(" ")).select(
        "*", F.explode(subphrase_by_side).alias("side", "part")
    )
    return (
        skew_join(subphrases, merged.toDF(*by, "part", "side_cnt"), [*by, "part"])
        .select(
            *by, "phrase", "side", "cnt", F.zeroifnull("side_cnt").alias("side_cnt")
        )
        .filter(F.col("cnt") > F.col("side_cnt"))
    )


def summarize_counts(counts: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """Summarize the number of phrases, their frequencies and text size per phrase length ``n``."""
    cnt = F.col("cnt")
    line_bytes = F.octet_length("phrase") + F.length(cnt.cast("string")) + len("\t\n")
    return counts.groupBy(phrase_length("phrase").alias("n")).agg(
        F.count("*").alias("phrases"),
        F.sum(cnt).alias("occurrences"),
        F.count_if(cnt == 1).alias("singletons"),
        F.count_if(cnt > threshold).alias("kept"),
        F.sum(line_bytes).alias("file_bytes"),
    )


def count_of_counts(counts: DataFrame) -> DataFrame:
    """Count the ``phrases`` per length ``n`` and ``cnt``, and add the Good-Turing adjusted count.

    ``adjusted_cnt`` is null where no phrase has count ``cnt + 1``. N occurrences allow at most
    sqrt(2N) distinct counts, so the window runs over a small table.
    """
    window = Window.partitionBy("n").orderBy("cnt")
    next_cnt = F.col("cnt") + 1
    is_adjacent = F.lead("cnt").over(window) == next_cnt
    next_phrases = F.when(is_adjacent, F.lead("phrases").over(window))
    return (
        counts.groupBy(phrase_length("phrase").alias("n"), "cnt")
        .agg(F.count("*").alias("phrases"))
        .withColumn("adjusted_cnt", next_cnt * next_phrases / F.col("phrases"))
    )
