"""Metrics for tuning the count threshold and the number of words per prefix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import THRESHOLD, WORDS_PER_PREFIX
from phrasecast.functions.numbers import ascending_sequence, sum_if
from phrasecast.operators.model import continuations, top_per_prefix
from phrasecast.scaling.sizes import disable_broadcast


def sweep_settings(
    counts: DataFrame,
    thresholds: Sequence[int] = (0, 1, 2, 3, 5, 10),
    top_ns: Sequence[int] = (1, 3, 5, 10),
) -> DataFrame:
    """Compute the model's ``prefixes``, ``cells`` and text ``coverage`` for each pair of settings.

    A word's rank does not depend on the threshold, so one ranking is reused for the whole grid.
    Most phrases are singletons (count 1) and skip ranking: they fill the remaining ranks.
    """
    max_top_n, size = max(top_ns), F.col("size")
    # Start by counting every rank of a prefix as a singleton; the corrections below adjust this.
    baseline = (
        continuations(counts, threshold=0)
        .groupBy("prefix")
        .agg(F.count("*").alias("next_words"), F.sum("cnt").alias("total"))
        .groupBy(F.least("next_words", F.lit(max_top_n)).alias("places"))
        .agg(F.count("*").alias("size"), F.sum("total").alias("total"))
        .withColumn("rank", F.explode(ascending_sequence(1, F.col("places"))))
        .withColumn("total", F.when(F.col("rank") == 1, F.col("total")))
        .select("rank", F.lit(1).alias("cnt"), "size", "total")
    )
    size_deltas = F.explode(F.create_map(F.col("cnt"), size, F.lit(1), -size)).alias(
        "cnt", "size"
    )
    corrections = (
        top_per_prefix(continuations(counts, threshold=1), max_top_n)
        .groupBy("rank", "cnt")
        .agg(F.count("*").alias("size"))
        .select("rank", size_deltas)
    )
    histogram = baseline.unionByName(corrections, allowMissingColumns=True)
    # A row of zeros ensures every setting appears in the output, even when there are no phrases.
    zero_row = counts.sparkSession.range(1).select(
        *[F.lit(0).alias(name) for name in histogram.columns]
    )
    is_frequent = F.col("cnt") > F.col("threshold")
    is_in_model = is_frequent & (F.col("rank") <= F.col("top_n"))
    return (
        histogram.union(zero_row)
        .withColumn("threshold", F.explode(F.lit(list(thresholds)).cast("array<long>")))
        .withColumn("top_n", F.explode(F.lit(list(top_ns)).cast("array<long>")))
        .groupBy("threshold", "top_n")
        .agg(
            sum_if(is_frequent & (F.col("rank") == 1), "size").alias("prefixes"),
            sum_if(is_in_model, "size").alias("cells"),
            F.try_divide(
                sum_if(is_in_model, size * F.col("cnt")), F.sum("total")
            ).alias("coverage"),
        )
    )


def prefix_entropy(
    counts: DataFrame, threshold: int = THRESHOLD, top_n: int = WORDS_PER_PREFIX
) -> DataFrame:
    """Compute next-word entropy for each prefix whose continuation count exceeds ``threshold``.

    ``entropy`` is in bits and covers all ``next_words``, including rare ones. ``top_share`` is the
    fraction of ``total`` covered by the ``top_n`` most likely words.
    """
    cnt = F.col("cnt")
    total = F.col("total")
    next_words = F.col("next_words")
    prefix_stats = (
        continuations(counts, threshold=0)
        .groupBy("prefix")
        .agg(
            F.sum(cnt).alias("total"),
            F.count("*").alias("next_words"),
            F.sum(cnt * F.log2(cnt)).alias("weighted_bits"),
        )
        .filter(total > threshold)
    )
    # Most phrases occur once and need no ranking: each top word adds 1 plus its surplus (cnt - 1).
    surplus = (
        top_per_prefix(continuations(counts, threshold=1), top_n)
        .groupBy("prefix")
        .agg(F.sum(cnt - 1).alias("surplus"))
    )
    entropy = F.when(
        next_words > 1, F.log2(total) - F.col("weighted_bits") / total
    ).otherwise(0.0)
    top_share = (F.least(next_words, F.lit(top_n)) + F.zeroifnull("surplus")) / total
    return prefix_stats.join(disable_broadcast(surplus), "prefix", "left").select(
        "prefix",
        "total",
        "next_words",
        entropy.alias("entropy"),
        top_share.alias("top_share"),
    )
