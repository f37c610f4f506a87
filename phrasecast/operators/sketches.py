"""Sketch-based corpus statistics that are much cheaper to compute than the full count table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasecast.defaults import MAX_WORDS
from phrasecast.functions.phrases import phrase_length
from phrasecast.operators.ngrams import expand_ngrams


def distinct_phrase_growth(
    lines: DataFrame, period_col: str, precision: int = 14
) -> DataFrame:
    """Estimate the number of distinct phrases per ``period_col`` value and phrase length ``n``.

    ``phrases`` covers one period, ``total_phrases`` is cumulative, and ``occurrences`` is exact.
    Only HyperLogLog sketches are shuffled. Their relative error is about 1.04 / sqrt(2**precision).
    """

    def aggregate_for_length(n: int) -> Column:
        phrase_hash = F.when(F.col("n") == n, F.col("phrase_hash"))
        return F.struct(
            F.lit(n).cast("long").alias("n"),
            F.count(phrase_hash).alias("occurrences"),
            F.hll_sketch_agg(phrase_hash, precision).alias("sketch"),
        )

    # Group by period only: with many more groups, Spark would fall back to sort-based aggregation.
    sketches = (
        expand_ngrams(lines, [period_col])
        .withColumn("phrase_hash", F.xxhash64("phrase"))
        .groupBy(period_col)
        .agg(
            F.array(*[aggregate_for_length(n) for n in range(1, MAX_WORDS + 1)]).alias(
                "lengths"
            )
        )
        .select(period_col, F.inline("lengths"))
        .filter(F.col("occurrences") > 0)
    )
    cumulative_sketch = F.hll_union_agg("sketch").over(
        Window.partitionBy("n").orderBy(period_col)
    )
    return sketches.select(
        period_col,
        "n",
        "occurrences",
        F.hll_sketch_estimate("sketch").alias("phrases"),
        F.hll_sketch_estimate(cumulative_sketch).alias("total_phrases"),
    )


def find_heavy_hitters(lines: DataFrame, one_in: int = 2000) -> DataFrame:
    """Return the phrases that make up at least 1/``one_in`` of the occurrences of length ``n``.

    The first pass counts a fixed number of hash buckets. A heavy hitter can only be in a heavy
    bucket, so the second pass counts only the phrases in those buckets. ``cnt`` is exact.
    """
    n_buckets = 32 * one_in
    bucket = F.col("n") * n_buckets + F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
    occurrences = expand_ngrams(lines).withColumn("bucket", bucket)
    is_heavy = F.col("cnt") * one_in >= F.col("total")
    heavy_buckets = (
        occurrences.groupBy("n", "bucket")
        .agg(F.count("*").alias("cnt"))
        .withColumn("total", F.sum("cnt").over(Window.partitionBy("n")))
        .filter(is_heavy)
        .select("bucket", "total")
    )
    return (
        occurrences.join(
            F.broadcast(heavy_buckets), "bucket"
        )  # at most one_in rows per length
        .groupBy("phrase", "n", "total")
        .agg(F.count("*").alias("cnt"))
        .filter(is_heavy)
        .drop("total")
    )


def count_quantiles(
    counts: DataFrame,
    permilles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 20_000,
) -> DataFrame:
    """Estimate ``cnt`` at each ``permille`` per phrase length ``n``, to 1/accuracy rank error."""
    quantiles = F.percentile_approx(
        "cnt", [permille / 1000 for permille in permilles], accuracy
    )
    labels = F.array(*map(F.lit, permilles)).cast("array<long>")
    return (
        counts.filter(F.col("phrase") != "")
        .groupBy(phrase_length("phrase").alias("n"))
        .agg(F.map_from_arrays(labels, quantiles).alias("quantiles"))
        .select("n", F.explode("quantiles").alias("permille", "cnt"))
    )


SKETCH_ROWS = 3
SKETCH_WIDTH = 1 << 19
"""With these dimensions, the probability of overestimating by more than N/100,000 is below 0.7%."""


def build_count_min_sketch(lines: DataFrame) -> DataFrame:
    """Build a count-min sketch of all phrases, as rows of ``counter`` and ``cnt``.

    The number of counters is fixed. Sketches can be merged by summing ``cnt`` per counter.
    """
    counters = expand_ngrams(lines).select(_explode_counter_indexes("phrase"))
    return counters.groupBy("counter").agg(F.count("*").alias("cnt"))


def estimate_frequencies(sketch: DataFrame, texts: DataFrame, column: str) -> DataFrame:
    """Return a count ``estimate`` per distinct text from the sketch; it never underestimates."""
    return (
        texts.select(column, _explode_counter_indexes(column))
        .join(sketch, "counter", "left")
        .groupBy(column)
        .agg(F.min(F.zeroifnull("cnt")).alias("estimate"))
    )


def _explode_counter_indexes(text_col: str) -> Column:
    """Explode the text into one ``counter`` index per row of the sketch."""
    counters = [
        F.pmod(F.xxhash64(F.lit(row), text_col), F.lit(SKETCH_WIDTH))
        + row * SKETCH_WIDTH
        for row in range(SKETCH_ROWS)
    ]
    return F.explode(F.array(*counters)).alias("counter")
