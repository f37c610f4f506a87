"""Count whitespace-separated words, with optional case folding and skip patterns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.functions.text import (
    fold_case,
    lengths_per_removal_step,
    remove_patterns,
    tokenize_whitespace,
)


def cleaned_line(case_sensitive: bool = True, patterns: Sequence[str] = ()) -> Column:
    """Return ``line`` cleaned for counting. Case folding runs first and does not affect the patterns."""
    return remove_patterns(fold_case(F.col("line"), case_sensitive), patterns)


def count_words(
    lines: DataFrame,
    case_sensitive: bool = True,
    patterns: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences (``cnt``) of each ``word`` within each ``by`` group."""
    words = F.explode(tokenize_whitespace(cleaned_line(case_sensitive, patterns)))
    occurrences = lines.select(*by, words.alias("word"))
    return occurrences.groupBy(*by, "word").agg(F.count("*").alias("cnt"))


def clean_lines(
    lines: DataFrame, case_sensitive: bool = True, patterns: Sequence[str] = ()
) -> DataFrame:
    """Add each line's ``cleaned`` text and its word count, ``n_words``."""
    cleaned = lines.withColumn("cleaned", cleaned_line(case_sensitive, patterns))
    return cleaned.withColumn("n_words", _n_words(F.col("cleaned")))


def total_input_words(
    lines: DataFrame,
    case_sensitive: bool = True,
    patterns: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``n_lines``, ``raw_words`` and ``input_words`` (after cleaning) per ``by`` group."""
    return lines.groupBy(*by).agg(
        F.count("line").alias("n_lines"),
        F.zeroifnull(F.sum(_n_words(F.col("line")))).alias("raw_words"),
        F.zeroifnull(F.sum(_n_words(cleaned_line(case_sensitive, patterns)))).alias(
            "input_words"
        ),
    )


def measure_pattern_impact(
    lines: DataFrame, patterns: Sequence[str], case_sensitive: bool = True
) -> DataFrame:
    """Return ``lines_changed`` and ``chars_removed`` for each ``pattern`` at its ``step``.

    All patterns are measured in one pass over the lines.
    """
    step, lengths = F.col("step"), F.col("lengths")
    pattern_list = F.array(*map(F.lit, patterns)).cast("array<string>")
    steps = F.explode(
        F.slice(F.sequence(F.lit(0), F.lit(len(patterns))), 2, len(patterns))
    )
    text = fold_case(F.col("line"), case_sensitive)
    deletions = (
        lines.filter(F.col("line").isNotNull())
        .select(lengths_per_removal_step(text, patterns).alias("lengths"))
        .withColumn("step", steps)
        .select("step", (lengths[step - 1] - lengths[step]).alias("removed"))
    )
    default_rows = lines.sparkSession.range(1).select(
        steps.alias("step"), F.lit(0).alias("removed")
    )
    return (
        deletions.union(default_rows)
        .groupBy("step")
        .agg(
            F.count_if(F.col("removed") > 0).alias("lines_changed"),
            F.sum("removed").alias("chars_removed"),
        )
        .select(
            F.element_at(pattern_list, step).alias("pattern"),
            step.cast("long"),
            "lines_changed",
            "chars_removed",
        )
    )


def _n_words(text: Column) -> Column:
    return F.array_size(tokenize_whitespace(text)).cast("long")
