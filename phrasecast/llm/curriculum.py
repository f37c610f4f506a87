"""Data mixing with source weights that change over the course of training, in pure Spark SQL.

A source's schedule lists its weights at evenly spaced knots from the start of training to the end,
with linear interpolation between them. The schedule's integral determines the source's share of the
budget, and its cumulative integral is the demand for the source's words over time. A source's
documents form a shuffled stream that repeats every epoch. Each copy of a document is positioned
where the cumulative demand reaches its midpoint, and a range sort on that position interleaves the
sources.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from phrasecast.llm.columns import (
    text_or_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
)
from phrasecast.scaling.groups import sum_before, with_running_aggregates
from phrasecast.scaling.joins import broadcast_if_small
from phrasecast.scaling.scratch import materialize, materialize_result

Weights = Sequence[float]

_SLICES_PER_PARTITION = 4


def assign_schedules_by_source(
    schedules: Mapping[str | None, Weights], default: Weights = (0,)
) -> Column:
    """Assign schedules by source name, falling back to ``default`` for unlisted sources."""
    schedule = _schedule_literal(default)
    for source, weights in schedules.items():
        schedule = F.when(
            F.col("source").eqNullSafe(source), _schedule_literal(weights)
        ).otherwise(schedule)
    return schedule


def assign_schedules_round_robin(*schedules: Weights) -> Column:
    """Assign schedules round-robin to the sources, in code point order with null last."""
    return F.get(
        F.array(*map(_schedule_literal, schedules)),
        (F.col("place") % len(schedules)).cast("int"),
    )


def mix_sources(
    docs: DataFrame,
    schedules: Column,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
    keep_unused: bool = False,
) -> DataFrame:
    """Build the training mix, with one row per copy of a document, sorted by ``position``.

    A document's ``size`` is its word count. The total budget, ``budget`` times the sum of all
    sizes, is allocated to sources in proportion to the mean weights of their ``schedules``. Each
    ``target`` is capped at ``max_epochs`` times the ``source_size``, and the excess is
    redistributed to the other sources by weight. Each source's contribution is within half a
    document of its target. ``epoch`` numbers a document's copies from 0, ``offset`` is its start in
    its source's stream, and ``position`` runs from 0 to 1 over the course of training.

    Null is treated as a separate source. Documents with no words are never sampled, and rows with a
    null or duplicate ``doc_id`` are treated as ordinary documents. Ties in position are broken by
    source. With ``keep_unused``, unsampled documents come last, with null epoch and position. The
    result depends on ``seed`` but not on partitioning, and empty input produces empty output. Other
    columns pass through unchanged unless they share a name with an added column. A very long text
    is shuffled as a single row and needs several times its size in heap memory.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "the budget must not be negative, and one epoch must be allowed"
        )
    spark = docs.sparkSession
    # Slices are ranges of the shuffle hash, so a skewed source is spread across all partitions.
    n_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    word_count = F.regexp_count(
        text_or_empty("text"), F.lit(r"[^\x20\x09-\x0D]+")
    ).cast("long")
    shuffle_hash = F.xxhash64(F.lit(seed), "doc_id", text_or_empty("text"))
    sized_docs = docs.select(
        *alias_passthrough_columns(docs),
        "doc_id",
        F.struct(F.col("source").cast("string").alias("source")).alias("key"),
        F.shiftright(shuffle_hash, 64 - n_slices.bit_length()).alias("slice"),
        shuffle_hash.alias("shuffled"),
        word_count.alias("size"),
    )
    slice_plan = materialize_result(
        spark, lambda: _plan_slices(sized_docs, schedules, budget, max_epochs)
    )

    slice_window = Window.partitionBy("key", "slice").orderBy(
        "shuffled", "doc_id", "size"
    )
    offset = F.col("slice_offset") + _running_sum("size", slice_window) - F.col("size")
    midpoint = F.col("offset") + F.col("size") / 2
    n_copies = F.ceil(F.try_divide(F.col("target") - midpoint, "source_size")).cast(
        "int"
    )
    epochs = F.when(
        (F.col("size") > 0) & (n_copies > 0), F.sequence(F.lit(0), n_copies - 1)
    )
    target_fraction = F.try_divide(
        F.col("epoch") * F.col("source_size") + midpoint, "target"
    )
    mixed_df = (
        sized_docs.join(slice_plan.hint("shuffle_hash"), ["key", "slice"])
        .withColumn("offset", offset)
        .withColumn("epoch", (F.explode_outer if keep_unused else F.explode)(epochs))
        .withColumn(
            "position",
            _invert_cumulative_demand(
                target_fraction, F.col("weights"), F.col("demand")
            ),
        )
        .orderBy(F.asc_nulls_last("position"), "key", "epoch", "offset")
    )
    return restore_passthrough_columns(
        mixed_df, docs, "size", "source_size", "target", "offset", "epoch", "position"
    )


def with_sequence_number(df: DataFrame) -> DataFrame:
    """Add ``sequence``, each row's zero-based index in a training mix read back from Parquet.

    Spark reads files in arbitrary order and later shuffles reorder the rows further, so the
    training order must be kept in a column. It is derived from the file names and the row indexes
    within each file, regardless of how the scan is split. Rows that do not come from a Parquet scan
    get null.
    """
    try:
        metadata = df.metadataColumn("_metadata")
        path = metadata["file_path"].alias("path")
        row_index = metadata["row_index"].alias("place")
        indexed_df = df.select(*alias_passthrough_columns(df), path, row_index)
    except AnalysisException:
        return df.withColumn("sequence", F.lit(None).cast("long"))

    def compute_file_offsets() -> DataFrame:
        row_counts = materialize(indexed_df.groupBy("path").count())
        # Sort by path length first, because part numbers can exceed their five-digit padding.
        sort_keys = [F.length("path"), "path"]
        offsets_df = with_running_aggregates(
            row_counts, [], sort_keys, start=sum_before(F.col("count"))
        )
        return offsets_df.select(F.xxhash64("path").alias("file"), "start").hint(
            "rebalance"
        )

    file_offsets = broadcast_if_small(
        materialize_result(df.sparkSession, compute_file_offsets), row_bytes=16
    )
    joined_df = indexed_df.withColumn("file", F.xxhash64("path")).join(
        file_offsets, "file", "left"
    )
    return restore_passthrough_columns(
        joined_df.withColumn("sequence", F.expr("start + place")), df, "sequence"
    )


def _schedule_literal(weights: Weights) -> Column:
    if not weights or not all(0 <= weight < math.inf for weight in weights):
        raise ValueError("a schedule needs weights that are finite and not negative")
    knot_weights = [*weights, *weights] if len(weights) == 1 else weights
    return F.array(*[F.lit(float(weight)) for weight in knot_weights])


def _running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _plan_slices(
    sized_docs: DataFrame, schedules: Column, budget: float, max_epochs: int
) -> DataFrame:
    """Return each slice's offset in its source's stream, with the source's schedule and target."""
    slice_sizes = materialize(
        sized_docs.groupBy("key", "slice").agg(F.sum("size").alias("size"))
    )
    sources = slice_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("source", F.col("key.source"))
    sources = with_running_aggregates(
        sources, [], [F.asc_nulls_last("source")], place=sum_before(F.lit(1))
    )
    sources = sources.withColumn("weights", schedules).withColumn(
        "demand", _cumulative_integral("weights")
    )
    offset = _running_sum("size", Window.partitionBy("key").orderBy("slice")) - F.col(
        "size"
    )
    slice_offsets = slice_sizes.select("key", "slice", offset.alias("slice_offset"))
    return slice_offsets.join(_with_source_targets(sources, budget, max_epochs), "key")


def _cumulative_integral(weights: str) -> Column:
    """Integrate a schedule up to each of its knots, using the trapezoidal rule."""
    first_weight = F.col(weights)[0]
    n_segments = F.size(weights) - 1

    def integrate_to_knot(weight: Column, index: Column) -> Column:
        weight_sum = F.aggregate(
            F.slice(weights, 1, index + 1), F.lit(0.0), lambda acc, x: acc + x
        )
        return (weight_sum - (first_weight + weight) / 2) / n_segments

    return F.transform(weights, integrate_to_knot)


def _with_source_targets(
    sources: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling, in a single pass over the sources.

    Sources saturate in order of their capacity-to-weight ratio. For each source, assuming that all
    earlier ones are saturated gives a candidate water level, in words per unit of weight, for the
    rest. The true level is the maximum of these candidates.
    """
    weight = F.element_at("demand", -1)
    capacity = (F.col("source_size") * max_epochs).cast("double")
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    cumulative_df = with_running_aggregates(
        sources.filter(weight > 0),
        [],
        [capacity / weight, "place"],
        given=sum_before(capacity),
        served=sum_before(weight),
    )
    remaining_words = budget * (total_words or 0) - F.col("given")
    candidate_levels = F.try_divide(
        remaining_words, F.greatest(F.lit(total_weight) - F.col("served"), weight)
    )
    water_level = cumulative_df.agg(F.max(candidate_levels)).first()[0] or 0.0
    target = F.least(capacity, water_level * weight).alias("target")
    return sources.select("key", "source_size", "weights", "demand", target)


def _invert_cumulative_demand(
    fraction: Column, weights: Column, demand: Column
) -> Column:
    """Return the training position at which cumulative demand reaches ``fraction`` of its total.

    Demand is quadratic within each segment, so this finds the segment and solves for the root.
    """
    n_segments = F.size(weights) - 1
    target_demand = F.when(fraction > 1, 1.0).otherwise(fraction) * F.element_at(
        demand, -1
    )
    segment = (
        F.size(F.filter(demand, lambda knot_demand: knot_demand < target_demand)) - 1
    )
    area = (target_demand - F.get(demand, segment)) * n_segments
    start_weight = F.get(weights, segment)
    end_weight = F.get(weights, segment + 1)
    weight_at_root = F.sqrt(
        F.greatest(
            start_weight * start_weight + 2 * (end_weight - start_weight) * area,
            F.lit(0.0),
        )
    )
    return (
        segment + F.try_divide(2 * area, start_weight + weight_at_root)
    ) / n_segments
