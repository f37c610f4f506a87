"""Per-group ranks, totals and running aggregates that never send a hot group to a single task."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from phrasecast.scaling.hot_keys import find_hot_keys
from phrasecast.scaling.parcels import Batches, coalesce_batches, max_rows_in_memory
from phrasecast.scaling.scratch import COMPACT_CODEC, materialize
from phrasecast.scaling.sizes import is_small, estimate_num_tasks
from phrasecast.scaling.sums import segment_sums

Order = Sequence[Column | str]

_SALTS_PER_GROUP = 1024
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_overall(rows: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with their ``rank``. The window only processes those ``k`` rows."""
    rank = F.row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(k).withColumn("rank", rank.cast("long"))


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Each task contributes at most ``k`` rows per group to the final ranking. For ``k`` up to 1,000
    Spark applies this limit before the shuffle; a larger ``k`` requires an extra shuffle.
    """

    def top_k(df: DataFrame, *partition_cols: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
        return df.withColumn("rank", rank).filter(F.col("rank") <= k)

    if k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rows = top_k(rows.withColumn("_task", F.spark_partition_id()), *keys, "_task")
    return top_k(rows.drop("_task"), *keys).withColumn(
        "rank", F.col("rank").cast("long")
    )


def top_weighted_per_group(
    rows: DataFrame, keys: Sequence[str], item: str, weight: str, k: int
) -> DataFrame:
    """Return each group's top ``k`` items by weight, with their ``rank`` and the group ``total``.

    Groups are first split into subgroups, each emitting a subtotal and a partial top-k. Unlike
    joining totals to a top-k, this reads ``rows`` once. Ties are broken by ascending ``item``.
    """
    dtypes = dict(rows.dtypes)
    supports_map_side = dtypes.pop(weight) == "bigint" and set(dtypes.values()) == {
        "string"
    }
    partial_top_k = (
        _map_side_partial_top_k
        if supports_map_side and not is_small(rows)
        else _salted_partial_top_k
    )
    window = Window.partitionBy(*keys).orderBy(F.desc(weight), item)
    return (
        partial_top_k(rows, keys, item, weight, k)
        .withColumns(_rank_and_sum_columns(window, F.col("_subtotal"), "rank", "total"))
        .filter(F.col("rank") <= k)
        .drop("_subtotal")
    )


def _salted_partial_top_k(
    rows: DataFrame, keys: Sequence[str], item: str, weight: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows per group and salt, with ``_subtotal`` set on the first row only."""
    window = Window.partitionBy(*keys, "_salt").orderBy(F.desc(weight), item)
    return (
        rows.withColumn("_salt", F.pmod(F.xxhash64(item), F.lit(_SALTS_PER_GROUP)))
        .withColumns(
            _rank_and_sum_columns(window, F.col(weight), "_place", "_subtotal")
        )
        .filter(F.col("_place") <= k)
        .withColumn("_subtotal", F.when(F.col("_place") == 1, F.col("_subtotal")))
        .drop("_salt", "_place")
    )


def _map_side_partial_top_k(
    rows: DataFrame, keys: Sequence[str], item: str, weight: str, k: int
) -> DataFrame:
    """Like ``_salted_partial_top_k``, but ranks within each coalesced batch to avoid a shuffle."""
    max_rows = max_rows_in_memory(rows.sparkSession)

    def select_top_k(table: pa.Table) -> pa.Table:
        group_ids = np.array(
            [_dictionary_encode(table[key]).indices for key in keys]
        ).reshape(-1, len(table))
        items = _dictionary_encode(table[item])
        item_ranks = pc.rank(items.dictionary, null_placement="at_start").take(
            items.indices
        )
        weights = table[weight].fill_null(0).to_numpy()
        has_weight = table[weight].is_valid().to_numpy()
        order = np.lexsort([item_ranks.to_numpy(), ~weights, ~has_weight, *group_ids])
        group_starts = np.flatnonzero(
            np.append(True, np.diff(group_ids[:, order]).any(axis=0))
        )
        ranks = np.arange(len(table)) - np.repeat(
            group_starts, np.diff(group_starts, append=len(table))
        )
        subtotals = np.zeros(len(table), np.int64)
        subtotals[group_starts] = segment_sums(weights[order], group_starts)
        masked_subtotals = pa.array(subtotals, mask=(ranks > 0) | ~has_weight[order])
        return (
            table.take(order)
            .append_column("_subtotal", masked_subtotals)
            .filter(ranks < k)
        )

    def process_partition(batches: Batches) -> Batches:
        for table in filter(len, coalesce_batches(batches, max_rows)):
            yield from select_top_k(table).to_batches(max_chunksize=50_000)

    return rows.mapInArrow(
        process_partition, rows.withColumn("_subtotal", F.lit(None).cast("long")).schema
    )


def _dictionary_encode(column: pa.ChunkedArray) -> pa.DictionaryArray:
    return column.combine_chunks().dictionary_encode(null_encoding="encode")


def _rank_and_sum_columns(
    window: WindowSpec, value: Column, rank_name: str, sum_name: str
) -> dict[str, Column]:
    """Build rank and sum columns over the same ordered window so that they share a sort."""
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return {
        rank_name: F.row_number().over(window).cast("long"),
        sum_name: F.sum(value).over(unbounded_window),
    }


def with_totals(rows: DataFrame, keys: Sequence[str], **totals: Column) -> DataFrame:
    """Add group-level aggregates to every row, such as ``total=F.sum("cnt")``.

    Regular groups use a window. Hot groups get their totals through a broadcast join, so their
    rows are not shuffled. Large inputs are read several times.
    """

    def apply_window(df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys)
        return df.withColumns(
            {name: total.over(window) for name, total in totals.items()}
        )

    def join_broadcast_totals(df: DataFrame) -> DataFrame:
        keyed_df = df.withColumn("_group", F.struct(*keys))
        totals_df = keyed_df.groupBy("_group").agg(
            *[total.alias(name) for name, total in totals.items()]
        )
        return keyed_df.join(F.broadcast(totals_df), "_group").drop(
            "_group"
        )  # One row per hot key

    return _apply_with_skew_handling(rows, keys, apply_window, join_broadcast_totals)


def with_nested_totals(
    rows: DataFrame,
    keys: Sequence[str],
    levels: Sequence[tuple[Sequence[str], dict[str, Column]]],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``with_totals`` at several grouping levels, each given as ``(extra_keys, totals)``.

    A level may reference totals from earlier levels. Regular groups are shuffled once for all
    levels; hot groups are processed level by level. ``keys_from`` is an optional DataFrame with
    the same keys that is cheaper to scan for hot keys.
    """

    def apply_with_single_shuffle(df: DataFrame) -> DataFrame:
        df = df.repartition(estimate_num_tasks(rows), *keys)
        for extra_keys, totals in levels:
            window = Window.partitionBy(*keys, *extra_keys)
            df = df.withColumns(
                {name: total.over(window) for name, total in totals.items()}
            )
        return df

    def apply_per_level(df: DataFrame) -> DataFrame:
        for extra_keys, totals in levels:
            df = with_totals(
                materialize(df, COMPACT_CODEC), [*keys, *extra_keys], **totals
            )
        return df

    return _apply_with_skew_handling(
        rows, keys, apply_with_single_shuffle, apply_per_level, keys_from
    )


class RunningAggregate(NamedTuple):
    """An aggregate over preceding rows, with a function to combine two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec, initial: Column) -> Column:
        """Aggregate over ``window`` and combine the result with ``initial``, which may be null."""
        return self.combine(initial, self.aggregate(self.value).over(window))


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over preceding rows, which is 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum over preceding rows, which is null for the first row."""
    return RunningAggregate(value, F.max, F.greatest)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Order, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group.

    If ``keys`` is empty, the whole table is one group. Hot groups are range-partitioned into
    slices that run in parallel, each initialized with the aggregates of the preceding slices.
    Large inputs are read several times.
    """

    def apply_window(df: DataFrame) -> DataFrame:
        window = _preceding_rows_window(keys, order)
        return df.withColumns(
            {name: agg.over(window, F.lit(None)) for name, agg in aggregates.items()}
        )

    def apply_by_slice(df: DataFrame) -> DataFrame:
        return _running_aggregates_by_slice(df, keys, order, aggregates)

    return (
        _apply_with_skew_handling(rows, keys, apply_window, apply_by_slice)
        if keys
        else apply_by_slice(rows)
    )


def _running_aggregates_by_slice(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries can change between evaluations, so materialize the slices.
    slice_id = F.struct(F.spark_partition_id().alias("_number"), *keys)
    sliced_df = materialize(
        rows.repartitionByRange(*keys, *order).withColumn("_slice", slice_id)
    )

    # There are fewer slices than shuffle partitions plus hot keys, so these tables are tiny.
    slice_totals_df = sliced_df.groupBy(*keys, "_slice").agg(
        *[agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items()]
    )
    preceding_slices = _preceding_rows_window(keys, ["_slice._number"])
    initial_df = slice_totals_df.select(
        "_slice",
        *[
            agg.aggregate(F.col(name)).over(preceding_slices).alias(f"_start_{name}")
            for name, agg in aggregates.items()
        ],
    )

    window = _preceding_rows_window(["_slice"], order)
    return (
        sliced_df.join(F.broadcast(initial_df), "_slice")
        .withColumns(
            {
                name: agg.over(window, F.col(f"_start_{name}"))
                for name, agg in aggregates.items()
            }
        )
        .drop(*initial_df.columns)
    )


def _preceding_rows_window(keys: Sequence[str], order: Order) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], order: Order, name: str = "rank"
) -> DataFrame:
    """Add a 1-based row number within each group. Scales to groups of any size."""
    counted_df = with_running_aggregates(
        rows, keys, order, _earlier=sum_before(F.lit(1))
    )
    return counted_df.withColumn(name, F.col("_earlier") + 1).drop("_earlier")


def _apply_with_skew_handling(
    rows: DataFrame,
    keys: Sequence[str],
    regular_fn: Callable[[DataFrame], DataFrame],
    hot_fn: Callable[[DataFrame], DataFrame],
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Apply ``hot_fn`` to hot groups and ``regular_fn`` to the rest, then union the results."""
    hot_hashes = list(find_hot_keys(rows if keys_from is None else keys_from, keys))
    if not hot_hashes:
        return regular_fn(rows)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    return regular_fn(rows.filter(~is_hot)).unionByName(hot_fn(rows.filter(is_hot)))
