"""Build a trie of conversation turns to find shared prefixes and the savings from reusing them.

1. Each turn is hashed during the scan, and a conversation's turns are split into fixed-size blocks.
   A block's ``key`` hashes all turns up to its end, and its ``stem`` hashes the turns before it.
2. Conversations are grouped by these keys. A group with no siblings under its stem forms one
   segment (a non-branching path) of the trie. A block is split and regrouped turn by turn only
   where siblings diverge.
3. Each node is owned by its member with the smallest ID, so a conversation shares its path up to
   some depth and owns the rest. Subtree totals are therefore sums over the members of the subtree's
   root, and a second aggregation computes them for all depths at once, without iterating by level.

All groupings use partial aggregation before the shuffle, joins salt their hot keys, and very long
conversations are ranked in slices. No task holds more than one block of a conversation at a time.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import require_int
from phrasecast.llm.columns import text_or_empty
from phrasecast.scaling.groups import (
    RunningAggregate,
    sum_before,
    with_rank,
    with_running_aggregates,
)
from phrasecast.scaling.joins import broadcast_if_small, skew_join
from phrasecast.scaling.scratch import (
    materialize,
    materialize_result,
    materialize_if_large,
)

_DIGEST_BYTES = 16
_HALVES = ("high", "low")
# Grouping columns of a segment. ``depth`` and ``chars_before`` refer to its first node.
_STRETCH = ("key", "stem", "depth", "chars_before", "chars")


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by ``depth`` and ``conv_id``, the smallest member ID."""

    nodes: DataFrame
    """One row per node, with ``parent_conv_id``, ``n_convs``, ``n_children`` and the subtree totals
    ``n_leaves`` and ``saved_tokens`` (the code points saved by processing each node only once)."""
    conversations: DataFrame
    """One row per ``conv_id``, with its final node (``end_conv_id``, ``depth``), ``shared_chars``
    in nodes owned by smaller IDs, and ``owns_leaf``. The leaf owners together cover every node."""


def build_prefix_trie(
    turns: DataFrame, conv_ids: DataFrame | None = None, block_turns: int = 4
) -> PrefixTrie:
    """Build a prefix trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of ``d`` (role, text) pairs is a node at depth ``d``, and the conversations
    that start with it are its members. The root has depth 0 and no parent. ``conv_ids`` may list
    additional conversations without turns, which end at the root.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text. A duplicate
    row counts as another turn. A null role or text is treated as empty. Rows with a null
    ``conv_id`` and any other columns are ignored. With no conversations, the trie has no nodes.
    Turns of any length are compared by 128-bit digests of their full texts. ``block_turns`` does
    not affect the result.
    """
    require_int("block_turns", block_turns, minimum=1)
    blocks = materialize_result(
        turns.sparkSession, lambda: _build_turn_blocks(turns, conv_ids, block_turns)
    )
    diverges = F.expr(
        "min(key.high) != max(key.high) OR min(key.low) != max(key.low) AS diverges"
    )
    branch_points = materialize(blocks.groupBy("stem").agg(diverges).filter("diverges"))
    segments = _linked(
        materialize(_aggregate_by_segment(blocks, branch_points, conv_id=F.min))
    )
    conversations = materialize(_summarize_conversations(blocks, segments))

    member_stats = conversations.select(
        "conv_id",
        F.lit(1).alias("n_convs"),
        F.col("owns_leaf").cast("int").alias("n_leaves"),
        F.col("shared_chars").alias("all_shared"),
        F.col("shared_chars").alias(
            "owner_shared"
        ),  # the owner has the minimum shared_chars
    )
    agg_funcs = {
        "n_convs": F.sum,
        "n_leaves": F.sum,
        "all_shared": F.sum,
        "owner_shared": F.min,
    }
    totals = _aggregate_by_segment(
        skew_join(blocks, member_stats, ["conv_id"], "inner"),
        branch_points,
        **agg_funcs
    )
    return PrefixTrie(
        _expand_segments_to_nodes(
            segments.join(totals.select("key", *agg_funcs), "key")
        ),
        conversations,
    )


def with_last_turns(nodes: DataFrame, turns: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of the turn leading to each given node; null for the root.

    Applied to all nodes, this yields the corpus with shared prefixes deduplicated: a conversation
    is reconstructed by following parent links from its final node. ``turns`` must be the rows the
    trie was built from, and the same ordering and null handling apply. Other columns of ``nodes``
    pass through; existing ``role`` and ``text`` columns are replaced.
    """
    content_cols = [text_or_empty(name).alias(name) for name in ("role", "text")]
    normalized_turns = turns.select(
        F.col("conv_id").cast("long"), "turn", *content_cols
    )
    owner_ids = broadcast_if_small(
        materialize(nodes.select("conv_id").distinct()), row_bytes=8
    )
    owner_turns = materialize_if_large(
        skew_join(normalized_turns, owner_ids, ["conv_id"], "left_semi")
    )
    ranked_turns = with_rank(
        owner_turns, ["conv_id"], ["turn", "role", "text"], "depth"
    ).drop("turn")
    return nodes.drop("role", "text").join(ranked_turns, ["conv_id", "depth"], "left")


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Compute each turn's ``depth``, ``digest`` and ``chars``, shuffling text only to break ties."""
    turn_key = F.struct(F.col("conv_id").cast("long").alias("conv_id"), "turn").alias(
        "slot"
    )
    message = F.struct(
        text_or_empty("role").alias("role"), text_or_empty("text").alias("text")
    ).alias("said")
    keyed_turns = turns.filter(F.col("conv_id").isNotNull()).select(turn_key, message)
    duplicate_keys = materialize(
        keyed_turns.groupBy("slot").count().filter("count > 1")
    )
    hash_input = F.concat_ws(":", F.length("said.role"), "said.role", "said.text")
    hashed_turns = skew_join(
        keyed_turns, broadcast_if_small(duplicate_keys, row_bytes=48), ["slot"]
    ).select(
        "slot.*",
        F.when(F.col("count") > 1, F.col("said")).alias("tie_break"),
        F.unhex(F.sha2(hash_input, 256)).substr(1, _DIGEST_BYTES).alias("digest"),
        F.length("said.text").cast("long").alias("chars"),
    )
    return with_rank(
        materialize_if_large(hashed_turns), ["conv_id"], ["turn", "tie_break"], "depth"
    )


def _build_turn_blocks(
    turns: DataFrame, conv_ids: DataFrame | None, block_turns: int
) -> DataFrame:
    """Return one row per conversation and block, including a root block with one empty turn."""
    ids = turns.select("conv_id")
    ids = ids if conv_ids is None else ids.union(conv_ids.select("conv_id"))
    roots = ids.dropna().distinct().selectExpr("bigint(conv_id)", "0L", "X''", "0L")
    ranked_turns = (
        _hash_turns(turns).select("conv_id", "depth", "digest", "chars").union(roots)
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("depth", "digest", "chars")))
    blocks = ranked_turns.groupBy(
        "conv_id", F.ceil(F.col("depth") / block_turns).alias("block")
    ).agg(
        F.min("depth").alias("depth"),
        sorted_turns["digest"].alias("digests"),
        sorted_turns["chars"].alias("chars"),
    )
    running_aggs = {
        x: RunningAggregate(
            _block_digest(x, F.col("digests")), F.bit_xor, _null_safe_xor
        )
        for x in _HALVES
    }
    running_aggs["chars_before"] = sum_before(_array_sum(F.col("chars")))
    return (
        with_running_aggregates(
            materialize_if_large(blocks), ["conv_id"], ["block"], **running_aggs
        )
        .withColumn("stem", F.struct(*_HALVES))
        .withColumn("key", _node_key_after(F.size("digests")))
        .select("conv_id", "digests", *_STRETCH)
    )


def _block_digest(half: str, digests: Column) -> Column:
    """Compute one 64-bit half of a block's digest from its turn digests.

    The hash includes the block's depth, so block digests can be combined in any order.
    """
    return F.xxhash64(F.lit(half), "depth", digests)


def _node_key_after(n_turns: Column) -> Column:
    """Return the key of the node reached after the first ``n_turns`` turns of a block."""
    prefix_digests = F.slice("digests", 1, n_turns)
    halves = [
        _null_safe_xor(F.col("stem")[x], _block_digest(x, prefix_digests)).alias(x)
        for x in _HALVES
    ]
    return F.when(n_turns > 0, F.struct(*halves)).otherwise(F.col("stem"))


def _null_safe_xor(left: Column, right: Column) -> Column:
    return F.zeroifnull(left).bitwiseXOR(F.zeroifnull(right))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _aggregate_by_segment(
    blocks: DataFrame, branch_points: DataFrame, **agg_funcs: Callable
) -> DataFrame:
    """Aggregate over the members of each segment: a whole block, or one turn of a branching block."""
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
    block_groups = materialize_if_large(
        blocks.groupBy(*_STRETCH, "digests").agg(*agg_exprs)
    )

    def build_turn_segment(chars: Column, place: Column) -> Column:
        return F.struct(
            _node_key_after(place + 1).alias("key"),
            _node_key_after(place).alias("stem"),
            (F.col("depth") + place).alias("depth"),
            _chars_before(place).alias("chars_before"),
            F.array(chars).alias("chars"),
        )

    block_segments = skew_join(
        block_groups, branch_points, ["stem"], "left_anti"
    ).select(*_STRETCH, *agg_funcs)
    turn_segments = skew_join(
        block_groups, branch_points, ["stem"], "left_semi"
    ).select(F.inline(F.transform("chars", build_turn_segment)), *agg_funcs)
    return block_segments.union(turn_segments.groupBy(*_STRETCH).agg(*agg_exprs))


def _chars_before(place: Column) -> Column:
    return F.col("chars_before") + _array_sum(F.slice("chars", 1, place))


def _linked(stretches: DataFrame) -> DataFrame:
    """Add ``parent_conv_id`` for each segment's first node and ``n_children`` for its last."""
    parents = stretches.select("key", "conv_id").toDF("stem", "parent_conv_id")
    child_counts = stretches.groupBy("stem").count().toDF("key", "n_children")
    linked_segments = skew_join(stretches, parents, ["stem"]).join(
        child_counts, "key", "left"
    )
    return materialize(linked_segments.fillna({"n_children": 0}))


def _summarize_conversations(blocks: DataFrame, stretches: DataFrame) -> DataFrame:
    conv_totals = blocks.groupBy("conv_id").agg(
        F.struct(*[F.max_by(F.col("key")[x], "depth").alias(x) for x in _HALVES]).alias(
            "key"
        ),
        F.sum(_array_sum(F.col("chars"))).alias("all_chars"),
    )
    first_owned_offsets = stretches.groupBy("conv_id").agg(
        F.min("chars_before").alias("owned_from")
    )
    conv_stats = materialize_if_large(
        conv_totals.join(first_owned_offsets, "conv_id", "left")
    )
    with_end_segment = skew_join(
        conv_stats, stretches.withColumnRenamed("conv_id", "end_conv_id"), ["key"]
    )
    return with_end_segment.select(
        "conv_id",
        "end_conv_id",
        (F.col("depth") + F.size("chars") - 1).alias("depth"),
        F.coalesce("owned_from", "all_chars").alias("shared_chars"),
        F.expr("conv_id = end_conv_id AND n_children = 0").alias("owns_leaf"),
    )


def _expand_segments_to_nodes(stretches: DataFrame) -> DataFrame:
    """Explode segments into one row per node.

    ``saved_tokens`` sums the characters that each non-owner member shares from that node onward.
    """
    offset = F.col("place")
    ancestor_shared_chars = (F.col("n_convs") - 1) * _chars_before(offset)
    parent_id = F.when(offset == 0, F.col("parent_conv_id")).otherwise(F.col("conv_id"))
    n_children = F.when(offset == F.size("chars") - 1, F.col("n_children")).otherwise(1)
    exploded = stretches.withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.size("chars") - 1))
    )
    return exploded.select(
        "conv_id",
        (F.col("depth") + offset).alias("depth"),
        parent_id.alias("parent_conv_id"),
        "n_convs",
        n_children.alias("n_children"),
        "n_leaves",
        (F.col("all_shared") - F.col("owner_shared") - ancestor_shared_chars).alias(
            "saved_tokens"
        ),
    )
