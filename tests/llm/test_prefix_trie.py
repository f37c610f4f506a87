"""All conversations here are synthetic test data."""

import random

import pytest
from pyspark.sql import functions as F

from phrasecast.llm import prefix_trie as module
from phrasecast.llm import queries
from phrasecast.llm.prefix_trie import build_prefix_trie, with_last_turns
from tests.llm import brute_force
from tests.support import (
    LARGE_INPUT_CONF,
    make_df,
    sort_rows,
    collect_sorted,
    sample_dir,
)

TURNS_SCHEMA = "conv_id BIGINT, turn BIGINT, role STRING, text STRING"


def make_branching_turns(seed, n_conversations):
    """Generate conversations that each extend a prefix of an earlier one; a third are identical."""
    rng = random.Random(seed)
    conversations = [[("system", "Be brief.")] * 6]
    for index in range(n_conversations):
        prefix = rng.choice(conversations)[: rng.randint(0, 12)]
        suffix = [
            (rng.choice("ua"), "é😀x"[: rng.randint(0, 3)])
            for _ in range(rng.randint(0, 7))
        ]
        conversations.append(prefix + suffix if index % 3 else conversations[0])
    conv_ids = rng.sample(range(-50, 1000), len(conversations))
    return [
        (c, 3 * t, *message)
        for c, turns in zip(conv_ids, conversations)
        for t, message in enumerate(turns)
    ]


def assert_trie_matches_brute_force(trie, conversations):
    assert collect_sorted(trie.nodes) == sort_rows(
        brute_force.trie_nodes(conversations)
    )


@pytest.mark.parametrize("block_turns", [1, 3, 100])
def test_nodes_match_brute_force_for_any_block_size(spark, block_turns):
    rows = make_branching_turns(block_turns, 90)
    trie = build_prefix_trie(
        make_df(spark, TURNS_SCHEMA, rows), block_turns=block_turns
    )
    assert_trie_matches_brute_force(trie, brute_force.group_turns_by_conversation(rows))


@pytest.mark.usefixtures("at_both_scales")
def test_handles_edge_cases_long_conversations_and_conflicting_columns(spark):
    rows = [
        *make_branching_turns(7, 30),
        *[(2000, turn, "user", "again") for turn in range(150)],
        *[(2001, None, "user", "again")] * 70,
        *[
            (2002, 1, "b", "tie"),
            (2002, 1, "a", "z"),
            (2002, 1, "a", "y"),
            (2002, None, "c", ""),
        ],
        *[
            (2003, 0, "c", None),
            (2003, 1, "a", "y"),
            (2004, 0, None, None),
            (2005, 0, "", ""),
        ],
        *[(2006, 0, "1:a", "b"), (2007, 0, "1", "a:b"), (None, 0, "user", "nobody's")],
        *[
            (2008 + n, 0, "user", "long " * 50_000 + suffix)
            for n, suffix in enumerate("aab")
        ],
    ]
    extra_columns = dict.fromkeys(
        "depth key stem count slot said chars".split(), F.create_map()
    )
    conv_ids_df = make_df(spark, "conv_id INT", [(-99,), (-99,), (2000,), (None,)])
    trie = build_prefix_trie(
        make_df(spark, TURNS_SCHEMA, rows).withColumns(extra_columns), conv_ids_df
    )
    assert_trie_matches_brute_force(
        trie, brute_force.group_turns_by_conversation(rows) | {-99: ()}
    )


def test_conversations_report_end_node_and_shared_prefix(spark):
    texts = {
        1: ["hi", "yes"],
        2: ["hi"],
        3: ["hi", "yes"],
        4: ["hi", "no", "why"],
        5: ["bye"],
    }
    rows = [
        (c, t, "user", text)
        for c, turns in texts.items()
        for t, text in enumerate(turns)
    ]
    assert collect_sorted(
        build_prefix_trie(make_df(spark, TURNS_SCHEMA, rows)).conversations
    ) == [
        (1, 1, 2, 0, True),
        (2, 1, 1, 2, False),
        (3, 1, 2, 5, False),
        (4, 4, 3, 2, True),
        (5, 5, 1, 0, True),
    ]


def test_nodes_with_last_turns_reconstruct_every_conversation(spark, configure):
    rows = [
        *make_branching_turns(5, 30),
        *[(2000, 1, "b", "tie"), (2000, 1, "a", "z"), (2000, None, None, None)] * 2,
        *[(2001, 0, "user", "long " * 50_000), (None, 0, "user", "nobody's")],
    ]
    turns_df = make_df(spark, TURNS_SCHEMA, rows).withColumn("depth", F.create_map())
    trie = build_prefix_trie(turns_df)
    configure(LARGE_INPUT_CONF)
    node_rows = with_last_turns(
        trie.nodes.withColumn("text", F.lit(0)), turns_df
    ).collect()
    nodes_by_key = {(node.conv_id, node.depth): node for node in node_rows}

    def get_path(conv_id, depth):
        node = nodes_by_key[conv_id, depth]
        return (
            (*get_path(node.parent_conv_id, depth - 1), (node.role, node.text))
            if depth
            else ()
        )

    reconstructed = {
        x.conv_id: get_path(x.end_conv_id, x.depth)
        for x in trie.conversations.collect()
    }
    assert reconstructed == brute_force.group_turns_by_conversation(rows)
    assert len(node_rows) == len(nodes_by_key) and [
        x.depth for x in node_rows if x.text is None
    ] == [0]
    assert collect_sorted(with_last_turns(trie.nodes.limit(0), turns_df.limit(0))) == []


def test_splits_only_blocks_with_siblings(spark, monkeypatch):
    rows = [
        (c, t, "user", "same" if t < 9 else f"own {c}")
        for c in (1, 2)
        for t in range(16)
    ]
    segment_dfs, original_linked = [], module._linked
    monkeypatch.setattr(
        module, "_linked", lambda df: segment_dfs.append(df) or original_linked(df)
    )
    build_prefix_trie(make_df(spark, TURNS_SCHEMA, rows), block_turns=4)
    lengths = sorted(
        collect_sorted(
            segment_dfs[0].filter("depth > 0").select("depth", F.size("chars"))
        )
    )
    assert lengths == sorted(
        [(1, 4), (5, 4), (9, 1), *[(10, 1), (11, 1), (12, 1), (13, 4)] * 2]
    )


def test_empty_input_produces_empty_trie(spark):
    trie = build_prefix_trie(make_df(spark, TURNS_SCHEMA, []))
    assert collect_sorted(trie.nodes) == collect_sorted(trie.conversations) == []


def test_query_matches_brute_force_on_sample_data(spark):
    rows = collect_sorted(
        spark.read.parquet(f"{sample_dir('sf0.01')}/conversations.parquet")
    )
    expected = sort_rows(
        brute_force.trie_nodes(brute_force.group_turns_by_conversation(rows))
    )
    assert (
        collect_sorted(queries.conversation_trie(spark, sample_dir("sf0.01")))
        == expected
    )
