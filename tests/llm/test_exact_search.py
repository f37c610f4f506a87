import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from phrasecast.llm import bit_slices, queries
from phrasecast.llm.bit_slices import BitSlicedIndex
from phrasecast.llm.exact_search import (
    build_index,
    build_incremental_blocks,
    search_index,
)
from tests.llm import brute_force
from tests.llm.support import assert_matches_sql
from tests.support import make_df, sort_rows, physical_plan, collect_sorted, sample_dir

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"

_TRIPLES = st.lists(
    st.integers(-3, 3) | st.integers(-(2**63), 2**63 - 1), min_size=3, max_size=3
)


@given(
    st.lists(_TRIPLES, min_size=1, max_size=70), _TRIPLES, _TRIPLES, st.integers(1, 9)
)
@settings(deadline=None, database=None, max_examples=300)
def test_bitmap_arithmetic_is_exact_at_any_bit_width(rows, query_a, query_b, k):
    ids = list(range(len(rows), 0, -1))
    query_ids = [2, 66]
    index = BitSlicedIndex.of(np.array(ids), np.array(rows, np.int64))
    batches = index.best(np.array([query_a, query_b]), np.array(query_ids), k)
    actual = sorted(
        (query, -score, i) for batch in batches for query, i, score in zip(*batch)
    )
    expected = []
    for query, weights in enumerate([query_a, query_b]):
        scores = [sum(a * b for a, b in zip(row, weights)) for row in rows]
        expected += sorted(
            (query, -x, i) for x, i in zip(scores, ids) if i != query_ids[query]
        )[:k]
    assert actual == expected


@pytest.mark.parametrize("subset_words", [0, 200, 1000, 1 << 22])
def test_scores_are_independent_of_attribute_group_size(monkeypatch, subset_words):
    monkeypatch.setattr(bit_slices, "_SUBSET_WORDS", subset_words)
    values = np.random.default_rng(1).integers(-40, 40, (30, 21))
    ids = np.arange(30)
    for batch in BitSlicedIndex.of(ids, values).best(values, ids, k=29):
        assert np.array_equal(
            batch.scores, (values @ values.T)[batch.queries, batch.ids]
        )


@pytest.mark.parametrize(
    "block_values, grid", [(1 << 19, {}), (400, {"lot_values": 300, "band_blocks": 3})]
)
def test_results_match_brute_force_for_any_grid_partitioning(spark, block_values, grid):
    values = np.random.default_rng(0).normal(0, 0.05, (600, 8))
    values[::3] = values[0]
    rows = list(enumerate(values.tolist()))
    index = build_index(make_df(spark, VECTORS_SCHEMA, rows), block_values=block_values)
    result_df = search_index(
        index, make_df(spark, VECTORS_SCHEMA, rows[::20]), k=20, **grid
    )
    assert collect_sorted(result_df) == sort_rows(
        brute_force.top_k_inner_products(rows[::20], rows, 20, 64)
    )
    assert index.agg(F.max(F.size("ids"))).first()[0] <= block_values // 4
    assert "Join" not in physical_plan(result_df) and "Broadcast" not in physical_plan(
        result_df
    )


def test_handles_edge_case_vectors_duplicate_ids_and_conflicting_columns(spark):
    invalid_vectors = [None, [1.0, None], [math.nan, 1.0], [-math.inf, 0.0]]
    valid_vectors = [
        [0.0, 0.0],
        [],
        [-0.001, 0.001],
        [1e6, -1e6],
        [0.5],
        [0.5, 0.25, 9.0],
        [0.1] * 3000,
    ]
    rows = [
        *enumerate(invalid_vectors + valid_vectors),
        (None, [1.0, 1.0]),
        (20, [0.5, 1.0]),
        (20, [0.25, 2.0]),
    ]
    extra_columns = dict.fromkeys(
        "id values block lot band score rank".split(), F.create_map()
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows * 2).withColumns(extra_columns)
    result_df = search_index(
        build_index(vectors_df, scale=10), vectors_df, k=2000, scale=10
    )
    assert collect_sorted(result_df) == sort_rows(
        brute_force.top_k_inner_products(rows, rows, 2000, 10)
    )


def test_stored_index_supports_incremental_appends(spark, tmp_path):
    rows = list(enumerate(np.random.default_rng(2).normal(0, 0.05, (90, 4)).tolist()))
    path = str(tmp_path / "index")
    build_index(make_df(spark, VECTORS_SCHEMA, [])).write.parquet(path)

    def append(new_rows):
        new_blocks = build_incremental_blocks(
            spark.read.parquet(path), make_df(spark, VECTORS_SCHEMA, new_rows), 64, 100
        )
        new_blocks.write.parquet(path, mode="append")
        return sorted(vec_id for block in new_blocks.collect() for vec_id in block.ids)

    assert append(rows[:50]) == [*range(50)]
    assert append([*rows[40:] * 2, (0, [9.0] * 4), (None, [1.0]), (99, None)]) == [
        *range(50, 90)
    ]
    assert append(rows) == []
    index = spark.read.parquet(path)
    assert collect_sorted(index.select("block")) == [
        (block_id,) for block_id in range(5)
    ]
    result_df = search_index(
        index, make_df(spark, VECTORS_SCHEMA, rows[::20]), k=20, band_blocks=2
    )
    assert collect_sorted(result_df) == sort_rows(
        brute_force.top_k_inner_products(rows[::20], rows, 20, 64)
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    for corpus_df, queries_df in [
        (single_row_df, empty_df),
        (empty_df, single_row_df),
        (single_row_df, single_row_df),
    ]:
        assert collect_sorted(search_index(build_index(corpus_df), queries_df)) == []


def test_raises_on_int64_score_overflow(spark):
    vectors_df = make_df(spark, VECTORS_SCHEMA, [(1, [1e12]), (2, [1e12])])
    with pytest.raises(PythonException, match="smaller scale"):
        search_index(build_index(vectors_df), vectors_df).collect()


def test_query_matches_reference_sql(spark):
    result_df = queries.exact_top_scores(spark, sample_dir("sf0.1"))
    assert_matches_sql(
        result_df, sample_dir("sf0.1"), "embeddings", queries.EXACT_TOP_SCORES_SQL
    )
