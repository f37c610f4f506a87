import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasecast.llm import queries
from phrasecast.llm.neighbours import find_nearest_neighbours
from tests.llm import brute_force
from tests.llm.support import assert_matches_sql
from tests.support import make_df, sort_rows, collect_sorted, sample_dir

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


@pytest.mark.parametrize("block_values", [200, 1 << 20])
def test_results_match_brute_force(spark, block_values):
    rng = np.random.default_rng(1)
    mixed_magnitudes = rng.normal(size=(150, 8)) * 10.0 ** rng.integers(-3, 3, (150, 1))
    below_int8_resolution = mixed_magnitudes[0] * (1 + 1e-5 * rng.normal(size=(60, 8)))
    duplicates = np.tile(mixed_magnitudes[5], (40, 1))
    valid_vectors = (
        np.vstack([mixed_magnitudes, below_int8_resolution, duplicates])
        .astype(np.float32)
        .tolist()
    )
    invalid_vectors = [
        None,
        [],
        [0.0] * 8,
        [1.0] * 7 + [None],
        [math.nan] * 8,
        [math.inf] + [1.0] * 7,
    ]
    vectors = dict(
        enumerate(
            [*valid_vectors, *invalid_vectors * 5, [1.0, 2.0], [-3.0, 0.5], [4.0]]
        )
    )
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items()).withColumns(
        {"id": F.lit(1), "score": F.lit("")}
    )
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 7, block_values
    )
    assert collect_sorted(result_df) == sort_rows(
        brute_force.nearest(vectors, range(0, len(vectors), 5), 7)
    )


@pytest.mark.parametrize("n_partitions", [1, 5], ids=["long bands", "short bands"])
def test_handles_ties_and_negative_scores_across_blocks_in_band(
    spark, configure, n_partitions
):
    configure({"spark.sql.shuffle.partitions": n_partitions})
    discrete_values = np.random.default_rng(2).integers(1, 4, (300, 3)).astype(float)
    discrete_values[::20] *= -1
    vectors = dict(enumerate(discrete_values.tolist()))
    vectors_df = make_df(spark, VECTORS_SCHEMA, vectors.items())
    result_df = find_nearest_neighbours(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 20, block_values=70
    )
    assert collect_sorted(result_df) == sort_rows(
        brute_force.nearest(vectors, range(0, 300, 10), 20)
    )


def test_handles_duplicate_and_null_ids(spark):
    rows = [(1, [1.0]), (1, [1.0]), (2, [2.0]), (2, [3.0]), (None, [9.0])]
    vectors_df = make_df(spark, VECTORS_SCHEMA, rows)
    assert collect_sorted(find_nearest_neighbours(vectors_df, vectors_df)) == [
        (1, 1, 2, 3.0),
        (2, 1, 1, 3.0),
    ]


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = make_df(spark, VECTORS_SCHEMA, [(1, [1.0])])
    empty_df = make_df(spark, VECTORS_SCHEMA, [])
    for queries_df, corpus_df in [
        (single_row_df, single_row_df),
        (single_row_df, empty_df),
        (empty_df, single_row_df),
    ]:
        assert collect_sorted(find_nearest_neighbours(queries_df, corpus_df)) == []


def test_query_matches_reference_sql(spark):
    result_df = queries.nearest_vectors(spark, sample_dir("sf0.1"))
    assert_matches_sql(
        result_df, sample_dir("sf0.1"), "embeddings", queries.NEAREST_VECTORS_SQL
    )
