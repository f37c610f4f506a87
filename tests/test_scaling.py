"""Skew-handling utilities match their plain Spark equivalents and spread hot keys across partitions."""

import os
import random
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from phrasecast.files import exists
from phrasecast.scaling import groups
from phrasecast.scaling.hot_keys import ROWS_PER_TASK_SETTING, find_hot_keys
from phrasecast.scaling.joins import (
    PREFILTER_SETTING,
    skew_join,
    filter_by_keys,
    bloom_prefilter,
)
from phrasecast.scaling.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
    get_shared_folder,
)
from tests.support import assert_same_rows, make_df, physical_plan, collect_sorted


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which a third of the rows share one hot key and a sixth have a null key."""
    rng = random.Random(3)
    keys = ["hot"] * 100 + [None] * 50 + [f"k{rng.randrange(90)}" for _ in range(150)]
    rows = [(key, item, rng.randrange(1, 6)) for item, key in enumerate(keys)]
    return make_df(spark, "key STRING, item BIGINT, cnt BIGINT", rows)


@pytest.fixture
def split_finely(as_if_large, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})


@pytest.mark.usefixtures("split_finely")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, skewed, how):
    lookup_df = make_df(
        spark, "key STRING, found INT", [("hot", 1), ("hot", 2), ("k1", 3), (None, 4)]
    )
    assert_same_rows(
        skew_join(skewed, lookup_df, ["key"], how),
        collect_sorted(skewed.join(lookup_df, "key", how)),
    )


@pytest.mark.usefixtures("split_finely")
def test_skew_join_spreads_identical_rows_across_partitions(spark):
    duplicates_df = spark.range(4000, numPartitions=40).select(F.lit(1).alias("key"))
    joined_df = skew_join(
        duplicates_df,
        make_df(spark, "key BIGINT, found INT", [(1, 7)]),
        ["key"],
        "inner",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4000
    assert max(partition_sizes) < 1600


@pytest.mark.usefixtures("split_finely")
def test_skew_join_supports_map_and_variant_columns_and_skips_salting_for_broadcast(
    spark, skewed
):
    df = skewed.selectExpr(
        "*", "map('a', item) AS headers", "parse_json('[1]') AS extra"
    )
    lookup_df = make_df(spark, "key STRING, found INT", [("hot", 1)])
    salted_df = skew_join(df, lookup_df, ["key"], "inner")
    assert sorted(row.headers["a"] for row in salted_df.collect()) == list(range(100))
    assert "_salt" in physical_plan(salted_df)
    assert "_salt" not in physical_plan(skew_join(df, F.broadcast(lookup_df), ["key"]))


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_are_detected_by_sampling(spark, configure):
    configure({ROWS_PER_TASK_SETTING: 10_000})
    df = spark.range(300_000).select(F.greatest("id", F.lit(100_000)).alias("key"))
    assert list(find_hot_keys(df, ["key"]).values()) == [pytest.approx(10, abs=2)]


@pytest.mark.usefixtures("split_finely")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, keys):
    order = [F.desc("cnt"), "item"]
    preceding = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_sum = F.zeroifnull(F.sum("cnt").over(preceding))
    running_max = F.max("item").over(preceding)
    expected_df = skewed.select("*", running_sum, running_max)
    aggregates = {
        "summed": groups.sum_before(F.col("cnt")),
        "most": groups.max_before(F.col("item")),
    }
    assert_same_rows(
        groups.with_running_aggregates(skewed, keys, order, **aggregates),
        collect_sorted(expected_df),
    )


@pytest.mark.usefixtures("split_finely")
def test_group_totals_match_window_sum(skewed):
    expected_df = skewed.select("*", F.sum("cnt").over(Window.partitionBy("key")))
    assert_same_rows(
        groups.with_totals(skewed, ["key"], total=F.sum("cnt")),
        collect_sorted(expected_df),
    )


@pytest.mark.parametrize("k, cut", [(1000, "Partial"), (1001, "_task")])
def test_top_per_group_applies_partial_limit_for_any_k(spark, k, cut):
    df = spark.range(9000, numPartitions=3).withColumn("key", F.col("id") >= 5)
    top_df = groups.top_per_group(df, ["key"], [F.desc(F.col("id") % 7), "id"], k)
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc(F.col("id") % 7), "id")
    )
    assert_same_rows(
        top_df, collect_sorted(df.withColumn("rank", rank).filter(F.col("rank") <= k))
    )
    assert cut in physical_plan(top_df)


def test_top_weighted_per_group_includes_full_group_total(skewed):
    window = Window.partitionBy("key")
    rank = F.row_number().over(window.orderBy(F.desc("cnt"), "item")).alias("rank")
    expected_df = skewed.select("*", rank, F.sum("cnt").over(window)).filter(
        "rank <= 2"
    )
    top_df = groups.top_weighted_per_group(skewed, ["key"], "item", "cnt", 2)
    assert_same_rows(top_df, collect_sorted(expected_df))


def test_bloom_prefilter_degrades_gracefully_without_false_negatives(spark, configure):
    df = spark.range(10_000)
    keys_df = spark.range(50_000).select(F.col("id") % 200)
    passed_keys = []
    for n_words in (1000, 10, 1):
        configure({PREFILTER_SETTING: n_words})
        passed_keys.append(
            {key for key, in collect_sorted(bloom_prefilter(df, "id", keys_df))}
        )
    assert all(keys >= set(range(200)) for keys in passed_keys)
    assert len(passed_keys[0]) < 220 < len(passed_keys[1]) < 5000 < len(passed_keys[2])


@pytest.mark.usefixtures("at_both_scales")
@pytest.mark.parametrize("n_keys", [0, 3, 500])
def test_filter_by_keys_is_exact_for_small_and_large_key_sets(spark, n_keys):
    keys_df = spark.range(n_keys)
    assert collect_sorted(
        filter_by_keys(spark.range(1000), keys_df.union(keys_df))
    ) == collect_sorted(keys_df)


def test_materialize_result_keeps_output_and_deletes_intermediate_tables(spark):
    intermediates = []

    def compute():
        intermediates.append(materialize(spark.range(3)))
        return intermediates[0].filter("id > 0")

    assert collect_sorted(materialize_result(spark, compute)) == [(1,), (2,)]
    assert not any(exists(spark, path) for path in intermediates[0].inputFiles())


def test_scratch_tables_are_written_to_shared_folder(spark):
    paths = materialize(spark.range(3)).inputFiles()
    assert paths
    assert all(get_shared_folder(spark).removeprefix("file:") in path for path in paths)


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark).removeprefix("file:")
    with scratch_scope(spark):
        inner_dir = create_scratch_folder(spark).removeprefix("file:")
        assert os.path.isdir(inner_dir)
    assert os.path.isdir(outer_dir)
    assert not os.path.exists(inner_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
