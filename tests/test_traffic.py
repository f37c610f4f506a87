"""Check operator shuffle volume on a large corpus, relative to a baseline groupBy phrase count."""

import random

import pytest
from pyspark.sql import functions as F

from phrasecast.jobs import modeling
from phrasecast.operators import completion, counts, model, model_tuning
from phrasecast.operators.ngrams import count_ngrams, expand_ngrams
from phrasecast.scaling.hot_keys import ROWS_PER_TASK_SETTING
from phrasecast.scaling.sizes import SMALL_INPUT_SETTING
from tests import brute_force
from tests.support import (
    timestamp_at,
    make_lines_df,
    collect_sorted,
    total_shuffle_write_bytes,
    write_table,
)

LINES_SCHEMA = "file_id BIGINT, byte_offset BIGINT, folder STRING, written_at TIMESTAMP, line STRING"
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: 0,
    ROWS_PER_TASK_SETTING: 2000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def corpus_file(tmp_path_factory, spark_session):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(1000)]
    weights = [rank**-1.2 for rank in range(1, len(words) + 1)]
    texts = [" ".join(rng.choices(words, weights, k=20)) for _ in range(2000)]
    rows = [
        (i % 90, i, f"topic{i % 3}", timestamp_at(hours=i % 90 * 5), text)
        for i, text in enumerate(texts)
    ]
    return write_table(
        tmp_path_factory.mktemp("traffic") / "lines.parquet", LINES_SCHEMA, rows
    )


@pytest.fixture
def lines(spark, configure, corpus_file):
    configure(LARGE_INPUT_CONF)
    return spark.read.parquet(corpus_file)


@pytest.fixture
def traffic(spark, lines):
    """Return a function that reports bytes shuffled since its last call, relative to the baseline."""
    shuffle_totals = [total_shuffle_write_bytes(spark)]
    run_noop_write(expand_ngrams(lines).groupBy("phrase").count())
    shuffle_totals.append(total_shuffle_write_bytes(spark))

    def measure_shuffle_ratio():
        shuffle_totals.append(total_shuffle_write_bytes(spark))
        return (shuffle_totals[-1] - shuffle_totals[-2]) / (
            shuffle_totals[1] - shuffle_totals[0]
        )

    return measure_shuffle_ratio


def run_noop_write(df):
    df.write.format("noop").mode("overwrite").save()


def test_arpa_export_joins_and_sorts_in_one_shuffle(lines, traffic, tmp_path):
    modeling.export_katz_model(lines, str(tmp_path / "arpa"))
    assert traffic() < 5.5
    assert (tmp_path / "arpa" / "_SUCCESS").exists()


def test_kneser_ney_model_writes_sorted_files_with_bounded_shuffle(
    spark, lines, traffic, tmp_path
):
    modeling.store_kneser_ney_model(lines, str(tmp_path))
    assert traffic() < 5.5
    for part_file in tmp_path.rglob("*.parquet"):
        phrases = brute_force.read_column(part_file.parent, part_file.stem, "phrase")
        assert phrases == sorted(phrases)


@pytest.mark.parametrize("min_n", [1, 3])
def test_ngram_counts_are_exact_with_hot_keys(spark, as_if_large, min_n):
    texts = [
        "a a a a a a a a a a a b",
        None,
        "",
        "c",
        *["a b c d e f"] * 5,
        "a b c x y z",
        "q r",
    ]
    result_df = count_ngrams(make_lines_df(spark, texts), min_n=min_n)
    expected = brute_force.count_runs(texts, range(min_n, 6))
    assert collect_sorted(result_df) == sorted(
        (" ".join(words), cnt) for words, cnt in expected.items()
    )


def test_per_folder_models_shuffle_one_row_per_word(lines, traffic):
    run_noop_write(model.model_from_lines(lines, by=["folder"]))
    assert traffic() < 0.8


def test_model_from_texts_shuffles_one_row_per_word(lines, traffic):
    run_noop_write(
        model.model_from_texts(lines.select(F.col("line").alias("text")), "text")
    )
    assert traffic() < 0.8


def test_random_completions_do_not_reshuffle_model_for_each_word(
    spark, configure, tmp_path
):
    cells = [
        (f"w{i} w{i // 7}", f"w{j}", 0.1 * j) for i in range(3000) for j in (1, 2, 3)
    ]
    cells += [(f"w{i}", f"w{j}", 0.5) for i in (1, 2) for j in (1, 2, 3)]
    schema = "prefix STRING, word STRING, probability DOUBLE"
    model_df = spark.read.parquet(
        write_table(tmp_path / "cells.parquet", schema, cells)
    )
    results = []
    shuffle_totals = [total_shuffle_write_bytes(spark)]
    for conf in ({"spark.sql.autoBroadcastJoinThreshold": -1}, LARGE_INPUT_CONF):
        configure(conf)
        results.append(
            collect_sorted(completion.random_completions(model_df, max_words=7))
        )
        shuffle_totals.append(total_shuffle_write_bytes(spark))
    assert results[0] == results[1]
    assert shuffle_totals[2] - shuffle_totals[1] < 0.75 * (
        shuffle_totals[1] - shuffle_totals[0]
    )


def test_parameter_sweep_ranks_only_repeated_phrases(lines, traffic):
    run_noop_write(model_tuning.sweep_settings(count_ngrams(lines)))
    assert traffic() < 1.4


def test_count_ngrams_shuffles_one_row_per_word(lines, traffic):
    run_noop_write(count_ngrams(lines))
    assert traffic() < 0.6


def test_prefix_entropy_shuffles_each_word_and_each_prefix_once(lines, traffic):
    run_noop_write(model_tuning.prefix_entropy(count_ngrams(lines)))
    assert traffic() < 1.4


def test_count_of_counts_aggregates_without_reshuffling_phrases(lines, traffic):
    run_noop_write(counts.count_of_counts(count_ngrams(lines)))
    assert traffic() < 0.6


def test_recency_weighted_model_shuffles_one_row_per_word(lines, traffic):
    run_noop_write(model.recency_weighted_model(lines))
    assert traffic() < 0.8
