"""Shuffle bytes per word and task sizes stay low as a corpus grows, and results stay exact."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phrasecast.functions.text import normalize_letters
from phrasecast.operators import counts, model, sorted_runs
from phrasecast.operators.ngrams import count_ngrams
from phrasecast.plans import dataset, streams
from phrasecast.scaling import groups, word_codes
from phrasecast.scaling.parcels import PARCEL_ROWS_SETTING
from phrasecast.scaling.sizes import SMALL_INPUT_SETTING
from phrasecast.sources import schemas
from tests.support import (
    timestamp_at,
    make_df,
    make_lines_df,
    physical_plan,
    collect_sorted,
    total_shuffle_write_bytes,
    write_table,
)
from tests.test_large_corpus import expected_phrase_counts, random_texts

TEXTS = random_texts(3, 6000)
N_WORDS = sum(len(text.split()) for text in TEXTS)
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: 0,
    "spark.phrasecast.hotKeyRows": 4000,
    PARCEL_ROWS_SETTING: 20_000,
}


@pytest.fixture(scope="module")
def tables(tmp_path_factory, spark_session):
    data_dir = tmp_path_factory.mktemp("growth")
    rows = [
        (i % 90, i, "topic", timestamp_at(), timestamp_at(hours=i), text)
        for i, text in enumerate(TEXTS)
    ]
    for part in range(3):
        path = data_dir / "corpus_lines.parquet" / f"{part}.parquet"
        write_table(path, schemas.CORPUS_LINES, rows[part::3])
    return str(data_dir)


@pytest.fixture
def lines(spark, configure, tables):
    configure(LARGE_INPUT_CONF)
    return spark.read.parquet(f"{tables}/corpus_lines.parquet")


@pytest.fixture
def bytes_per_word(spark, lines):
    """Return a function that reports the test's shuffle write bytes so far, per corpus word."""
    baseline_bytes = total_shuffle_write_bytes(spark)
    return lambda: (total_shuffle_write_bytes(spark) - baseline_bytes) / N_WORDS


def test_large_model_build_uses_two_low_volume_shuffles(
    lines, bytes_per_word, configure
):
    model_df = model.model_from_texts(lines.select(F.col("line").alias("text")), "text")
    assert physical_plan(model_df).count("Exchange") == 2
    actual = collect_sorted(model_df)
    assert bytes_per_word() < 8
    configure({SMALL_INPUT_SETTING: str(2**64)})
    assert actual == collect_sorted(model.model_from_lines(lines))


@pytest.mark.parametrize(
    "common", [[], [b"b", b"unused"], [b"", b"a b", b"b", b"z" * 70_000]]
)
def test_word_encoding_round_trips_for_any_common_word_list(common):
    words = [b"", b"a b", b"b", b"z" * 70_000]
    common = pa.array(common, pa.large_binary())
    ids = np.array([[1, 4, 0, 3], [2, 1, 0, 0], [3, 0, 0, 0]])
    encoded = word_codes.encode_words(pa.array(words, pa.large_binary()), ids, common)
    vocabulary, decoded_ids = word_codes.decode_words(pa.table(encoded), 3, common)
    words_by_id = [None, *vocabulary.to_pylist()]
    assert [words_by_id[i] for i in decoded_ids.ravel()] == [
        [None, *words][i] for i in ids.ravel()
    ]


def test_partition_local_top_n_matches_salted_top_n(spark, configure):
    weights = [3, None, 3, -1, 0, 2**40, 3]
    items = [None, "", "b", "é", "Z", "a", "aa"]
    rows = [(key, *entry) for entry in zip(items, weights) for key in (None, "", "k")]
    df = make_df(
        spark, "key STRING, item STRING, cnt BIGINT", [*rows, ("none", "a", None)]
    )
    configure({SMALL_INPUT_SETTING: str(2**64)})
    salted_rows = collect_sorted(
        groups.top_weighted_per_group(df, ["key"], "item", "cnt", 3)
    )
    configure({SMALL_INPUT_SETTING: 0})
    for input_df in (df, df.coalesce(1)):
        assert (
            collect_sorted(
                groups.top_weighted_per_group(input_df, ["key"], "item", "cnt", 3)
            )
            == salted_rows
        )


def test_counts_are_exact_when_most_words_are_not_dictionary_encoded(
    lines, monkeypatch
):
    monkeypatch.setattr(word_codes, "MAX_COMMON_WORDS", 3)
    assert dict(collect_sorted(count_ngrams(lines))) == expected_phrase_counts(TEXTS)


def test_streamed_counts_merge_with_low_shuffle_volume(spark, tables, bytes_per_word):
    assert dict(
        collect_sorted(streams.stream_ngram_counts(spark, tables))
    ) == expected_phrase_counts(TEXTS)
    assert bytes_per_word() < 24


@pytest.mark.parametrize(
    "phrases", [[], [None], [None, "", " ", "a ", "a", " a  b", "a " * 9]]
)
def test_merge_stored_counts_preserves_spaces_in_phrases(spark, as_if_large, phrases):
    rows = [(phrase, cnt) for phrase in phrases for cnt in (1, None, -4, 2**40, 0, 1)]
    partial_counts_df = make_df(spark, "phrase STRING, cnt BIGINT", rows)
    assert collect_sorted(
        counts.merge_stored_counts(partial_counts_df)
    ) == collect_sorted(counts.merge_counts(partial_counts_df))


def test_lines_are_passed_to_counting_tasks_untokenized(spark, as_if_large):
    separators = ["", " ", "  ", "\t", ",", "\n", "é", "\u212a", "\u0130", "\U0001f600"]
    texts = [
        f"{left}Ab{left}{right}c d{right}"
        for left in separators
        for right in separators
    ] + separators
    lines_df = make_lines_df(spark, [*texts, None]).repartition(2)
    counts_df = count_ngrams(lines_df)
    assert "split(" not in physical_plan(counts_df)
    assert dict(collect_sorted(counts_df)) == expected_phrase_counts(texts)
    normalized = {
        text: " ".join(re.findall("[a-zA-Z]+", text)).lower() for text in texts
    }
    assert dict(collect_sorted(lines_df.select("line", normalize_letters("line")))) == {
        **normalized,
        None: None,
    }


@pytest.mark.parametrize("n_words", [3, 2**17, 2**30])
def test_run_sort_is_stable_for_any_vocabulary_size(n_words):
    ids = np.random.default_rng(1).choice([0, 1, n_words - 1, n_words], (6, 20_000))
    runs = sorted_runs._Runs(range(n_words), ids.astype(np.int32))
    assert np.array_equal(runs.order(), np.lexsort(ids[::-1]))


@pytest.mark.parametrize("n_files", [1, 12])
def test_large_corpus_is_read_in_partitions_of_bounded_size(spark, tmp_path, n_files):
    n_lines = 96_000 // n_files
    for file_id in range(n_files):
        partition_dir = tmp_path / "corpus_lines.parquet" / f"folder=topic{file_id % 2}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        arrow_table = pa.table(
            {"file_id": [file_id] * n_lines, "line": ["a b" + "." * 1000] * n_lines}
        )
        write_options = {
            "compression": "none",
            "use_dictionary": False,
            "row_group_size": 1000,
        }
        pq.write_table(
            arrow_table, partition_dir / f"part [{file_id}] 5%.parquet", **write_options
        )
    lines_df = dataset.read_text_for_counting(spark, str(tmp_path))
    assert (
        max(
            dict(
                collect_sorted(lines_df.groupBy(F.spark_partition_id()).count())
            ).values()
        )
        <= 16_000
    )
    expected_counts_by_file = {(n, f"topic{n % 2}", n_lines) for n in range(n_files)}
    assert (
        set(collect_sorted(lines_df.groupBy("file_id", "folder").count()))
        == expected_counts_by_file
    )
