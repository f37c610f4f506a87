"""Large-corpus code paths return exact results and keep shuffle volume low relative to a naive count."""

import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from phrasecast.jobs import counting, modeling
from phrasecast.operators import counts, model, model_tuning
from phrasecast.operators.ngrams import count_ngrams, expand_ngrams
from phrasecast.operators.repeats import find_long_repeated_phrases
from phrasecast.operators.similar_words import find_similar_words
from phrasecast.plans import autocomplete, dataset, models, store, streams
from phrasecast.scaling.hot_keys import ROWS_PER_TASK_SETTING
from phrasecast.scaling.joins import PREFILTER_SETTING
from phrasecast.scaling.sizes import SMALL_INPUT_SETTING
from phrasecast.sources import count_files, schemas
from phrasecast.sources.counts import open_count_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted,
    total_shuffle_write_bytes,
    write_table,
    write_text_files,
)

COUNTS_SCHEMA = "phrase STRING, cnt BIGINT"
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: 0,
    ROWS_PER_TASK_SETTING: 2000,
    PREFILTER_SETTING: 4000,
    "spark.phrasecast.parcelRows": 10_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def random_texts(seed, n_texts):
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefghijklmnop", k=5)) for _ in range(1000)]
    weights, rng = [rank**-1.1 for rank in range(1, len(words) + 1)], random.Random(
        seed
    )
    return [" ".join(rng.choices(words, weights, k=20)) for _ in range(n_texts)]


def expected_phrase_counts(texts):
    return {
        " ".join(ngram): n
        for ngram, n in brute_force.count_runs(texts, range(1, 6)).items()
    }


TEXTS = random_texts(1, 2000)


@pytest.fixture(scope="module")
def tables(tmp_path_factory, spark_session):
    data_dir = tmp_path_factory.mktemp("large")
    rows = [
        (i % 90, i, f"topic{i % 3}", timestamp_at(), timestamp_at(hours=i), x)
        for i, x in enumerate(TEXTS)
    ]
    (data_dir / "corpus_lines.parquet").mkdir()
    for part in range(3):
        path = data_dir / "corpus_lines.parquet" / f"{part}.parquet"
        write_table(path, schemas.CORPUS_LINES, rows[part::3])
    requests = [(1, None, timestamp_at(), timestamp_at(), TEXTS[0][:5], None)]
    write_table(data_dir / "term_requests.parquet", schemas.TERM_REQUESTS, requests)
    write_table(
        data_dir / "model_cells.parquet", schemas.SCHEMAS_BY_TABLE["model_cells"], []
    )
    return str(data_dir)


@pytest.fixture
def lines(spark, configure, tables):
    configure(LARGE_INPUT_CONF)
    return dataset.read_corpus(spark, tables)


@pytest.fixture
def traffic(spark, lines):
    """Return a function that reports bytes shuffled since its last call, relative to a naive n-gram count."""
    snapshots = [total_shuffle_write_bytes(spark)]
    expand_ngrams(lines).groupBy("phrase").count().write.format("noop").mode(
        "overwrite"
    ).save()
    snapshots.append(total_shuffle_write_bytes(spark))

    def measure_shuffle_ratio():
        snapshots.append(total_shuffle_write_bytes(spark))
        return (snapshots[-1] - snapshots[-2]) / (snapshots[1] - snapshots[0])

    return measure_shuffle_ratio


def test_count_table_append_model_build_and_export_limit_shuffle(
    spark, lines, traffic, tmp_path
):
    table_path = str(tmp_path / "counts")
    top_path = str(tmp_path / "top.tsv")
    counting.add_to_counts(spark, table_path, 0, lines.filter("file_id < 30"))
    counting.add_to_counts(spark, table_path, 1, lines.filter("file_id >= 30"))
    assert traffic() < 0.45
    modeling.build_model(spark, table_path, str(tmp_path / "model"))
    assert traffic() < 0.7
    counting.export_top_phrases(spark, table_path, top_path)
    assert traffic() < 0.7
    ranked = sorted(
        expected_phrase_counts(TEXTS).items(), key=lambda entry: (-entry[1], entry[0])
    )
    assert [
        row[1:] for row in sorted(count_files.read_top(spark, top_path).collect())
    ] == ranked[:100]


def test_count_table_preserves_nulls_and_large_counts_and_raises_on_overflow(
    spark, as_if_large, tmp_path
):
    table = open_count_table(spark, str(tmp_path))
    rows = [(None, 1), ("", 2), ("é\n\0 ", -3), ("none", None), ("wide", 2**61 + 1)]
    table.append(0, make_df(spark, COUNTS_SCHEMA, rows * 2))
    assert dict(table.read().collect()) == {
        phrase: cnt and 2 * cnt for phrase, cnt in rows
    }
    table.append(1, make_df(spark, COUNTS_SCHEMA, [("wide", 2**62)]))
    with pytest.raises(PySparkException):
        table.read().collect()


def test_top_k_candidates_include_phrase_that_ranks_first_only_after_merge(
    spark, as_if_large
):
    rows = [("a", 9), ("a", 8), ("b", 7), ("d", 1), *[("c", 2)] * 10]
    candidates_df = counts.filter_top_k_candidates(
        make_df(spark, COUNTS_SCHEMA, rows), k=2
    )
    top_df = counts.top_ngrams(counts.merge_counts(candidates_df), k=2)
    assert collect_sorted(top_df) == [(1, "c", 20), (2, "a", 17)]


def test_per_folder_models_limit_shuffle(lines, traffic):
    assert model.model_from_lines(lines, by=["folder"]).collect()
    assert traffic() < 0.35


def test_edge_case_group_keys_are_counted_separately(spark, configure, as_if_large):
    configure({"spark.phrasecast.parcelRows": 20})
    texts = ["a a a a a a a b", "a b c", "", None]
    rows = [(name, text) for name in (None, "", "-", "a b", "É\n") for text in texts]
    actual_df = count_ngrams(
        make_df(spark, "folder STRING, line STRING", rows), by=["folder"]
    )
    expected = [
        (name, *entry)
        for name in dict(rows)
        for entry in expected_phrase_counts(texts).items()
    ]
    assert Counter(map(tuple, actual_df.collect())) == Counter(expected)


def test_model_from_texts_prunes_rare_phrases_during_counting(lines, traffic):
    actual = collect_sorted(
        model.model_from_texts(lines.select(F.col("line").alias("text")), "text")
    )
    assert traffic() < 0.35
    assert actual == collect_sorted(
        model.language_model(count_ngrams(lines, selective=True))
    )
    frequent = {
        phrase: cnt for phrase, cnt in expected_phrase_counts(TEXTS).items() if cnt > 2
    }
    assert collect_sorted(count_ngrams(lines, needed_above=2)) == sorted(
        frequent.items()
    )


def test_streaming_counts_are_exact_and_limit_shuffle(spark, tables, traffic):
    assert collect_sorted(streams.stream_ngram_counts(spark, tables)) == sorted(
        expected_phrase_counts(TEXTS).items()
    )
    assert traffic() < 1.2


def test_similar_words_scores_are_exact_and_limit_shuffle(lines, configure, traffic):
    configure({"spark.phrasecast.parcelRows": 2000})
    actual = collect_sorted(find_similar_words(lines))
    assert traffic() < 0.75
    bigrams = brute_force.count_runs(TEXTS, [2])
    totals = Counter()
    for (word, _), cnt in bigrams.items():
        totals[word] += cnt
    assert Counter(row[0] for row in actual) == {
        word: 5 for word in totals if totals[word] >= 50
    }
    next_words = {second for _, second in bigrams}
    for word, _, neighbour, similarity in actual:
        overlap = sum(
            (bigrams[word, x] * bigrams[neighbour, x]) ** 0.5 for x in next_words
        )
        assert similarity == pytest.approx(
            overlap / (totals[word] * totals[neighbour]) ** 0.5
        )


def test_text_to_suggestions_pipeline_limits_shuffle(spark, tables, traffic):
    assert autocomplete.text_to_suggestions_job(spark, tables).count() == 1
    assert traffic() < 0.45


@pytest.mark.parametrize("damage", ["a\t-1", "a\t+1", "a\t 1", "a\t", "7", "a\tb\t0"])
def test_read_written_counts_rejects_malformed_lines(spark, tmp_path, damage):
    valid_path = write_text_files(
        tmp_path / "intact", a="a\t0\n\t12\nb\t007\nc\t3\t4\n"
    )
    expected = [("", 12), ("a", 0), ("b", 7), ("c", 3)]
    assert (
        collect_sorted(count_files.read_written_counts(spark, valid_path)) == expected
    )
    # The malformed line is synthetic test data.
    with pytest.raises(PySparkException, match="damaged count line"):
        count_files.read_written_counts(
            spark, write_text_files(tmp_path / "bad", a=damage)
        ).collect()


def test_batched_counting_is_exact_and_limits_shuffle(lines, traffic):
    assert collect_sorted(count_ngrams(lines)) == sorted(
        expected_phrase_counts(TEXTS).items()
    )
    assert traffic() < 0.3


def test_prefix_entropy_does_not_shuffle_rare_prefixes(spark, tables, lines, traffic):
    actual = collect_sorted(models.prefix_entropy(spark, tables))
    assert traffic() < 0.45
    assert_same_rows(
        model_tuning.prefix_entropy(count_ngrams(lines, selective=True)), actual
    )


def test_upsert_model_limits_shuffle(spark, tables, traffic):
    assert {row.action for row in store.upsert_model(spark, tables).collect()} == {
        "inserted"
    }
    assert traffic() < 0.35


def test_repeated_phrase_search_does_not_join_unique_seed_ngrams(spark, lines, traffic):
    duplicates = [(100, TEXTS[0]), (101, TEXTS[0]), *[(100, TEXTS[1])] * 5]
    duplicates_df = make_df(spark, "file_id BIGINT, line STRING", duplicates)
    actual_df = find_long_repeated_phrases(
        lines.select("file_id", "line").union(duplicates_df)
    )
    assert collect_sorted(actual_df) == [(TEXTS[0], 20, 3)]
    assert traffic() < 0.45
