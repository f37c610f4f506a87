import pytest
from pyspark.sql import functions as F

from phrasecast.jobs import modeling, serving
from phrasecast.operators import suggest
from phrasecast.plans import dataset
from phrasecast.sources import row_dumps, schemas
from phrasecast.sources.models import read_model
from phrasecast.sources.tables import read_table
from tests import brute_force
from tests.odd_dataset import body, make_cell
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted,
    write_table,
)

TERMS = ["  The ", "THE CAT", "the  cat", "the,", "th", "a the", "", None]
EXPECTED_REPLY_FOR_THE = (
    '[{"label":"cat","probability":"0.3"},{"label":"ant","probability":"0.2"},'
    '{"label":"é\\"/","probability":"1.0E-4"}]'
)


@pytest.fixture
def model(spark):
    cells = [
        ("the", "cat", 0.3),
        ("the", 'é"/', 1e-4),
        ("the", "ant", 0.2),
        ("the cat", "sat", 1),
    ]
    return make_df(spark, "prefix STRING, word STRING, probability DOUBLE", cells)


@pytest.fixture
def requests(spark):
    return make_df(spark, "request_id BIGINT, term STRING", enumerate(TERMS))


def expected_live_cells(data_dir):
    model = brute_force.live_model(data_dir)
    return [
        (prefix, *entry) for prefix, words in model.items() for entry in words.items()
    ]


def test_suggest_requires_exact_match_on_normalized_term(model):
    expected = [("cat", 0.3, 1), ("ant", 0.2, 2), ('é"/', 1e-4, 3)]
    assert_same_rows(suggest.suggest(model, "  The "), expected)
    assert suggest.suggest(model, "a the").isEmpty()
    with pytest.raises(ValueError, match="term is required"):
        suggest.suggest(model, None)


def test_suggest_batch_marks_each_request_as_hit_miss_or_error(model, requests):
    statuses_df = (
        suggest.suggest_batch(model, requests).select("request_id", "status").distinct()
    )
    assert [status for _, status in collect_sorted(statuses_df)] == ["hit"] * 2 + [
        "miss"
    ] * 5 + ["error"]


def test_replies_are_compact_json_sorted_by_numeric_probability(model, requests):
    replies = [
        reply for _, reply in collect_sorted(suggest.reply_to_requests(model, requests))
    ]
    assert replies == [
        EXPECTED_REPLY_FOR_THE,
        '[{"label":"sat","probability":"1.0"}]',
    ] + ["[]"] * 5 + ["error"]


def test_backoff_ignores_separators_and_unknown_leading_words(model, requests):
    contexts_df = suggest.suggest_with_backoff(model, requests).filter("rank = 1")
    expected = [(0, "the"), (1, "the cat"), (2, "the cat"), (3, "the"), (5, "the")]
    assert collect_sorted(contexts_df.select("request_id", "prefix")) == expected


def test_import_quarantines_malformed_records_with_reason(spark, tmp_path):
    # The malformed responses are synthetic test data.
    cells = [
        make_cell("ek", "0.5"),
        {"$": "MQ=="},
        {"column": "YQ==", "$": "%"},
        make_cell("ol", "many"),
    ]
    bodies = [body("vu", cells), None, "Not found", '{"Row":[]}', body("vu", [])]
    rows = [(fetch_id, timestamp_at(), text) for fetch_id, text in enumerate(bodies)]
    dumps_path = write_table(tmp_path / "dumps", schemas.ROW_DUMPS, rows)
    model_path = str(tmp_path / "model")
    serving.import_dumps(spark, dumps_path, model_path)
    assert collect_sorted(read_model(spark, model_path)) == [
        ("vu", "ek", 0.5, 0, timestamp_at())
    ]
    assert collect_sorted(read_table(spark, model_path, modeling.QUARANTINE)) == [
        (0, 2, "bad_column"),
        (0, 3, "bad_value"),
        (0, 4, "not_a_number"),
        (1, None, "no_body"),
        (2, None, "not_json"),
        (3, None, "bad_key"),
        (4, None, "no_cells"),
    ]


def test_exported_rows_decode_to_live_model(spark, tmp_path, data_dir):
    serving.export_dumps(
        spark, dataset.path(data_dir, "model_cells"), str(tmp_path / "out")
    )
    bodies_df = spark.read.text(str(tmp_path / "out")).toDF("body")
    assert_same_rows(
        row_dumps.decode_model_rows(bodies_df).drop("cell_no"),
        expected_live_cells(data_dir),
    )


def test_exploded_wide_rows_match_live_model(spark, tmp_path, data_dir):
    serving.store_wide_rows(spark, dataset.path(data_dir, "model_cells"), str(tmp_path))
    exploded_df = read_table(spark, str(tmp_path)).select("prefix", F.explode("probs"))
    assert_same_rows(exploded_df, expected_live_cells(data_dir))


def test_cache_contains_all_live_words_for_cached_prefixes(spark, tmp_path, data_dir):
    input_paths = [
        dataset.path(data_dir, name) for name in ("model_cells", "term_requests")
    ]
    serving.cache_hot_prefixes(spark, *input_paths, str(tmp_path))
    cached_prefixes = {
        row[0]
        for row in collect_sorted(
            read_table(spark, str(tmp_path), serving.CACHED_PREFIXES)
        )
    }
    cached_df = read_table(spark, str(tmp_path)).select("prefix", "word", "probability")
    assert cached_prefixes
    assert_same_rows(
        cached_df,
        [row for row in expected_live_cells(data_dir) if row[0] in cached_prefixes],
    )
