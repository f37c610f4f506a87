import pytest

from phrasecast.jobs import end_to_end, modeling
from phrasecast.operators.model import language_model, model_from_lines
from phrasecast.operators.ngrams import count_ngrams
from phrasecast.plans import dataset
from phrasecast.sources import models, schemas
from phrasecast.sources.count_files import MalformedCountLine
from phrasecast.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    make_lines_df,
    physical_plan,
    collect_sorted,
    write_table,
    write_text_files,
)

ANIMAL_COUNTS = {
    "the": 30,
    "the cat": 6,
    "the dog": 4,
    "the ant": 4,
    "the bee": 3,
    "the cow": 3,
    "the elk": 2,
    "the cat sat": 3,
    "rare pair": 2,
}
CELLS_SCHEMA = "prefix STRING, word STRING, probability DOUBLE"


@pytest.fixture
def animals(spark):
    return make_df(spark, "phrase STRING, cnt BIGINT", ANIMAL_COUNTS.items())


def test_prefix_total_is_computed_after_threshold_and_before_top_n(animals):
    expected = [
        ("the", "cat", 6, 20, 0.3, 1),
        ("the", "ant", 4, 20, 0.2, 2),
        ("the cat", "sat", 3, 3, 1.0, 1),
    ]
    assert_same_rows(language_model(animals, threshold=2, top_n=2), expected)


def test_threshold_is_exclusive(animals):
    model_df = language_model(animals, threshold=3).select(
        "word", "probability", "rank"
    )
    assert_same_rows(
        model_df, [("cat", 6 / 14, 1), ("ant", 4 / 14, 2), ("dog", 4 / 14, 3)]
    )
    assert language_model(animals, threshold=6).isEmpty()


@pytest.mark.parametrize(
    "bad", [{"top_n": 0}, {"top_n": 2.5}, {"threshold": "2"}, {"top_n": True}]
)
def test_invalid_parameters_are_rejected_before_reading_input(spark, tmp_path, bad):
    with pytest.raises(ValueError, match=next(iter(bad))):
        modeling.build_model(
            spark, str(tmp_path / "missing"), str(tmp_path / "model"), **bad
        )


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    counts_path = write_text_files(
        tmp_path / "counts", a="a b\t2\na c\tmany\n", b="a b\t1\na d\n"
    )
    model_path = str(tmp_path / "model")
    with pytest.raises(MalformedCountLine):
        modeling.build_model(spark, counts_path, model_path, strict=True)
    assert not (tmp_path / "model").exists()

    modeling.build_model(spark, counts_path, model_path)
    assert collect_sorted(models.read_model(spark, model_path).drop("written_at")) == [
        ("a", "b", 3, 3, 1.0, 1)
    ]
    quarantined = collect_sorted(read_table(spark, model_path, modeling.QUARANTINE))
    assert [(path[-5:], line, reason) for path, line, reason in quarantined] == [
        ("a.txt", "a c\tmany", "bad_count"),
        ("b.txt", "a d", "no_count"),
    ]


def test_upsert_keeps_existing_words_and_is_idempotent(spark, tmp_path):
    model_path = str(tmp_path / "model")
    models.write_model(
        make_df(spark, CELLS_SCHEMA, [("the", "cat", 0.3), ("the", "ant", 0.2)]),
        model_path,
    )
    counts_path = write_text_files(tmp_path / "counts", a="the dog\t27\nthe cat\t3\n")
    for dog_action in ("inserted", "replaced"):
        modeling.load_into_model(spark, counts_path, model_path)
        actions_df = read_table(spark, model_path, modeling.ACTIONS)
        loaded_df = models.read_model(spark, model_path).drop("written_at")
        assert collect_sorted(
            loaded_df.join(actions_df, ["prefix", "word"], "full")
        ) == [
            ("the", "ant", 0.2, None),
            ("the", "cat", 0.1, "replaced"),
            ("the", "dog", 0.9, dog_action),
        ]


def test_incremental_update_matches_full_rebuild(spark, tmp_path, data_dir):
    old_df = dataset.read_corpus(spark, data_dir).select("line")
    new_df = dataset.read_fresh_lines(spark, data_dir).select("line")
    model_path = str(tmp_path)
    models.write_model(model_from_lines(old_df), model_path)
    modeling.update_model(spark, model_path, count_ngrams(old_df), new_df)
    updated_df = models.read_model(spark, model_path).drop("written_at")
    assert_same_rows(updated_df, collect_sorted(model_from_lines(old_df.union(new_df))))
    actions_df = (
        read_table(spark, model_path, modeling.CHANGES).select("action").distinct()
    )
    assert collect_sorted(actions_df) == [("delete",), ("insert",), ("update",)]


def test_cleanup_archives_stale_cells_and_is_idempotent(spark, tmp_path):
    stale = ("a", "old", 0.9, timestamp_at(days=0))
    fresh = [
        ("a", "new", 0.6, timestamp_at(days=1)),
        ("b", "only", 1.0, timestamp_at(days=0)),
    ]
    history_path = write_table(
        tmp_path / "cells", schemas.MODEL_CELLS, [stale, *fresh, stale]
    )
    cleaned_path = str(tmp_path / "cleaned")
    assert collect_sorted(
        modeling.remove_stale_words(spark, history_path, cleaned_path)
    ) == [("a", 2, 1, 1.5, True)]
    assert collect_sorted(read_table(spark, cleaned_path)) == fresh
    assert collect_sorted(read_table(spark, cleaned_path, modeling.REMOVED)) == [stale]
    assert modeling.remove_stale_words(spark, cleaned_path, cleaned_path).isEmpty()


def test_read_folder_model_uses_partition_pruning(spark, tmp_path):
    word_by_folder = {
        None: "none",
        "": "empty",
        "a/b": "slash",
        "a_b": "bar",
        "A_B": "capital",
    }
    rows = [(folder, f"go {word}") for folder, word in word_by_folder.items()]
    lines_df = make_df(spark, "folder STRING, line STRING", rows * 3)
    models.write_folder_models(model_from_lines(lines_df, by=["folder"]), str(tmp_path))
    for folder, word in word_by_folder.items():
        folder_df = models.read_folder_model(spark, str(tmp_path), folder)
        assert collect_sorted(folder_df) == [("go", word, 3, 3, 1.0, 1)]
        assert "PartitionFilters: [isnotnull(shelf" in physical_plan(folder_df)


def test_corpus_without_repeats_produces_empty_readable_model(spark, tmp_path):
    models.write_model(
        model_from_lines(make_lines_df(spark, ["just once", None])), str(tmp_path)
    )
    assert models.read_model(spark, str(tmp_path)).isEmpty()


def test_pipeline_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_path = write_text_files(
        tmp_path / "corpus", a="the cat\nthe dog\n" * 3 + "the dog\n" * 6
    )
    rows = [
        (n, None, timestamp_at(), timestamp_at(), term, None)
        for n, term in enumerate([" The", "the", "x", None])
    ]
    requests_path = write_table(
        tmp_path / "requests", schemas.TERM_REQUESTS, rows + rows
    )
    output_dir = tmp_path / "output"

    def raise_interrupt(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(end_to_end, "write_model", raise_interrupt)
        end_to_end.text_to_suggestions(
            spark, corpus_path, requests_path, str(output_dir)
        )

    # Overwrite the corpus so that rerunning the counting stage would change the result.
    write_text_files(tmp_path / "corpus", a="the end\n" * 9)
    suggestions_df = end_to_end.text_to_suggestions(
        spark, corpus_path, requests_path, str(output_dir)
    )
    assert_same_rows(
        suggestions_df, [("the", 2, "dog cat", 0.75), ("x", 1, None, None)]
    )
    assert (
        (output_dir / "top_phrases.tsv")
        .read_text()
        .startswith("the\t12\ndog\t9\nthe dog\t9\n")
    )
    with pytest.raises(ValueError, match="other arguments"):
        end_to_end.text_to_suggestions(
            spark, corpus_path, requests_path, str(output_dir), threshold=5
        )
