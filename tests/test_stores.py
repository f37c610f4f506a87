"""Check that each job reads the output of upstream jobs or rejects it as incompatible."""

import base64
import json

import pytest
from pyspark.errors import SparkRuntimeException

from phrasecast.jobs import counting, modeling, upkeep
from phrasecast.plans import count_files, words
from phrasecast.sources import row_dumps, schemas
from phrasecast.sources.count_files import read_written_counts
from phrasecast.sources.models import read_model
from phrasecast.sources.tables import UnknownLayout, get_current_version, read_table
from phrasecast.sources.text import write_lines
from phrasecast.streaming.answers import open_answers_table
from phrasecast.streaming.batches import read_input_stream
from tests.support import (
    timestamp_at,
    make_df,
    make_lines_df,
    sort_rows,
    collect_sorted,
    write_table,
    write_text_files,
)

OLD_CELLS = [
    ("the", "ant", 0.2, timestamp_at()),
    ("the", "cat", 0.3, timestamp_at()),
    ("a", "bee", 1.0, timestamp_at(days=1)),
]
LOADED_AT = timestamp_at(days=1, seconds=1)


def count_lines(directory, *lines):
    rows = [(1, line_number, line) for line_number, line in enumerate(lines)]
    write_table(directory / "count_lines.parquet", schemas.COUNT_LINES, rows)
    return str(directory)


def write_input_dir(directory, schema, rows):
    write_table(directory / "1.parquet", schema, rows)
    return str(directory)


def make_row_dump(family):
    key, column, value = (
        base64.b64encode(x.encode()).decode() for x in ("a", f"{family}:b", ".5")
    )
    cell = {"column": column, "timestamp": 1, "$": value}
    return json.dumps({"Row": [{"key": key, "Cell": cell}]})


def stop(*arguments):
    raise KeyboardInterrupt


def test_twelve_digit_limit_applies_to_input_counts_but_not_sums(spark, tmp_path):
    data_dir = count_lines(
        tmp_path, "vu\t999999999999", "vu\t5", "ek\t7", "no\t1000000000000"
    )
    merged_df = count_files.merge_counts(spark, data_dir)
    assert collect_sorted(merged_df) == [("ek", 7, 1), ("vu", 10**12 + 4, 1)]
    ranking_df = count_files.top_ngrams_job(spark, data_dir)
    assert collect_sorted(ranking_df) == [(1, "vu", 10**12 + 4), (2, "ek", 7)]


def test_large_counts_are_preserved_across_jobs(command, tmp_path):
    shard_dir = write_text_files(
        tmp_path / "shard", a="a b\t999999999999\n" * 3 + "a c\t999999999999\n"
    )
    command("merge-counts", shard_dir, tmp_path / "once")
    command("merge-counts", tmp_path / "once", tmp_path / "twice")
    command("top-phrases", tmp_path / "twice", tmp_path / "top.tsv", "--k", 1)
    command("build-model", tmp_path / "twice", tmp_path / "model", "--top-n", 1)
    assert (tmp_path / "top.tsv").read_text() == "a b\t2999999999997\n"
    assert (
        command("suggest", tmp_path / "model", "a")
        == '[{"label":"b","probability":"0.75"}]\n'
    )


def test_read_written_counts_fails_on_malformed_line(spark, tmp_path):
    with pytest.raises(SparkRuntimeException, match="damaged count line: b"):
        read_written_counts(spark, write_text_files(tmp_path, a="a\t1\nb\n")).collect()


def test_leading_bom_is_preserved_in_text_files(spark, tmp_path):
    word = "\ufeffab"
    lines = [(1, offset, None, None, timestamp_at(), word) for offset in range(8)]
    write_table(tmp_path / "corpus_lines.parquet", schemas.CORPUS_LINES, lines)
    assert collect_sorted(words.word_count_job(spark, str(tmp_path))) == [(word, 8)]
    ranking_df = count_files.top_ngrams_job(
        spark, count_lines(tmp_path, f"{word}\t2", f"{word}\t3")
    )
    assert collect_sorted(ranking_df) == [(1, word, 5)]


def test_leading_bom_is_preserved_when_partitioned_by_run(spark, tmp_path):
    texts = ["\ufeffab\t1", "\ufeff", "\ufeff\ufeffcd\t2"]
    rows = [(run_id, text) for run_id in range(12) for text in texts * 2] + [
        (0, "ab\t1"),
        (12, ""),
    ]
    output_dir = str(tmp_path / "runs")
    write_lines(
        make_df(spark, "run_id INT, line STRING", rows).repartition(3),
        output_dir,
        "run_id",
    )
    assert collect_sorted(
        spark.read.text(output_dir).select("run_id", "value")
    ) == sort_rows(rows)


def test_model_build_load_cleanup_snapshot_and_serve(spark, command, tmp_path):
    model_path = str(tmp_path / "model")

    def collect_cells(*extra_columns):
        return collect_sorted(
            read_model(spark, model_path).select(
                "prefix", "word", "probability", *extra_columns
            )
        )

    initial_dir = write_text_files(
        tmp_path / "first", a="the ant\t3\nthe cat\t9\na bee\t4\n"
    )
    command("build-model", initial_dir, model_path)
    unchanged_cell = ("a", "bee", 1.0)
    assert collect_cells() == [
        unchanged_cell,
        ("the", "ant", 0.25),
        ("the", "cat", 0.75),
    ]
    command(
        "load-model",
        write_text_files(tmp_path / "next", a="the dog\t27\nthe cat\t3\n"),
        model_path,
    )
    assert collect_cells() == [
        unchanged_cell,
        ("the", "ant", 0.25),
        ("the", "cat", 0.1),
        ("the", "dog", 0.9),
    ]
    with pytest.raises(UnknownLayout, match="has no cnt or total"):
        command("update-model", model_path, initial_dir, initial_dir)
    command("remove-stale-words", model_path, model_path)
    assert collect_cells() == [unchanged_cell, ("the", "cat", 0.1), ("the", "dog", 0.9)]
    assert collect_sorted(
        read_table(spark, model_path, modeling.REMOVED).select("word")
    ) == [("ant",)]
    command("snapshot-model", model_path, model_path)
    assert collect_cells("rank") == [
        (*unchanged_cell, 1),
        ("the", "cat", 0.1, 2),
        ("the", "dog", 0.9, 1),
    ]
    suggestions = json.loads(command("suggest", model_path, "the"))
    assert [suggestion["label"] for suggestion in suggestions] == ["dog", "cat"]


def test_incremental_and_streamed_counts_produce_same_model_and_ranking(
    spark, command, tmp_path
):
    texts = ["to be", "to be", "to go", "to be"]
    for batch_id, text in enumerate(texts):
        command(
            "add-counts",
            tmp_path / "added",
            batch_id,
            write_text_files(tmp_path / str(batch_id), a=text),
        )
    lines = [
        (1, offset, None, None, timestamp_at(), text)
        for offset, text in enumerate(texts)
    ]
    input_dir = write_input_dir(tmp_path / "inbox", schemas.CORPUS_LINES, lines)
    command("stream-phrase-counts", input_dir, tmp_path / "streamed")
    for counts_dir in (tmp_path / "added", tmp_path / "streamed"):
        command("build-model", counts_dir, f"{counts_dir}.model")
        command("top-phrases", counts_dir, f"{counts_dir}.tsv", "--k", 2)
        model_df = read_model(spark, f"{counts_dir}.model").drop("written_at")
        assert collect_sorted(model_df) == [("to", "be", 3, 3, 1.0, 1)]
        assert counts_dir.with_suffix(".tsv").read_text() == "to\t4\nbe\t3\n"


@pytest.mark.parametrize(
    "keeper, schema, row",
    [
        ("stream-cells", schemas.MODEL_CELLS, ("a", "b", 1.0, timestamp_at())),
        ("stream-model", schemas.COUNT_LINES, (1, 1, "a b\t3")),
    ],
)
def test_models_written_by_streaming_jobs_can_be_served(
    spark, command, tmp_path, keeper, schema, row
):
    model_path = tmp_path / "model"
    output_path = str(tmp_path / "answers")
    command(keeper, write_input_dir(tmp_path / "inbox", schema, [row]), model_path)
    assert (
        command("suggest", model_path, "A") == '[{"label":"b","probability":"1.0"}]\n'
    )
    requests_dir = write_input_dir(
        tmp_path / "log",
        schemas.TERM_REQUESTS,
        [(7, 1, timestamp_at(), timestamp_at(), "a", None)],
    )
    command("stream-answers", requests_dir, model_path, output_path)
    assert collect_sorted(open_answers_table(spark, output_path).read()) == [
        (7, "hit", "b", 1.0, 1, 0)
    ]
    with pytest.raises(UnknownLayout):
        command("build-model", model_path, tmp_path / "other")


def test_rejects_unsupported_input_formats(command, tmp_path):
    text_dir = write_text_files(tmp_path / "text", a="a b\t3\n")
    undated_path = write_table(
        tmp_path / "odd name", "prefix STRING, word STRING", [("a", "b")]
    )
    for command_name, invalid_input in [
        ("suggest", text_dir),
        ("snapshot-model", undated_path),
        ("top-phrases", undated_path),
    ]:
        with pytest.raises(UnknownLayout):
            command(command_name, invalid_input, tmp_path / "unused")


def test_interrupted_model_store_job_resumes_without_duplicate_load(
    spark, tmp_path, monkeypatch
):
    input_dir = write_input_dir(tmp_path / "inbox", schemas.MODEL_CELLS, OLD_CELLS)
    counts_dir = write_text_files(tmp_path / "counts", a="the dog\t27\nthe cat\t3\n")
    log_path = write_table(
        tmp_path / "log",
        schemas.TERM_REQUESTS,
        [(1, 1, timestamp_at(), timestamp_at(), "The ", None)],
    )
    job_args = (
        read_input_stream(spark, input_dir, schemas.MODEL_CELLS),
        counts_dir,
        log_path,
        str(tmp_path / "store"),
    )
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(modeling, "remove_stale_words", stop)
        upkeep.keep_model_store(*job_args)
    expected = [("the", "cat", 0.1, LOADED_AT, 2), ("the", "dog", 0.9, LOADED_AT, 1)]
    assert collect_sorted(upkeep.keep_model_store(*job_args)) == expected
    assert get_current_version(spark, str(tmp_path / "store" / "model")).number == 3


def test_interrupted_count_store_job_counts_exactly_once(spark, tmp_path, monkeypatch):
    line = (1, 0, None, None, timestamp_at(), "a b")
    input_dir = write_input_dir(tmp_path / "inbox", schemas.CORPUS_LINES, [line, line])
    stream = read_input_stream(spark, input_dir, schemas.CORPUS_LINES)
    store_path = str(tmp_path / "store")
    counts_dir = write_text_files(tmp_path / "counts", a="a b\t10\nbad\n")
    job_args = counts_dir, stream, make_lines_df(spark, ["A b"]), store_path
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(counting, "export_top_phrases", stop)
        upkeep.keep_count_store(*job_args)
    outputs = upkeep.keep_count_store(*job_args)
    assert collect_sorted(read_model(spark, outputs.model).select("word", "cnt")) == [
        ("b", 12)
    ]
    assert collect_sorted(
        read_table(spark, f"{store_path}/quarantine").select("line")
    ) == [("bad",)]


def test_dump_import_and_export_support_custom_column_family(spark, command, tmp_path):
    dumps_path = write_table(
        tmp_path / "dumps",
        schemas.ROW_DUMPS,
        [(1, timestamp_at(), make_row_dump("f1"))],
    )
    command("import-dumps", dumps_path, tmp_path / "model", "--family", "f1")
    assert collect_sorted(read_model(spark, str(tmp_path / "model"))) == [
        ("a", "b", 0.5, 1, timestamp_at())
    ]
    command("export-dumps", tmp_path / "model", tmp_path / "out", "--family", "f2")
    exported_body = (
        row_dumps.read_exported_rows(spark, str(tmp_path / "out")).first().body
    )
    assert (
        base64.b64decode(json.loads(exported_body)["Row"][0]["Cell"][0]["column"])
        == b"f2:b"
    )


def test_migration_reports_cells_corrupted_by_new_column_family(spark, tmp_path):
    responses = [(1, timestamp_at(), make_row_dump("prob")), (2, timestamp_at(), "")]
    dumps_path = write_table(tmp_path / "dumps", schemas.ROW_DUMPS, responses)
    cells = [("a", "b", 0.9, timestamp_at()), ("c", "f1:d", 1.0, timestamp_at())]
    model_path = write_table(tmp_path / "cells", schemas.MODEL_CELLS, cells)
    output_path = str(tmp_path / "out")
    assert (
        upkeep.migrate_store(
            spark, dumps_path, model_path, output_path, write_family="f1"
        ).differing_cells
        == 2
    )
    assert collect_sorted(read_model(spark, f"{output_path}/model")) == [
        (*cell, "store") for cell in cells
    ]
    quarantine_df = read_table(spark, f"{output_path}/model", modeling.QUARANTINE)
    assert collect_sorted(quarantine_df) == [(2, None, "not_json")]


def test_dump_body_allows_duplicate_keys_but_not_trailing_data(spark):
    duplicate_key_body = make_row_dump("prob").replace(
        '"timestamp": 1', '"timestamp": 1, "timestamp": 2'
    )
    bodies = [
        duplicate_key_body,
        make_row_dump("prob") + ',"end of body"',
        duplicate_key_body + ",1",
        duplicate_key_body[:-1],
    ]
    dumps_df = make_df(spark, "dump_id BIGINT, body STRING", enumerate(bodies))
    replies = [
        reply
        for _, reply in collect_sorted(row_dumps.build_replies_from_dumps(dumps_df))
    ]
    assert replies == ['[{"label":"b","probability":".5"}]', "[]", "[]", "[]"]
