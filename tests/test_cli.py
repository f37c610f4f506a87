import json
import subprocess
import sys
from pathlib import Path

import pytest

from phrasecast import cli
from phrasecast.plans import named_queries
from phrasecast.session import configure_shuffle_partitions
from phrasecast.sources import schemas
from phrasecast.streaming.models import open_mirrored_cells_table
from tests.support import (
    timestamp_at,
    collect_sorted,
    sample_dir,
    write_table,
    write_text_files,
)


def test_end_to_end_from_text_files_to_suggestions(command, tmp_path):
    corpus_dir = write_text_files(tmp_path / "corpus", a="to be\nto be\nto be\nto go\n")
    command("count-phrases", corpus_dir, tmp_path / "counts", "--max-words", 2)
    command(
        "build-model",
        tmp_path / "counts",
        tmp_path / "model",
        "--threshold",
        0,
        "--top-n",
        1,
    )
    reply = command("suggest", tmp_path / "model", " TO")
    assert reply == '[{"label":"be","probability":"0.75"}]\n'
    assert command("suggest", tmp_path / "model", "be") == "[]\n"


def test_builds_model_from_text_column(command, tmp_path):
    table_path = write_table(
        tmp_path / "posts", "body STRING", [("to be\nto",), (None,)] * 3
    )
    command("model-from-table", table_path, "body", tmp_path / "model")
    assert (
        command("suggest", tmp_path / "model", "to")
        == '[{"label":"be","probability":"1.0"}]\n'
    )
    assert command("suggest", tmp_path / "model", "be") == "[]\n"


def test_reports_are_printed_as_json(command, tmp_path):
    corpus_dir = write_text_files(tmp_path / "corpus", a="A b a")
    skip_dir = write_text_files(tmp_path / "skip", a="a")
    options = ["--no-case-sensitive", "--skip-files", skip_dir]
    stdout = command("count-words", corpus_dir, tmp_path / "out", *options)
    assert json.loads(stdout) == {"input_words": 1}


def test_stream_command_processes_input_directory(spark, command, tmp_path):
    cells = [("a", "b", 1.0, timestamp_at())]
    write_table(tmp_path / "inbox" / "1.parquet", schemas.MODEL_CELLS, cells)
    command("stream-cells", tmp_path / "inbox", tmp_path / "out")
    assert (
        collect_sorted(open_mirrored_cells_table(spark, str(tmp_path / "out")).read())
        == cells
    )


def test_option_types_are_validated(command):
    with pytest.raises(SystemExit):
        command("build-model", "counts", "model", "--top-n", "2.5")


def test_explicit_shuffle_partitions_setting_is_preserved(spark):
    configure_shuffle_partitions(spark, sample_dir())
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_failed_command_exits_with_nonzero_status(tmp_path):
    corpus_dir = write_text_files(tmp_path, a="text")
    result = subprocess.run(
        [sys.executable, "-m", "phrasecast", "count-phrases", corpus_dir, corpus_dir],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode != 0
    assert "output already exists" in result.stderr


def test_every_command_and_query_is_documented():
    repo_root = Path(cli.__file__).parents[1]
    for doc_path, names in [
        ("README.md", cli.COMMANDS),
        ("docs/queries.md", named_queries()),
    ]:
        text = (repo_root / doc_path).read_text()
        assert [name for name in names if f"`{name}`" not in text] == []
