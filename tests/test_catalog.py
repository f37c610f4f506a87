"""Readers and SQL tables preserve every count, regardless of which job wrote it."""

import shutil
from collections import Counter

import pytest

from phrasecast import files
from phrasecast.jobs import counting, modeling
from phrasecast.plans import upkeep
from phrasecast.scaling.sizes import SMALL_INPUT_SETTING
from phrasecast.sources import catalog, schemas
from phrasecast.sources.buckets import BUCKET_ROWS_SETTING
from phrasecast.sources.count_files import WIDE_COUNTS_MARKER, write_counts
from phrasecast.sources.counts import read_count_records, read_counts, open_count_table
from phrasecast.sources.models import read_model
from phrasecast.sources.tables import UnknownLayout, write_parquet
from tests.support import (
    timestamp_at,
    make_df,
    physical_plan,
    collect_sorted,
    write_table,
    write_text_files,
)

COUNTS_SCHEMA = "phrase STRING, cnt BIGINT"
WIDE_COUNT = 10**12 + 4


@pytest.fixture
def runs(spark, tmp_path):
    """Create one run with ``write_counts`` and one external run, each with a 13-digit count."""
    runs_dir = tmp_path / "it's 100% runs"
    write_counts(
        make_df(spark, COUNTS_SCHEMA, [("of the", WIDE_COUNT), ("of a", 7)]),
        str(runs_dir / "run_id=1"),
    )
    write_text_files(runs_dir / "run_id=2", a=f"of a\t1\nof no\t{WIDE_COUNT + 1}\n")
    return str(runs_dir)


def test_wide_counts_round_trip_through_parent_directory(spark, tmp_path, runs):
    assert collect_sorted(read_counts(spark, runs)) == [
        ("of a", 1),
        ("of a", 7),
        ("of the", WIDE_COUNT),
    ]
    rejected_df = (
        read_count_records(spark, runs).filter("cnt IS NULL").select("line", "status")
    )
    assert collect_sorted(rejected_df) == [(f"of no\t{WIDE_COUNT + 1}", "bad_count")]

    top_path, merged_path, model_path = (
        str(tmp_path / name) for name in ("top list.tsv", "merged", "model")
    )
    counting.export_top_phrases(spark, runs, top_path)
    assert counting.merge_count_files(spark, [runs], merged_path) == (3, 1)
    modeling.build_model(spark, runs, model_path, top_n=1)
    assert (tmp_path / "top list.tsv").read_text() == f"of the\t{WIDE_COUNT}\nof a\t8\n"
    for output_path in (top_path, merged_path):
        assert collect_sorted(read_counts(spark, output_path)) == [
            ("of a", 8),
            ("of the", WIDE_COUNT),
        ]
    assert collect_sorted(read_model(spark, model_path).select("word", "cnt")) == [
        ("the", WIDE_COUNT)
    ]


def test_count_width_limit_is_determined_per_file(spark, tmp_path, runs):
    mixed_dir = write_text_files(
        tmp_path / "all" / "mixed", foreign=f"no\t{WIDE_COUNT}\n"
    )
    shutil.copytree(f"{runs}/run_id=1", mixed_dir, dirs_exist_ok=True)
    write_text_files(tmp_path / "all" / "vouched for é", a=f"yes\t{WIDE_COUNT}\n")
    write_text_files(
        tmp_path / "all" / "vouched for é" / "below", a=f"no\t{WIDE_COUNT}\n"
    )
    (tmp_path / "all" / "vouched for é" / WIDE_COUNTS_MARKER).touch()
    expected = [("of a", 7), ("of the", WIDE_COUNT), ("yes", WIDE_COUNT)]
    assert collect_sorted(read_counts(spark, str(tmp_path / "all"))) == expected
    with catalog.temporary_counts_table(spark, str(tmp_path / "all")) as table_name:
        assert (
            collect_sorted(catalog.read_aggregated_counts(spark, table_name))
            == expected
        )


def test_run_partitioned_table_preserves_wide_counts_in_new_partitions(spark, runs):
    with catalog.temporary_counts_table(spark, runs, by_run=True) as table_name:
        initial_rows = [
            ("of a", 1, 2),
            ("of a", 7, 1),
            ("of no", None, 2),
            ("of the", WIDE_COUNT, 1),
        ]
        assert collect_sorted(spark.newSession().table(table_name)) == initial_rows
        write_counts(
            make_df(spark, COUNTS_SCHEMA, [("to", WIDE_COUNT)]), f"{runs}/run_id=3"
        )
        spark.sql(f"REPAIR TABLE {table_name}_lines")
        assert collect_sorted(spark.table(table_name)) == [
            *initial_rows,
            ("to", WIDE_COUNT, 3),
        ]


def test_declared_count_table_reflects_appends_and_compactions(
    spark, command, tmp_path
):
    path = str(tmp_path / "a store")
    other_session = spark.newSession()
    table = open_count_table(spark, path)
    table.append(0, make_df(spark, COUNTS_SCHEMA, [("a", WIDE_COUNT), ("", 0)]))
    command("declare-counts", "grown", path)
    for batch_id in range(1, 10):
        table.append(batch_id, make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
        if batch_id in (1, 7, 9):
            assert collect_sorted(other_session.table("grown")) == [
                ("", 0),
                ("a", WIDE_COUNT + batch_id),
            ]
    assert any("compacted" in file_path for file_path in table.read().inputFiles())

    uncommitted_path = f"{path}/shelf-000000/batch-00000010-0"
    write_parquet(
        make_df(spark, f"{COUNTS_SCHEMA}, batch BIGINT", [("a", 1, 10)]),
        uncommitted_path,
    )
    ranking_df = catalog.rank_counts_table(spark, "grown", k=1)
    assert [*map(tuple, ranking_df.collect())] == [
        (1, "a", WIDE_COUNT + 9, 2, WIDE_COUNT + 9)
    ]
    assert "ReusedExchange" in physical_plan(ranking_df)
    assert "GreaterThanOrEqual(batch" in physical_plan(spark.table("grown"))
    command("drop-counts", "grown")
    assert not other_session.catalog.tableExists("grown")
    assert collect_sorted(table.read()) == [("", 0), ("a", WIDE_COUNT + 9)]


def test_declared_count_table_reads_any_number_of_buckets(spark, configure, tmp_path):
    configure({SMALL_INPUT_SETTING: 0, BUCKET_ROWS_SETTING: 50})
    table_dir = tmp_path / "shelf-life"
    table = open_count_table(spark, str(table_dir))
    expected = Counter()

    def append_batch(batch_id, n_rows):
        counts = {f"p{i}": WIDE_COUNT + batch_id for i in range(n_rows)}
        table.append(batch_id, make_df(spark, COUNTS_SCHEMA, counts.items()))
        expected.update(counts)

    append_batch(0, 200)
    with catalog.temporary_counts_table(spark, str(table_dir)) as table_name:
        assert dict(collect_sorted(spark.table(table_name))) == expected
        for batch_id, n_rows in enumerate([10, 400, 0, 1, 1, 1, 1, 100], start=1):
            append_batch(batch_id, n_rows)
            if batch_id in (3, 8):
                assert (
                    dict(collect_sorted(spark.newSession().table(table_name)))
                    == expected
                )
    assert any(table_dir.glob("*/compacted-*/bucket_of_8=*")) and any(
        table_dir.glob("*/*/bucket_of_2=*")
    )


def test_retried_append_publishes_batch_after_interrupted_manifest_write(
    spark, tmp_path, monkeypatch
):
    table = open_count_table(spark, str(tmp_path))
    original_write = files.write_small_file
    batch_df = make_df(spark, COUNTS_SCHEMA, [("a", 1)])

    def interrupt_manifest_write(session, path, text):
        if text:
            raise KeyboardInterrupt
        original_write(session, path, text)

    table.append(0, batch_df)
    with catalog.temporary_counts_table(spark, str(tmp_path)) as table_name:
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(files, "write_small_file", interrupt_manifest_write)
            table.append(1, batch_df)
        assert collect_sorted(spark.table(table_name)) == [("a", 1)]
        assert not table.append(1, batch_df)
        assert collect_sorted(spark.table(table_name)) == [("a", 2)]


def test_catalog_rejects_unrelated_tables_and_invalid_sources(spark, tmp_path):
    spark.sql("CREATE VIEW unrelated AS SELECT 1 AS one")
    with pytest.raises(ValueError, match="not declared"):
        catalog.drop_counts_table(spark, "unrelated")
    with pytest.raises(ValueError, match="already"):
        catalog.declare_counts_table(spark, "unrelated", str(tmp_path))
    spark.sql("DROP VIEW unrelated")
    with pytest.raises(UnknownLayout):
        catalog.declare_counts_table(
            spark, "wrong", write_table(tmp_path / "x", COUNTS_SCHEMA, [])
        )
    with pytest.raises(FileNotFoundError):
        catalog.declare_counts_table(spark, "missing", str(tmp_path / "missing"))


def test_catalog_job_preserves_wide_sums(spark, tmp_path):
    lines = [
        (1, "vu\t999999999999"),
        (1, "vu\t5"),
        (2, "\t0"),
        (2, f"no\t{WIDE_COUNT}"),
        (3, None),
    ]
    rows_by_table = {
        "count_lines": [
            (run_id, line_no, line) for line_no, (run_id, line) in enumerate(lines)
        ],
        "corpus_lines": [(1, 0, None, None, timestamp_at(), "Vu, Vu,\tek")],
        "fresh_texts": [(1, None, "VU\rek")],
    }
    for table_name, rows in rows_by_table.items():
        write_table(
            tmp_path / "some" / f"{table_name}.parquet",
            schemas.SCHEMAS_BY_TABLE[table_name],
            rows,
        )
        write_table(
            tmp_path / "none" / f"{table_name}.parquet",
            schemas.SCHEMAS_BY_TABLE[table_name],
            [],
        )
    assert collect_sorted(upkeep.count_catalog_job(spark, str(tmp_path / "none"))) == []
    assert collect_sorted(upkeep.count_catalog_job(spark, str(tmp_path / "some"))) == [
        ("runs", 1, "vu", WIDE_COUNT, 2, WIDE_COUNT),
        ("runs", 2, "", 0, 2, WIDE_COUNT),
        ("store", 1, "vu", WIDE_COUNT + 1, 3, WIDE_COUNT + 2),
        ("store", 2, "ek", 1, 3, WIDE_COUNT + 2),
        ("store", 3, "", 0, 3, WIDE_COUNT + 2),
        ("words", 1, "Vu,", 2, 2, 3),
        ("words", 2, "ek", 1, 2, 3),
    ]
