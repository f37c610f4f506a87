import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from phrasecast import files
from phrasecast.sources.batch_tables import BatchTable, replacing, summing
from phrasecast.sources.tables import publish_table, read_table
from tests.support import make_df, collect_sorted, write_table

COUNTS_SCHEMA = "key STRING, cnt BIGINT"


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error when evaluated."""
    key = F.when(F.col("id") < 99, "fine").otherwise(F.raise_error(F.lit("stopped")))
    return spark.range(100).select(key.alias("key"), F.col("id").alias("cnt"))


def test_publish_replaces_table_atomically(spark, tmp_path, failing):
    path = str(tmp_path / "table")
    publish_table(make_df(spark, COUNTS_SCHEMA, [("old", 1)]), path)
    with pytest.raises(SparkRuntimeException):
        publish_table(
            make_df(spark, COUNTS_SCHEMA, [("lost", 2)]),
            path,
            side_tables={"side": failing},
        )
    old_version_df = read_table(spark, path)
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1

    publish_table(make_df(spark, COUNTS_SCHEMA, [("new", 3)]), path)
    assert collect_sorted(read_table(spark, path)) == [("new", 3)]
    assert collect_sorted(old_version_df) == [("old", 1)]


def test_failed_first_publish_leaves_no_readable_table(spark, tmp_path, failing):
    with pytest.raises(SparkRuntimeException):
        publish_table(failing, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))


def test_publish_rejects_directory_with_unmanaged_files(spark, tmp_path):
    write_table(tmp_path / "data.parquet", COUNTS_SCHEMA, [("a", 1)])
    with pytest.raises(FileExistsError):
        publish_table(make_df(spark, COUNTS_SCHEMA, []), str(tmp_path))
    assert collect_sorted(read_table(spark, str(tmp_path))) == [("a", 1)]


def test_sorted_table_files_have_disjoint_key_ranges(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    publish_table(
        spark.range(1000).select(F.xxhash64("id").alias("key")), str(tmp_path), ["key"]
    )
    grouped_by_file = read_table(spark, str(tmp_path)).groupBy("_metadata.file_name")
    key_ranges = sorted(
        row[1:] for row in grouped_by_file.agg(F.min("key"), F.max("key")).collect()
    )
    assert len(key_ranges) == 8
    assert all(
        previous[1] < current[0]
        for previous, current in zip(key_ranges, key_ranges[1:])
    )


def test_failed_append_can_be_retried(spark, tmp_path, failing):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, summing("key"))
    with pytest.raises(SparkRuntimeException):
        table.append(0, failing)
    assert collect_sorted(table.read()) == []
    assert table.append(0, make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    assert collect_sorted(table.read()) == [("a", 1)]


def test_append_rejects_decreasing_batch_id(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    table.append(5, make_df(spark, COUNTS_SCHEMA, []))
    with pytest.raises(ValueError, match="batch 4"):
        table.append(4, make_df(spark, COUNTS_SCHEMA, [("a", 1)]))


@pytest.mark.parametrize(
    "merge, expected",
    [(summing, [("all", 55), ("first", 7)]), (replacing, [("all", 10), ("first", 7)])],
)
def test_compaction_preserves_table_contents(spark, tmp_path, merge, expected):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA, merge("key"))
    table.append(0, make_df(spark, COUNTS_SCHEMA, [("first", 7)]))
    for batch_id in [*range(1, 11), 3]:
        table.append(batch_id, make_df(spark, COUNTS_SCHEMA, [("all", batch_id)]))
    assert collect_sorted(table.read()) == expected
    assert table.unmerged().count() == 5


def test_append_lists_only_recent_batches_and_compacts_old_ones(
    spark, tmp_path, monkeypatch
):
    table = BatchTable(spark, str(tmp_path), COUNTS_SCHEMA)
    batch_ids = [0, 1, 2, 300, 600, 601]
    for batch_id in batch_ids[:-1]:
        table.append(batch_id, make_df(spark, COUNTS_SCHEMA, [("a", batch_id)]))
    listed_dirs = []
    original_child_names = files.child_names
    monkeypatch.setattr(
        files,
        "child_names",
        lambda session, path: listed_dirs.append(path)
        or original_child_names(session, path),
    )
    table.append(601, make_df(spark, COUNTS_SCHEMA, [("a", 601)]))
    assert listed_dirs and not any(
        "shelf-000000" in directory for directory in listed_dirs
    )
    assert collect_sorted(table.read()) == [("a", batch_id) for batch_id in batch_ids]
    assert not any("shelf-000000/batch" in path for path in table.read().inputFiles())
