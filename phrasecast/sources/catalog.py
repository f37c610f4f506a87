"""Register the output of any counting job as a SQL table, without copying the data.

The tables are persistent, so any session that shares the catalog can query them by name without
depending on this library.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from phrasecast import files
from phrasecast.defaults import TOP_PHRASES, require_int
from phrasecast.sources.batch_tables import find_table
from phrasecast.sources.count_files import (
    PHRASE_FIELD,
    count_value_by_file_sql,
    sql_string_literal,
)
from phrasecast.sources.counts import MANIFEST_PATH, PHRASE_COUNTS, find_count_files

_DESCRIPTION = "Counts by phrase, read in place"


def declare_counts_table(
    spark: SparkSession, name: str, counts: str, by_run: bool = False
) -> None:
    """Create the view ``name (phrase, cnt)`` over count files or an incremental count table.

    For phrase or word count files, the view has one row per line of every file under the folder,
    and ``cnt`` is null for lines without a valid count. The raw lines are exposed as the external
    table ``<name>_lines``. With ``by_run``, the folder holds one ``run_id=N`` subfolder per run
    and ``run_id`` becomes a partition column; ``REPAIR TABLE <name>_lines`` picks up later runs.

    For a count table, the view has one row per phrase, and each query sees all committed batches.
    """
    _validate_table_name(name)
    if not files.exists(spark, counts):
        raise FileNotFoundError(f"no counts at {counts}")
    if spark.catalog.tableExists(name):
        raise ValueError(f"there is a table {name} already")
    table_path = find_table(spark, counts, PHRASE_COUNTS)
    if table_path and by_run:
        raise ValueError(f"the count table at {counts} keeps no runs apart")
    query = (
        _build_count_table_query(spark, table_path)
        if table_path
        else _create_lines_table(spark, name, counts, by_run)
    )
    spark.sql(
        f"CREATE VIEW {name} COMMENT {sql_string_literal(_DESCRIPTION)} AS {query}"
    )


def drop_counts_table(spark: SparkSession, name: str) -> None:
    """Drop a counts table from the catalog without deleting its data files."""
    _validate_table_name(name)
    catalog = spark.catalog
    lines_table = f"{name}_lines"
    has_lines_table = (
        catalog.tableExists(lines_table)
        and catalog.getTable(lines_table).tableType == "EXTERNAL"
    )
    if not has_lines_table and catalog.getTable(name).description != _DESCRIPTION:
        raise ValueError(f"{name} was not declared over counts")
    spark.sql(f"DROP VIEW IF EXISTS {name}")
    if has_lines_table:
        spark.sql(f"DROP TABLE {lines_table}")


@contextmanager
def temporary_counts_table(
    spark: SparkSession, counts: str, by_run: bool = False
) -> Iterator[str]:
    """Register a counts table under a unique name, yield the name, and drop the table on exit."""
    name = f"phrase_counts_{uuid.uuid4().hex}"
    declare_counts_table(spark, name, counts, by_run)
    try:
        yield name
    finally:
        drop_counts_table(spark, name)


def read_aggregated_counts(spark: SparkSession, name: str) -> DataFrame:
    """Read a counts table and sum its non-null ``cnt`` values by ``phrase``."""
    _validate_table_name(name)
    from_valid_rows = f"FROM {name} WHERE cnt IS NOT NULL"
    return spark.sql(
        f"SELECT phrase, sum(cnt) AS cnt {from_valid_rows} GROUP BY phrase"
    )


def rank_counts_table(
    spark: SparkSession, name: str, k: int = TOP_PHRASES
) -> DataFrame:
    """Return the top ``k`` phrases with the table-wide totals ``phrases`` and ``total_cnt``.

    The table is scanned once, because the ranking and the totals reuse the aggregation's shuffle.
    """
    require_int("k", k, minimum=1)
    query = """
        SELECT bigint(row_number() OVER (ORDER BY cnt DESC, phrase)) AS rank, phrase, cnt, whole.*
        FROM (SELECT *, (SELECT struct(count(*) AS phrases, sum(cnt) AS total_cnt) FROM {sums})
                        AS whole
              FROM {sums} ORDER BY cnt DESC, phrase LIMIT {k})"""
    return spark.sql(query, sums=read_aggregated_counts(spark, name), k=k)


def _create_lines_table(
    spark: SparkSession, name: str, counts: str, by_run: bool
) -> str:
    """Create the external table of raw lines and return the query that parses it."""
    folder, input_files = find_count_files(spark, counts)
    layout = (
        "PARTITIONED BY (run_id BIGINT)"
        if by_run
        else "OPTIONS (recursiveFileLookup true)"
    )
    location = sql_string_literal(_qualify_path(spark, folder))
    spark.sql(
        f"CREATE TABLE {name}_lines (line STRING) USING text {layout} LOCATION {location}"
    )
    if by_run:
        spark.catalog.recoverPartitions(f"{name}_lines")
    count_sql = count_value_by_file_sql(spark, input_files, "_metadata.file_path")
    columns = f"{PHRASE_FIELD} AS phrase, {count_sql} AS cnt" + (
        ", run_id" if by_run else ""
    )
    return f"SELECT {columns} FROM {name}_lines"


def _build_count_table_query(spark: SparkSession, table_path: str) -> str:
    """Build a query that sums counts over the folders in a count table's latest manifest.

    The query reads paths directly, because each session would cache an external table's file
    listing. Folders superseded by compaction are skipped using ``batch`` column statistics. Large
    folders are bucketed, so a file's folder is the path segment right below its shelf folder,
    which is not necessarily its parent.
    """
    folder_glob = _qualify_path(spark, table_path).replace("`", "``") + "/shelf-*/*"
    return f"""
        WITH contents AS (SELECT split(max(value), ' ') AS entries FROM text.`{folder_glob}/{MANIFEST_PATH}`)
        SELECT phrase, sum(cnt) AS cnt FROM parquet.`{folder_glob}` WITH (recursiveFileLookup = true)
        WHERE batch >= (SELECT bigint(entries[1]) FROM contents)
          AND split_part(substring_index(_metadata.file_path, '/shelf-', -1), '/', 2)
              IN (SELECT explode(entries) FROM contents)
        GROUP BY phrase"""


def _qualify_path(spark: SparkSession, path: str) -> str:
    file_system, hadoop_path = files.get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def _validate_table_name(name: str) -> None:
    if not re.fullmatch(r"\w+(\.\w+)*", name, re.ASCII):
        raise ValueError(f"not a table name: {name!r}")
