"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phrasecast.scaling.hot_keys import ROWS_PER_TASK_SETTING
from phrasecast.scaling.joins import BROADCAST_SETTING, PREFILTER_SETTING
from phrasecast.scaling.sizes import SMALL_INPUT_SETTING
from phrasecast.sources import schemas
from phrasecast.sources.buckets import BUCKET_ROWS_SETTING

START = datetime(2025, 3, 3, tzinfo=UTC)

# Force tiny inputs through the large-input code paths: salting, slicing, bucketing, no broadcasts.
LARGE_INPUT_CONF = {
    SMALL_INPUT_SETTING: 0,
    ROWS_PER_TASK_SETTING: 4,
    BUCKET_ROWS_SETTING: 32,
    PREFILTER_SETTING: 0,
    BROADCAST_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def timestamp_at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from `START` (a Monday at midnight UTC)."""
    return START + timedelta(**offset)


def sample_dir(scale: str = "sf0.001") -> str:
    """Return the path of the sample dataset for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def make_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "line STRING", [(line,) for line in lines])


def collect_sorted(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as tuples, sorting on floats last so rounding errors do not affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        non_float_keys = [
            (value is None, str(value)) for value in row if not isinstance(value, float)
        ]
        return non_float_keys, [value for value in row if isinstance(value, float)]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats to nine significant digits."""

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = collect_sorted(actual)
    expected_rows = sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(values_match, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(expected_rows)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over a dataset's tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in schemas.SCHEMAS_BY_TABLE:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that `df` has the same column names, types and rows as the reference SQL result."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_sorted(expected))


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text; after an action, this is the final adaptive plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def total_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by all jobs so far."""
    spark_context = spark.sparkContext._jsc.sc()
    spark_context.listenerBus().waitUntilEmpty()
    return spark_context.statusStore().executorSummary("driver").totalShuffleWrite()


def write_text_files(output_dir: Path, **files: str) -> str:
    """Write text files to `output_dir`, preserving line endings exactly."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, text in files.items():
        (output_dir / f"{name}.txt").write_bytes(text.encode())
    return str(output_dir)


def write_table(path: Path, schema: str, rows: Iterable[tuple]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)
    return str(path)


def read_part_files(output_dir: Path) -> list[list[str]]:
    """Return the lines of each Spark part file in `output_dir`, ordered by file name."""
    return [
        part.read_bytes().decode().split("\n")[:-1]
        for part in sorted(output_dir.glob("part-*"))
    ]
