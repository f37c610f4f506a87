"""Read and write next-word models, bucketed by prefix.

Every stored model has at least the columns ``prefix``, ``word``, ``probability`` and
``written_at``. The readers accept a published model, the output of a stream that maintains one, or
plain Parquet files of cell versions. Any other layout raises ``UnknownLayout``.

A published model is a full snapshot plus the incremental loads appended to it. A load writes only
its own cells, and a lookup reads only the buckets of the requested prefixes.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, TimestampType

from phrasecast import files
from phrasecast.operators.cells import CELL_KEY, live_model
from phrasecast.scaling.joins import filter_by_keys
from phrasecast.sources import schemas
from phrasecast.sources.batch_tables import BatchTable, find_table, replacing
from phrasecast.sources.buckets import read_buckets, stored_schema, write_buckets
from phrasecast.sources.tables import (
    LOAD_REPORTS,
    LOADS,
    MAIN_PART,
    UnknownLayout,
    Version,
    get_current_version,
    has_unversioned_files,
    is_parquet,
    publish,
    read_table,
    write_parquet,
    write_side_tables,
)

MODEL_COLUMNS = (*CELL_KEY, "probability", "written_at")

# A multi-bucket version stores its max written_at in this file, so loads need not scan for it.
_LATEST_WRITE_FILE = "_latest_write"

_FOLDER_MODELS_SCHEMA = (
    "folder STRING, prefix STRING, word STRING, cnt BIGINT, total BIGINT, probability DOUBLE, "
    "rank BIGINT, shelf STRING"
)


class StoredModel(NamedTuple):
    """A point-in-time view of a stored model."""

    live: DataFrame
    """The current row for each prefix and word."""
    cells: DataFrame
    """The current rows plus any older versions still in storage."""
    version: int | None
    """The latest version, load or batch number; None for plain Parquet files."""


def write_model(
    model: DataFrame, path: str, side_tables: Mapping[str, DataFrame] | None = None
) -> None:
    """Replace the entire stored model, including its incremental loads.

    If the ``written_at`` column is missing, it is set to the current timestamp.
    """
    if "written_at" not in model.columns:
        model = model.withColumn("written_at", F.current_timestamp())
    require_columns(model.columns, MODEL_COLUMNS, path)

    def write(folder: str) -> None:
        _write_version(model, folder)
        write_side_tables(side_tables, folder)

    publish(
        model.sparkSession,
        path,
        write,
        after=get_published_version_number(model.sparkSession, path),
    )


def append_load(
    cells: DataFrame,
    path: str,
    side_tables: Mapping[str, DataFrame] | None = None,
    onto: DataFrame | None = None,
) -> None:
    """Atomically append cells to a published model without rewriting its files.

    The cells must be newer than all existing ones. If a base model is given as ``onto``, it is
    published together with the load as the next full version instead.
    """
    spark = cells.sparkSession
    last_version = get_published_version_number(spark, path)

    def write_load(version_folder: str) -> None:
        def write(report_folder: str) -> None:
            write_side_tables(side_tables, report_folder)
            _open_loads_table(spark, version_folder).append(last_version + 1, cells)

        publish(spark, f"{version_folder}/{LOAD_REPORTS}", write)

    def write_snapshot_and_load(version_folder: str) -> None:
        _write_version(onto.select(*MODEL_COLUMNS), version_folder)
        write_load(version_folder)

    if onto is not None:
        publish(spark, path, write_snapshot_and_load, after=last_version)
    elif current := get_current_version(spark, path):
        write_load(current.folder)
    else:
        raise UnknownLayout(
            f"{path} is no published model, so a load needs another output"
        )


def get_published_version_number(spark: SparkSession, path: str) -> int:
    """Return a published model's latest version or load number, or 0 if there is none."""
    version = get_current_version(spark, path)
    return (
        (_open_loads_table(spark, version.folder).last_number() or version.number)
        if version
        else 0
    )


def get_latest_write_micros(spark: SparkSession, path: str) -> int | None:
    """Return a stored model's latest ``written_at`` in microseconds, or None if it is empty.

    For a published model, this scans only the loads, or at most one bucket if there are none.
    """
    if version := get_current_version(spark, path):
        loads = _open_loads_table(spark, version.folder)
        metadata_path = f"{version.folder}/{_LATEST_WRITE_FILE}"
        if loads.last_number() is not None:
            for read in (
                loads.last_batch,
                loads.unmerged,
            ):  # the last load may be empty
                if (latest := _max_written_at_micros(read())) is not None:
                    return latest
        if files.exists(spark, metadata_path):
            return json.loads(files.read_small_file(spark, metadata_path))
    return _max_written_at_micros(read_cells(spark, path))


def open_cell_table(spark: SparkSession, path: str) -> BatchTable:
    """Open a model table in which each batch upserts cells."""
    return BatchTable(
        spark, path, schemas.MODEL_CELLS, live_model, CELL_KEY, "model-cells"
    )


def open_cell_history_table(spark: SparkSession, path: str) -> BatchTable:
    """Like ``open_cell_table``, but compaction keeps every version for point-in-time reads."""
    return replace(open_cell_table(spark, path), merge=lambda versions: versions)


def open_prefix_table(spark: SparkSession, path: str) -> BatchTable:
    """Open a model table in which each batch replaces all rows of the prefixes it contains."""
    schema = f"{schemas.MODEL_CELLS}, cnt BIGINT, rank BIGINT"
    return BatchTable(
        spark, path, schema, replacing("prefix"), CELL_KEY, "model-prefixes"
    )


def open_model(
    spark: SparkSession, path: str, prefixes: DataFrame | None = None
) -> StoredModel:
    """Open the current state of a stored model in any supported layout.

    ``prefixes``, a DataFrame with the single column ``prefix``, filters the model to those prefixes
    and prunes all other buckets. Plain files are not bucketed and are filtered during the scan.
    """
    if version := get_current_version(spark, path):
        return _open_published(spark, version, prefixes)
    if table_path := find_table(spark, path, "model-cells"):
        table = open_cell_table(spark, table_path)
        cells = table.unmerged(prefixes).drop("batch")
        return StoredModel(live_model(cells), cells, table.last_number())
    if table_path := find_table(spark, path, "model-prefixes"):
        table = open_prefix_table(spark, table_path)
        rows = table.read(prefixes)
        return StoredModel(rows, rows, table.last_number())
    if not has_unversioned_files(spark, path):
        raise FileNotFoundError(f"no finished model at {path}")
    if not is_parquet(spark, path):
        raise UnknownLayout(f"{path} holds no model")
    history = spark.read.schema(
        _model_schema(spark.read.parquet(path).schema, path)
    ).parquet(path)
    history = history if prefixes is None else filter_by_keys(history, prefixes)
    return StoredModel(live_model(history), history, None)


def read_model(
    spark: SparkSession, path: str, prefixes: DataFrame | None = None
) -> DataFrame:
    """Read the current row for each prefix and word, optionally filtered to ``prefixes``."""
    return open_model(spark, path, prefixes).live


def read_cells(
    spark: SparkSession, path: str, prefixes: DataFrame | None = None
) -> DataFrame:
    """Read all stored cell versions, optionally filtered to ``prefixes``."""
    return open_model(spark, path, prefixes).cells


def require_columns(columns: Sequence[str], required: Sequence[str], path: str) -> None:
    """Raise ``UnknownLayout`` for missing required columns, which would otherwise read as null."""
    if missing := [name for name in required if name not in columns]:
        raise UnknownLayout(f"the model at {path} has no {' or '.join(missing)}")


def _write_version(cells: DataFrame, version_folder: str) -> None:
    spark = cells.sparkSession
    folder = f"{version_folder}/{MAIN_PART}"
    if write_buckets(cells, folder, CELL_KEY) > 1:
        latest = _max_written_at_micros(
            read_buckets(spark, [folder], "written_at TIMESTAMP")
        )
        files.write_small_file(
            spark, f"{version_folder}/{_LATEST_WRITE_FILE}", json.dumps(latest)
        )


def _max_written_at_micros(cells: DataFrame) -> int | None:
    return cells.agg(F.max(F.unix_micros("written_at"))).first()[0]


def _open_loads_table(spark: SparkSession, version_folder: str) -> BatchTable:
    return open_cell_table(spark, f"{version_folder}/{LOADS}")


def _open_published(
    spark: SparkSession, version: Version, prefixes: DataFrame | None
) -> StoredModel:
    folder = f"{version.folder}/{MAIN_PART}"
    loads = _open_loads_table(spark, version.folder)
    if not files.exists(spark, folder):
        raise UnknownLayout(f"{version.folder} holds no model")
    snapshot = read_buckets(
        spark, [folder], _model_schema(stored_schema(folder), folder), prefixes
    )
    if (last_load := loads.last_number()) is None:
        return StoredModel(snapshot, snapshot, version.number)
    cells = snapshot.select(*MODEL_COLUMNS).union(
        loads.unmerged(prefixes).drop("batch")
    )
    return StoredModel(live_model(cells), cells, last_load)


def _model_schema(file_schema: StructType, path: str) -> str:
    """Return a model's read schema as DDL. Timestamps are UTC, even if stored without a zone."""
    require_columns(file_schema.names, MODEL_COLUMNS, path)
    written_at = StructField("written_at", TimestampType())
    return StructType(
        [
            written_at if field.name == written_at.name else field
            for field in file_schema
        ]
    ).toDDL()


def write_folder_models(models: DataFrame, path: str) -> None:
    """Write one model per corpus ``folder``, each in its own partition."""
    keyed_df = models.withColumn("shelf", _folder_partition_value(F.col("folder")))

    def write(version_folder: str) -> None:
        write_parquet(
            keyed_df,
            f"{version_folder}/{MAIN_PART}",
            ["prefix", "word"],
            folder_per=["shelf"],
        )

    publish(models.sparkSession, path, write)


def read_folder_models(spark: SparkSession, path: str) -> DataFrame:
    """Read the models of all corpus folders."""
    return read_table(spark, path, schema=_FOLDER_MODELS_SCHEMA).drop("shelf")


def read_folder_model(spark: SparkSession, path: str, folder: str | None) -> DataFrame:
    """Read the model of one corpus folder, pruning all other partitions."""
    name = F.lit(folder).cast("string")
    matches_folder = (F.col("shelf") == _folder_partition_value(name)) & F.col(
        "folder"
    ).eqNullSafe(name)
    return (
        read_table(spark, path, schema=_FOLDER_MODELS_SCHEMA)
        .filter(matches_folder)
        .drop("shelf", "folder")
    )


def _folder_partition_value(folder: Column) -> Column:
    """Encode a folder name as a partition value. Spark's own encoding conflates empty and null."""
    sanitized = F.left(F.regexp_replace(folder, "[^A-Za-z0-9_]+", "_"), F.lit(64))
    return F.concat_ws("-", sanitized, F.hex(F.xxhash64(folder)))
