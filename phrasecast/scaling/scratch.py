"""Intermediate tables written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from phrasecast.files import get_fs_and_path
from phrasecast.scaling.sizes import is_local, is_small

COMPACT_CODEC = "zstd"
"""Compression codec for tables that contain every phrase of a corpus."""

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_paths: ContextVar[list[str] | None] = ContextVar("made_in_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="phrasecast-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder under the shared folder and return its path."""
    folder = f"{get_shared_folder(spark).rstrip('/')}/phrasecast-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if (created_folders := _scoped_paths.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the scratch folders created within the block.

    DataFrames built in the block may read from those folders, so write them out before it ends.
    """
    created_folders: list[str] = []
    token = _scoped_paths.set(created_folders)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for folder in created_folders:
            fs, hadoop_path = get_fs_and_path(spark, folder)
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and return a DataFrame that reads it back.

    This truncates the lineage and gives Spark accurate size statistics for planning later joins.
    """
    return materialize_in_folder(
        df, create_scratch_folder(df.sparkSession), compression
    )


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute``, then delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        return materialize_in_folder(compute(), folder)


def materialize_in_folder(
    df: DataFrame, folder: str, compression: str | None = None
) -> DataFrame:
    """Materialize ``df`` in an existing scratch folder, which may belong to an outer scope.

    The written table makes the upstream shuffle files redundant, so Spark can free them immediately.
    """
    spark = df.sparkSession
    with freeing_shuffles(spark):
        writer = (
            df.write.option("compression", compression) if compression else df.write
        )
        writer.parquet(f"{folder}/rows")
    return spark.read.schema(df.schema).parquet(f"{folder}/rows")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup as soon as each write in the block completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for repeated reads, unless its input is small."""
    return df if is_small(df) else materialize(df)
