"""Versioned tables with atomic commits on plain Parquet.

A table is a directory of numbered versions. Each write goes to its own subdirectory and becomes
visible only once its ``_SUCCESS`` marker exists, so an interrupted job leaves the previous version
current and no rename or delete is needed. Cleanup of old versions is left to the storage retention
policy. A table supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from phrasecast import files
from phrasecast.scaling.scratch import COMPACT_CODEC, freeing_shuffles

MAIN_PART = "rows"
LOADS = "loads"
"""Subdirectory of a model version that holds its incrementally loaded cells."""
LOAD_REPORTS = "load_reports"
"""Versioned table within a model version that holds the side tables of its incremental loads."""
BUCKET_COLUMN = "bucket_of_"
"""Partition column prefix for a bucketed part. The bucket count is appended to form the name."""
SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


class UnknownLayout(ValueError):
    """Raised when a path does not have the storage layout that a job expects."""


class Version(NamedTuple):
    """A committed table version."""

    number: int
    folder: str


def iter_committed_versions(
    spark: SparkSession, path: str, kind: str = "version"
) -> Iterator[Version]:
    """Yield the committed versions of the given kind, newest first, one per version number."""
    attempts = [
        Version(int(match[1]), f"{path}/{name}")
        for name in files.child_names(spark, path)
        if (match := re.fullmatch(rf"{kind}-(\d+)-[0-9a-f]+", name))
    ]
    last_number = None
    for attempt in sorted(attempts, reverse=True):
        if attempt.number != last_number and files.exists(
            spark, f"{attempt.folder}/_SUCCESS"
        ):
            last_number = attempt.number
            yield attempt


def get_current_version(
    spark: SparkSession, path: str, kind: str = "version"
) -> Version | None:
    """Return the latest committed version, or ``None`` if there is none."""
    return next(iter_committed_versions(spark, path, kind), None)


def commit(
    spark: SparkSession,
    path: str,
    kind: str,
    version_number: int,
    write_fn: Callable[[str], None],
) -> Version:
    """Call ``write_fn`` on a new subdirectory, then commit it with a ``_SUCCESS`` marker."""
    folder = f"{path}/{kind}-{version_number:08d}-{uuid.uuid4().hex[:12]}"
    write_fn(folder)
    if not files.exists(spark, f"{folder}/_SUCCESS"):
        files.write_small_file(spark, f"{folder}/_SUCCESS", "")
    return Version(version_number, folder)


def publish(
    spark: SparkSession, path: str, write_fn: Callable[[str], None], after: int = 0
) -> Version:
    """Call ``write_fn`` on a new directory and commit it as the table's next version.

    The new version number is one more than the greater of the current version and ``after``.
    """
    if has_unversioned_files(spark, path):
        raise FileExistsError(f"{path} holds files that are not versions of a table")
    current = get_current_version(spark, path)
    return commit(
        spark,
        path,
        "version",
        max(current.number if current else 0, after) + 1,
        write_fn,
    )


def write_parquet(
    rows: DataFrame,
    folder: str,
    sort_by: Sequence[str] = (),
    folder_per: Sequence[str] = (),
    compression: str | None = None,
    front_coded: bool = False,
) -> None:
    """Write one part of a version as Parquet, without its own ``_SUCCESS`` marker.

    ``sort_by`` gives the files disjoint key ranges, so lookups can skip files using min/max
    statistics. Sorting by the full key lets a skewed leading column span several files.
    ``folder_per`` lists the partition columns. ``front_coded`` enables delta encoding of strings,
    which works well on sorted values.
    """
    if sort_cols := [*folder_per, *sort_by]:
        rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    writer = rows.write.option(SUCCESS_MARKER_OPTION, False)
    if compression:
        writer = writer.option("compression", compression)
    if front_coded:
        writer = writer.option("parquet.writer.version", "v2")
    writer.partitionBy(list(folder_per)).parquet(folder)


def publish_table(
    rows: DataFrame,
    path: str,
    sort_by: Sequence[str] = (),
    side_tables: Mapping[str, DataFrame] | None = None,
) -> Version:
    """Atomically overwrite a table together with its side tables, such as a quarantine table."""

    def write_version(folder: str) -> None:
        write_parquet(rows, f"{folder}/{MAIN_PART}", sort_by)
        write_side_tables(side_tables, folder)

    return publish(rows.sparkSession, path, write_version)


def publish_in_chunks(chunks: Sequence[DataFrame], path: str) -> Version:
    """Overwrite a large table, keeping only one chunk's shuffle files on disk at a time."""
    spark = chunks[0].sparkSession

    def write_version(folder: str) -> None:
        with freeing_shuffles(spark):
            for chunk in chunks:
                writer = chunk.write.option(SUCCESS_MARKER_OPTION, False).mode("append")
                writer.parquet(f"{folder}/{MAIN_PART}", compression=COMPACT_CODEC)

    return publish(spark, path, write_version)


def write_side_tables(side_tables: Mapping[str, DataFrame] | None, folder: str) -> None:
    """Write each side table to a subdirectory of ``folder`` named after it."""
    for name, side_table in (side_tables or {}).items():
        write_parquet(side_table, f"{folder}/{name}")


def read_table(
    spark: SparkSession, path: str, part: str = MAIN_PART, schema: str | None = None
) -> DataFrame:
    """Read the main part or a side table of the current version, or unversioned Parquet as is.

    For a model with incremental loads, side tables come from the latest load, and the main part
    must be read with ``read_model``.
    """
    reader = spark.read.schema(schema) if schema else spark.read
    if part == MAIN_PART and has_unversioned_files(spark, path):
        return reader.parquet(path)
    current = get_current_version(spark, path)
    if current is None:
        raise FileNotFoundError(f"no finished table at {path}")
    if files.exists(spark, f"{current.folder}/{LOADS}"):
        if part == MAIN_PART:
            raise UnknownLayout(
                f"{path} is a model with later loads; read it with read_model"
            )
        current = (
            get_current_version(spark, f"{current.folder}/{LOAD_REPORTS}") or current
        )
    df = reader.parquet(f"{current.folder}/{part}")
    return df.drop(*[name for name in df.columns if name.startswith(BUCKET_COLUMN)])


def has_unversioned_files(spark: SparkSession, path: str) -> bool:
    """Return whether a path contains anything other than table versions and hidden files."""
    return any(
        not n.startswith(("version-", "_", ".")) for n in files.child_names(spark, path)
    )


def is_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether a path is a Parquet file or directory, based on one file's magic bytes."""
    input_files = (
        spark.read.text(path).inputFiles() if files.exists(spark, path) else []
    )
    return bool(input_files) and files.starts_with(spark, input_files[0], b"PAR1\x15")
