"""Batch-appended tables for streams and incremental loads."""

import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasecast import files
from phrasecast.defaults import require_int
from phrasecast.scaling.scratch import COMPACT_CODEC, freeing_shuffles
from phrasecast.sources.buckets import read_buckets, write_buckets
from phrasecast.sources.tables import (
    Version,
    commit,
    iter_committed_versions,
    write_parquet,
)

Merge = Callable[[DataFrame], DataFrame]

_MIN_BATCHES_TO_COMPACT = 8
_MAX_UNCOMPACTED_BATCHES = 256
# Batches are grouped by number into subfolders ("shelves"), so an append lists only recent ones.
_BATCHES_PER_SHELF = 256


@dataclass(frozen=True)
class BatchTable:
    """A merge-on-read table that applies ``merge`` to all batches written so far.

    An append writes only the new batch and is idempotent per batch number, so retries are safe.
    Once the uncompacted batches outgrow the last compacted snapshot, they are compacted into a new
    one, so maintenance cost scales with the input rather than the table size. Without ``merge``,
    the table is the union of its batches, and each full shelf folder is compacted once.

    ``merge`` receives the batch number in the ``batch`` column. Files are sorted by ``sort_by`` and
    bucketed by its first column. ``content`` is the content type that ``find_table`` looks up.
    If ``bucket_batches`` is false, batches are written without repartitioning and their rows are
    bucketed only during compaction.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Merge | None = None
    sort_by: Sequence[str] = ()
    content: str | None = None
    bucket_batches: bool = True

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Write a batch unless it is already committed, and return whether it was written."""
        require_int("batch", batch_id, minimum=0)
        committed = self._stored("batch")
        same_or_newer = [
            version.number
            for version in takewhile(lambda v: v.number >= batch_id, committed)
        ]
        if batch_id in same_or_newer:
            return False
        if same_or_newer:
            raise ValueError(
                f"batch {batch_id} comes after batch {same_or_newer[0]} of {self.path}"
            )
        if self.content and not files.exists(
            self.spark, _marker_path(self.path, self.content)
        ):
            files.write_small_file(
                self.spark, _marker_path(self.path, self.content), ""
            )
        self._write("batch", batch_id, rows)
        if not self.merge:
            self._pack_last_full_shelf()
        elif self._compaction_is_due():
            self._write("compacted", batch_id, self.read())
        return True

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current table, optionally filtered to ``keys`` of the first ``sort_by`` column."""
        rows = self.unmerged(keys)
        return (self.merge(rows) if self.merge else rows).select(*self._columns())

    def unmerged(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the last compacted snapshot and all later batches, including the ``batch`` column."""
        if not self.merge:
            return self._scan(
                [part for shelf in self._shelves() for part in self._on_shelf(shelf)],
                keys,
            )
        compacted, batches = self._parts()
        return self._scan(compacted + batches, keys)

    def last_batch(self) -> DataFrame:
        """Read only the latest batch."""
        latest = next(self._stored("batch"), None)
        return self._scan([latest] if latest else []).drop("batch")

    def last_number(self) -> int | None:
        """Return the latest batch number, or None if there are no batches."""
        return next((version.number for version in self._stored("batch")), None)

    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def _shelves(self) -> list[str]:
        names = [
            n
            for n in files.child_names(self.spark, self.path)
            if re.match(r"shelf-\d+$", n)
        ]
        names.sort(key=lambda name: -int(name.removeprefix("shelf-")))
        return [f"{self.path}/{name}" for name in names]

    def _stored(self, kind: str) -> Iterator[Version]:
        """Iterate over committed versions, newest first, listing each shelf folder lazily."""
        return (
            v
            for shelf in self._shelves()
            for v in iter_committed_versions(self.spark, shelf, kind)
        )

    def _on_shelf(self, shelf_path: str) -> list[Version]:
        packed = list(iter_committed_versions(self.spark, shelf_path, "packed"))
        return packed or list(iter_committed_versions(self.spark, shelf_path, "batch"))

    def _parts(self) -> tuple[list[Version], list[Version]]:
        compacted = next(self._stored("compacted"), None)
        batches = self._stored("batch")
        if compacted is None:
            return [], list(batches)
        return [compacted], list(
            takewhile(lambda v: v.number > compacted.number, batches)
        )

    def _scan(
        self, parts: Sequence[Version], keys: DataFrame | None = None
    ) -> DataFrame:
        folders = [part.folder for part in parts]
        return read_buckets(self.spark, folders, f"{self.schema}, batch BIGINT", keys)

    def _write(self, kind: str, batch_id: int, rows: DataFrame) -> None:
        rows = rows.to(StructType.fromDDL(self.schema))
        batch_df = rows.withColumn("batch", F.lit(batch_id).cast("long"))
        write = (
            partial(write_buckets, sort_by=self.sort_by)
            if self.sort_by
            else write_parquet
        )
        if kind == "batch" and not self.bucket_batches:
            write = self._write_in_place
        shelf_path = f"{self.path}/shelf-{batch_id // _BATCHES_PER_SHELF:06d}"
        commit(self.spark, shelf_path, kind, batch_id, partial(write, batch_df))

    def _write_in_place(self, rows: DataFrame, folder: str) -> None:
        with freeing_shuffles(rows.sparkSession):
            sorted_df = rows.sortWithinPartitions(*self.sort_by)
            write_parquet(
                sorted_df, folder, compression=COMPACT_CODEC, front_coded=True
            )

    def _pack_last_full_shelf(self) -> None:
        for shelf in self._shelves()[1:2]:
            if len(parts := self._on_shelf(shelf)) > 1:
                self._write("packed", parts[0].number, self._scan(parts))

    def _compaction_is_due(self) -> bool:
        compacted, batches = self._parts()
        if not _MIN_BATCHES_TO_COMPACT <= len(batches) < _MAX_UNCOMPACTED_BATCHES:
            return len(batches) >= _MAX_UNCOMPACTED_BATCHES
        return self._bytes(batches) >= self._bytes(compacted)

    def _bytes(self, parts: Sequence[Version]) -> int:
        return sum(files.size_in_bytes(self.spark, part.folder) for part in parts)


def find_table(spark: SparkSession, path: str, content: str) -> str | None:
    """Find the batch table of type ``content`` at ``path`` or inside the stream output there."""
    is_stream_output = files.exists(spark, f"{path}/checkpoint")
    children = files.child_names(spark, path) if is_stream_output else []
    candidates = [path, *(f"{path}/{name}" for name in children)]
    return next(
        (
            folder
            for folder in candidates
            if files.exists(spark, _marker_path(folder, content))
        ),
        None,
    )


def _marker_path(path: str, content: str) -> str:
    return f"{path}/_holds-{content}"


def summing(*keys: str) -> Merge:
    """Return a merge function that groups by ``keys`` and sums all other data columns."""

    def merge(rows: DataFrame) -> DataFrame:
        value_columns = [name for name in rows.columns if name not in (*keys, "batch")]
        return rows.groupBy(*keys).agg(
            *[F.sum(name).alias(name) for name in value_columns]
        )

    return merge


def replacing(*keys: str) -> Merge:
    """Return a merge function that keeps each key's latest batch. Intended for top-k lists."""

    def merge(rows: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("batch")))
        return rows.withColumn("age", recency_rank).filter(F.col("age") == 1)

    return merge
