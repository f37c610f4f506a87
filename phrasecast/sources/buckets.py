"""Parquet folders hash-partitioned by key, so that lookups open few files.

Each folder's bucket count is a power of two derived from its row count. With 64 buckets, a key is
stored in the subfolder ``bucket_of_64=<pmod(xxhash64(key), 64)>``. A single-bucket folder has no
subfolders. A lookup therefore reads at most one bounded-size bucket per key regardless of table
size, and the other buckets are pruned without being listed.
"""

import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from phrasecast import files
from phrasecast.scaling.joins import get_literal_keys, filter_by_keys
from phrasecast.scaling.sizes import is_small
from phrasecast.sources.tables import BUCKET_COLUMN, write_parquet

BUCKET_ROWS_SETTING = "spark.phrasecast.bucketRows"
_BUCKET_ROWS = 100_000

MAX_BUCKETS = 1 << 18
"""Past this count, buckets grow in size instead. Also bounds the bucket IDs a lookup collects."""


def write_buckets(rows: DataFrame, folder: str, sort_by: Sequence[str]) -> int:
    """Write an immutable folder, bucketed by the first column of ``sort_by``.

    The sorted rows are range-partitioned, so a hot key is spread across several write tasks.
    Returns the number of buckets.
    """
    if is_small(rows):
        write_parquet(rows.sortWithinPartitions(*sort_by), folder)
        return 1
    rows_per_bucket = int(
        rows.sparkSession.conf.get(BUCKET_ROWS_SETTING, str(_BUCKET_ROWS))
    )
    hashed_df = rows.withColumn(
        "_finest", _bucket_id(sort_by[0], MAX_BUCKETS)
    ).persist()
    try:
        extra_buckets = max(hashed_df.count() - 1, 0) // rows_per_bucket
        n_buckets = min(1 << extra_buckets.bit_length(), MAX_BUCKETS)
        bucket_column = f"{BUCKET_COLUMN}{n_buckets}"
        partition_cols = (
            {bucket_column: F.col("_finest") % n_buckets} if n_buckets > 1 else {}
        )
        write_parquet(
            hashed_df.withColumns(partition_cols).drop("_finest"),
            folder,
            sort_by,
            list(partition_cols),
        )
    finally:
        hashed_df.unpersist()
    return n_buckets


def read_buckets(
    spark: SparkSession,
    folders: Sequence[str],
    schema: str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Read fully written folders, optionally keeping only the rows whose key is in ``keys``.

    ``keys`` has a single column named after the key. Bucketed folders must be bucketed by that key.
    """
    paths = folders if keys is None else _bucket_paths_for_keys(folders, keys)
    if not paths:
        return spark.sql(f"SELECT inline(CAST(array() AS ARRAY<STRUCT<{schema}>>))")
    rows = spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
    return rows if keys is None else filter_by_keys(rows, keys)


@lru_cache(maxsize=64)
def stored_schema(folder: str) -> StructType:
    """Infer the schema of a fully written folder from its first non-empty bucket."""
    non_empty = _non_empty_bucket_mask(folder)
    return (
        SparkSession.active()
        .read.parquet(*_bucket_paths(folder, np.flatnonzero(non_empty)[:1]))
        .schema
    )


def _bucket_id(key: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(n_buckets))


def _bucket_paths_for_keys(folders: Sequence[str], keys: DataFrame) -> list[str]:
    max_buckets = max(
        (len(_non_empty_bucket_mask(folder)) for folder in folders), default=1
    )
    if max_buckets == 1:
        return list(folders)
    buckets = keys.select(_bucket_id(*keys.columns, max_buckets))
    bucket_ids = np.array(
        get_literal_keys(buckets) or buckets.distinct().toArrow()[0], np.int64
    )
    return [path for folder in folders for path in _bucket_paths(folder, bucket_ids)]


def _bucket_paths(folder: str, bucket_ids: np.ndarray) -> list[str]:
    """Map bucket IDs, possibly computed for a higher bucket count, to non-empty bucket paths."""
    non_empty = _non_empty_bucket_mask(folder)
    if len(non_empty) == 1:
        return [folder]
    local_ids = np.unique(bucket_ids % len(non_empty))
    return [
        f"{folder}/{BUCKET_COLUMN}{len(non_empty)}={bucket_id}"
        for bucket_id in local_ids[non_empty[local_ids]]
    ]


@lru_cache(maxsize=512)
def _non_empty_bucket_mask(folder: str) -> np.ndarray:
    """Return a mask of the non-empty buckets in a fully written folder.

    Cached so that a stream lists the folder once rather than once per batch.
    """
    names = files.child_names(SparkSession.active(), folder)
    matches = [
        match
        for name in names
        if (match := re.match(rf"{BUCKET_COLUMN}(\d+)=(\d+)$", name))
    ]
    if not matches:
        return np.ones(1, bool)
    return (
        np.bincount([int(match[2]) for match in matches], minlength=int(matches[0][1]))
        > 0
    )
