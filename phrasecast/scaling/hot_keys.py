"""Detection of hot keys: keys with more rows than a single task should process."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.scaling.sizes import is_small

ROWS_PER_TASK_SETTING = "spark.phrasecast.hotKeyRows"
_ROWS_PER_TASK = 200_000

MAX_HOT_KEYS = 10_000
"""Any key ranked below this limit has under 0.01% of the rows and needs no skew handling."""

_SAMPLE_ROWS_PER_TASK = 100


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[int, int]:
    """Map the ``xxhash64`` of each hot key to the number of tasks its rows require.

    Counts are estimated from one sampled scan of the key columns. They affect only partitioning,
    never query results. If ``expand`` is given, keys are taken from the expanded rows.
    """
    row_counts = find_hot_hashes(df, F.xxhash64(*keys), expand)
    rows_per_task = _rows_per_task(df)
    return {
        key_hash: math.ceil(n_rows / rows_per_task)
        for key_hash, n_rows in row_counts.items()
    }


def find_hot_hashes(
    df: DataFrame,
    key_hash: Column,
    expand: Callable[[DataFrame], DataFrame] | None = None,
) -> dict[int, int]:
    """Like ``find_hot_keys``, but takes any hash expression and returns estimated row counts."""
    if is_small(df):
        return {}
    fraction = key_sample_fraction(df)
    sample_df = df.sample(fraction, seed=0)
    return find_hot_hashes_in_sample(
        expand(sample_df) if expand else sample_df, key_hash, fraction
    )


def key_sample_fraction(df: DataFrame) -> float:
    """Return the sampling fraction needed to detect hot keys."""
    return min(1.0, _SAMPLE_ROWS_PER_TASK / _rows_per_task(df))


def find_hot_hashes_in_sample(
    sample_df: DataFrame, key_hash: Column, fraction: float
) -> dict[int, int]:
    """Like ``find_hot_hashes``, but uses an existing sample drawn with the given ``fraction``."""
    hot_key_counts = (
        sample_df.groupBy(key_hash.alias("key_hash"))
        .agg((F.count("*") / fraction).alias("n_rows"))
        .filter(F.col("n_rows") > _rows_per_task(sample_df))
        .orderBy(F.desc("n_rows"))
        .take(MAX_HOT_KEYS)
    )
    return {row.key_hash: math.ceil(row.n_rows) for row in hot_key_counts}


def _rows_per_task(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK)))
