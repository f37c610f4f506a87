"""Joins that stay balanced on heavily skewed keys, such as words and terms."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from phrasecast.scaling.hot_keys import find_hot_keys
from phrasecast.scaling.sizes import (
    has_broadcast_hint,
    is_local_relation,
    is_small,
    estimate_num_tasks,
)

PREFILTER_SETTING = "spark.phrasecast.prefilterWords"
_PREFILTER_WORDS = 2_000_000
_MAX_LITERAL_KEYS = 100
_BYTES_PER_KEY = 16
_SALTED_BYTES = 64

BROADCAST_SETTING = "spark.phrasecast.maxBroadcastBytes"
_MAX_BROADCAST_BYTES = 32 << 20


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_MAX_BROADCAST_BYTES)))


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint if the sum of ``row_bytes`` is within the broadcast limit.

    This costs one scan of ``df``, which pays off when the other join side contains full texts.
    """
    limit = broadcast_limit(df.sparkSession)
    total_bytes = df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0
    return F.broadcast(df) if total_bytes <= limit else df


def skew_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``left_df``, which may be skewed on the join key, with ``right_df``.

    Each hot key is salted across as many tasks as it needs, and its rows in ``right_df`` are
    replicated for each salt. Other keys are joined as usual, and Spark can still broadcast a small
    ``right_df``. A large ``left_df`` is read twice, unless ``keys_from`` provides a cheaper source
    of the same keys or ``right_df`` has a broadcast hint.
    """
    hot_keys = (
        {}
        if has_broadcast_hint(right_df)
        else find_hot_keys(left_df if keys_from is None else keys_from, on)
    )
    return _salted_join(left_df, right_df, on, how, hot_keys)


def expand_and_skew_join(
    left_df: DataFrame,
    expand: Callable[[DataFrame], DataFrame],
    right_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Like ``skew_join`` on ``expand(left_df)``, but expands only a sample to detect hot keys."""
    return _salted_join(
        expand(left_df), right_df, on, how, find_hot_keys(left_df, on, expand)
    )


def _salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Sequence[str],
    how: str,
    hot_keys: dict[int, int],
) -> DataFrame:
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps rows of its left side only, so it cannot be {how!r}"
        )
    if not hot_keys:
        return left_df.join(right_df, list(on), how)

    spark = left_df.sparkSession
    max_salts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = pa.table(
        {
            "_key": list(hot_keys),
            "_salts": [min(n, max_salts) for n in hot_keys.values()],
        }
    )
    salt_counts_df = F.broadcast(
        spark.createDataFrame(salt_counts)
    )  # At most MAX_HOT_KEYS rows
    key_hash = F.xxhash64(
        *[F.col(key).try_cast(left_df.schema[key].dataType) for key in on]
    )
    n_salts = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.withColumn("_key", key_hash).join(salt_counts_df, "_key", "left")
        return joined_df.select(*df.columns, salt.alias("_salt"))

    # The partition ID spreads duplicate rows and, unlike a random salt, is stable across retries.
    left_salt = F.pmod(
        F.xxhash64(F.spark_partition_id(), *_cheap_salt_columns(left_df)), n_salts
    )
    right_salt = F.explode(F.sequence(F.lit(0), n_salts - 1))
    return (
        add_salt(left_df, left_salt)
        .join(add_salt(right_df, right_salt), [*on, "_salt"], how)
        .drop("_salt")
    )


def _cheap_salt_columns(df: DataFrame) -> Iterator[Column]:
    """Yield cheap hash inputs: numbers, dates, timestamps, and string or binary suffixes and lengths."""
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            yield F.substr(F.col(field.name).cast("binary"), F.lit(-_SALTED_BYTES))
            yield F.octet_length(field.name)
        elif isinstance(field.dataType, NumericType | DateType | TimestampType):
            yield F.col(field.name)


def range_partitioned_join(
    left_df: DataFrame, right_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Left join ``left_df`` with the per-key sums of ``right_df``, which are null if unmatched.

    Keys in ``left_df`` must be unique and all non-key columns must be numeric. The single shuffle
    range-partitions by key, so the result can be written in sorted order without another shuffle.
    """
    union_df = left_df.withColumn("_left", F.lit(1)).unionByName(
        right_df, allowMissingColumns=True
    )
    return (
        union_df.repartitionByRange(estimate_num_tasks(left_df), *on)
        .groupBy(*on)
        .agg(*[F.sum(name).alias(name) for name in union_df.columns if name not in on])
        .filter(F.col("_left") > 0)
        .drop("_left")
    )


def bloom_prefilter(df: DataFrame, key: Column | str, keys_df: DataFrame) -> DataFrame:
    """Drop most rows whose key is not in the single-column ``keys_df``, ahead of an exact join.

    The keys are broadcast as a Bloom filter with a fixed number of 64-bit words. Spark pushes it
    below any aggregation in ``df``, so rejected phrases are never shuffled. There are no false
    negatives; the false positive rate grows gradually with the number of distinct keys.
    """
    n_words = int(df.sparkSession.conf.get(PREFILTER_SETTING, str(_PREFILTER_WORDS)))
    if n_words == 0:
        return df

    def get_index_and_mask(key_hash: Column) -> tuple[Column, Column]:
        positions = [
            F.shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in (52, 58)
        ]
        first_bit, second_bit = (
            F.call_function("shiftleft", F.lit(1).cast("long"), x) for x in positions
        )
        return F.pmod(key_hash, F.lit(n_words)), first_bit.bitwiseOR(second_bit)

    word_index, mask = get_index_and_mask(F.xxhash64(*keys_df.columns))
    bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    word_index, mask = get_index_and_mask(F.xxhash64(key))
    might_contain = (word_index == F.col("_word")) & (
        mask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return df.join(F.broadcast(bloom_df), might_contain, "left_semi")


def get_literal_keys(keys_df: DataFrame) -> list | None:
    """Return the values of a small single-column local relation without running a job, else None."""
    if (
        is_local_relation(keys_df)
        and len(rows := keys_df.take(_MAX_LITERAL_KEYS + 1)) <= _MAX_LITERAL_KEYS
    ):
        return [key for (key,) in rows]
    return None


def filter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return exactly the rows whose key is in ``keys_df``, whose only column names the key.

    A few keys become an ``isin`` predicate, which lets the scan skip most of a sorted table.
    Larger key sets are broadcast if they fit the limit, to avoid shuffling ``df``. Otherwise,
    only rows that pass a Bloom filter are shuffled.
    """
    (key,) = keys_df.columns
    if (literal_keys := get_literal_keys(keys_df)) is not None:
        return df.filter(F.col(key).isin(literal_keys))
    distinct_keys_df = keys_df.distinct()
    if not is_small(df):
        key_bytes = F.octet_length(F.col(key).cast("string")) + _BYTES_PER_KEY
        n_keys, total_bytes = distinct_keys_df.agg(
            F.count("*"), F.sum(key_bytes)
        ).first()
        if n_keys <= _MAX_LITERAL_KEYS:
            return df.filter(
                F.col(key).isin([row[0] for row in distinct_keys_df.collect()])
            )
        if total_bytes <= broadcast_limit(df.sparkSession):
            distinct_keys_df = F.broadcast(distinct_keys_df)
        else:
            df = bloom_prefilter(df, key, keys_df)
    return df.join(distinct_keys_df, key, "left_semi").select(*df.columns)
