"""Helpers for reading file streams and processing them in micro-batches."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasecast.scaling.scratch import scratch_scope
from phrasecast.scaling.sizes import is_local

_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_input_stream(
    spark: SparkSession, input_dir: str, schema: str, bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(input_dir)


def drop_consecutive_duplicates(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows by key within each Arrow batch, as a map-side step before ``dropDuplicates``.

    Streaming ``dropDuplicates`` has no partial aggregation and shuffles every row, so all
    duplicates of a hot key would land on one task. Only the key columns leave the JVM here.
    """

    @F.arrow_udf("boolean")
    def is_first(key: pa.Array) -> pa.Array:
        return pa.array(~pa.RecordBatch.from_struct_array(key).to_pandas().duplicated())

    return stream.where(is_first.asNondeterministic()(F.struct(*keys)))


def for_each_batch(
    stream: DataFrame,
    output: str,
    batch_fn: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``batch_fn`` with each micro-batch and its batch ID.

    A batch can be retried after a failure, so ``batch_fn`` must be idempotent.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            # State is committed only if the batch is evaluated, so force it even if already written.
            batch_df.count()
            with scratch_scope(batch_df.sparkSession):
                batch_fn(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    spark = stream.sparkSession
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    defaults = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_conf_defaults(spark, defaults):
        return writer.option("checkpointLocation", f"{output}/checkpoint").start()


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A query copies the config when it starts."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
