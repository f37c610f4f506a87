"""Backfill a streaming job by replaying a table in its original arrival order."""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasecast import files
from phrasecast.scaling.scratch import COMPACT_CODEC, create_scratch_folder
from phrasecast.streaming.batches import read_input_stream

NUM_DELIVERIES = 3


def split_arrival_ranges(
    df: DataFrame, arrival_col: Column, num_ranges: int
) -> Iterator[tuple[int, int]]:
    """Split the value range of an integer column into ``num_ranges`` equal half-open ranges."""
    first, last = df.agg(
        F.zeroifnull(F.min(arrival_col)), F.zeroifnull(F.max(arrival_col))
    ).first()
    return pairwise(
        first + (last + 1 - first) * step // num_ranges
        for step in range(num_ranges + 1)
    )


def append_input_files(df: DataFrame, input_dir: str) -> None:
    """Append rows to a stream's input directory as new Parquet files."""
    df.write.mode("append").option("compression", COMPACT_CODEC).parquet(input_dir)


def await_available_data(query: StreamingQuery) -> None:
    """Block until a running query has processed all input written before this call."""
    # The first call can return early if a trigger listed the directory just before the files landed.
    query.processAllAvailable()
    query.processAllAvailable()


def replay(
    df: DataFrame,
    arrival_col: Column,
    start_job: Callable[[DataFrame], StreamingQuery],
    num_deliveries: int = NUM_DELIVERIES,
) -> None:
    """Replay a table through a streaming job, resuming from the checkpoint for each arrival range."""
    input_dir = create_scratch_folder(df.sparkSession)
    stream = read_input_stream(df.sparkSession, input_dir, df.schema.toDDL())
    for start, end in split_arrival_ranges(df, arrival_col, num_deliveries):
        append_input_files(df.filter(arrival_col.between(start, end - 1)), input_dir)
        start_job(stream).awaitTermination()


def create_backlog_stream(
    df: DataFrame, arrival_col: Column, num_deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Stage a table as input files and return a stream that reads them in several micro-batches."""
    spark = df.sparkSession
    input_dir = create_scratch_folder(df.sparkSession)
    for start, end in split_arrival_ranges(df, arrival_col, num_deliveries):
        append_input_files(df.filter(arrival_col.between(start, end - 1)), input_dir)
    bytes_per_batch = files.size_in_bytes(spark, input_dir) // num_deliveries
    return read_input_stream(spark, input_dir, df.schema.toDDL(), bytes_per_batch)
