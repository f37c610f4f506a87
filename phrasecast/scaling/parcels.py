"""Shuffle large numbers of short strings as compressed blocks (parcels) instead of single rows.

Per-row shuffle overhead exceeds the size of a phrase, and Spark compresses rows in arrival order.
Compressing sorted phrases together reduces the shuffle to about a third of the size.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

PARCEL_ROWS_SETTING = "spark.phrasecast.parcelRows"
_MAX_ROWS_IN_MEMORY = 1_000_000
_MAX_BYTES_IN_MEMORY = 64 << 20
_MAX_TASKS = 100_000
_PARCEL_SCHEMA = "task INT, size BIGINT, texts BINARY, rows INT, numbers ARRAY<BINARY>"

Batches = Iterator[pa.RecordBatch]


def max_rows_in_memory(spark: SparkSession) -> int:
    """Return the maximum number of short strings a task should buffer in memory."""
    return int(spark.conf.get(PARCEL_ROWS_SETTING, str(_MAX_ROWS_IN_MEMORY)))


def num_tasks_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return a task count that uses all cores and fits each task's share of ``n_rows`` in memory."""
    cores = spark.sparkContext.defaultParallelism
    return max(cores, min(-(-n_rows // max_rows_in_memory(spark)), _MAX_TASKS))


def coalesce_batches(
    batches: Batches, limit: int, size_fn: Callable[[pa.RecordBatch], int] = len
) -> Iterator[pa.Table]:
    """Merge consecutive batches, flushing when total ``size_fn`` hits ``limit`` or at a byte cap."""
    buffer, buffered_size, buffered_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        buffered_size = buffered_size + size_fn(batch)
        buffered_bytes = buffered_bytes + batch.nbytes
        if buffered_size >= limit or buffered_bytes >= _MAX_BYTES_IN_MEMORY:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_size, buffered_bytes = [], 0, 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def shuffle_and_apply(
    df: DataFrame,
    int_cols: list[str],
    n_tasks: int,
    reduce_fn: Callable[[pa.Table], Iterable[pa.Table]],
    schema: str,
    map_fn: Callable[[Batches], Iterable[pa.Table]] | None = None,
) -> DataFrame:
    """Partition rows by the hash in column ``key`` and apply ``reduce_fn`` to each partition.

    Rows must have a binary ``text`` column, the integer columns ``int_cols``, and no nulls. The
    optional ``map_fn`` converts input batches to that schema. Row order is preserved within a
    parcel, so sorted rows compress best.
    """
    limit = max_rows_in_memory(df.sparkSession)

    def map_and_pack(batches: Batches) -> Batches:
        for table in map_fn(batches) if map_fn else coalesce_batches(batches, limit):
            yield from _pack(table, int_cols, n_tasks)

    def unpack_and_reduce(batches: Batches) -> Batches:
        if parcels := [parcel for batch in batches for parcel in batch.to_pylist()]:
            table = _unpack(parcels, int_cols)
            parcels.clear()
            for result in reduce_fn(table):
                yield from result.to_batches(max_chunksize=50_000)

    parcels_df = df.mapInArrow(map_and_pack, _PARCEL_SCHEMA).repartitionById(
        n_tasks, "task"
    )
    return parcels_df.mapInArrow(unpack_and_reduce, schema)


def _pack(table: pa.Table, int_cols: list[str], n_tasks: int) -> Batches:
    if not table.num_rows:
        return
    task_ids = (table["key"].to_numpy() % n_tasks).astype(np.min_scalar_type(n_tasks))
    order = np.argsort(task_ids, kind="stable")
    row_counts = np.bincount(task_ids)
    nonempty_tasks = np.flatnonzero(row_counts)
    offsets = np.append(0, np.cumsum(row_counts[nonempty_tasks]))
    texts = table["text"].cast(pa.large_binary()).combine_chunks().take(order)
    lengths = pc.binary_length(texts).to_numpy()
    texts_by_task = pa.LargeListArray.from_arrays(offsets, texts)
    concatenated = pc.binary_join(texts_by_task, pa.scalar(b"", texts.type))
    columns = np.stack([lengths, *(table[name].to_numpy()[order] for name in int_cols)])
    # In sorted rows most values repeat from the previous row, so encode only the changes.
    change_mask = np.ones(columns.shape, bool)
    np.not_equal(columns[:, 1:], columns[:, :-1], out=change_mask[:, 1:])
    change_mask[:, offsets[:-1]] = True
    codec = pa.Codec("zstd", compression_level=3)
    packed = [
        _pack_numbers(columns[:, start:stop], change_mask[:, start:stop], codec)
        for start, stop in zip(offsets, offsets[1:])
    ]
    yield pa.record_batch(
        {
            "task": nonempty_tasks.astype(np.int32),
            "size": pc.binary_length(concatenated),
            "texts": [
                codec.compress(text.as_buffer(), asbytes=True) for text in concatenated
            ],
            "rows": row_counts[nonempty_tasks].astype(np.int32),
            "numbers": packed,
        }
    )


def _pack_numbers(
    columns: np.ndarray, change_mask: np.ndarray, codec: pa.Codec
) -> list[bytes]:
    values = columns[change_mask].astype("<u8")
    # Most bytes of each value are zero, so split by byte position (as in BYTE_STREAM_SPLIT).
    byte_planes = (
        values.view(np.uint8)
        .reshape(-1, 8)
        .T[: -(-int(values.max()).bit_length() // 8)]
    )
    return [
        codec.compress(x.tobytes(), asbytes=True)
        for x in (np.packbits(change_mask), *byte_planes)
    ]


def _unpack(parcels: list[dict], int_cols: list[str]) -> pa.Table:
    """Decode all parcels into one table with a single chunk per column."""
    codec = pa.Codec("zstd")
    offsets = np.cumsum([0, *(parcel["rows"] for parcel in parcels)])
    columns = np.empty((len(int_cols) + 1, offsets[-1]), np.int64)
    for parcel, start, stop in zip(parcels, offsets, offsets[1:]):
        values = _unpack_numbers(
            parcel["numbers"], len(columns) * parcel["rows"], codec
        )
        columns[:, start:stop] = values.reshape(len(columns), -1)
    concatenated = b"".join(
        codec.decompress(parcel["texts"], parcel["size"]) for parcel in parcels
    )
    buffers = [
        None,
        pa.py_buffer(np.append(0, np.cumsum(columns[0]))),
        pa.py_buffer(concatenated),
    ]
    texts = pa.Array.from_buffers(pa.large_binary(), int(offsets[-1]), buffers)
    return pa.table([texts, *columns[1:]], ["text", *int_cols])


def _unpack_numbers(packed: list[bytes], count: int, codec: pa.Codec) -> np.ndarray:
    change_bitmap = np.frombuffer(codec.decompress(packed[0], -(-count // 8)), np.uint8)
    run_indices = np.cumsum(np.unpackbits(change_bitmap, count=count), dtype=np.int64)
    values = np.zeros((run_indices[-1] + 1, 8), np.uint8)
    for byte_index, plane in enumerate(packed[1:]):
        values[1:, byte_index] = np.frombuffer(
            codec.decompress(plane, len(values) - 1), np.uint8
        )
    return values.view("<i8").ravel()[run_indices]
