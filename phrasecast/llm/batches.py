"""Vectorised text processing in Spark tasks: size-bounded slicing, word splitting and hashing."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from phrasecast.llm.columns import text_or_empty, with_struct_fields

SLICE_BYTES = 2 << 20
"""Target size in bytes of a slice of texts. A text longer than this is never split."""

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, np.ndarray | pa.Array | list]


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to two slices, unless a batch size is already configured.

    Several copies of each batch are held off-heap, and Spark's default size is 64 MB.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * SLICE_BYTES)


def release_memory() -> None:
    """Release unused memory from the Arrow memory pools to the operating system."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a task to release memory when it finishes, since Python workers are reused."""

    @wraps(task)
    def wrapper(batches: Iterator) -> Iterator:
        yield from task(batches)
        release_memory()

    return wrapper


def add_text_columns(
    docs_df: DataFrame, schema: str, compute_fn: Callable[[pa.Array], Columns]
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute_fn`` to each slice of ``text``."""
    configure_arrow_batch_size(docs_df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    @releasing_memory
    def from_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(texts):
                yield to_record_batch(
                    compute_fn(texts[row_slice]), arrow_schema
                ).to_struct_array()

    return with_struct_fields(docs_df, from_text(text_or_empty("text")))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns in ``schema``, using its field order and types."""
    return pa.record_batch(
        [pa.array(columns[f.name], f.type) for f in schema], schema=schema
    )


def slices(values: pa.Array, target_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split a string, binary or list array into slices of about ``target_bytes``.

    Each list element is counted as 8 bytes.
    """
    if len(values) == 0:
        return []
    if pa.types.is_list(values.type):
        end_offsets = 8 * np.cumsum(to_numpy(pc.fill_null(values.value_lengths(), 0)))
    else:
        end_offsets = np.cumsum(to_numpy(pc.binary_length(values)))
    split_points = (
        np.flatnonzero(np.diff(end_offsets[:-1] // target_bytes, prepend=0)) + 1
    )
    return [
        slice(start, stop)
        for start, stop in pairwise([0, *split_points.tolist(), len(values)])
    ]


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of the given column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slices(batch[column], target_bytes)
    )


def to_numpy(values: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy, copying only when necessary."""
    return values.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_raw_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array; the inverse of ``to_raw_bytes``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = to_numpy(values.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64)


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection that mixes all bits of each 64-bit value."""
    mixed = (hashes ^ (hashes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order; ``codes`` indexes into ``distinct``."""

    distinct: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    """Row index of the text that each word belongs to."""
    counts: np.ndarray
    """Number of words in each text."""

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
        return cls.of(pc.ascii_split_whitespace(texts))

    @classmethod
    def of(cls, token_lists: pa.ListArray) -> "Words":
        """Encode already tokenised texts, dropping empty tokens."""
        encoded = token_lists.flatten().dictionary_encode()
        codes = to_numpy(encoded.indices)
        is_non_empty = (to_numpy(pc.binary_length(encoded.dictionary)) > 0)[codes]
        rows = to_numpy(pc.list_parent_indices(token_lists))[is_non_empty]
        return cls(
            encoded.dictionary,
            codes[is_non_empty],
            rows,
            np.bincount(rows, minlength=len(token_lists)),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        return hash_strings(self.distinct)[self.codes]

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return np.arange(len(self.rows)) - lengths_to_offsets(self.counts)[self.rows]

    def total(self, values_by_code: np.ndarray) -> np.ndarray:
        """Sum word values per text, given one value for each distinct word."""
        return np.diff(
            lengths_to_offsets(values_by_code[self.codes])[
                lengths_to_offsets(self.counts)
            ]
        )

    def tally(self, selection: np.ndarray) -> np.ndarray:
        """Count the words in each text that are selected by a boolean mask or index array."""
        return np.bincount(self.rows[selection], minlength=len(self.counts))
