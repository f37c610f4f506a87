"""Dictionary encoding of common words to reduce the size of shuffled phrases.

A compressor must relearn the vocabulary in every parcel, and parcels shrink as the corpus grows.
A dictionary shared by all tasks has the same cost per word at any scale. All other words are
stored as literals, so the dictionary affects only shuffle size, never the decoded result.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.scaling.sizes import estimate_input_bytes

MAX_COMMON_WORDS = 60_000
"""Chosen so that dictionary codes and literal length codes together fit in two bytes."""

_SAMPLE_BYTES = 6 << 20
_MAX_SAMPLE_FRACTION = 0.05


def word_sample_fraction(rows: DataFrame) -> float:
    """Return the sampling fraction needed to find the common words."""
    return min(_MAX_SAMPLE_FRACTION, _SAMPLE_BYTES / max(estimate_input_bytes(rows), 1))


def common_words(words: DataFrame) -> pa.Array:
    """Return the most frequent values of the ``word`` column, in descending order of frequency."""
    counts_df = words.groupBy("word").count().orderBy(F.desc("count"), "word")
    top_words = (
        counts_df.limit(MAX_COMMON_WORDS).select(F.col("word").cast("binary")).toArrow()
    )
    return top_words["word"].cast(pa.large_binary()).combine_chunks()


def code_column_names(width: int) -> list[str]:
    """Return the code column names for the first ``width`` words of a phrase."""
    return [f"word_{position}" for position in range(width)]


def encode_words(
    vocabulary: pa.Array, ids: np.ndarray, common: pa.Array
) -> dict[str, object]:
    """Encode phrases, given as 1-based ``ids[position, phrase]``, as codes and literal ``text``.

    ID 0 and code 0 mean no word. Codes 1 to ``len(common)`` identify common words, and higher
    codes encode the byte length of a literal stored in ``text``.
    """
    length_codes = pc.add(pc.binary_length(vocabulary), len(common)).cast(pa.int32())
    vocabulary_codes = pc.coalesce(
        pc.index_in(vocabulary, common), length_codes
    ).to_numpy()
    codes = np.append(np.int32(0), vocabulary_codes + 1)[ids]
    is_literal = codes > len(common)
    literals = vocabulary.take(ids.T[is_literal.T] - 1)
    phrase_literals = pa.LargeListArray.from_arrays(
        np.append(0, np.cumsum(is_literal.sum(axis=0))), literals
    )
    text = pc.binary_join(phrase_literals, pa.scalar(b"", literals.type))
    return {"text": text, **dict(zip(code_column_names(len(ids)), codes))}


def decode_words(
    rows: pa.Table, width: int, common: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Decode the output of ``encode_words`` into a sorted vocabulary and word IDs."""
    columns = [rows[name].to_numpy() for name in code_column_names(width)]
    codes = np.stack(columns, dtype=np.int32)
    is_literal = (codes > len(common)).T
    lengths = codes.T[is_literal] - len(common) - 1
    buffers = [None, pa.py_buffer(np.append(0, np.cumsum(lengths, dtype=np.int64)))]
    data_buffer = pa.concat_arrays(rows["text"].chunks).buffers()[2]
    literals = pa.Array.from_buffers(
        pa.large_binary(), len(lengths), [*buffers, data_buffer]
    )
    vocabulary, ids = build_vocabulary(pa.concat_arrays([common, literals]))
    codes.T[is_literal] = np.arange(len(lengths)) + len(common) + 1
    return vocabulary, np.append(np.int32(0), ids)[codes]


def build_vocabulary(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary and each word's 1-based index in it."""
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(1, len(order) + 1)
    return encoded.dictionary.take(order), ranks[encoded.indices.to_numpy()]
