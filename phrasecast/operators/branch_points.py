"""Find where suffixes with a common prefix diverge, using fixed-width keys.

A suffix is identified by a passage id and an offset. Its length is divided into spans, and all
suffixes that match up to the start of a span are compared by a fingerprint at its end. Spans where
they differ, or where one of them ends, are subdivided for the next round; all others are dropped.
A few rounds therefore suffice for any length, and no row holds any text.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import materialize, materialize_result

END_MARKER = 0
"""The sentinel word hash that marks the start and end of every passage."""

_PARTS_PER_SPAN = 32
# (prime modulus, base) of the four polynomial hashes that form a 124-bit fingerprint.
_HASH_PARAMS = (
    (2_147_483_647, 1_103_515_245),
    (2_147_483_629, 1_664_525_003),
    (2_147_483_587, 1_812_433_253),
    (2_147_483_579, 1_566_083_941),
)
_SPAN_COLUMNS = ["passage_id", "before", "start", "n"]


def find_branch_points(
    suffixes: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Find the prefixes of at least ``min_words`` words at which suffixes diverge or end.

    ``passages`` has ``passage_id`` and the ``hashes`` of its words. ``suffixes`` has
    ``passage_id``, the 0-based ``start`` and the preceding word's hash ``before``. The result adds
    the prefix's length ``n``, its fingerprint ``head``, whether the passage ``ends`` there, and the
    fingerprint including the next word, ``tail``. Occurrences within one passage are deduplicated
    on ``before`` and these added columns.
    """
    max_length = passages.agg(F.max(F.array_size("hashes"))).first()[0] or 0
    steps = [1]
    while steps[0] * _PARTS_PER_SPAN <= max_length - min_words:
        steps.insert(0, steps[0] * _PARTS_PER_SPAN)
    spans = suffixes.withColumn("n", F.lit(min_words))
    for step in steps:
        spans = materialize_result(
            spans.sparkSession, partial(_refine_spans, spans, passages, step)
        )
    return spans


def _refine_spans(spans: DataFrame, passages: DataFrame, step: int) -> DataFrame:
    """Split spans into subspans of ``step`` words and keep those where suffixes diverge or end."""
    schema = f"{spans.select(_SPAN_COLUMNS).schema.toDDL()}, head BINARY, tail BINARY, ends BOOLEAN"
    subspans = materialize(
        spans.groupBy("passage_id")
        .agg(F.collect_list(F.struct(_SPAN_COLUMNS[1:])).alias("spans"))
        .join(passages.select("passage_id", "hashes"), "passage_id")
        .mapInArrow(partial(_split_spans, step=step), schema)
        .groupBy("passage_id", "before", "n", "head", "tail", "ends")
        .agg(F.min("start").alias("start"))
    )
    branches = subspans.select("head", "tail", "ends").distinct()
    branch_flags = branches.groupBy("head").agg(
        (F.bool_or("ends") | (F.count("*") > 1)).alias("forks")
    )
    return skew_join(
        subspans, materialize(branch_flags.filter("forks")), ["head"], "left_semi"
    )


def _split_spans(
    batches: Iterator[pa.RecordBatch], step: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["hashes"].value_lengths().to_numpy()
        word_hashes = np.insert(
            batch["hashes"].flatten().to_numpy(), np.cumsum(sizes), END_MARKER
        )
        before, start, n = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        passage_idx = batch["spans"].value_parent_indices().to_numpy()

        lengths = n[:, None] + step * np.arange(_PARTS_PER_SPAN)
        span_idx, subspan_idx = np.nonzero(
            lengths <= (sizes[passage_idx] - start)[:, None]
        )
        passage_idx = passage_idx[span_idx]
        n = lengths[span_idx, subspan_idx]
        passage_stop = np.cumsum(sizes + 1)[passage_idx]
        offset = passage_stop - 1 - sizes[passage_idx] + start[span_idx]
        tail_stop = np.minimum(offset + n + step, passage_stop)
        head, tail = _compute_fingerprints(
            word_hashes, offset, np.stack([offset + n, tail_stop])
        )
        columns = [
            batch["passage_id"].take(passage_idx),
            before[span_idx],
            start[span_idx],
            n.astype(np.int32),
        ]
        branch_columns = {"head": head, "tail": tail, "ends": tail_stop == passage_stop}
        yield pa.record_batch(dict(zip(_SPAN_COLUMNS, columns)) | branch_columns)


def _compute_fingerprints(
    hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> list[pa.Array]:
    """Fingerprint the slices ``hashes[start:stop]`` for each row of ``stops``, using prefix sums."""
    fingerprints = np.empty((*stops.shape, len(_HASH_PARAMS)), np.int32)
    for i, (prime, base) in enumerate(_HASH_PARAMS):
        sums = np.cumsum(
            np.append(
                0, hashes % prime * _modular_powers(base, len(hashes), prime) % prime
            )
        )
        inverse_powers = _modular_powers(pow(base, -1, prime), len(hashes), prime)[
            starts
        ]
        fingerprints[..., i] = (
            (sums[stops] - sums[starts]) % prime * inverse_powers % prime
        )
    arrow_type = pa.binary(4 * len(_HASH_PARAMS))
    arrays = [
        pa.Array.from_buffers(arrow_type, len(starts), [None, pa.py_buffer(x)])
        for x in fingerprints
    ]
    return [column.cast(pa.binary()) for column in arrays]


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.int64)
    while len(powers) < count:
        powers = np.append(powers, powers * pow(base, len(powers), prime) % prime)
    return powers[:count]
