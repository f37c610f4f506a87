"""Log-likelihood ratios of hashed n-grams, stored in a table that scales with the trusted texts.

The raw and trusted multinomials are each normalised by their own total, and the trusted one is
smoothed by interpolating with the raw one at a fixed weight. An n-gram absent from the trusted
texts therefore gets the same low ratio, however small the trusted fraction of the corpus is.

Hash buckets are range-partitioned into at most 4,096 shards, one row each. Data is shuffled as
compressed arrays, since one row per n-gram would be many times the size of the corpus. When the
session has more shuffle partitions than there are shards, the shard key is salted with a ``lane``
column to spread each shard over several partitions.
"""

import math
import string
from collections.abc import Callable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.llm.batches import (
    Words,
    hash_strings,
    to_raw_bytes,
    releasing_memory,
    mix_hashes,
    slice_batches,
    to_numpy,
)
from phrasecast.llm.columns import text_or_empty
from phrasecast.scaling.joins import broadcast_limit
from phrasecast.scaling.scratch import materialize

RAW_SHARE = 0.02
"""The interpolation weight of the raw multinomial in the smoothed trusted multinomial."""

_BUCKETS_PER_NGRAM = 8
_MIN_BUCKETS = 1 << 20
_MAX_BUCKETS = 1 << 34
_MIN_SHARDS = 64
_MAX_SHARD_WIDTH = 1 << 22
_SKETCH_SIZE = 4096
_FEW_HASHES = 4096
# A bucket with no trusted n-grams has zero gain, so store it only if it may be worth broadcasting.
_LEAST_UNTRUSTED_COUNT = 32
_PUNCTUATION_OR_ZERO = np.array(
    [b * (chr(b) in string.punctuation) for b in range(256)], np.uint64
)

_Batches = Iterator[pa.RecordBatch]


class NgramTotals(NamedTuple):
    """Total n-gram counts for all texts and for each of the two folds of trusted texts."""

    raw: int
    one_half: int
    other_half: int

    @property
    def unseen(self) -> float:
        """The log ratio of an n-gram absent from the trusted texts, or 0 if there are none."""
        return math.log(RAW_SHARE) if self.one_half or self.other_half else 0.0

    def gains(
        self, raw_counts: np.ndarray, trusted_counts: np.ndarray, trusted_total: int
    ) -> np.ndarray:
        """Return the gain of each non-empty bucket: its log ratio minus the ``unseen`` baseline."""
        ratios = (trusted_counts / max(trusted_total, 1)) / (raw_counts / self.raw)
        return np.log1p(ratios * (1 - RAW_SHARE) / RAW_SHARE)


class RatioTable(NamedTuple):
    """The n-gram counts used to compute log ratios, stored in a sharded DataFrame."""

    shards: DataFrame
    """One row per ``shard``. ``data`` holds its trusted or frequent buckets, with counts as in
    ``NgramTotals``."""
    buckets: int
    totals: NgramTotals


def estimate_bucket_count(docs: DataFrame) -> int:
    """Return a power-of-two bucket count with a load factor of at most 1/8 for ``docs``.

    The number of distinct n-grams is estimated to within a few percent with a k-minimum-values
    (KMV) sketch. Beyond two billion n-grams the bucket count is capped and the load factor rises,
    which ``calibrate_threshold`` accounts for.
    """

    @releasing_memory
    def sketch_partition(batches: _Batches) -> _Batches:
        min_hashes = np.zeros(0, np.uint64)
        for batch in slice_batches(batches, "text"):
            for *_, hashes in _extract_ngrams(Words.split(batch["text"])):
                if len(min_hashes) == _SKETCH_SIZE:
                    hashes = hashes[hashes < min_hashes[-1]]
                min_hashes = np.union1d(min_hashes, hashes)[:_SKETCH_SIZE]
        yield pa.record_batch({"fraction": min_hashes / 2.0**64})

    texts = docs.select(text_or_empty("text").alias("text"))
    hashes = texts.mapInArrow(sketch_partition, "fraction DOUBLE").distinct()
    sketch = hashes.orderBy("fraction").limit(_SKETCH_SIZE)
    n_hashes, max_fraction = sketch.agg(F.count("*"), F.max("fraction")).first()
    n_distinct = n_hashes if n_hashes < _SKETCH_SIZE else int(n_hashes / max_fraction)
    return min(
        max(_MIN_BUCKETS, 1 << (_BUCKETS_PER_NGRAM * n_distinct).bit_length()),
        _MAX_BUCKETS,
    )


def count_ngrams(texts: DataFrame, n_buckets: int) -> RatioTable:
    """Count hashed n-grams over every ``text``, and separately over the ``trusted`` rows.

    Trusted texts are split into two folds by hash, so duplicates end up in the same fold.
    """
    width = _shard_width(n_buckets)
    n_kinds = len(NgramTotals._fields)

    @releasing_memory
    def count_partition(batches: _Batches) -> _Batches:
        for batch in slice_batches(batches, "text"):
            ngrams = extract_hashed_ngrams(Words.split(batch["text"]), n_buckets)
            if payloads := _pack_by_shard(
                *_cell_counts(ngrams, to_numpy(batch["kind"])), n_kinds * width
            ):
                yield pa.record_batch(
                    {"shard": [*payloads], "data": [*payloads.values()]}
                )

    def sum_counts(partials: Iterator[dict]) -> np.ndarray:
        counts = np.zeros(n_kinds * width, np.int32)
        upper_bound = 0
        for partial in partials:
            deltas, increments = _decompress_arrays(partial["data"], 2)
            if (upper_bound := upper_bound + increments.sum()) > np.iinfo(
                counts.dtype
            ).max:
                counts = counts.astype(np.int64)
            np.add.at(counts, np.cumsum(deltas), increments.astype(counts.dtype))
        return counts

    def preaggregate_salted(key: tuple[int, int], partials: Iterator[dict]) -> _Batches:
        indices = np.flatnonzero(counts := sum_counts(partials))
        data = _compress_arrays(
            np.diff(indices, prepend=0), counts[indices].astype(np.int64)
        )
        yield pa.record_batch({"shard": key[:1], "data": [data]})

    def aggregate_shard(shard: int, partials: Iterator[dict]) -> _Batches:
        cells = sum_counts(partials).reshape(-1, n_kinds)
        untrusted, fold_a, fold_b = cells.T
        indices = np.flatnonzero(
            (untrusted >= _LEAST_UNTRUSTED_COUNT) | (fold_a > 0) | (fold_b > 0)
        )
        counts = cells[indices].T.astype(np.int64, order="C")
        counts[0] += counts[1] + counts[2]
        totals = {
            name: [x.sum()]
            for name, x in zip(NgramTotals._fields, (cells, *counts[1:]))
        }
        data = _compress_arrays(np.diff(indices, prepend=0), *counts)
        yield pa.record_batch({"shard": [shard], "data": [data], **totals})

    kind = F.when(F.col("trusted"), 1 + F.pmod(F.xxhash64("text"), F.lit(2))).otherwise(
        0
    )
    schema = "shard BIGINT, data BINARY"
    partial_counts = texts.select("text", kind.alias("kind")).mapInArrow(
        count_partition, schema
    )
    if (n_salts := _n_lanes(texts, n_buckets)) > 1:
        salted = partial_counts.withColumn("lane", F.spark_partition_id() % n_salts)
        partial_counts = _per_group(
            salted, ["shard", "lane"], [], preaggregate_salted, schema
        )
    schema += "".join(f", {name} BIGINT" for name in NgramTotals._fields)
    shards = materialize(
        _per_group(partial_counts, ["shard"], [], aggregate_shard, schema)
    )
    totals = NgramTotals(
        *shards.agg(
            *[F.zeroifnull(F.sum(name)) for name in NgramTotals._fields]
        ).first()
    )
    return RatioTable(shards.select("shard", "data"), n_buckets, totals)


def calibrate_threshold(table: RatioTable) -> float:
    """Return the midpoint of the mean log ratios of held-out trusted text and of random words.

    The trusted mean uses two-fold cross-validation: each fold is scored with the other's counts.
    The random baseline assumes that word n-grams hash uniformly over the buckets and that shape
    n-grams, which make up the other half of all n-grams, score 0.
    """
    totals = table.totals

    @releasing_memory
    def score_shards(batches: _Batches) -> _Batches:
        for row in _iter_rows(batches):
            _, raw, fold_a, fold_b = _decompress_arrays(row["data"], 4)
            held_out_gain = fold_a * totals.gains(raw, fold_b, totals.other_half)
            held_out_gain += fold_b * totals.gains(raw, fold_a, totals.one_half)
            uniform_gain = totals.gains(
                raw, fold_a + fold_b, totals.one_half + totals.other_half
            )
            yield pa.record_batch(
                {"held_out": [held_out_gain.sum()], "anywhere": [uniform_gain.sum()]}
            )

    shard_sums = table.shards.mapInArrow(
        score_shards, "held_out DOUBLE, anywhere DOUBLE"
    ).toArrow()
    held_out_gain, uniform_gain = (
        math.fsum(column.to_pylist()) for column in shard_sums.columns
    )
    trusted_mean = totals.unseen + held_out_gain / max(
        totals.one_half + totals.other_half, 1
    )
    random_mean = (totals.unseen + uniform_gain / table.buckets) / 2
    return (trusted_mean + random_mean) / 2


def collect_frequent_gains(
    table: RatioTable, min_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sorted ids and gains of stored buckets with a raw count >= ``min_count``."""
    width = _shard_width(table.buckets)
    totals = table.totals

    @releasing_memory
    def filter_frequent(batches: _Batches) -> _Batches:
        for row in _iter_rows(batches):
            indices, raw_counts, gains = _read_shard(row["data"], totals)
            is_frequent = raw_counts >= min_count
            bucket_ids = row["shard"] * width + indices[is_frequent]
            yield pa.record_batch({"bucket": bucket_ids, "gain": gains[is_frequent]})

    frequent = table.shards.mapInArrow(
        filter_frequent, "bucket BIGINT, gain DOUBLE"
    ).toArrow()
    return tuple(column.to_numpy() for column in frequent.sort_by("bucket").columns)


def text_digest() -> Column:
    """Return the digest of ``text`` that serves as the join key for its mean log ratio."""
    return F.unhex(F.sha2(text_or_empty("text"), 256)).substr(1, 16).alias("key")


def compute_mean_log_ratios(docs: DataFrame, table: RatioTable) -> DataFrame:
    """Return the ``key`` and mean n-gram ``log_ratio`` of each distinct text.

    Frequent buckets are broadcast; lookups for all other buckets are shuffled to their shards.
    """
    n_buckets = table.buckets
    width = _shard_width(table.buckets)
    totals = table.totals
    max_broadcast_buckets = max(broadcast_limit(docs.sparkSession) // 16, 1)
    frequent_buckets, frequent_gains = collect_frequent_gains(
        table, totals.raw // max_broadcast_buckets + 1
    )

    @releasing_memory
    def build_requests(batches: _Batches) -> _Batches:
        index = pd.Index(frequent_buckets)
        gains = np.append(frequent_gains, 0)
        for batch in slice_batches(batches, "text"):
            keys = batch["key"].to_pylist()
            slice_id = xxhash.xxh3_128_digest(b"".join(keys))
            gain_sums = np.zeros(len(keys))
            n_ngrams = np.zeros(len(keys), np.int64)
            rare_lookups = []
            for rows, codes, bucket_ids in extract_hashed_ngrams(
                Words.split(batch["text"]), n_buckets
            ):
                positions = index.get_indexer(bucket_ids)
                gain_sums += np.bincount(rows, gains[positions][codes], len(keys))
                n_ngrams += np.diff(np.searchsorted(rows, np.arange(len(keys) + 1)))
                misses = np.flatnonzero((positions < 0)[codes])
                rare_lookups.append(
                    bucket_ids[codes[misses]] * len(keys) + rows[misses]
                )
            payloads = _pack_by_shard(
                *np.divmod(np.sort(np.concatenate(rare_lookups)), len(keys)), width
            )
            # Put the slice's local sums in a header with a negative shard id, so it sorts before the responses.
            key_halves = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2).T
            payloads[-1 - slice_id[0]] = _compress_arrays(
                *key_halves, gain_sums, n_ngrams, np.full(len(keys), len(payloads))
            )
            yield pa.record_batch(
                {
                    "shard": [*payloads],
                    "data": [*payloads.values()],
                    "slice": [slice_id] * len(payloads),
                }
            )

    def look_up_gains(key: tuple[int, int], records: Iterator[dict]) -> _Batches:
        shard, _ = key
        gains = np.zeros(width if shard >= 0 else 0)
        for record in records:
            if record["slice"] is None:
                indices, _, stored_gains = _read_shard(record["data"], totals)
                gains[indices] = stored_gains
                continue
            if shard >= 0:
                deltas, rows = _decompress_arrays(record["data"], 2)
                partial_sums = np.bincount(rows, gains[np.cumsum(deltas)])
                rows = np.flatnonzero(partial_sums)
                record["data"] = _compress_arrays(
                    np.diff(rows, prepend=0), partial_sums[rows]
                )
            yield pa.RecordBatch.from_pylist([record])

    def compute_slice_means(slice_id: bytes, records: Iterator[dict]) -> _Batches:
        by_shard = {
            record["shard"]: record["data"] for record in records
        }  # deduplicate identical slices
        header, *shard_responses = by_shard.values()
        if min(by_shard) >= 0 or (header := _decompress_arrays(header, 5))[4][0] != len(
            shard_responses
        ):
            raise RuntimeError(
                "a repeated task read other texts, so some sums are incomplete"
            )
        gain_sums = header[2].view(np.float64).copy()
        for data in shard_responses:
            deltas, partial_sums = _decompress_arrays(data, 2)
            gain_sums[np.cumsum(deltas)] += partial_sums.view(np.float64)
        keys = [key_halves.tobytes() for key_halves in np.column_stack(header[:2])]
        means = (gain_sums + totals.unseen * header[3]) / np.maximum(header[3], 1)
        yield pa.record_batch({"key": keys, "log_ratio": means})

    schema = "shard BIGINT, data BINARY, slice BINARY"
    # Sort so that a retried task produces the same slices regardless of input row order.
    texts = docs.select(
        text_digest(), text_or_empty("text").alias("text")
    ).sortWithinPartitions("key")
    n_salts = F.lit(_n_lanes(docs, n_buckets))
    requests = texts.mapInArrow(build_requests, schema).withColumn(
        "lane", F.pmod(F.xxhash64("slice"), n_salts)
    )
    shards = table.shards.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    requests_and_shards = requests.unionByName(shards, allowMissingColumns=True)
    schema += ", lane BIGINT"
    responses = _per_group(
        requests_and_shards, ["shard", "lane"], ["slice"], look_up_gains, schema
    )
    means = _per_group(
        responses,
        ["slice"],
        ["shard"],
        compute_slice_means,
        "key BINARY, log_ratio DOUBLE",
    )
    return materialize(means.groupBy("key").agg(F.min("log_ratio").alias("log_ratio")))


class Ngrams(NamedTuple):
    """N-grams of one type in a batch slice, dictionary-encoded to avoid repeating per-hash work."""

    rows: np.ndarray
    """The row index of each occurrence."""
    codes: np.ndarray
    """The index of each occurrence into ``hashes``."""
    hashes: np.ndarray


def extract_hashed_ngrams(words: Words, n_buckets: int) -> list[Ngrams]:
    """Return word unigrams and bigrams, then shape unigrams and bigrams, hashed to bucket ids."""
    modulus = np.uint64(n_buckets)
    return [
        ngrams._replace(hashes=(ngrams.hashes % modulus).view(np.int64))
        for ngrams in _extract_ngrams(words)
    ]


def _extract_ngrams(words: Words) -> list[Ngrams]:
    def hash_bigrams(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return mix_hashes(left * np.uint64(3) + right)

    same_row = words.rows[1:] == words.rows[:-1]
    codes = words.codes.astype(np.intp)
    rows = words.rows[1:][same_row]
    left_codes = codes[:-1][same_row]
    right_codes = codes[1:][same_row]
    hashes, (shape_codes, shapes) = hash_strings(words.distinct), pd.factorize(
        _shape_hashes(words)
    )
    pair_codes, pairs = pd.factorize(
        shape_codes[left_codes] * len(shapes) + shape_codes[right_codes]
    )
    return [
        Ngrams(words.rows, codes, hashes),
        Ngrams(
            rows,
            np.arange(len(rows)),
            hash_bigrams(hashes[left_codes], hashes[right_codes]),
        ),
        Ngrams(words.rows, shape_codes[codes], shapes),
        Ngrams(
            rows,
            pair_codes,
            hash_bigrams(shapes[pairs // len(shapes)], shapes[pairs % len(shapes)]),
        ),
    ]


def _cell_counts(
    ngrams: list[Ngrams], kinds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted cell ids and their counts, where a cell is a (bucket, text kind) pair.

    The cell ids may contain duplicates.
    """
    n_kinds = len(NgramTotals._fields)
    occurrences = [np.zeros(0, np.int64)]
    preaggregated = []
    for rows, codes, bucket_ids in ngrams:
        if len(bucket_ids) > _FEW_HASHES:
            occurrences.append((n_kinds * bucket_ids)[codes] + kinds[rows])
        else:
            indices = np.flatnonzero(
                counts := np.bincount(n_kinds * codes + kinds[rows])
            )
            preaggregated.append(
                (
                    n_kinds * bucket_ids[indices // n_kinds] + indices % n_kinds,
                    counts[indices],
                )
            )
    cells, counts = np.unique(np.concatenate(occurrences), return_counts=True)
    for new_cells, new_counts in preaggregated:
        order = np.argsort(new_cells)
        positions = np.searchsorted(cells, new_cells[order])
        cells = np.insert(cells, positions, new_cells[order])
        counts = np.insert(counts, positions, new_counts[order])
    return cells, counts


def _shape_hashes(words: Words) -> np.ndarray:
    """Hash each distinct word's shape: an uppercase flag plus punctuation in its last two bytes.

    Noisy text is spread over many rare words but only a few shapes, so shape counts are reliable.
    """
    data, offsets = to_raw_bytes(words.distinct)
    shapes = to_numpy(pc.utf8_is_upper(words.distinct)).astype(np.uint64) + np.uint64(1)
    for from_end in (1, 2):
        long_enough = np.diff(offsets) >= from_end
        shapes <<= np.uint64(8)
        shapes[long_enough] += _PUNCTUATION_OR_ZERO[
            data[offsets[1:][long_enough] - from_end]
        ]
    return mix_hashes(shapes)


def _shard_width(n_buckets: int) -> int:
    return min(_MAX_SHARD_WIDTH, max(n_buckets // _MIN_SHARDS, 1))


def _n_lanes(docs: DataFrame, n_buckets: int) -> int:
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_partitions * _shard_width(n_buckets) // n_buckets, 1)


def _read_shard(
    data: bytes, totals: NgramTotals
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a shard into the local indices, raw counts and gains of its stored buckets."""
    deltas, raw, fold_a, fold_b = _decompress_arrays(data, 4)
    return (
        np.cumsum(deltas),
        raw,
        totals.gains(raw, fold_a + fold_b, totals.one_half + totals.other_half),
    )


def _pack_by_shard(
    sorted_indices: np.ndarray, values: np.ndarray, width: int
) -> dict[int, bytes]:
    """Split sorted indices by shard, delta-encode them and compress them with their values."""
    shards = sorted_indices // width
    deltas = np.diff(sorted_indices, prepend=0)
    starts = np.flatnonzero(np.diff(shards, prepend=-1))
    deltas[starts] = sorted_indices[starts] % width
    return {
        int(shards[start]): _compress_arrays(deltas[start:stop], values[start:stop])
        for start, stop in pairwise([*starts, len(shards)])
    }


def _compress_arrays(*columns: np.ndarray) -> bytes:
    """Split equal-length arrays of 64-bit values into byte planes and compress them with zstd.

    High-order bytes that are 0 for every value in an array are omitted.
    """
    widths, planes = [], []
    for column in (np.ascontiguousarray(x).view("<u8") for x in columns):
        widths.append((int(column.max(initial=1)).bit_length() + 7) // 8)
        planes += [
            column.view(np.uint8)[byte_index::8].copy()
            for byte_index in range(widths[-1])
        ]
    return bytes(widths) + zstandard.compress(b"".join(planes), 1)


def _decompress_arrays(data: bytes, n_columns: int) -> list[np.ndarray]:
    widths = data[:n_columns]
    values = zstandard.decompress(data[n_columns:])
    planes = iter(
        np.frombuffer(values, np.uint8).reshape(sum(widths), len(values) // sum(widths))
    )
    columns = []
    for width in widths:
        columns.append(column := next(planes).astype("<i8"))
        for byte_index in range(1, width):
            column.view(np.uint8)[byte_index::8] = next(planes)
    return columns


def _iter_rows(batches: _Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _per_group(
    rows: DataFrame,
    keys: list[str],
    order: list[str],
    handle: Callable[..., _Batches],
    schema: str,
) -> DataFrame:
    """Group by ``keys`` and stream each group, sorted by ``order``, to ``handle(key, group)``."""

    @releasing_memory
    def process_partition(batches: _Batches) -> _Batches:
        for key, group in groupby(_iter_rows(batches), itemgetter(*keys)):
            yield from handle(key, group)

    return (
        rows.repartition(*keys)
        .sortWithinPartitions(*keys, *order)
        .mapInArrow(process_partition, schema)
    )
