"""Count the phrases of a large corpus by sorting runs of consecutive words.

Only the longest run starting at each word is shuffled, with duplicates combined map-side. Reducers
sort the runs so that those sharing a prefix are adjacent (Berberich and Bedathur, 2013). A run's
shuffle key is its shortest prefix that is not a hot key; hot prefixes are pre-aggregated map-side.
Common words are dictionary-encoded for the shuffle. Mappers and reducers process a bounded number
of runs at a time to avoid spilling. Stored partial counts are summed using the same partitioning.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import MAX_WORDS
from phrasecast.functions.text import normalize_letters, tokenize_letters
from phrasecast.scaling.hot_keys import find_hot_hashes_in_sample, key_sample_fraction
from phrasecast.scaling.parcels import (
    Batches,
    coalesce_batches,
    shuffle_and_apply,
    max_rows_in_memory,
    num_tasks_for_rows,
)
from phrasecast.scaling.sizes import estimate_num_tasks
from phrasecast.scaling.sums import segment_sums
from phrasecast.scaling.word_codes import (
    code_column_names,
    common_words,
    decode_words,
    encode_words,
    build_vocabulary,
    word_sample_fraction,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_TEXTS_PER_BATCH = 200_000


class _Runs(NamedTuple):
    """Runs as ``ids[position, run]``: 1-based indices into sorted ``vocabulary``, padded with 0."""

    vocabulary: pa.Array
    ids: np.ndarray

    def order(self) -> np.ndarray:
        """Return the indices that stably sort the runs in lexicographic order.

        Working from the last word to the first, each pass packs as many word ids as fit into one
        integer key, with the run's current position in the low bits. Sorting these keys directly
        is several times faster than an argsort.
        """
        order = positions = np.arange(self.ids.shape[1])
        word_bits = max(len(self.vocabulary).bit_length(), 1)
        position_bits = len(positions).bit_length()
        words_per_key = (63 - position_bits) // word_bits
        for stop in range(len(self.ids), 0, -words_per_key):
            key = np.zeros(len(positions), np.int64)
            for ids in self.ids[max(stop - words_per_key, 0) : stop]:
                key <<= word_bits
                key |= ids
            key = key[order] << position_bits | positions
            key.sort()
            key &= (1 << position_bits) - 1
            order = order[key]
        return order

    def take(self, indices: np.ndarray) -> "_Runs":
        return _Runs(self.vocabulary, self.ids.take(indices, axis=1))

    def stretches(self) -> Iterator[np.ndarray]:
        """Yield, per prefix length, the start of each group of sorted runs that share a prefix."""
        is_group_start = np.arange(self.ids.shape[1]) == 0
        for ids in self.ids:
            is_group_start[1:] |= ids[1:] != ids[:-1]
            yield np.flatnonzero(is_group_start)

    def hashes(self) -> Iterator[np.ndarray]:
        """Yield, per prefix length, a hash of each run's prefix that is consistent across tasks."""
        words = self.vocabulary.to_numpy(zero_copy_only=False)
        word_hashes = np.append(
            np.uint64(0), pd.util.hash_array(words, categorize=False)
        )
        prefix_hashes = np.zeros(self.ids.shape[1], np.uint64)
        for ids in self.ids:
            prefix_hashes = (prefix_hashes + word_hashes[ids]) * _HASH_MULTIPLIER
            yield (prefix_hashes >> np.uint64(8)).view(np.int64)

    def texts(self) -> pa.Array:
        is_word = self.ids.T > 0
        words = self.vocabulary.take(self.ids.T[is_word] - 1)
        runs = pa.LargeListArray.from_arrays(
            np.append(0, np.cumsum(is_word.sum(axis=1))), words
        )
        return pc.binary_join(runs, pa.scalar(b" ", words.type))


class _SampleProfile(NamedTuple):
    """Run statistics estimated from a sample. They affect only the shuffle, never the counts."""

    common: pa.Array
    hot: np.ndarray
    n_runs: int


def count_sorted_runs(
    lines: DataFrame,
    words: Column | None,
    group_col: str | None,
    min_n: int,
    max_n: int,
    above: int = 0,
    prefix_above: int = 0,
) -> DataFrame:
    """Compute the rows of ``count_ngrams``, optionally grouped by one string column."""
    # Encode the group value as an extra leading word of each run.
    label_cols = (
        [F.coalesce(F.hex(group_col), F.lit("-")).alias("label")] if group_col else []
    )
    spark = lines.sparkSession
    n_labels = len(label_cols)
    read_runs = partial(
        _read_runs, limit=max_rows_in_memory(spark), min_n=min_n, max_n=max_n
    )
    tokens = tokenize_letters("line") if words is None else words
    common, hot_hashes, n_runs = _build_sample_profile(
        lines, [tokens.alias("words"), *label_cols], read_runs
    )
    first = min_n + n_labels
    last = max_n + n_labels
    is_raw_text = words is None

    def map_partition(batches: Batches) -> Iterator[pa.Table]:
        for runs in read_runs(map(_split_words, batches) if is_raw_text else batches):
            yield _assign_run_shuffle_keys(runs, common, hot_hashes, first)

    counts = shuffle_and_apply(
        # Spark transfers one string per line to Python much faster than an array of words.
        lines.select(
            (normalize_letters("line") if is_raw_text else words).alias("words"),
            *label_cols,
        ),
        ["cnt", "shortest", *code_column_names(last)],
        max(num_tasks_for_rows(spark, n_runs), estimate_num_tasks(lines)),
        partial(
            _count_run_prefixes,
            common=common,
            first=first,
            last=last,
            above=(above, prefix_above),
        ),
        "text BINARY, cnt BIGINT",
        map_partition,
    )
    if not group_col:
        return counts.select(F.col("text").cast("string").alias("phrase"), "cnt")
    first_word = F.substring_index(F.col("text").cast("string"), " ", 1)
    return counts.select(
        F.when(first_word != "-", F.unhex(first_word).cast("string")).alias(group_col),
        F.substr("text", F.octet_length(first_word) + 2).cast("string").alias("phrase"),
        "cnt",
    )


def sum_sorted_phrases(partials: DataFrame) -> DataFrame:
    """Sum ``cnt`` per ``phrase``. Each sorted phrase costs about one word of shuffle data."""
    spark = partials.sparkSession
    limit = max_rows_in_memory(spark)

    def read_runs(batches: Batches) -> Iterator[_Runs]:
        return (_word_lists_to_runs(batch["words"]) for batch in batches)

    common, hot_hashes, _ = _build_sample_profile(
        partials, [F.split("phrase", " ", MAX_WORDS).alias("words")], read_runs
    )
    sums = shuffle_and_apply(
        partials.select(F.col("phrase").cast("binary"), F.col("cnt").cast("long")),
        ["cnt", "has_cnt", *code_column_names(MAX_WORDS)],
        num_tasks_for_rows(spark, partials.count()),
        partial(_sum_partial_counts, common=common),
        "text BINARY, cnt BIGINT",
        lambda batches: (
            _assign_phrase_shuffle_keys(table, common, hot_hashes)
            for table in coalesce_batches(batches, limit)
        ),
    )
    return sums.select(F.col("text").cast("string").alias("phrase"), "cnt")


def _build_sample_profile(
    df: DataFrame,
    columns: list[Column],
    read_runs: Callable[[Batches], Iterator[_Runs]],
) -> _SampleProfile:
    """Estimate the common words, hot prefixes and run count from a single sample of ``df``.

    ``read_runs`` builds runs from ``columns``, which must include ``words``.
    """

    def hash_prefixes(batches: Batches) -> Batches:
        for runs in read_runs(batches):
            yield pa.record_batch({"key": np.zeros(runs.ids.shape[1], np.int64)})
            for ids, hashes in zip(runs.ids, runs.hashes()):
                yield pa.record_batch({"key": hashes[ids > 0]})

    key_fraction = key_sample_fraction(df)
    fraction = max(key_fraction, word_sample_fraction(df))
    sample = df.sample(fraction, seed=0).select(columns).persist()
    try:
        keys = sample.sample(key_fraction / fraction, seed=1 << 40).mapInArrow(
            hash_prefixes, "key BIGINT"
        )
        hot_key_counts = find_hot_hashes_in_sample(keys, F.col("key"), key_fraction)
        words = (
            F.array_append("words", F.col("label"))
            if "label" in sample.columns
            else "words"
        )
        common = common_words(sample.select(F.explode(words).alias("word")))
    finally:
        sample.unpersist()
    # Every run has the empty prefix, which hashes to 0, so its count estimates the number of runs.
    return _SampleProfile(
        common, np.array(list(hot_key_counts), np.int64), hot_key_counts.get(0, 0)
    )


def _split_words(lines: pa.RecordBatch) -> pa.RecordBatch:
    lines = lines.filter(pc.not_equal(lines["words"], ""))
    return lines.set_column(0, "words", pc.split_pattern(lines["words"], " "))


def _slice_padded_ids(
    ids: np.ndarray, starts: np.ndarray, stops: np.ndarray, width: int
) -> np.ndarray:
    positions = (starts + offset for offset in range(width))
    return np.stack(
        [
            np.where(indices < stops, ids.take(indices, mode="clip"), 0)
            for indices in positions
        ]
    )


def _read_runs(batches: Batches, limit: int, min_n: int, max_n: int) -> Iterator[_Runs]:
    """Yield the longest run starting at each word, in batches of about ``limit`` runs."""
    for lines in coalesce_batches(
        batches, limit, lambda batch: len(batch["words"].values)
    ):
        word_lists = lines["words"].combine_chunks()
        words = word_lists.flatten()
        sizes = word_lists.value_lengths().fill_null(0).to_numpy()
        labels = lines["label"].chunks if "label" in lines.column_names else []
        vocabulary, ids = build_vocabulary(pa.concat_arrays([words, *labels]))
        line_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
        ends = np.cumsum(sizes)
        valid_starts = np.flatnonzero(
            ends[line_indices] - np.arange(len(words)) >= min_n
        )
        if not len(valid_starts):
            continue
        for starts in np.array_split(
            valid_starts, max(1, round(len(valid_starts) / limit))
        ):
            runs = _slice_padded_ids(ids, starts, ends[line_indices[starts]], max_n)
            if labels:
                runs = np.vstack([ids[len(words) + line_indices[starts]], runs])
            yield _Runs(vocabulary, runs)


def _assign_run_shuffle_keys(
    runs: _Runs, common: pa.Array, hot_hashes: np.ndarray, first: int
) -> pa.Table:
    """Pre-aggregate duplicate runs and hot prefixes, and assign each a shuffle key.

    ``shortest`` is the minimum length of the phrases that a row's count contributes to.
    """
    runs = runs.take(runs.order())
    *_, distinct_starts = runs.stretches()
    runs, run_counts = runs.take(distinct_starts), np.diff(
        distinct_starts, append=runs.ids.shape[1]
    )
    key = np.zeros(len(run_counts), np.int64)
    min_lengths = np.zeros(len(run_counts), np.int64)
    is_hot, parts = np.ones(len(run_counts), bool), []
    for n, (ids, hashes, starts) in enumerate(
        zip(runs.ids, runs.hashes(), runs.stretches()), 1
    ):
        pending = np.flatnonzero(is_hot & (ids > 0))
        non_hot = pending[~pd.Series(hashes[pending]).isin(hot_hashes).to_numpy()]
        key[non_hot], min_lengths[non_hot] = hashes[non_hot], n
        is_hot &= (ids > 0) & (min_lengths == 0)
        if n >= first:
            indices = starts[is_hot[starts]]
            sums = np.add.reduceat(run_counts, starts)[is_hot[starts]]
            prefix_ids = runs.take(indices).ids
            prefix_ids[n:] = 0
            parts.append([hashes[indices], prefix_ids, sums, np.full(len(indices), n)])
    indices = np.flatnonzero(min_lengths)
    parts.append(
        [
            key[indices],
            runs.take(indices).ids,
            run_counts[indices],
            min_lengths[indices],
        ]
    )
    key, ids, run_counts, min_lengths = (
        np.concatenate(column, axis=-1) for column in zip(*parts)
    )
    encoded_words = encode_words(runs.vocabulary, ids, common)
    return pa.table(
        {"key": key, "cnt": run_counts, "shortest": min_lengths, **encoded_words}
    )


def _count_run_prefixes(
    arrived: pa.Table, common: pa.Array, first: int, last: int, above: tuple[int, int]
) -> Iterator[pa.Table]:
    """Count the phrases that are prefixes of the shuffled runs, in lexicographic order."""
    runs = _Runs(*decode_words(arrived, last, common))
    order = runs.order()
    run_counts, min_lengths = (
        arrived[name].to_numpy()[order] for name in ("cnt", "shortest")
    )
    runs, (phrase_threshold, prefix_threshold) = runs.take(order), above
    counts = np.zeros((len(order), last), np.int64)
    prefix_starts = np.zeros(1, np.int64)
    for n, (ids, starts) in enumerate(zip(runs.ids, runs.stretches()), 1):
        weights = run_counts * ((ids > 0) & (min_lengths <= n) & (n >= first))
        if prefix_threshold:
            # Never prune a hot prefix: its continuations are split across tasks.
            is_rare = np.add.reduceat(weights, prefix_starts) <= prefix_threshold
            weights[
                np.repeat(is_rare, np.diff(prefix_starts, append=len(order)))
                & (min_lengths < n)
            ] = 0
        counts[starts, n - 1], prefix_starts = np.add.reduceat(weights, starts), starts
    run_indices, end_positions = np.nonzero(counts > max(phrase_threshold, 0))
    for batch_slice in _batch_slices(len(run_indices)):
        phrases = runs.take(run_indices[batch_slice])
        phrases.ids[np.arange(last)[:, None] > end_positions[batch_slice]] = 0
        yield pa.table(
            {
                "text": phrases.texts(),
                "cnt": counts[run_indices[batch_slice], end_positions[batch_slice]],
            }
        )


def _batch_slices(size: int) -> Iterator[slice]:
    return (
        slice(start, start + _TEXTS_PER_BATCH)
        for start in range(0, size, _TEXTS_PER_BATCH)
    )


def _word_lists_to_runs(word_lists: pa.Array) -> _Runs:
    """Convert each word list to a run. A null list gives an empty run, distinct from ``[""]``."""
    vocabulary, ids = build_vocabulary(word_lists.flatten())
    sizes = word_lists.value_lengths().fill_null(0).to_numpy()
    ends = np.cumsum(sizes)
    return _Runs(
        vocabulary,
        _slice_padded_ids(np.append(ids, np.int32(0)), ends - sizes, ends, MAX_WORDS),
    )


def _assign_phrase_shuffle_keys(
    partials: pa.Table, common: pa.Array, hot_hashes: np.ndarray
) -> pa.Table:
    """Key each partial count by the shortest prefix of its phrase that is not a hot key."""
    phrases = partials["phrase"].combine_chunks()
    runs = _word_lists_to_runs(pc.split_pattern(phrases, " ", max_splits=MAX_WORDS - 1))
    key = np.zeros(len(phrases), np.int64)
    pending = np.arange(len(phrases))
    for hashes in runs.hashes():
        key[pending] = hashes[pending]
        pending = pending[pd.Series(key[pending]).isin(hot_hashes).to_numpy()]
    cnt = partials["cnt"]
    encoded_words = encode_words(runs.vocabulary, runs.ids, common)
    return pa.table(
        {
            "key": key,
            "cnt": cnt.fill_null(0),
            "has_cnt": cnt.is_valid(),
            **encoded_words,
        }
    )


def _sum_partial_counts(arrived: pa.Table, common: pa.Array) -> Iterator[pa.Table]:
    """Sum the partial counts per phrase, in lexicographic order; null if all counts are null."""
    runs = _Runs(*decode_words(arrived, MAX_WORDS, common))
    order = runs.order()
    *_, starts = runs.take(order).stretches()
    sums, non_null_counts = (
        segment_sums(arrived[name].to_numpy()[order], starts)
        for name in ("cnt", "has_cnt")
    )
    for batch_slice in _batch_slices(len(starts)):
        phrases = runs.take(order[starts[batch_slice]])
        texts = pc.if_else(phrases.ids[0] > 0, phrases.texts(), None)
        yield pa.table(
            {
                "text": texts,
                "cnt": pa.array(
                    sums[batch_slice], mask=non_null_counts[batch_slice] == 0
                ),
            }
        )
