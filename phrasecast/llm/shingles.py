"""Document shingle sets and the candidate filters for the Jaccard similarity join.

Both filters are exact: they never discard a pair whose Jaccard similarity meets the threshold.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phrasecast.llm.batches import (
    Columns,
    Words,
    add_text_columns,
    to_list_array,
    lengths_to_offsets,
    mix_hashes,
)
from phrasecast.scaling.joins import broadcast_if_small, skew_join
from phrasecast.scaling.scratch import materialize
from phrasecast.scaling.sizes import disable_broadcast


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct, sorted 64-bit shingle hashes as a flat array with offsets.

    Only ASCII letters are lowercased. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    words = Words.split(pc.ascii_lower(texts))
    hashes = words.hashes()
    positions = words.positions()
    remaining_words = words.counts[words.rows] - positions
    shingles = mix_hashes(hashes)
    for step in range(1, width):
        shingles[:-step] += hashes[step:] * (remaining_words[:-step] > step)
        shingles = mix_hashes(shingles)
    is_start = (remaining_words >= width) | (positions == 0)
    shingles = shingles[is_start].view(np.int64)
    offsets = lengths_to_offsets(words.tally(is_start))
    for shingle_set in np.split(shingles, offsets[1:-1]):
        shingle_set.sort()
    is_first_occurrence = positions[is_start] == 0
    is_first_occurrence[1:] |= shingles[1:] != shingles[:-1]
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def prefilter_documents(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return each ``doc_id``'s set ``size``, ``fingerprint`` and ``may_link`` candidate flag.

    Unrelated texts almost never share a pair of shingles that are adjacent in hash order, however
    large the corpus. Similar sets must share some of their leading pairs, called probes. A
    document with too many probes that occur in no other document therefore has no near-duplicates.
    """

    def summarize_sets(texts: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_sets(texts, width)
        sizes = np.diff(offsets)
        probe_counts, max_misses = np.array(
            [_plan_probes(size, threshold) for size in sizes.tolist()]
        ).T
        positions = np.arange(len(shingles)) - np.repeat(offsets[:-1], sizes)
        probe_indices = np.flatnonzero(positions < np.repeat(probe_counts, sizes))
        prev_shingles = (
            shingles[probe_indices - 1] * (positions[probe_indices] > 0)
        ).view(np.uint64)
        probes = to_list_array(
            mix_hashes(prev_shingles).view(np.int64) + shingles[probe_indices],
            lengths_to_offsets(probe_counts),
        )
        fingerprints = _compute_fingerprints(shingles, offsets)
        return {
            "size": sizes,
            "fingerprint": fingerprints,
            "probes": probes,
            "spare": max_misses,
        }

    schema = "size BIGINT, fingerprint BINARY, probes ARRAY<BIGINT>, spare BIGINT"
    summaries = materialize(add_text_columns(docs, schema, summarize_sets).drop("text"))
    unique_probe_counts = (
        summaries.select("doc_id", F.explode("probes").alias("probe"))
        .groupBy("probe")
        .agg(F.count("*").alias("holders"), F.min("doc_id").alias("doc_id"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("unshared"))
    )
    doc_summaries = summaries.groupBy("doc_id").agg(
        F.max(F.struct("size", "fingerprint", "spare")).alias("set"),
        F.count("*").alias("rows"),
    )
    is_candidate = F.expr(
        "set.size > 0 AND (rows > 1 OR zeroifnull(unshared) <= set.spare)"
    )
    joined = doc_summaries.join(
        disable_broadcast(unique_probe_counts), "doc_id", "left"
    )
    return joined.select(
        "doc_id", "set.size", "set.fingerprint", is_candidate.alias("may_link")
    )


def deduplicate_shingle_sets(
    docs: DataFrame, prefiltered: DataFrame, width: int
) -> DataFrame:
    """Return one row per distinct candidate set, with its ``shingles`` and smallest ``doc_id``."""

    def compute_shingle_columns(texts: pa.Array) -> Columns:
        shingles, offsets = compute_shingle_sets(texts, width)
        return {
            "found": _compute_fingerprints(shingles, offsets),
            "shingles": to_list_array(shingles, offsets),
        }

    representatives = materialize(
        prefiltered.filter("may_link")
        .groupBy("fingerprint", "size")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    representative_docs = docs.join(
        broadcast_if_small(representatives, row_bytes=48), "doc_id"
    )
    return (
        add_text_columns(
            representative_docs,
            "found BINARY, shingles ARRAY<BIGINT>",
            compute_shingle_columns,
        )
        .filter("found = fingerprint")
        .select("doc_id", "fingerprint", "size", "shingles")
        .dropDuplicates(["doc_id"])
    )


def assign_blocking_keys(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return ``block``, ``doc_id`` and ``size`` rows such that similar sets share a block.

    Uses prefix filtering: two sets with an overlap of at least n still share a token after the
    n - 1 most frequent tokens of each are dropped. Tokens with the same minimum ``doc_id`` form
    one block, so a group of near-duplicates produces a few blocks rather than one per token.
    """
    postings = shingle_sets.select(
        "doc_id", "size", F.explode("shingles").alias("token")
    )
    doc_frequency = F.count("*").alias("holders")
    frequencies = materialize(
        postings.groupBy("token").agg(doc_frequency).filter("holders > 1")
    )
    frequency_window = Window.partitionBy("doc_id").orderBy(F.desc("holders"), "token")
    rare_postings = materialize(
        skew_join(disable_broadcast(postings), frequencies, ["token"], "inner")
        .withColumn("place", F.row_number().over(frequency_window).cast("long"))
        .filter(
            F.col("place") * threshold.denominator
            >= F.col("size") * threshold.numerator
        )
        .select("token", "doc_id", "size")
    )
    token_stats = rare_postings.groupBy("token").agg(
        F.min("doc_id").alias("block"), doc_frequency
    )
    token_blocks = materialize(token_stats.filter("holders > 1").drop("holders"))
    return (
        skew_join(rare_postings, token_blocks, ["token"], "inner")
        .select("block", "doc_id", "size")
        .distinct()
    )


def _compute_fingerprints(shingles: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, offsets[1:-1])
    ]


def _plan_probes(size: int, threshold: Fraction) -> tuple[int, int]:
    """Return how many probes a set emits and how many may be missing from a similar set's probes.

    A token missing from the other set breaks two pairs, and an extra token breaks one. More probes
    are emitted than can break, so that a single shared passage is not enough to pass the filter.
    """

    def max_broken_pairs(n: int) -> int:
        return (
            2
            * n
            * (threshold.denominator - threshold.numerator)
            // threshold.denominator
        )

    def probe_margin(n: int) -> int:
        return max_broken_pairs(n) // 4 + 1

    n_probes = min(size, max_broken_pairs(size) + probe_margin(size))
    min_matches = min(
        size - max_broken_pairs(size), probe_margin(math.ceil(size * threshold))
    )
    return n_probes, n_probes - min_matches
