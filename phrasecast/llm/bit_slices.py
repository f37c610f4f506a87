"""A bit-sliced index over one block of integer vectors (Rinfret, O'Neil and O'Neil, 2001).

A slice is a bitmap holding one bit position of a value for every row, packed 64 rows per word. A
numeric column is a stack of slices, least significant first, and columns are added with AND, OR and
XOR. Sums grow to as many slices as they need, so the arithmetic is exact.

Each bit plane of a query's weights selects a subset of the attributes to add. The subset sums of
each small group of attributes are precomputed once per block and shared by all queries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_WORD = np.dtype("<u8")
_SUBSET_WORDS = 1 << 22
_TERM_WORDS_AT_ONCE = 1 << 19


class Matches(NamedTuple):
    """Index rows matched by a batch of queries, which are identified by zero-based position."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    """Stored as Python integers when they could overflow 64 bits."""


class BitSlicedIndex(NamedTuple):
    """A bit-sliced index whose rows are sorted by ``ids`` in ascending order."""

    ids: np.ndarray
    floors: np.ndarray
    """The minimum value of each attribute."""
    slices: np.ndarray
    """Each value minus its attribute's minimum, with shape (bit, attribute, word)."""

    @classmethod
    def of(cls, ids: np.ndarray, values: np.ndarray) -> "BitSlicedIndex":
        """Build an index from a matrix of 64-bit integers with one row per id."""
        order = np.argsort(ids)
        minimums = values.min(axis=0)
        deltas = np.ascontiguousarray((values[order] - minimums).view(np.uint64).T)
        n_bits = max(int(deltas.max(initial=0)).bit_length(), 1)
        slices = [
            _pack_bitmaps(deltas & np.uint64(1 << bit) != 0) for bit in range(n_bits)
        ]
        return cls(ids[order], minimums, np.stack(slices))

    def best(
        self, weights: np.ndarray, query_ids: np.ndarray, k: int
    ) -> Iterator[Matches]:
        """Yield the top ``k`` rows by weighted sum for each query, excluding the query's own id.

        Each row of ``weights`` is one query. Ties are broken by the smaller id. If the numbers of
        attributes and weights differ, the extra ones are ignored.
        """
        subset_sums = _subset_sums(self.slices)
        all_rows = _pack_bitmaps(np.ones(len(self.ids), bool))
        weights = weights[:, : len(self.floors)]
        self_rows = np.searchsorted(self.ids[:-1], query_ids)
        self_masks = (self.ids[self_rows] == query_ids).astype(_WORD) << (
            self_rows & 63
        ).astype(_WORD)
        batch_size = max(
            _TERM_WORDS_AT_ONCE
            // (subset_sums[:, :, 0].size * _signed_bit_width(weights)),
            1,
        )
        for start in range(0, len(weights), batch_size):
            batch = slice(start, start + batch_size)
            sums, bias = _weighted_sums(subset_sums, weights[batch])
            candidates = np.tile(all_rows, (sums.shape[1], 1))
            candidates[np.arange(len(candidates)), self_rows[batch] >> 6] ^= self_masks[
                batch
            ]
            queries, rows = _select_top_k_rows(sums, candidates, k)

            dtype = (
                np.int64 if len(sums) + _signed_bit_width(self.floors) < 63 else object
            )
            offsets = weights[batch].astype(dtype) @ self.floors[
                : weights.shape[1]
            ].astype(dtype)
            bits = sums.view(np.uint8)[:, queries, rows >> 3] >> (rows & 7) & 1
            raw_scores = (1 << np.arange(len(sums)).astype(dtype)) @ bits.astype(dtype)
            yield Matches(
                start + queries, self.ids[rows], raw_scores - bias + offsets[queries]
            )


def _subset_sums(slices: np.ndarray) -> np.ndarray:
    """Precompute the sum of every subset within each group of up to eight attributes.

    The result has shape (bit, group, subset, word).
    """
    sums = np.stack([np.zeros_like(slices), slices], axis=2)
    while sums.shape[2] < 256 and sums.size * sums.shape[2] // 2 <= _SUBSET_WORDS:
        even, odd = _split_even_odd(sums)
        merged = _ripple_carry_add(
            *np.broadcast_arrays(even[:, :, None], odd[:, :, :, None])
        )
        sums = merged.reshape(*merged.shape[:2], -1, merged.shape[-1])
    return sums


def _weighted_sums(
    subset_sums: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, int]:
    """Return all rows' weighted sums as (bit, query, word) slices, and the bias to subtract.

    The weights' sign bit has a negative place value, so the sum that it selects is complemented.
    """
    n_bits, n_groups, n_subsets, n_words = subset_sums.shape
    group_size = n_subsets.bit_length() - 1
    n_planes = _signed_bit_width(weights)
    padded = np.zeros((len(weights), n_groups * group_size), np.int64)
    padded[:, : weights.shape[1]] = weights
    planes = (
        padded.reshape(-1, n_groups, group_size)
        >> np.arange(n_planes)[:, None, None, None]
        & 1
    )
    subset_indices = planes @ (1 << np.arange(group_size)) + n_subsets * np.arange(
        n_groups
    )

    terms = subset_sums.reshape(n_bits, -1, n_words).take(
        subset_indices.transpose(2, 0, 1), axis=1
    )
    while terms.shape[1] > 1:
        terms = _ripple_carry_add(*np.split(_pad_to_even_length(terms), 2, axis=1))
    terms, shift = terms[:, 0], 1
    terms[:, -1] = ~terms[:, -1]
    bias = (1 << len(terms)) - 1 << n_planes - 1
    while terms.shape[1] > 1:
        terms = _ripple_carry_add(*_split_even_odd(terms), shift)
        shift = 2 * shift
    return terms[:, 0], bias


def _ripple_carry_add(low: np.ndarray, high: np.ndarray, shift: int = 0) -> np.ndarray:
    """Add two bit-sliced columns of equal width, with ``high`` shifted left by ``shift`` bits."""
    total = np.empty((len(low) + shift + 1, *low.shape[1:]), _WORD)
    carry = total[-1]
    half_sum = np.empty_like(total[0])
    zero = np.uint64(0)
    carry[...] = 0
    for bit in range(len(total) - 1):
        low_slice = low[bit] if bit < len(low) else zero
        if bit < shift:
            total[bit] = low_slice
            continue
        np.bitwise_xor(low_slice, high[bit - shift], out=half_sum)
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= np.bitwise_and(low_slice, high[bit - shift], out=half_sum)
    return total


def _pad_to_even_length(columns: np.ndarray) -> np.ndarray:
    """Zero-pad the second axis to a positive, even length."""
    n_missing = columns.shape[1] % 2 if columns.shape[1] else 2
    zeros = np.zeros((len(columns), n_missing, *columns.shape[2:]), _WORD)
    return np.concatenate([columns, zeros], axis=1) if n_missing else columns


def _split_even_odd(columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = _pad_to_even_length(columns)
    return padded[:, ::2], padded[:, 1::2]


def _select_top_k_rows(sums: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Select each query's top ``k`` candidates, scanning from the most significant slice down.

    Rows still undecided after the scan are exact ties. The first ones are selected, since they have
    the smallest ids.
    """
    selected = np.zeros_like(candidates)
    undecided = candidates
    remaining_slots = np.full((len(candidates), 1), k)
    for bits in sums[::-1]:
        higher = undecided & bits
        n_higher = np.bitwise_count(higher).sum(axis=1, dtype=np.int64, keepdims=True)
        all_fit = n_higher <= remaining_slots
        selected |= higher * all_fit
        undecided = higher ^ undecided * all_fit
        remaining_slots -= n_higher * all_fit
    tied = _find_set_bits(undecided)
    tie_ranks = np.arange(tied.shape[1]) - np.searchsorted(tied[0], tied[0])
    return np.hstack(
        [_find_set_bits(selected), tied[:, tie_ranks < remaining_slots[tied[0], 0]]]
    )


def _find_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Return the bitmap index and row index of each set bit, sorted by bitmap and then row."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bits = np.flatnonzero(
        np.unpackbits(bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little")
    )
    return np.stack([bitmap_idx[bits >> 6], word_idx[bits >> 6] << 6 | bits & 63])


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(_WORD)


def _signed_bit_width(numbers: np.ndarray) -> int:
    """Return the number of bits needed to represent all ``numbers`` in two's complement."""
    return int(np.maximum(numbers, ~numbers).max(initial=0)).bit_length() + 1
