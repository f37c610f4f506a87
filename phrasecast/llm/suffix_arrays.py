"""Find maximal repetitions with an enhanced suffix array, vectorised over a batch of texts.

A square is two adjacent copies of ``d`` tokens. It is branching if the tokens after the two copies
differ, that is, if its two suffixes lie in different children of an LCP interval of depth ``d``.
Every maximal repetition ends in a branching square, and its other squares are left rotations of
that one (Stoye and Gusfield, 2002; Abouelhoda, Kurtz and Ohlebusch, 2004). Intervals are stored
only as pairs of array indices, and any input needs at most n log n tests and rotations.

``tokens`` must be non-negative integers, and the first and last must be unique sentinels.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from phrasecast.llm.batches import lengths_to_offsets

_TESTS_AT_ONCE = 1 << 19


class Repetitions(NamedTuple):
    """Spans at least twice as long as their smallest ``periods``; ``ends`` are exclusive."""

    starts: np.ndarray
    ends: np.ndarray
    periods: np.ndarray


class SuffixArray(NamedTuple):
    """The suffix array of ``tokens``, its inverse, and the longest common prefix (LCP) array."""

    suffixes: np.ndarray
    ranks: np.ndarray
    lcp: np.ndarray
    """``lcp[k]`` is the LCP length of the suffixes ranked ``k - 1`` and ``k``; 0 at both ends."""

    @classmethod
    def of(cls, tokens: np.ndarray) -> "SuffixArray":
        suffixes, ranks = _build_suffix_array(tokens)
        return cls(suffixes, ranks, _build_lcp_array(tokens, suffixes))

    def branching_squares(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ends and periods of all branching squares, in batches of bounded size.

        Each boundary between two children of an LCP interval separates the later child from the
        earlier ones. For each suffix on the smaller side, check whether the suffix ``depth``
        tokens before or after it falls in the rank range of the other side.
        """
        lcp, n_suffixes = self.lcp, len(self.ranks)
        boundaries = np.flatnonzero(lcp)
        depths = lcp[boundaries]
        left_bounds = _find_previous_smaller(lcp, boundaries, depths)
        right_bounds = n_suffixes - _find_previous_smaller(
            lcp[::-1], n_suffixes - boundaries, depths + 1
        )
        is_left_smaller = boundaries - left_bounds < right_bounds - boundaries
        scan_starts = np.where(is_left_smaller, left_bounds, boundaries)
        scan_sizes = np.minimum(boundaries - left_bounds, right_bounds - boundaries)
        lows = np.where(is_left_smaller, boundaries, left_bounds)
        highs = np.where(is_left_smaller, right_bounds, boundaries)

        batch_ids = np.cumsum(scan_sizes) // _TESTS_AT_ONCE
        for batch in np.split(
            np.arange(len(boundaries)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            boundary_ids = np.repeat(batch, scan_sizes[batch])
            scan_offsets = np.arange(len(boundary_ids)) - np.repeat(
                lengths_to_offsets(scan_sizes[batch])[:-1], scan_sizes[batch]
            )
            candidates = self.suffixes[scan_starts[boundary_ids] + scan_offsets]
            depth = depths[boundary_ids]
            low = lows[boundary_ids]
            high = highs[boundary_ids]
            for shifted in (candidates - depth, candidates + depth):
                # Out-of-range positions are clipped to the sentinels, which lie in no interval.
                ranks = self.ranks.take(shifted, mode="clip")
                matches = np.flatnonzero((low <= ranks) & (ranks < high))
                yield np.maximum(candidates[matches], shifted[matches]) + depth[
                    matches
                ], depth[matches]


def find_maximal_repetitions(tokens: np.ndarray) -> Repetitions:
    """Return all repetitions that cannot be extended on either side, sorted by start, then period.

    Among squares with the same end, the shortest is rotated left as far as possible. Longer squares
    contained in that span repeat its period, so they are merged into it without being rotated.
    """
    ends, periods = map(
        np.concatenate, zip(*SuffixArray.of(tokens).branching_squares())
    )
    order = np.lexsort((periods, ends))
    ends, periods = ends[order], periods[order]
    results = [np.zeros((3, 0), np.int64)]
    while len(ends):
        is_shortest = np.diff(ends, prepend=0) > 0
        end = ends[is_shortest]
        period = periods[is_shortest]
        prev_position = end - 2 * period - 1
        start = (
            prev_position
            + 1
            - _match_lengths(tokens, prev_position, prev_position + period, step=-1)
        )
        results.append(np.stack([start, end, period]))
        starts_before_span = ends - 2 * periods < start[np.cumsum(is_shortest) - 1]
        ends = ends[starts_before_span]
        periods = periods[starts_before_span]
    merged = np.concatenate(results, axis=1)
    return Repetitions(*merged[:, np.lexsort((merged[2], merged[0]))])


def _build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and ranks by prefix doubling, re-sorting only tied suffixes."""
    size = len(tokens)
    suffixes = np.arange(size)
    tied = np.arange(size)
    ranks = np.empty(size, np.int64)
    keys, prefix_length = tokens, 1
    while len(tied):
        order = np.argsort(keys)
        starts = suffixes[tied][order]
        is_group_start = np.diff(keys[order], prepend=-1, append=-1) != 0
        suffixes[tied], ranks[starts] = starts, np.maximum.accumulate(
            tied * is_group_start[:-1]
        )
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        tied = tied[still_tied]
        starts = starts[still_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_length]
        prefix_length = 2 * prefix_length
    return suffixes, ranks


def _build_lcp_array(tokens: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Build the LCP array, comparing only adjacent suffixes whose preceding tokens differ.

    For any other pair, the match ends at the same position as for the pair one token earlier.
    """
    preceding_tokens = tokens[suffixes - 1]
    irreducible = np.flatnonzero(preceding_tokens[1:] != preceding_tokens[:-1])
    prev_suffixes = suffixes[irreducible]
    next_suffixes = suffixes[irreducible + 1]
    match_ends = np.arange(len(tokens))
    match_ends[next_suffixes] = next_suffixes + _match_lengths(
        tokens, prev_suffixes, next_suffixes, step=1
    )
    return np.append(np.maximum.accumulate(match_ends)[suffixes] - suffixes, 0)


def _match_lengths(
    tokens: np.ndarray, left: np.ndarray, right: np.ndarray, step: int
) -> np.ndarray:
    """Return the match length for each pair of distinct positions, in the direction of ``step``."""
    lengths = (tokens[left] == tokens[right]).astype(np.int64)
    active, n_matched = np.flatnonzero(lengths), 1
    while len(active):
        width = min(n_matched, max(_TESTS_AT_ONCE // len(active), 1))
        window = step * np.arange(n_matched, n_matched + width)
        left_tokens, right_tokens = (
            tokens.take(x[active, None] + window, mode="clip") for x in (left, right)
        )
        extensions = np.logical_and.accumulate(left_tokens == right_tokens, axis=1).sum(
            axis=1
        )
        lengths[active] += extensions
        active, n_matched = active[extensions == width], n_matched + width
    return lengths


def _find_previous_smaller(
    values: np.ndarray, ends: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Return the last index before each end whose value is below the corresponding limit.

    ``values[0]`` must be below every limit. If the immediately preceding index does not qualify,
    the search recurses on the minima of adjacent pairs of values.
    """
    indices = ends - 1
    unresolved = np.flatnonzero(values[indices] >= limits)
    if len(unresolved):
        minima = np.minimum(values[:-1:2], values[1::2])
        limits = limits[unresolved]
        pair_starts = 2 * _find_previous_smaller(minima, ends[unresolved] // 2, limits)
        indices[unresolved] = pair_starts + (values[pair_starts + 1] < limits)
    return indices
