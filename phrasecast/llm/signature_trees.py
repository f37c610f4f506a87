"""Signature tree for the similarity self-join of the sets in one tile.

Leaves are sets. Each node stores the bitwise OR of the token bitmaps in its subtree and the range
of their set sizes. The tree is traversed against itself, and a node pair is pruned, along with all
set pairs below it, when the upper bound on overlap given by their signatures is too small.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_MAX_BITS = 1 << 16
_WORD_BATCH_SIZE = 1 << 16
_MIXED_GROUP = -1


class _Level(NamedTuple):
    """The nodes at one tree level. Node ``i`` is the parent of nodes ``2i`` and ``2i + 1``."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray
    shared: np.ndarray
    """Maximum number of tokens that any set in the subtree shares with the rest of the tile."""
    hidden: np.ndarray
    """Maximum number of tokens that any set in the subtree loses to bit collisions in its bitmap."""

    def parents(self) -> "_Level":
        left_children = np.arange(0, len(self.smallest), 2)
        reducers = (np.bitwise_or, np.minimum, np.maximum, np.maximum, np.maximum)
        return _Level(
            *(
                reducer.reduceat(field, left_children)
                for reducer, field in zip(reducers, self)
            )
        )

    def max_overlap(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        overlap = np.bitwise_count(self.bitmaps[left] & self.bitmaps[right]).sum(
            1, dtype=np.int64
        )
        overlap += np.minimum(self.hidden[left], self.hidden[right])
        return np.minimum(overlap, np.minimum(self.shared[left], self.shared[right]))


class SignatureTree:
    """A tree over non-empty sets (arrays of distinct tokens). Similar sets should be adjacent.

    ``groups`` assigns each set a 0-based group ID; sets in the same group are not compared. Given
    a prebuilt leaf level instead of sets, the tree matches all pairs the bitmaps cannot rule out.
    """

    def __init__(
        self,
        sets: list[np.ndarray] | _Level,
        groups: np.ndarray,
        max_bits: int = _MAX_BITS,
    ):
        self.groups = groups.copy()
        leaves, skip_verification = (
            (sets, True)
            if isinstance(sets, _Level)
            else _build_leaf_level(sets, max_bits)
        )
        self._sets = None if skip_verification else sets
        self._levels = [leaves]
        while len(self._levels[-1].smallest) > 1:
            self._levels.append(self._levels[-1].parents())

    def matches(
        self, threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of ``(left, right, jaccard)`` for all pairs at or above the threshold.

        The traversal is depth-first, so groups merged between batches allow further pruning.
        """
        batch_size = max(1, _WORD_BATCH_SIZE // self._levels[0].bitmaps.shape[1])
        node_groups = self._node_groups()
        stack = [(len(self._levels) - 1, np.zeros((2, 1), np.intp))]
        while stack:
            depth, pairs = stack.pop()
            left_group, right_group = node_groups[depth][pairs]
            pairs = pairs[:, (left_group != right_group) | (left_group == _MIXED_GROUP)]
            pairs, overlap = self._promising(depth, pairs, threshold)
            if depth > 0:
                children = _child_pairs(pairs, len(self._levels[depth - 1].smallest))
                starts = range(0, children.shape[1], batch_size)
                stack += [
                    (depth - 1, children[:, start : start + batch_size])
                    for start in starts
                ]
            elif len(overlap):
                yield *pairs, overlap / (
                    self._levels[0].smallest[pairs].sum(axis=0) - overlap
                )
                node_groups = self._node_groups()

    def merge_matching_groups(self, threshold: Fraction) -> None:
        """Merge the groups of all matching sets, keeping the smallest group ID in each merge."""
        groups = self.groups
        for left, right, _ in self.matches(threshold):
            while len(left):
                min_group, max_group = sorted((groups[left[0]], groups[right[0]]))
                groups[groups == max_group] = min_group
                is_unmerged = groups[left] != groups[right]
                left = left[is_unmerged]
                right = right[is_unmerged]

    def _promising(
        self, depth: int, pairs: np.ndarray, threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate node pairs and their overlap bounds (exact for leaves built from sets)."""
        level, (numerator, denominator) = (
            self._levels[depth],
            threshold.as_integer_ratio(),
        )

        def filter_by_overlap(
            pairs: np.ndarray, overlap: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            meets_threshold = overlap * (
                numerator + denominator
            ) >= numerator * level.smallest[pairs].sum(axis=0)
            return pairs[:, meets_threshold], overlap[meets_threshold]

        passes_size_filter = denominator * level.largest[pairs].min(
            0
        ) >= numerator * level.smallest[pairs].max(0)
        pairs = pairs[:, passes_size_filter]
        pairs, overlap = filter_by_overlap(pairs, level.max_overlap(*pairs))
        if depth > 0 or self._sets is None:
            return pairs, overlap
        sets = self._sets
        exact_overlap = [
            len(np.intersect1d(sets[a], sets[b], assume_unique=True))
            for a, b in pairs.T
        ]
        return filter_by_overlap(pairs, np.array(exact_overlap, np.int64))

    def _node_groups(self) -> list[np.ndarray]:
        """Return each node's group ID per level, or ``_MIXED_GROUP`` if it spans several groups."""
        levels = [self.groups.copy()]
        while len(levels) < len(self._levels):
            left_children = np.arange(0, len(levels[-1]), 2)
            min_groups, max_groups = (
                reducer.reduceat(levels[-1], left_children)
                for reducer in (np.minimum, np.maximum)
            )
            levels.append(np.where(min_groups == max_groups, min_groups, _MIXED_GROUP))
        return levels


def hashed_bitmap(tokens: np.ndarray) -> np.ndarray:
    """Build a power-of-two bitmap indexed by the hashes' low bits, with 4 to 8 bits per hash."""
    bits = np.zeros(max(1 << (4 * len(tokens) - 1).bit_length(), 64), bool)
    bits[tokens & (len(bits) - 1)] = True
    return np.packbits(bits).view(np.uint64)


def merge_candidate_groups(
    bitmaps: list[np.ndarray],
    sizes: np.ndarray,
    groups: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    """Merge the groups of all sets that may match, based on their sizes and hashed bitmaps.

    Builds one tree per bitmap width. Wider bitmaps are OR-folded to that width and included if
    their set size is compatible.
    """
    widths = np.array([len(bitmap) for bitmap in bitmaps])
    groups = groups.copy()
    for width in np.unique(widths):
        max_size = (
            sizes[widths == width].max() * threshold.denominator // threshold.numerator
        )
        indices = np.flatnonzero((widths >= width) & (sizes <= max_size))
        folded = np.stack(
            [np.bitwise_or.reduce(bitmaps[i].reshape(-1, width)) for i in indices]
        )
        leaf_sizes = sizes[indices]
        n_bits = np.bitwise_count(folded).sum(axis=1, dtype=np.int64)
        tree = SignatureTree(
            _Level(folded, leaf_sizes, leaf_sizes, leaf_sizes, leaf_sizes - n_bits),
            groups[indices],
        )
        tree.merge_matching_groups(threshold)
        group_mapping = np.arange(groups.max() + 1)
        group_mapping[groups[indices]] = tree.groups
        groups = group_mapping[groups]
    return groups


def _build_leaf_level(sets: list[np.ndarray], max_bits: int) -> tuple[_Level, bool]:
    """Return the leaf level and whether it is collision-free. Only shared tokens get bits."""
    sizes = np.array([len(tokens) for tokens in sets])
    _, tokens, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared_ranks = np.cumsum(frequencies > 1)
    is_shared = frequencies[tokens] > 1
    set_indices = np.repeat(np.arange(len(sets)), sizes)[is_shared]
    bits = (shared_ranks[tokens[is_shared]] - 1) % max_bits
    bitmaps = np.zeros(
        (len(sets), min(shared_ranks[-1], max_bits) // 64 + 1), np.uint64
    )
    np.bitwise_or.at(
        bitmaps, (set_indices, bits >> 6), np.uint64(1) << (bits & 63).astype(np.uint64)
    )
    n_shared = np.bincount(set_indices, minlength=len(sets))
    n_collisions = n_shared - np.bitwise_count(bitmaps).sum(axis=1, dtype=np.int64)
    return (
        _Level(bitmaps, sizes, sizes, n_shared, n_collisions),
        shared_ranks[-1] <= max_bits,
    )


def _child_pairs(pairs: np.ndarray, n_children: int) -> np.ndarray:
    """Expand node pairs into their child pairs, returning each unordered pair once."""
    child_offsets = np.array([[0, 0, 1, 1], [0, 1, 0, 1]])
    children = (2 * pairs[:, :, None] + child_offsets[:, None, :]).reshape(2, -1)
    return children[:, (children[0] <= children[1]) & (children[1] < n_children)]
