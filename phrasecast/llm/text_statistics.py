"""Exact per-text counts used by the quality rules and the quality classifier."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from phrasecast.llm.batches import Words, lengths_to_offsets, to_raw_bytes, to_numpy

SYMBOLS = b"#*$%&|<>"

# The window width doubles at each step, from one word to eight.
_DOUBLING_STEPS = (1, 2, 4)


def compute_basic_counts(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Count each text's words, word code points, symbols, duplicate lines and repeated words."""
    return {
        "n_words": words.counts,
        "word_chars": words.total(to_numpy(pc.utf8_length(words.distinct))),
        "n_symbols": count_characters(words, SYMBOLS),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def count_characters(words: Words, characters: bytes) -> np.ndarray:
    """Count the total occurrences of the given visible ASCII characters in each text."""
    data, offsets = to_raw_bytes(words.distinct)
    is_target_byte = np.isin(np.arange(256), list(characters))
    return words.total(np.diff(lengths_to_offsets(is_target_byte[data])[offsets]))


def assign_word_ids_per_text(words: Words) -> np.ndarray:
    """Assign a dense ID to each distinct (text, word) pair."""
    return pd.factorize(words.rows * len(words.distinct) + words.codes)[0]


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines that duplicate an earlier line in the same text."""
    lines = Words.of(pc.split_pattern(texts, "\n"))
    has_word = ~to_numpy(pc.ascii_is_space(lines.distinct))[lines.codes]
    return lines.tally(
        has_word & pd.Index(assign_word_ids_per_text(lines)).duplicated()
    )


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    """Count the words covered by an eight-word window that occurs at least twice in its text."""
    n_words = len(words.codes)
    window_ids = assign_word_ids_per_text(words)
    starts = np.arange(n_words)
    for width in _DOUBLING_STEPS:
        # A window repeats only if both halves do, which quickly prunes most candidates. A window
        # that crosses a text boundary cannot repeat, because IDs are scoped to each text.
        starts, window_ids = _filter_repeated(starts, window_ids)
        id_by_position = np.full(n_words + width, -1)
        id_by_position[starts] = window_ids
        starts = starts[id_by_position[starts + width] >= 0]
        window_ids = pd.factorize(
            id_by_position[starts] * n_words + id_by_position[starts + width]
        )[0]
    starts, _ = _filter_repeated(starts, window_ids)
    is_covered = np.zeros(n_words, bool)
    for offset in range(2 * _DOUBLING_STEPS[-1]):
        is_covered[starts + offset] = True
    return words.tally(is_covered)


def _filter_repeated(
    starts: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_repeated = np.bincount(ids)[ids] > 1
    return starts[is_repeated], ids[is_repeated]
