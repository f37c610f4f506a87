"""Exact token counts for every prefix of a text, for SentencePiece BPE models.

Truncating a text changes its last tokens, so prefix counts cannot be derived from the full text's
encoding, and they can even decrease as the prefix grows. They are computed by dynamic programming
instead. A sequence of pieces is a BPE encoding if and only if every adjacent pair is the encoding
of its concatenation. A prefix therefore ends in the unique piece that can follow the last piece of
the prefix before it, and

    count[end] = count[end - len(piece)] + 1.

Once the table is computed, any truncation or token budget query is a lookup.
"""

from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.llm.batches import (
    Columns,
    add_text_columns,
    to_list_array,
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
    to_numpy,
)

_SPACE_MARK = "▁"
_MAX_CACHE_ENTRIES = 400_000
_MAX_CACHE_KEY_CHARS = 32


def count_tokens(docs: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Add each text's byte and token counts and check it against a token limit.

    Adds ``n_bytes``, ``n_tokens``, ``over_limit`` and ``fitting_chars``, the length in code points
    of the longest prefix within the limit. A text of exactly ``limit`` tokens is not over the
    limit. BOS and EOS tokens are not counted, and special token names are treated as plain text.
    Null text is treated as empty, with all counts 0, and empty input gives empty output. All rows
    are preserved, including duplicates. Other columns pass through unchanged unless they share a
    name with an added column. Memory use for a very long text is proportional to its length.
    """
    if limit < 0:
        raise ValueError("the limit must not be negative")
    counter = PrefixCounter(read_pieces(model_file))

    def compute_token_stats(texts: pa.Array) -> Columns:
        counts, offsets = counter.prefix_counts(texts)
        n_tokens = counts[offsets[1:] - 1]
        within_limit = np.flatnonzero(counts <= limit)
        return {
            "n_bytes": to_numpy(pc.binary_length(texts)),
            "n_tokens": n_tokens,
            "over_limit": n_tokens > limit,
            "fitting_chars": within_limit[
                np.searchsorted(within_limit, offsets[1:]) - 1
            ]
            - offsets[:-1],
        }

    schema = "n_bytes BIGINT, n_tokens BIGINT, over_limit BOOLEAN, fitting_chars BIGINT"
    return add_text_columns(docs, schema, compute_token_stats)


def with_prefix_counts(docs: DataFrame, model_file: str) -> DataFrame:
    """Add ``prefix_counts``, whose element ``i`` is the token count of the first ``i`` code points.

    Persist the column to run later queries without the tokenizer. Null or empty text gives ``[0]``.
    """
    counter = PrefixCounter(read_pieces(model_file))
    return add_text_columns(
        docs,
        "prefix_counts ARRAY<INT>",
        lambda texts: {"prefix_counts": to_list_array(*counter.prefix_counts(texts))},
    )


def truncate_to_budget(
    text: Column, prefix_counts: Column, budget: Column | int
) -> Column:
    """Return the longest prefix of ``text`` that has at most ``budget`` tokens."""
    lengths = F.transform(
        prefix_counts, lambda count, length: F.when(count <= budget, length)
    )
    return F.left(text, F.array_max(lengths))


def read_pieces(model_file: str) -> dict[str, float]:
    """Read each piece's merge priority from a BPE model with identity normalization."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    sample_text = " Aﬁ\t "
    preserves_text = model.normalize(sample_text) == f" {sample_text}".replace(
        " ", _SPACE_MARK
    )
    if not preserves_text or not model.is_byte(model.piece_to_id("<0x00>")):
        raise ValueError(
            "the model must fall back on bytes and only put a space before its input"
        )
    return {
        model.id_to_piece(i).replace(_SPACE_MARK, " "): model.get_score(i)
        for i in range(len(model))
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
    }


class PrefixCounter:
    """Computes prefix token counts within a task, with bounded segment and piece-pair caches."""

    def __init__(self, scores: dict[str, float]) -> None:
        self._scores = scores
        self._longest = max(map(len, scores))
        char_pairs = np.array(
            [(ord(a), ord(b)) for piece in scores for a, b in pairwise(piece)]
        )
        alphabet = np.unique(char_pairs)
        self._letter_of = np.zeros(alphabet[-1] + 2, np.int32)
        self._letter_of[alphabet] = np.arange(1, len(alphabet) + 1)
        self._joinable = np.zeros((len(alphabet) + 1,) * 2, bool)
        self._joinable[*self._letter_of[char_pairs].T] = True
        self._follows: dict[tuple[str, str], bool] = {}
        self._steps: dict[bytes, bytes] = {}

    def prefix_counts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the prefix token counts of all texts as a flat array with per-text offsets.

        No token can span two characters that are never adjacent in any piece. Texts are split at
        those boundaries, and the recurrence runs once per distinct segment.
        """
        offsets = lengths_to_offsets(to_numpy(pc.utf8_length(texts)) + 1)
        joined_text = "".join(f" {text}" for text in to_numpy(texts)).replace(
            _SPACE_MARK, " "
        )
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.int32)
        char_ids = self._letter_of.take(code_points, mode="clip")
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._joinable[char_ids[:-1], char_ids[1:]]
        is_boundary[offsets] = True

        segments = from_raw_bytes(
            code_points, 4 * np.flatnonzero(is_boundary), pa.binary()
        )
        segments = segments.dictionary_encode()
        deltas, _ = to_raw_bytes(
            self._steps_of(segments.dictionary).take(segments.indices)
        )
        counts = np.cumsum(deltas.view(np.int8), dtype=np.int32)
        starts = offsets[:-1]
        counts -= np.repeat(counts[starts] - deltas[starts], np.diff(offsets))
        counts[starts] = 0  # The tokenizer only prepends a space to non-empty text
        return counts, offsets

    def _steps_of(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token count deltas, as one signed byte per character."""
        for cache in (self._steps, self._follows):
            if len(cache) > _MAX_CACHE_ENTRIES:
                cache.clear()
        keys = to_numpy(segments).tolist()
        prev_segment = ""
        last_pieces = [""]
        counts = [0]
        deltas = bytearray()
        # Sort so that each segment reuses the entries for its common prefix with the previous one.
        uncached_keys = sorted(key for key in keys if key not in self._steps)
        for key in uncached_keys:
            segment = str(key, "utf-32-le")
            prefix_length = len(commonprefix((prev_segment, segment)))
            del (
                last_pieces[prefix_length + 1 :],
                counts[prefix_length + 1 :],
                deltas[prefix_length:],
            )
            for end in range(prefix_length + 1, len(segment) + 1):
                piece = self._last_piece(segment, end, last_pieces)
                n_tokens = 1 if piece in self._scores else len(piece.encode())
                last_pieces.append(piece)
                counts.append(counts[end - len(piece)] + n_tokens)
                deltas.append((counts[end] - counts[end - 1]) & 0xFF)
            self._steps[key], prev_segment = bytes(deltas), segment
        segment_deltas = pa.array([self._steps[key] for key in keys], pa.binary())
        for key in uncached_keys:
            if len(key) > 4 * _MAX_CACHE_KEY_CHARS:
                del self._steps[key]
        return segment_deltas

    def _last_piece(self, segment: str, end: int, last_pieces: list[str]) -> str:
        scores, pair_cache = self._scores, self._follows
        for start in range(max(0, end - self._longest), end - 1):
            piece = segment[start:end]
            if piece in scores:
                pair = (last_pieces[start], piece)
                if (is_valid_pair := pair_cache.get(pair)) is None:
                    is_valid_pair = pair_cache[pair] = (
                        self._merged("".join(pair))[-1] == piece
                    )
                if is_valid_pair:
                    return piece
        return segment[end - 1]

    def _merged(self, text: str) -> list[str]:
        """Apply naive BPE to a two-piece string: highest-scoring merge first, leftmost on ties."""
        symbols = list(text)
        while merges := [
            (-self._scores[a + b], index)
            for index, (a, b) in enumerate(pairwise(symbols))
            if a + b in self._scores
        ]:
            _, index = min(merges)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols
