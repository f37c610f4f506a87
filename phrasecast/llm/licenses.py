"""Licence notice detection using a positional inverted index of rare template words.

The first pass computes the document frequency of each template word. The words with the highest
IDF are indexed by template and position. The second pass looks up these words in each document.
Where two postings agree on a template's start offset, the text at that offset is aligned with the
template and must contain its key phrases.

A template that allows e word edits has e + 2 words indexed, so at least two always match. Document
frequencies therefore affect only the number of candidates checked, never the result.
"""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.llm.batches import (
    Columns,
    Words,
    add_text_columns,
    from_raw_bytes,
    lengths_to_offsets,
    to_raw_bytes,
    slice_batches,
    to_numpy,
    configure_arrow_batch_size,
)
from phrasecast.llm.columns import text_or_empty
from phrasecast.llm.license_templates import BASE_PHRASES, TEMPLATES, Template

MENTION_SCORE = 0.5

_FINDINGS_SCHEMA = (
    "n_words BIGINT, n_base BIGINT, first_word BIGINT, last_word BIGINT, "
    "base_labels ARRAY<STRING>, labels ARRAY<STRING>, score DOUBLE"
)
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, max_altered: float = 0.2
) -> DataFrame:
    """Add columns describing the licences detected in each document's full text.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased; ``n_words`` is
    their count. ``n_base`` counts occurrences of ``BASE_PHRASES``, ``first_word`` and ``last_word``
    are the 0-based positions of the first and last occurrence, and ``base_labels`` holds their
    labels. ``labels`` also includes every template that matches with at most a ``max_altered``
    fraction of its words inserted, deleted or substituted. Both arrays are sorted and deduplicated.
    ``score`` is the fraction of unaltered words in the best match, at least ``MENTION_SCORE`` if a
    base phrase occurs, and 0 if nothing matches.

    Null or empty text has no words, positions or labels, and empty input gives empty output. All
    rows are preserved, including duplicates. Other columns pass through unchanged unless they share
    a name with an added column. Memory use for a very long text is proportional to its length.
    """
    phrases = [text for t in templates for text in (t.text, *t.key_phrases)]
    vocabulary = _tokenize(pa.array([*BASE_PHRASES, *phrases])).distinct
    frequencies = _document_frequencies(docs, vocabulary)
    notices = [
        _Notice.compile(template, vocabulary, max_altered) for template in templates
    ]
    index = _Index.build(notices, frequencies)
    base_phrases = {
        label: _phrase_ids(phrase, vocabulary) for phrase, label in BASE_PHRASES.items()
    }

    def detect_licenses(texts: pa.Array) -> Columns:
        words = _tokenize(texts)
        ids = _word_ids(words, vocabulary)
        offsets = lengths_to_offsets(words.counts)
        base_matches = _match_base_phrases(words, ids, base_phrases)
        scores = [
            dict.fromkeys(labels, MENTION_SCORE)
            for labels in base_matches["base_labels"]
        ]
        for row, notice_id, start in index.candidates(words, ids):
            notice = notices[notice_id]
            best_score = scores[row].get(notice.label, 0)
            if best_score < 1 and (
                score := notice.match(ids[offsets[row] : offsets[row + 1]], start)
            ):
                scores[row][notice.label] = max(best_score, score)
        return base_matches | {
            "labels": [sorted(by_label) for by_label in scores],
            "score": [max(by_label.values(), default=0.0) for by_label in scores],
        }

    return add_text_columns(docs, _FINDINGS_SCHEMA, detect_licenses)


class _Notice(NamedTuple):
    """A licence template encoded as word ids."""

    label: str
    words: np.ndarray
    key_phrases: list[np.ndarray]
    max_edits: int

    @classmethod
    def compile(
        cls, template: Template, vocabulary: pa.Array, max_altered: float
    ) -> "_Notice":
        words, *key_phrases = (
            _phrase_ids(x, vocabulary) for x in (template.text, *template.key_phrases)
        )
        max_edits = int(len(words) * max_altered)
        if not 0 <= max_edits <= len(words) - 2 or not all(map(len, key_phrases)):
            raise ValueError(
                f"{template.label} needs two fixed words, and no empty key phrase"
            )
        return cls(template.label, words, key_phrases, max_edits)

    def match(self, word_ids: np.ndarray, start: int) -> float:
        """Return the fraction of unaltered words if the notice matches near ``start``, else 0."""
        stop = start + len(self.words) + self.max_edits
        window = word_ids[max(0, start - self.max_edits) : stop]
        if not all(
            len(_find_occurrences(window, phrase)) for phrase in self.key_phrases
        ):
            return 0.0
        # Compute the edit distance to any substring of the window, one template word at a time.
        positions = np.arange(len(window) + 1)
        edits = np.zeros_like(positions)
        for word in self.words:
            deletion_cost = edits + 1
            substitution_cost = edits[:-1] + (window != word)
            edits = np.append(
                deletion_cost[0], np.minimum(deletion_cost[1:], substitution_cost)
            )
            edits = np.minimum.accumulate(edits - positions) + positions
        return (
            1 - edits.min() / len(self.words) if edits.min() <= self.max_edits else 0.0
        )


class _Index(NamedTuple):
    """An inverted index from word id to ``(notice, position)`` postings."""

    offsets: np.ndarray
    notices: np.ndarray
    places: np.ndarray
    max_edits: np.ndarray

    @classmethod
    def build(cls, notices: list[_Notice], frequencies: np.ndarray) -> "_Index":
        postings = sorted(
            (notice.words[position], notice_id, position)
            for notice_id, notice in enumerate(notices)
            for position in np.argsort(frequencies[notice.words])[
                : notice.max_edits + 2
            ]
        )
        word_ids, notice_ids, positions = np.array(postings, np.int64).reshape(-1, 3).T
        offsets = lengths_to_offsets(np.bincount(word_ids, minlength=len(frequencies)))
        return cls(
            offsets,
            notice_ids,
            positions,
            np.array([notice.max_edits for notice in notices]),
        )

    def candidates(self, words: Words, ids: np.ndarray) -> list[list[int]]:
        """Return each ``(row, notice, start)`` where two postings agree within ``max_edits``."""
        n_postings = np.diff(self.offsets)
        hits = np.flatnonzero(n_postings[ids])
        counts = n_postings[ids[hits]]
        postings = np.repeat(
            self.offsets[ids[hits]] - lengths_to_offsets(counts)[:-1], counts
        )
        postings += np.arange(len(postings))
        hits = np.repeat(hits, counts)
        rows = words.rows[hits]
        starts = hits - lengths_to_offsets(words.counts)[rows] - self.places[postings]
        votes = np.stack([rows, self.notices[postings], starts])
        votes = votes[:, np.lexsort(votes[::-1])]
        row_diff, notice_diff, start_diff = np.diff(votes)
        is_candidate = (
            (row_diff == 0)
            & (notice_diff == 0)
            & (start_diff <= self.max_edits[votes[1, 1:]])
        )
        return np.unique(votes[:, :-1][:, is_candidate].T, axis=0).tolist()


def _document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the number of documents containing each word id. A lower count means a higher IDF."""
    n_ids = len(vocabulary) + 1

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(n_ids, np.int64)
        for batch in slice_batches(batches, "text"):
            words = _tokenize(batch["text"])
            ids = _word_ids(words, vocabulary)
            doc_word_pairs = np.unique(
                (words.rows * n_ids + ids)[ids < len(vocabulary)]
            )
            doc_counts += np.bincount(doc_word_pairs % n_ids, minlength=n_ids)
        yield pa.record_batch({"id": np.arange(n_ids), "holders": doc_counts})

    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(text_or_empty("text").alias("text"))
    partial_counts = texts.mapInArrow(count_partition, "id BIGINT, holders BIGINT")
    totals = dict(
        partial_counts.groupBy("id").agg(F.sum("holders")).collect()
    )  # one row per template word
    return np.array([totals.get(word_id, 0) for word_id in range(n_ids)])


def _match_base_phrases(
    words: Words, ids: np.ndarray, base_phrases: dict[str, np.ndarray]
) -> dict:
    offsets = lengths_to_offsets(words.counts)
    positions = [[] for _ in words.counts]
    labels = [set() for _ in words.counts]
    for label, phrase in base_phrases.items():
        starts = _find_occurrences(ids, phrase)
        starts = starts[words.rows[starts] == words.rows[starts + len(phrase) - 1]]
        for row, start in zip(words.rows[starts], starts):
            positions[row].append(start - offsets[row])
            labels[row].add(label)
    return {
        "n_words": words.counts,
        "n_base": [len(row_positions) for row_positions in positions],
        "first_word": [min(row_positions, default=None) for row_positions in positions],
        "last_word": [max(row_positions, default=None) for row_positions in positions],
        "base_labels": [sorted(row_labels) for row_labels in labels],
    }


def _find_occurrences(ids: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(ids[: max(0, len(ids) - len(phrase) + 1)] == phrase[0])
    for offset, word in enumerate(phrase[1:], 1):
        starts = starts[ids[starts + offset] == word]
    return starts


def _tokenize(texts: pa.Array) -> Words:
    data, offsets = to_raw_bytes(texts)
    return Words.split(
        from_raw_bytes(
            data.tobytes().translate(_NORMALIZATION_TABLE), offsets, pa.string()
        )
    )


def _word_ids(words: Words, vocabulary: pa.Array) -> np.ndarray:
    """Map each word to its vocabulary index. Out-of-vocabulary words map to ``len(vocabulary)``."""
    indices = pc.fill_null(pc.index_in(words.distinct, vocabulary), len(vocabulary))
    return to_numpy(indices)[words.codes]


def _phrase_ids(phrase: str, vocabulary: pa.Array) -> np.ndarray:
    return _word_ids(_tokenize(pa.array([phrase])), vocabulary)
