"""Detection of consecutively repeated word sequences, as in spam or looping generator output.

Each text is processed within its partition, so there is no shuffle and no risk of key skew. All
texts in a batch slice share one suffix array, with a disjoint set of token ids for each text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import require_int
from phrasecast.llm.batches import (
    Columns,
    Words,
    add_text_columns,
    to_list_array,
    lengths_to_offsets,
)
from phrasecast.llm.suffix_arrays import Repetitions, find_maximal_repetitions

_RUNS_SCHEMA = "runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>, collapsed STRING"


def find_runs(docs: DataFrame, min_words: int = 6, min_copies: int = 4) -> DataFrame:
    """Add the periodic ``runs`` in each full ``text``, and a ``collapsed`` text without repeats.

    Words are delimited by spaces and U+0009 to U+000D, compared exactly and indexed from 0. Each
    run has a ``start``, a ``length`` and a minimal ``period``, all measured in words. A run spans at
    least ``min_words`` words and ``min_copies`` periods, and cannot be extended in either direction.
    Runs may overlap or nest, and are sorted by start, then period. ``collapsed`` drops every word
    that lies in a run after its first period and joins the remaining words with single spaces.

    Null text or text with no words has no runs and collapses to an empty string. All rows are
    preserved, including duplicates, and empty input gives empty output. Other columns pass through
    unchanged unless they share a name with an added column. A very long text needs about 200 bytes
    of memory per word.
    """
    require_int("min_words", min_words, minimum=0)
    require_int("min_copies", min_copies, minimum=2)

    def detect_runs(texts: pa.Array) -> Columns:
        words = Words.split(texts)
        candidates = _find_repetitions(words)
        is_run = candidates.ends - candidates.starts >= np.maximum(
            min_words, min_copies * candidates.periods
        )
        runs = Repetitions(*(field[is_run] for field in candidates))
        return {
            "runs": _group_runs_by_text(words, runs),
            "collapsed": _collapse_runs(words, runs),
        }

    return add_text_columns(docs, _RUNS_SCHEMA, detect_runs)


def longest_run(runs: Column | str) -> Column:
    """Return the longest run in ``runs``, taking the first on ties, or null if there are none."""
    runs = F.col(runs) if isinstance(runs, str) else runs
    position = F.array_position(runs["length"], F.array_max(runs["length"]))
    return F.get(runs, position.cast("int") - 1)


def _find_repetitions(words: Words) -> Repetitions:
    """Find the maximal repetitions in all texts, with word offsets relative to the batch slice."""
    row_scoped_ids = words.rows * len(words.distinct) + words.codes
    starts, ends, periods = find_maximal_repetitions(
        np.concatenate([[0], row_scoped_ids + 2, [1]])
    )
    return Repetitions(starts - 1, ends - 1, periods)


def _group_runs_by_text(words: Words, runs: Repetitions) -> pa.ListArray:
    text_offsets = lengths_to_offsets(words.counts)[words.rows[runs.starts]]
    fields = [runs.starts - text_offsets, runs.ends - runs.starts, runs.periods]
    structs = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    return to_list_array(structs, lengths_to_offsets(words.tally(runs.starts)))


def _collapse_runs(words: Words, runs: Repetitions) -> pa.Array:
    start_counts, end_counts = (
        np.bincount(positions, minlength=len(words.codes) + 1)
        for positions in (runs.starts + runs.periods, runs.ends)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    word_lists = to_list_array(
        words.distinct.take(words.codes[keep_mask]),
        lengths_to_offsets(words.tally(keep_mask)),
    )
    return pc.binary_join(word_lists, pa.scalar(" ", words.distinct.type))
