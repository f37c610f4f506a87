"""Look up n-gram statistics for each text window's suffixes of three or more words.

All those suffixes share a stem: the two words before the window's last word. Partitioning by stem
co-locates a window with every phrase it needs, so each window is shuffled only once.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import MAX_WORDS
from phrasecast.functions.phrases import drop_last_word, last_words
from phrasecast.scaling.parcels import shuffle_and_apply, num_tasks_for_rows

STEM_WORDS = 2
_ORDERS = range(STEM_WORDS + 1, MAX_WORDS + 1)
LONG_STAT_COLUMNS = [
    f"{stat}_{n}" for n in _ORDERS for stat in ("cnt", "total", "kinds")
]


def stem(phrase: str) -> Column:
    """Return up to two words immediately preceding the phrase's last word."""
    return last_words(drop_last_word(phrase), STEM_WORDS)


def join_long_context_stats(
    windows: DataFrame, counts: DataFrame, n_rows: int
) -> DataFrame:
    """Return each ``window`` with its ``weight`` and ``LONG_STAT_COLUMNS`` (null if unseen).

    ``n_rows`` is the approximate combined row count of both inputs. Neither may contain a hot stem.
    """
    window_rows = windows.select(
        F.col("window").alias("phrase"), F.col("weight").alias("cnt"), F.lit(1)
    )
    combined = window_rows.union(counts.select("phrase", F.zeroifnull("cnt"), F.lit(0)))
    keyed = combined.toDF("text", "cnt", "asked").select(
        F.xxhash64(stem("text")).alias("key"),
        F.col("text").cast("binary"),
        "cnt",
        "asked",
    )
    schema = ", ".join(
        [
            "window BINARY",
            *(f"{name} BIGINT" for name in ["weight", *LONG_STAT_COLUMNS]),
        ]
    )
    n_tasks = num_tasks_for_rows(combined.sparkSession, n_rows)
    window_stats = shuffle_and_apply(
        keyed, ["cnt", "asked"], n_tasks, _match_windows_to_counts, schema
    )
    return window_stats.withColumn("window", F.col("window").cast("string"))


def _match_windows_to_counts(rows: pa.Table) -> Iterator[pa.Table]:
    windows, counts = (
        rows.filter(pc.equal(rows["asked"], flag)).combine_chunks() for flag in (1, 0)
    )
    if not windows.num_rows:
        return
    contexts = (
        pa.table(
            {
                "context": _slice_last_words(counts["text"], None, 1),
                "cnt": counts["cnt"],
            }
        )
        .group_by("context", use_threads=False)
        .aggregate([("cnt", "sum"), ("cnt", "count")])
    )
    columns = {"window": windows["text"], "weight": windows["cnt"]}
    for n in _ORDERS:
        phrase_indices = pc.index_in(
            _slice_last_words(windows["text"], n, 0), counts["text"]
        )
        context_indices = pc.index_in(
            _slice_last_words(windows["text"], n, 1), contexts["context"]
        )
        columns[f"cnt_{n}"] = counts["cnt"].take(phrase_indices)
        columns[f"total_{n}"] = contexts["cnt_sum"].take(context_indices)
        columns[f"kinds_{n}"] = contexts["cnt_count"].take(context_indices)
    yield pa.table(columns)


def _slice_last_words(
    phrases: pa.ChunkedArray, n_take: int | None, n_drop: int
) -> pa.Array:
    """Take the last ``n_take`` words of each phrase (all if None), then drop the last ``n_drop``.

    Phrases with fewer than ``n_take`` words become null.
    """
    word_lists = pc.split_pattern(phrases.combine_chunks(), " ")
    offsets = word_lists.offsets.to_numpy()
    starts, stops = offsets[:-1], offsets[1:]
    too_short = stops - starts < (n_take or 0)
    if n_take:
        starts = np.maximum(starts, stops - n_take)
    # Even-indexed lists hold the selected words; odd-indexed lists hold the discarded ones.
    slice_offsets = np.append(np.stack([starts, stops - n_drop], axis=1), offsets[-1])
    slices = pa.ListArray.from_arrays(slice_offsets, word_lists.values)
    joined = pc.binary_join(slices, pa.scalar(b" ", phrases.type))
    return joined.take(pa.array(2 * np.arange(len(starts)), mask=too_short))
