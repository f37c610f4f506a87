"""Cluster words that occur in similar contexts into classes, using a parallel exchange algorithm.

Based on Uszkoreit and Brants (2008): each pass reassigns a subset of the vocabulary in parallel,
moving each word to the class that would maximize mutual information with all other words fixed.
"""

import warnings
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from phrasecast.defaults import require_int
from phrasecast.functions.numbers import sum_if, uniform_hash
from phrasecast.operators.ngrams import count_vocabulary, count_word_pairs
from phrasecast.scaling.groups import top_overall
from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import materialize

# Moving all words at once would make the assignments oscillate instead of converging.
_MOVE_FRACTION = 0.75

# While below target, the search stops only when no single move improves quality by this fraction.
_CONVERGENCE_GAIN = 0.005
_MAX_REGRESSIONS = 4

_AS_FIRST, _AS_SECOND = 0, 1


class TargetNotReached(UserWarning):
    """The best clustering found is below the target quality, which may be unattainable."""


class WordClasses(NamedTuple):
    """An assignment (``word``, ``cnt``, ``class_id``) with its final and baseline quality.

    Quality is the mutual information, in bits, between the classes of adjacent words.
    """

    assignment: DataFrame
    quality: float
    baseline: float


class _ClusteringState(NamedTuple):
    classes: DataFrame
    contacts: DataFrame
    pair_counts: np.ndarray
    quality: float


def learn_word_classes(
    lines: DataFrame,
    n_classes: int = 32,
    max_passes: int = 20,
    min_gain: float = 0.03,
    target_factor: float = 3.0,
) -> WordClasses:
    """Assign every word to a class, targeting ``target_factor`` times the baseline quality.

    Initially the most frequent words each have their own class and all others share the last one.
    Once the target is met, the search stops after ``max_passes`` or a pass whose relative gain is
    below ``min_gain``. Otherwise it continues until no single-word move helps, then warns with
    ``TargetNotReached``. Only the class-by-class matrix of pair counts is collected to the driver.
    """
    require_int("n_classes", n_classes, minimum=2)
    vocabulary = materialize(
        count_vocabulary(lines).withColumn("id", F.xxhash64("word"))
    )
    links = materialize(_to_bidirectional_links(count_word_pairs(lines)))
    top_words = top_overall(vocabulary, [F.desc("cnt"), "word"], n_classes - 1).select(
        "id", "rank"
    )
    initial_class = F.coalesce("rank", F.lit(n_classes)) - 1
    classes = vocabulary.select("id").distinct().join(top_words, "id", "left")
    classes = materialize(classes.select("id", initial_class.alias("class_id")))

    def evaluate(assignment: DataFrame) -> _ClusteringState:
        neighbour_counts, pair_counts = _count_neighbour_classes(
            links, assignment, n_classes
        )
        return _ClusteringState(
            assignment, neighbour_counts, pair_counts, mutual_information(pair_counts)
        )

    best = evaluate(classes)
    baseline, n_regressions = best.quality, 0
    for pass_number in count():
        move_fraction = _MOVE_FRACTION / 2**n_regressions
        candidate = evaluate(
            materialize(
                _run_exchange_pass(
                    best.contacts, best.pair_counts, pass_number, move_fraction
                )
            )
        )
        gain = candidate.quality - best.quality
        best = candidate if gain > 0 else best
        n_regressions += gain <= _CONVERGENCE_GAIN * best.quality
        is_done = 0 <= gain <= min_gain * best.quality or pass_number + 1 >= max_passes
        if n_regressions == _MAX_REGRESSIONS or (
            is_done and best.quality >= target_factor * baseline
        ):
            break
    while best.quality < target_factor * baseline:
        move = _find_best_single_move(best, links)
        if move is None or move.gain <= _CONVERGENCE_GAIN * best.quality + 1e-12:
            message = (
                f"{best.quality:.4f} bits is under {target_factor} times {baseline:.4f}"
            )
            warnings.warn(message, TargetNotReached, stacklevel=2)
            break
        updated_class = F.when(F.col("id") == move.id, move.class_id).otherwise(
            F.col("class_id")
        )
        best = evaluate(materialize(best.classes.withColumn("class_id", updated_class)))

    assignment = vocabulary.join(best.classes, "id", "left").fillna(
        {"class_id": n_classes - 1}
    )
    return WordClasses(
        assignment.select("word", "cnt", "class_id"), best.quality, baseline
    )


def mutual_information(pair_counts: np.ndarray) -> float:
    """Return the mutual information, in bits, between the rows and columns of a contingency table."""
    joint = pair_counts / max(pair_counts.sum(), 1)
    independent = np.outer(joint.sum(axis=1), joint.sum(axis=0))
    nonzero = joint > 0
    return float(
        np.sum(joint[nonzero] * np.log2(joint[nonzero] / independent[nonzero]))
    )


def _to_bidirectional_links(pairs: DataFrame) -> DataFrame:
    """Expand each word pair into one row per direction: ``id``, ``side``, ``other`` and ``cnt``."""
    first_id = F.xxhash64("first_word")
    second_id = F.xxhash64("second_word")
    directions = [
        F.struct(
            word_id.alias("id"), F.lit(side).alias("side"), other_id.alias("other")
        )
        for word_id, side, other_id in [
            (first_id, _AS_FIRST, second_id),
            (second_id, _AS_SECOND, first_id),
        ]
    ]
    return pairs.select(F.inline(F.array(*directions)), "cnt")


def _count_neighbour_classes(
    links: DataFrame, classes: DataFrame, n_classes: int
) -> tuple[DataFrame, np.ndarray]:
    """Return each word's counts per neighbouring class (``meets``) and the class-by-class totals."""
    neighbour_counts = materialize(
        skew_join(links, classes.toDF("other", "other_class"), ["other"], "inner")
        .groupBy("id", "side", "other_class")
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy("id")
        .agg(
            # Sort so that floating-point sums over the list are deterministic.
            F.sort_array(F.collect_list(F.struct("side", "other_class", "cnt"))).alias(
                "meets"
            ),
            sum_if(F.col("side") == _AS_FIRST, "cnt").alias("as_first"),
            sum_if(F.col("side") == _AS_SECOND, "cnt").alias("as_second"),
        )
        .join(classes, "id", "left")
    )
    forward_counts = neighbour_counts.select("class_id", F.inline("meets")).filter(
        F.col("side") == _AS_FIRST
    )
    pair_counts = np.zeros((n_classes, n_classes))
    for first_class, second_class, cnt in (
        forward_counts.groupBy("class_id", "other_class").sum("cnt").collect()
    ):
        pair_counts[first_class, second_class] = cnt
    return neighbour_counts, pair_counts


def _run_exchange_pass(
    neighbour_counts: DataFrame,
    pair_counts: np.ndarray,
    pass_number: int,
    move_fraction: float,
) -> DataFrame:
    """Return each ``id`` and its ``class_id`` after a pass in which ``move_fraction`` of words may move.

    Scoring every class for every neighbour count is dense arithmetic, so it runs in NumPy on the
    executors.
    """
    counts_by_side = np.stack([pair_counts.T, pair_counts])
    row_totals = pair_counts.sum(axis=1)
    column_totals = pair_counts.sum(axis=0)
    one_hot = np.eye(len(pair_counts))

    def xlogx_delta(
        totals: np.ndarray, word_counts: pa.Array, current_class: np.ndarray
    ) -> np.ndarray:
        """Return the word's contribution to x log x of each target class's total."""
        word_counts = word_counts.to_numpy()[:, None]
        without_word = totals - word_counts * one_hot[current_class]
        with_word = without_word + word_counts
        return with_word * np.log(with_word.clip(min=1)) - without_word * np.log(
            without_word.clip(min=1)
        )

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            current_class = batch["class_id"].to_numpy()
            word_indices = batch["meets"].value_parent_indices().to_numpy()
            side, other_class, cnt = batch["meets"].flatten().flatten()
            gains = -xlogx_delta(row_totals, batch["as_first"], current_class)
            gains -= xlogx_delta(column_totals, batch["as_second"], current_class)
            totals = counts_by_side[side.to_numpy(), other_class.to_numpy()]
            np.add.at(
                gains,
                word_indices,
                xlogx_delta(totals, cnt, current_class[word_indices]),
            )
            new_class = np.where(batch["moves"], gains.argmax(axis=1), current_class)
            yield pa.record_batch([batch["id"], new_class], names=["id", "class_id"])

    can_move = uniform_hash("id", F.lit(pass_number)) < move_fraction
    return neighbour_counts.withColumn("moves", can_move).mapInArrow(
        assign_classes, "id BIGINT, class_id BIGINT"
    )


def _find_best_single_move(state: _ClusteringState, links: DataFrame) -> Row | None:
    """Return the ``id``, ``class_id`` and exact ``gain``, in bits, of the best single-word move."""
    pair_counts = state.pair_counts

    def score_moves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 1000):
                words = batch[start : start + 1000]
                gains = _compute_exact_gains(words, pair_counts)
                columns = [words["id"], gains.argmax(axis=1), gains.max(axis=1)]
                yield pa.record_batch(columns, names=["id", "class_id", "gain"])

    self_loops = links.filter(
        (F.col("id") == F.col("other")) & (F.col("side") == _AS_FIRST)
    )
    words = state.contacts.join(
        self_loops.select("id", F.col("cnt").alias("echoes")), "id", "left"
    )
    moves = words.fillna({"echoes": 0}).mapInArrow(
        score_moves, "id BIGINT, class_id BIGINT, gain DOUBLE"
    )
    return moves.orderBy(F.desc("gain"), "id").first()


def _compute_exact_gains(words: pa.RecordBatch, pair_counts: np.ndarray) -> np.ndarray:
    """Return, per word and class, the change in mutual information if only that word moved there."""
    word_indices = np.arange(len(words))
    current_class = words["class_id"].to_numpy()
    self_loops = words["echoes"].to_numpy()
    side, other_class, cnt = (
        field.to_numpy() for field in words["meets"].flatten().flatten()
    )
    neighbour_counts = np.zeros((2, len(words), len(pair_counts)))
    neighbour_counts[
        side, words["meets"].value_parent_indices().to_numpy(), other_class
    ] = cnt
    neighbour_counts[
        :, word_indices, current_class
    ] -= self_loops  # self-loops move with the word
    successors, predecessors = neighbour_counts

    without_word = np.tile(pair_counts, (len(words), 1, 1))
    without_word[word_indices, current_class, :] -= successors
    without_word[word_indices, :, current_class] -= predecessors
    without_word[word_indices, current_class, current_class] -= self_loops

    def xlogx_delta(totals: np.ndarray, added: np.ndarray) -> np.ndarray:
        new_totals = totals + added
        return new_totals * np.log2(new_totals.clip(min=1)) - totals * np.log2(
            totals.clip(min=1)
        )

    diagonal = without_word.diagonal(axis1=1, axis2=2)
    scores = xlogx_delta(without_word, successors[:, None, :]).sum(2) - xlogx_delta(
        diagonal, successors
    )
    scores += xlogx_delta(without_word, predecessors[:, :, None]).sum(1) - xlogx_delta(
        diagonal, predecessors
    )
    scores += xlogx_delta(diagonal, successors + predecessors + self_loops[:, None])
    scores -= xlogx_delta(without_word.sum(2), words["as_first"].to_numpy()[:, None])
    scores -= xlogx_delta(without_word.sum(1), words["as_second"].to_numpy()[:, None])
    return (scores - scores[word_indices, current_class][:, None]) / pair_counts.sum()
