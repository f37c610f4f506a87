"""Compute exact word similarities from sparse vectors of next-word shares.

Words are partitioned into blocks of bounded size. A query word's vector is sent once to each block
that contains any of its candidates, which avoids shuffling a row per pair and next word.
"""

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.scaling.groups import sum_before, with_running_aggregates
from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.parcels import max_rows_in_memory
from phrasecast.scaling.scratch import materialize
from phrasecast.scaling.sizes import disable_broadcast

_VISITS_PER_ENTRY = 4
_SIMILARITY_SCHEMA = pa.schema(
    {"id": pa.int64(), "other": pa.int64(), "similarity": pa.float64()}
)


class ShareLists(NamedTuple):
    """Sparse vectors (``next_ids``, ``shares``) by word ``id``, with ``size`` and ``block``."""

    lists: DataFrame
    places: DataFrame

    @classmethod
    def of(cls, shares: DataFrame) -> "ShareLists":
        """Build the vectors from rows of ``id``, ``next_id`` and ``share``."""
        entries = F.sort_array(F.collect_list(F.struct("share", "next_id"))).alias(
            "entries"
        )
        vectors = (
            shares.groupBy("id")
            .agg(entries)
            .select("id", "entries.next_id", "entries.share")
        )
        sizes = materialize(shares.groupBy("id").agg(F.count("*").alias("size")))
        block = F.floor(
            F.col("before") / max_rows_in_memory(shares.sparkSession)
        ).alias("block")
        block_assignments = with_running_aggregates(
            sizes, [], ["id"], before=sum_before(F.col("size"))
        )
        block_assignments = materialize(block_assignments.select("id", "size", block))
        vectors = disable_broadcast(vectors.toDF("id", "next_ids", "shares")).join(
            block_assignments, "id"
        )
        return cls(materialize(vectors), block_assignments)

    def compare(self, pairs: DataFrame) -> DataFrame:
        """Return the ``similarity`` of each (``id``, ``other``) pair, if positive.

        The vector of ``id`` is shuffled to the block that contains ``other``.
        """
        blocks = self.places.select("id", "block").toDF("other", "block")
        candidates_by_block = materialize(
            skew_join(pairs, blocks, ["other"], "inner")
            .groupBy("id", "block")
            .agg(F.collect_list("other").alias("others"))
            .join(self.places.drop("block"), "id")
        )
        # Replicate blocks with many queries to bound the work per replica.
        max_work_per_replica = _VISITS_PER_ENTRY * max_rows_in_memory(
            pairs.sparkSession
        )
        work = F.sum(F.col("size") * F.array_size("others"))
        replica_counts = materialize(
            candidates_by_block.groupBy("block").agg(
                F.ceil(work / max_work_per_replica).alias("copies")
            )
        )
        targets = self.lists.join(F.broadcast(replica_counts), "block").withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
        )
        queries = (
            candidates_by_block.join(F.broadcast(replica_counts), "block")
            .join(disable_broadcast(self.lists.drop("size", "block")), "id")
            .withColumn("copy", F.pmod(F.xxhash64("id"), "copies"))
        )
        return _compare_blocks(
            targets,
            queries,
            replica_counts.agg(F.sum("copies")).first()[0],
            _score_candidate_pairs,
        )

    def nearest(self, query_filter: Column, k: int) -> DataFrame:
        """Return the ``k`` most similar ``other`` words per block for each selected ``id``."""
        blocks = self.places.select("block").distinct()
        queries = (
            self.lists.filter(query_filter).drop("block").crossJoin(F.broadcast(blocks))
        )
        queries = queries.withColumn("others", F.array().cast("array<long>"))
        sides = (side.withColumn("copy", F.lit(0)) for side in (self.lists, queries))
        return _compare_blocks(
            *sides, blocks.count(), partial(_find_nearest_pairs, k=k)
        )


class _Lists(NamedTuple):
    """One task's vectors in CSR layout, with next words dictionary-encoded from 0."""

    ids: np.ndarray
    bounds: np.ndarray
    next_words: np.ndarray
    shares: np.ndarray
    by_next_word: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Lists":
        encoded = pc.list_flatten(rows["next_ids"]).combine_chunks().dictionary_encode()
        return cls(
            rows["id"].to_numpy(),
            np.append(0, np.cumsum(pc.list_value_length(rows["shares"]).to_numpy())),
            encoded.indices.to_numpy(),
            pc.list_flatten(rows["shares"]).to_numpy(),
            np.zeros(len(encoded.dictionary)),
        )

    def pick(self, rows: np.ndarray) -> "_Lists":
        sizes = self.bounds[rows + 1] - self.bounds[rows]
        bounds = np.append(0, np.cumsum(sizes))
        indices = np.repeat(self.bounds[rows] - bounds[:-1], sizes) + np.arange(
            bounds[-1]
        )
        entries = self.next_words[indices], self.shares[indices]
        return _Lists(self.ids[rows], bounds, *entries, self.by_next_word)

    def similarities(self, row: int, others: "_Lists") -> np.ndarray:
        row_slice = slice(self.bounds[row], self.bounds[row + 1])
        self.by_next_word[self.next_words[row_slice]] = self.shares[row_slice]
        terms = np.sqrt(self.by_next_word.take(others.next_words) * others.shares)
        self.by_next_word[self.next_words[row_slice]] = 0
        return np.add.reduceat(terms, others.bounds[:-1])


def _compare_blocks(
    targets: DataFrame,
    queries: DataFrame,
    n_groups: int | None,
    compare_fn: Callable[[pa.Table], list],
) -> DataFrame:
    """Apply ``compare_fn`` to each block replica and its queries; only queries have ``others``."""

    def compare_group(rows: pa.Table) -> pa.Table:
        if not (parts := compare_fn(rows)):
            return _SIMILARITY_SCHEMA.empty_table()
        return pa.table(
            [np.concatenate(column) for column in zip(*parts)],
            schema=_SIMILARITY_SCHEMA,
        )

    return (
        targets.unionByName(queries, allowMissingColumns=True)
        .select("block", "copy", "id", "next_ids", "shares", "others")
        .repartition(n_groups or 1, "block", "copy")
        .groupBy("block", "copy")
        .applyInArrow(compare_group, "id BIGINT, other BIGINT, similarity DOUBLE")
        .filter(F.col("similarity") > 0)
    )


def _score_candidate_pairs(rows: pa.Table) -> list[tuple[np.ndarray, ...]]:
    vectors = _Lists.of(rows)
    others = rows["others"].combine_chunks()
    target_rows = pc.index_in(others.flatten(), rows["id"]).to_numpy()
    order = np.argsort(target_rows)
    distinct_target_rows, starts = np.unique(target_rows[order], return_index=True)
    all_query_rows = others.value_parent_indices().to_numpy()[order]
    parts = []
    for row, query_rows in zip(
        distinct_target_rows, np.split(all_query_rows, starts[1:])
    ):
        scores = vectors.similarities(row, vectors.pick(query_rows))
        parts.append(
            (
                vectors.ids[query_rows],
                np.full(len(query_rows), vectors.ids[row]),
                scores,
            )
        )
    return parts


def _find_nearest_pairs(rows: pa.Table, k: int) -> list[tuple[np.ndarray, ...]]:
    vectors = _Lists.of(rows)
    is_target = rows["others"].is_null().to_numpy()
    targets = vectors.pick(np.flatnonzero(is_target))
    parts = []
    for row in np.flatnonzero(~is_target):
        scores = vectors.similarities(row, targets) * (targets.ids != vectors.ids[row])
        top_k = np.argsort(-scores)[:k]
        parts.append(
            (np.full(len(top_k), vectors.ids[row]), targets.ids[top_k], scores[top_k])
        )
    return parts
