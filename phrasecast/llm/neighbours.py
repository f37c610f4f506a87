"""Exact nearest-neighbour search by inner product, as a join of int8-quantised matrix blocks.

Queries and corpus are hash-partitioned into blocks of bounded size, and each pair of blocks forms a
tile. Multiplying a tile's int8 codes estimates every inner product with a known error bound. A pair
is pruned if its upper bound is below the query's k-th best lower bound. The remaining candidates
are rescored from the original vectors, and a per-query heap merges the results across tiles. The
bounds are rigorous, so recall is 1.

When tiles outnumber shuffle partitions, blocks are grouped into bands. Each block is then
replicated once per band of the other side, and a task emits one top-k list per query for a whole
corpus band.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter, neg
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from phrasecast.llm.batches import to_list_array, lengths_to_offsets, to_numpy
from phrasecast.scaling.scratch import materialize
from phrasecast.scaling.sizes import disable_broadcast

_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
    }
)
_TOP_K_SCHEMA = "query_id BIGINT, scores ARRAY<DOUBLE>, ids ARRAY<BIGINT>"
_PAIR_BATCH_SIZE = 1 << 20
# Cap the band size, because the join buffers one corpus band in memory.
_MAX_BAND_BLOCKS = 8
# Up to this dimension, int8 dot products are exact in float32, which has fast matrix multiplication.
_MAX_FLOAT32_DIMENSIONS = 2**24 // 127**2


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 20, block_values: int = 1 << 20
) -> DataFrame:
    """Return up to ``k`` corpus vectors with the largest inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The result has
    ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, which is accumulated in double
    precision in component order. Ties go to the smaller ``vec_id``, and a query never matches its
    own id.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite component. Only vectors of the same dimension are compared. Rows sharing an id are
    deduplicated by keeping the lexicographically greatest vector. If either input is empty, so is
    the result. Each block holds about ``block_values`` components, which bounds task memory and
    does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, n_query_blocks = _build_vector_blocks(
        queries, block_values, least_values=k
    )
    corpus_blocks, n_corpus_blocks = _build_vector_blocks(corpus, block_values)
    n_partitions = int(corpus.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    band_size = (
        min(
            math.isqrt(n_query_blocks * n_corpus_blocks // n_partitions),
            _MAX_BAND_BLOCKS,
        )
        or 1
    )

    def replicate_blocks(
        blocks: DataFrame, side: str, other_side: str, n_other_blocks: int
    ) -> DataFrame:
        other_bands = F.explode(
            F.sequence(F.lit(0), F.lit((n_other_blocks - 1) // band_size))
        )
        return blocks.select(
            "dimensions",
            (F.col("number") / band_size).cast("int").alias(f"{side}_band"),
            other_bands.alias(f"{other_side}_band"),
            F.struct(*_Block._fields).alias(side),
        )

    return (
        disable_broadcast(
            replicate_blocks(query_blocks, "query", "corpus", n_corpus_blocks)
        )
        .join(
            replicate_blocks(corpus_blocks, "corpus", "query", n_query_blocks),
            ["dimensions", "query_band", "corpus_band"],
        )
        .mapInArrow(lambda batches: _search_tiles(batches, k), _TOP_K_SCHEMA)
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge_tiles(batches, k),
            from_arrow_schema(_NEIGHBOURS_SCHEMA),
        )
    )


class _Block(NamedTuple):
    """Vectors and their int8 approximations ``scales * codes``, with L2 error bounds ``errors``."""

    ids: np.ndarray
    vectors: np.ndarray
    codes: np.ndarray
    scales: np.ndarray
    norms: np.ndarray
    errors: np.ndarray

    @classmethod
    def quantise(cls, ids: np.ndarray, vectors: np.ndarray) -> "_Block":
        max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
        scaled = vectors / max_abs[:, None] * 127
        codes = np.rint(scaled).astype(np.int8)
        scales = max_abs / 127
        norms = scales * np.linalg.norm(scaled, axis=1)
        tolerance = 1e-9 * norms  # well above float64 rounding error
        errors = scales * np.linalg.norm(scaled - codes, axis=1) + tolerance
        return cls(ids, vectors, codes, scales, norms, errors)

    @classmethod
    def read(cls, row: pa.StructScalar) -> "_Block":
        ids, vectors, codes, *stats = (
            to_numpy(row[name].values) for name in cls._fields
        )
        return cls(
            ids, vectors.reshape(len(ids), -1), codes.reshape(len(ids), -1), *stats
        )


class _Best(NamedTuple):
    """Running top-k matches, one row per query, best first. Empty slots have a score of -inf."""

    scores: np.ndarray
    ids: np.ndarray
    filled: np.ndarray

    @classmethod
    def empty(cls, *shape: int) -> "_Best":
        return cls(
            np.full(shape, -np.inf), np.zeros(shape, np.int64), np.zeros(shape, bool)
        )

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        rows = np.concatenate([np.nonzero(self.filled)[0], rows])
        scores = np.concatenate([self.scores[self.filled], scores])
        ids = np.concatenate([self.ids[self.filled], ids])
        order = np.lexsort((ids, -scores, rows))
        ranks = (
            np.arange(len(rows)) - lengths_to_offsets(np.bincount(rows))[rows[order]]
        )
        in_top_k = ranks < self.ids.shape[1]
        selected = order[in_top_k]
        slots = rows[selected], ranks[in_top_k]
        self.scores[slots], self.ids[slots], self.filled[slots] = (
            scores[selected],
            ids[selected],
            True,
        )


def _build_vector_blocks(
    df: DataFrame, block_values: int, least_values: int = 1
) -> tuple[DataFrame, int]:
    """Return quantised blocks, one row per block number and dimension, and the block count.

    For block sizing, each vector counts as at least ``least_values`` components, which reserves
    memory for its results.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    element_type = (
        "float" if df.select("embedding").dtypes[0][1] == "array<float>" else "double"
    )
    vectors = materialize(
        df.where(F.col("vec_id").isNotNull() & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max("embedding").cast(f"array<{element_type}>").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )
    n_values = vectors.agg(
        F.sum(F.greatest("dimensions", F.lit(least_values)))
    ).first()[0]
    n_blocks = math.ceil((n_values or 1) / block_values)

    def pack_block(group: pa.Table) -> pa.Table:
        values = to_numpy(group["vector"].combine_chunks().flatten())
        block = _Block.quantise(group["id"].to_numpy(), values.reshape(len(group), -1))
        columns = {
            name: to_list_array(x.ravel(), [0, x.size])
            for name, x in block._asdict().items()
        }
        return pa.table(
            {key: group[key][:1] for key in ("dimensions", "number")} | columns
        )

    schema = (
        f"dimensions INT, number INT, ids ARRAY<BIGINT>, vectors ARRAY<{element_type}>, "
        "codes ARRAY<TINYINT>, scales ARRAY<DOUBLE>, norms ARRAY<DOUBLE>, errors ARRAY<DOUBLE>"
    )
    bucketed = vectors.withColumn(
        "number", F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int")
    )
    return (
        bucketed.groupBy("dimensions", "number").applyInArrow(pack_block, schema),
        n_blocks,
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` for every group of consecutive tiles sharing its query block."""
    tiles = (tile for batch in batches for tile in zip(batch["query"], batch["corpus"]))
    # Each id belongs to exactly one block, so the first id identifies the block.
    for _, block_tiles in groupby(tiles, lambda tile: tile[0]["ids"][0]):
        top_k = None
        for queries, corpus in (map(_Block.read, tile) for tile in block_tiles):
            top_k = top_k or _Best.empty(len(queries.ids), k)
            _search_tile(queries, corpus, top_k)
        offsets = lengths_to_offsets(top_k.filled.sum(axis=1))
        list_arrays = [
            to_list_array(field[top_k.filled], offsets)
            for field in (top_k.scores, top_k.ids)
        ]
        yield pa.record_batch(
            [queries.ids, *list_arrays], ["query_id", "scores", "ids"]
        )


def _search_tile(queries: _Block, corpus: _Block, top_k: _Best) -> None:
    """Update ``top_k`` in place with each query's matches from one corpus block."""
    exact_dtype = (
        np.float32 if corpus.codes.shape[1] <= _MAX_FLOAT32_DIMENSIONS else np.float64
    )
    corpus = corpus._replace(codes=corpus.codes.astype(exact_dtype))
    chunk_size = max(1, _PAIR_BATCH_SIZE // len(corpus.ids))
    for start in range(0, len(queries.ids), chunk_size):
        query_chunk = _Block(*(field[start : start + chunk_size] for field in queries))
        chunk_top_k = _Best(*(field[start : start + chunk_size] for field in top_k))
        rows, columns = _prune_candidate_pairs(query_chunk, corpus, chunk_top_k)
        scores = np.zeros(len(rows))
        for left, right in zip(
            query_chunk.vectors.T.astype(np.float64), corpus.vectors.T
        ):
            scores += left[rows] * right[columns]
        chunk_top_k.add(rows, scores, corpus.ids[columns])


def _prune_candidate_pairs(
    queries: _Block, corpus: _Block, top_k: _Best
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (query, corpus) indices of pairs that may still be in a query's top k.

    A pair's upper bound must reach the query's current k-th best score or, until there is one, the
    k-th best lower bound.
    """
    products = queries.codes.astype(corpus.codes.dtype) @ corpus.codes.T
    estimates = products * queries.scales[:, None] * corpus.scales
    # By Cauchy-Schwarz, |q.x - q'.x'| <= |q| |x - x'| + |q - q'| |x'|.
    query_terms = np.column_stack([queries.norms, queries.errors])
    error_bounds = query_terms @ np.stack([corpus.errors, corpus.norms + corpus.errors])
    is_not_self = queries.ids[:, None] != corpus.ids
    k = top_k.ids.shape[1]
    thresholds = top_k.scores[:, [-1]]
    if len(corpus.ids) > k and not top_k.filled.all():
        lower_bounds = np.where(is_not_self, estimates - error_bounds, -np.inf)
        lower_bounds.partition(-k, axis=1)
        thresholds = lower_bounds[:, [-k]]
    return np.nonzero(is_not_self & ~(estimates + error_bounds < thresholds))


def _merge_tiles(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's partial results in a heap of size ``k``. Input must be grouped by query."""

    def iter_ranked_rows() -> Iterator[tuple]:
        partial_results = (
            row for batch in batches for row in zip(*batch.to_pydict().values())
        )
        for query_id, query_results in groupby(partial_results, itemgetter(0)):
            heap: list[tuple[float, int]] = []
            for _, scores, ids in query_results:
                for entry in zip(scores, map(neg, ids)):
                    if len(heap) < k:
                        heapq.heappush(heap, entry)
                    elif heapq.heappushpop(heap, entry) is entry:
                        break  # the list is sorted, so the remaining entries rank even lower
            for rank, (score, negated_id) in enumerate(sorted(heap, reverse=True), 1):
                yield query_id, rank, -negated_id, score

    for rows in batched(iter_ranked_rows(), 10_000):
        yield pa.record_batch(
            [list(column) for column in zip(*rows)], schema=_NEIGHBOURS_SCHEMA
        )
