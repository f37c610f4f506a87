"""Exact top-k search by integer inner product, over a bit-sliced index.

The corpus is hash-partitioned by id into blocks of bounded size, so identical vectors cause no
skew. Each block is one row of the index table, which can be persisted and searched repeatedly. A
search runs as a grid: each cell scores one batch of queries (``lot``) against one group of blocks
(``band``) and emits ``k`` rows per query. Nothing is broadcast, and only those top-k scores are
shuffled.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import require_int
from phrasecast.llm.batches import to_list_array, to_numpy
from phrasecast.llm.bit_slices import BitSlicedIndex, Matches
from phrasecast.scaling.groups import top_per_group
from phrasecast.scaling.scratch import materialize
from phrasecast.scaling.sizes import disable_broadcast

_INDEX_SCHEMA = (
    "block INT, ids ARRAY<BIGINT>, floors ARRAY<BIGINT>, n_bits INT, slices BINARY"
)
_MATCHES_SCHEMA = "query_id BIGINT, vec_id BIGINT, score BIGINT"
_EMPTY_MATCHES = Matches(*np.zeros((3, 0), np.int64))


def build_index(
    corpus: DataFrame, scale: float = 64, block_values: int = 1 << 18
) -> DataFrame:
    """Index each ``vec_id`` and ``embedding``, quantising component x to ``floor(scale * x)``.

    Rows with a null id, a null vector, or a null or non-finite component are dropped; zero and
    empty vectors are kept. Duplicate ids are deduplicated by keeping the greatest vector. Other
    columns are ignored. A block holds about ``block_values`` components, which bounds task memory
    and does not affect search results.
    """

    def index_block(rows: pa.Table) -> pa.Table:
        ids, floors, slices = BitSlicedIndex.of(
            rows["id"].to_numpy(), _quantise_vectors(rows, scale)
        )
        list_columns = {
            "ids": to_list_array(ids, [0, len(ids)]),
            "floors": to_list_array(floors, [0, len(floors)]),
        }
        bitmap_columns = {
            "n_bits": pa.array([len(slices)], pa.int32()),
            "slices": [slices.tobytes()],
        }
        return pa.table({"block": rows["block"][:1], **list_columns, **bitmap_columns})

    n_blocks = _count_partitions(corpus, block_values, overhead=1)
    partitioned = _get_valid_vectors(corpus).withColumn(
        "block", _hash_partition_id(n_blocks)
    )
    return materialize(
        partitioned.groupBy("block", "dimensions").applyInArrow(
            index_block, _INDEX_SCHEMA
        )
    )


def build_incremental_blocks(
    index: DataFrame, corpus: DataFrame, scale: float = 64, block_values: int = 1 << 18
) -> DataFrame:
    """Return the rows to append to an index of the same ``scale`` so it also covers ``corpus``.

    Vectors are validated and quantised as in ``build_index``. Ids that are already indexed keep
    their vectors, so the update is idempotent. Only the ids of existing blocks are read. New blocks
    are numbered after them, which keeps band sizes bounded however often the index is extended.
    """
    indexed_ids = disable_broadcast(index.select(F.explode("ids").alias("id")))
    new_vectors = (
        _get_valid_vectors(corpus)
        .join(indexed_ids, "id", "left_anti")
        .select("id", "vector")
    )
    new_blocks = build_index(
        materialize(new_vectors.toDF("vec_id", "embedding")), scale, block_values
    )
    next_block_id = index.agg(F.max("block") + 1).first()[0] or 0
    return new_blocks.withColumn("block", F.col("block") + next_block_id)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 20,
    scale: float = 64,
    lot_values: int = 1 << 19,
    band_blocks: int = 64,
) -> DataFrame:
    """Return each query's top ``k`` matches as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries are validated and quantised as in ``build_index``. A score is the exact inner product of
    two quantised vectors, with the shorter one zero-padded. The search fails if one of a block's
    top scores overflows 64 bits. Ties are broken by the smaller ``vec_id``, self-matches are
    excluded, and a query with fewer than ``k`` candidates returns all of them. If either input is
    empty, so is the result.

    A task holds about ``lot_values`` query components and ``band_blocks`` index blocks. Neither
    setting affects the result.
    """
    require_int("k", k, minimum=1)
    spark = index.sparkSession
    n_bands = (index.agg(F.max("block")).first()[0] or 0) // band_blocks + 1
    n_cores = spark.sparkContext.defaultParallelism
    n_batches = max(
        _count_partitions(queries, lot_values, overhead=3 * k), n_cores // n_bands
    )

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    blocks = index.withColumn("band", F.col("block") % n_bands).withColumn(
        "lot", explode_range(n_batches)
    )
    query_batches = (
        _get_valid_vectors(queries)
        .withColumn("lot", _hash_partition_id(n_batches))
        .withColumn("band", explode_range(n_bands))
    )
    # Assign cells round-robin: coalescing by byte size would put hours of work into one task.
    n_tasks = min(
        n_batches * n_bands,
        max(n_cores, int(spark.conf.get("spark.sql.shuffle.partitions"))),
    )
    task_id = (F.col("lot").cast("long") * n_bands + F.col("band")) % n_tasks
    matches = (
        blocks.unionByName(query_batches, allowMissingColumns=True)
        .withColumn("task", task_id.cast("int"))
        .repartitionById(n_tasks, "task")
        .groupBy("task", "lot", "band")
        .applyInArrow(lambda cell: _search_cell(cell, k, scale), _MATCHES_SCHEMA)
    )
    top_matches = top_per_group(matches, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_matches.select("query_id", F.col("rank").cast("int"), "vec_id", "score")


def _get_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one finite ``vector`` and its ``dimensions`` per ``id``."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    return (
        df.filter(F.col("vec_id").isNotNull() & is_finite)
        .groupBy(F.col("vec_id").cast("long").alias("id"))
        .agg(F.max("embedding").alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )


def _quantise_vectors(rows: pa.Table, scale: float) -> np.ndarray:
    """Quantise equal-length vectors into an integer matrix."""
    values = to_numpy(rows["vector"].combine_chunks().flatten()).astype(np.float64)
    return _to_int64(np.floor(values * scale)).reshape(len(rows), -1)


def _to_int64(values: np.ndarray) -> np.ndarray:
    if np.abs(values).max(initial=0) >= 2**63:
        raise OverflowError(
            "a value or score needs more than 64 bits; choose a smaller scale"
        )
    return values.astype(np.int64)


def _count_partitions(df: DataFrame, values_per_partition: int, overhead: int) -> int:
    n_values = df.agg(F.sum(F.array_size("embedding") + overhead)).first()[0]
    return math.ceil((n_values or 1) / values_per_partition)


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(n_partitions)).cast("int")


def _search_cell(cell: pa.Table, k: int, scale: float) -> pa.Table:
    """Return the top ``k`` matches for each query in a batch against one band of blocks."""
    blocks = cell.select(["ids", "floors", "n_bits", "slices"]).drop_null()
    query_batch = cell.select(["id", "vector", "dimensions"]).drop_null()
    results = [_EMPTY_MATCHES]
    for dimensions in pc.unique(query_batch["dimensions"]):
        queries = query_batch.filter(pc.equal(query_batch["dimensions"], dimensions))
        query_ids = queries["id"].to_numpy()
        weights = _quantise_vectors(queries, scale)
        top_matches = _EMPTY_MATCHES
        for block in zip(*blocks.columns):
            top_matches = _merged(
                [top_matches, *_read_block(*block).best(weights, query_ids, k)], k
            )
        results.append(top_matches._replace(queries=query_ids[top_matches.queries]))
    return pa.table(
        [*map(np.concatenate, zip(*results))], ["query_id", "vec_id", "score"]
    )


def _merged(partial_matches: list[Matches], k: int) -> Matches:
    queries, ids, scores = map(np.concatenate, zip(*partial_matches))
    scores = _to_int64(scores)
    order = np.lexsort((ids, -scores, queries))
    top_indices = order[
        np.arange(len(order)) - np.searchsorted(queries[order], queries[order]) < k
    ]
    return Matches(queries[top_indices], ids[top_indices], scores[top_indices])


def _read_block(
    ids: pa.ListScalar,
    floors: pa.ListScalar,
    n_bits: pa.Scalar,
    slices: pa.BinaryScalar,
) -> BitSlicedIndex:
    shape = n_bits.as_py(), len(floors), math.ceil(len(ids) / 64)
    words = np.frombuffer(slices.as_py(), "<u8").reshape(shape)
    return BitSlicedIndex(to_numpy(ids.values), to_numpy(floors.values), words)
