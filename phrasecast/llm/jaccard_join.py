"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. A prefilter excludes documents that cannot match, and identical shingle sets are deduplicated.
2. The remaining sets are assigned to blocks, using their rarest tokens as blocking keys.
3. Blocks are split into tiles of bounded size, and each tile is joined using a signature tree.
4. A large block that is still disconnected after one round of tiles is first joined on bitmaps
   alone, at most a byte per shingle. Only sets the bitmaps cannot rule out are compared again.

Shingles are compared by 64-bit hash. All functions here ignore columns other than ``doc_id`` and
``text``, and rows with a null id never match. A text that is null or has no words yields the empty
set and never matches either. For duplicate ids, the row with the largest set is used. The threshold
is inclusive, and empty input yields empty output. A very long text needs about 20 bytes of memory
per input byte.
"""

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasecast.llm import shingles
from phrasecast.llm.batches import to_numpy
from phrasecast.llm.components import find_connected_components
from phrasecast.llm.signature_trees import (
    SignatureTree,
    hashed_bitmap,
    merge_candidate_groups,
)
from phrasecast.scaling.joins import broadcast_if_small, skew_join
from phrasecast.scaling.scratch import materialize, materialize_result
from phrasecast.scaling.sizes import disable_broadcast

CHUNK_TOKENS = 400_000
"""Approximate tokens per chunk; a tile joins two chunks. The size does not affect results."""

# Each set counts as at least this many tokens, which bounds the number of pairs in a tile.
_MIN_TOKENS_PER_SET = 400
# With at most this many chunks, a ring of tiles covers every pair of sets in a block.
_MAX_RING_CHUNKS = 3
# A tile of bitmaps holds this many times as many sets as a tile of full shingle sets.
_BITMAPS_PER_SET = 8
_LINKS_SCHEMA = "node BIGINT, root BIGINT"


class SimilarPairs(NamedTuple):
    """Similarity join result. Documents with identical sets are not expanded into pairs."""

    pairs: DataFrame
    """Pairs of representatives, with ``left_id`` < ``right_id``, and their ``jaccard``."""
    membership: DataFrame
    """``doc_id``, ``n_shingles`` and ``representative_id``, the smallest id with the same set."""


def find_similar_pairs(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    chunk_tokens: int = CHUNK_TOKENS,
) -> SimilarPairs:
    """Find all similar pairs of distinct sets; n near-duplicates can yield n(n - 1)/2 pairs."""
    join = _Join.prepare(docs, width, threshold, chunk_tokens)
    exact_threshold = join.threshold

    def find_tile_pairs(tile: pa.Table) -> pa.Table:
        ids, tree = _build_tile_tree(tile)
        empty_matches = (np.zeros(0, np.intp), np.zeros(0, np.intp), np.zeros(0))
        left, right, jaccard = map(
            np.concatenate, zip(empty_matches, *tree.matches(exact_threshold))
        )
        pair_ids = np.sort(ids[tree.groups][[left, right]], axis=0)
        return pa.table(
            {"left_id": pair_ids[0], "right_id": pair_ids[1], "jaccard": jaccard}
        )

    members = join.members.withColumns(
        {"group": F.col("doc_id"), "settled": F.lit(False)}
    )
    schema = "left_id BIGINT, right_id BIGINT, jaccard DOUBLE"
    pairs = join.in_tiles(join.all_tiles(members), find_tile_pairs, schema).distinct()
    representatives = join.sets.select("fingerprint", F.col("doc_id").alias("class_id"))
    return SimilarPairs(pairs, join.per_document(representatives, "representative_id"))


def find_near_duplicate_groups(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    chunk_tokens: int = CHUNK_TOKENS,
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id``, the smallest connected id, for each ``doc_id``.

    Sets already known to be connected are not compared again. Large blocks that mostly overlap are
    merged. Each block is first joined along a ring of its chunks, which connects a group of
    near-duplicates with linear work. After that, only the sets outside its largest component need
    their bitmaps compared with all the others.
    """

    def compute_components() -> DataFrame:
        join = _Join.prepare(docs, width, threshold, chunk_tokens)
        n_chunks = _chunk_count(F.lit(True), chunk_tokens)
        is_large = F.col("chunks") > _MAX_RING_CHUNKS
        members = _with_chunk_counts(join.members, chunks=n_chunks)
        if not members.filter(is_large).isEmpty():
            members = _with_chunk_counts(
                _merge_overlapping_blocks(join.members, members.filter(is_large)),
                chunks=n_chunks,
            )
        ring_tiles = members.withColumns(
            {"group": F.col("doc_id"), "tile": F.explode(_ring_tiles())}
        )
        roots = find_connected_components(join.links(ring_tiles))
        unresolved_blocks = _get_unresolved_blocks(
            members.filter(is_large).drop("chunks"), roots
        )
        if unresolved_blocks is not None:
            unresolved_blocks = _get_unresolved_blocks(
                join.split_by_bitmaps(unresolved_blocks), roots
            )
        if unresolved_blocks is not None:
            roots = find_connected_components(
                roots.union(join.links(join.all_tiles(unresolved_blocks)))
            )
        sets_with_roots = join.sets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
        class_ids = sets_with_roots.select(
            "fingerprint", F.coalesce("root", "doc_id").alias("class_id")
        )
        return join.per_document(class_ids, "component_id")

    return materialize_result(docs.sparkSession, compute_components)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    If several rows share that id, the one with the longest text is kept. Rows with a null id are
    all kept. As long as the ids with rows to drop are few enough to broadcast, no other text is
    shuffled.
    """
    groups = find_near_duplicate_groups(docs, width, threshold)
    rows = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    duplicate_ids = rows.groupBy("doc_id").count().filter("count > 1")
    affected_ids = materialize(
        groups.join(duplicate_ids, "doc_id", "left").filter(
            "doc_id != component_id OR count > 1"
        )
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        return rows.join(
            broadcast_if_small(ids.select("doc_id"), row_bytes=8), "doc_id", how
        )

    sort_keys = (
        F.desc(F.length("row.text")),
        "row.text",
        F.col("row").dropFields("text").cast("string"),
    )
    top_ranked_rows = (
        filter_by_ids(affected_ids.filter("doc_id = component_id"), "left_semi")
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy("doc_id").orderBy(*sort_keys)),
        )
        .filter("place = 1")
    )
    deduplicated = filter_by_ids(affected_ids, "left_anti").union(
        top_ranked_rows.drop("place")
    )
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


class _Join(NamedTuple):
    """Intermediate DataFrames and settings shared by the stages of the join."""

    screened: DataFrame
    sets: DataFrame
    members: DataFrame
    threshold: Fraction
    chunk_tokens: int

    @classmethod
    def prepare(
        cls, docs: DataFrame, width: int, threshold: float, chunk_tokens: int
    ) -> "_Join":
        exact_threshold = Fraction(threshold).limit_denominator(10_000)
        if width < 1 or not 0 < exact_threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be above 0 and up to 1"
            )
        spark = docs.sparkSession
        texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
            "doc_id IS NOT NULL"
        )
        prefiltered = materialize_result(
            spark, lambda: shingles.prefilter_documents(texts, width, exact_threshold)
        )
        sets = materialize_result(
            spark, lambda: shingles.deduplicate_shingle_sets(texts, prefiltered, width)
        )
        members = materialize_result(
            spark, lambda: shingles.assign_blocking_keys(sets, exact_threshold)
        )
        return cls(prefiltered, sets, members, exact_threshold, chunk_tokens)

    def all_tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles that cover every pair of members in a block, unless both are ``settled``."""
        is_settled = F.col("settled")
        with_counts = _with_chunk_counts(
            members,
            open_chunks=_chunk_count(~is_settled, self.chunk_tokens),
            settled_chunks=_chunk_count(is_settled, self.chunk_tokens),
        )
        n_open = F.col("open_chunks")
        n_settled = F.col("settled_chunks")
        chunk_id = F.when(is_settled, n_open + _chunk_id(n_settled)).otherwise(
            _chunk_id(n_open)
        )
        n_partners = F.when(is_settled, n_open).otherwise(n_open + n_settled)
        paired = with_counts.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), n_partners - 1))
        )
        return paired.withColumn("tile", F.sort_array(F.array(chunk_id, "partner")))

    def in_tiles(
        self, tiles: DataFrame, join_tile: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Group the shingle sets by tile and apply ``join_tile`` to each group."""
        assignments = tiles.select("doc_id", "block", "tile", "group").hint(
            "shuffle_hash"
        )
        with_shingles = assignments.join(
            self.sets.select("doc_id", "shingles"), "doc_id"
        )
        return with_shingles.groupBy("block", "tile").applyInArrow(join_tile, schema)

    def links(self, tiles: DataFrame) -> DataFrame:
        """Return edges that connect exactly the groups connected by matches within the tiles."""
        threshold = self.threshold

        def find_tile_edges(tile: pa.Table) -> pa.Table:
            ids, tree = _build_tile_tree(tile)
            initial_groups = tree.groups.copy()
            tree.merge_matching_groups(threshold)
            return _get_changed_roots(ids[initial_groups], ids[tree.groups])

        return self.in_tiles(tiles, find_tile_edges, _LINKS_SCHEMA)

    def split_by_bitmaps(self, members: DataFrame) -> DataFrame:
        """Split blocks into sub-blocks of potentially connected groups, using hashed bitmaps."""
        threshold = self.threshold

        @F.arrow_udf("binary")
        def compute_bitmaps(sets: pa.Array) -> pa.Array:
            return pa.array(
                [hashed_bitmap(x).tobytes() for x in to_numpy(sets)], pa.binary()
            )

        def find_candidate_edges(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by([("first", "ascending"), ("size", "ascending")])
            ids, groups = np.unique(tile["group"].to_numpy(), return_inverse=True)
            bitmaps = [np.frombuffer(x, np.uint64) for x in tile["bitmap"].to_pylist()]
            merged_groups = merge_candidate_groups(
                bitmaps, tile["size"].to_numpy(), groups, threshold
            )
            return _get_changed_roots(ids[groups], ids[merged_groups])

        member_ids = broadcast_if_small(
            members.select("doc_id").distinct(), row_bytes=8
        )
        bitmaps = self.sets.join(member_ids, "doc_id", "left_semi").select(
            "doc_id",
            F.col("shingles")[0].alias("first"),
            compute_bitmaps("shingles").alias("bitmap"),
        )
        tiles = self._replace(
            chunk_tokens=_BITMAPS_PER_SET * self.chunk_tokens
        ).all_tiles(members)
        bitmaps_by_tile = tiles.join(disable_broadcast(bitmaps), "doc_id").groupBy(
            "block", "tile"
        )
        roots = find_connected_components(
            bitmaps_by_tile.applyInArrow(find_candidate_edges, _LINKS_SCHEMA)
        )
        sub_block_id = F.xxhash64("block", F.coalesce("root", "group")).alias("block")
        members_with_roots = skew_join(members, roots.toDF("group", "root"), ["group"])
        return members_with_roots.select(sub_block_id, "doc_id", "size")

    def per_document(self, class_ids: DataFrame, output_column: str) -> DataFrame:
        """Assign each document the ``class_id`` of its fingerprint, falling back to its own id."""
        return skew_join(self.screened, class_ids, ["fingerprint"]).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("class_id", "doc_id").alias(output_column),
        )


def _build_tile_tree(tile: pa.Table) -> tuple[np.ndarray, SignatureTree]:
    """Return the ids that a tile's group indices map to, and the tile's signature tree."""
    sets = tile["shingles"].to_numpy()
    # Similar sets usually share the same minimum hash.
    order = sorted(range(len(sets)), key=lambda i: (sets[i][0], len(sets[i])))
    ids, groups = np.unique(tile["group"].to_numpy()[order], return_inverse=True)
    return ids, SignatureTree(list(sets[order]), groups)


def _get_changed_roots(old_roots: np.ndarray, new_roots: np.ndarray) -> pa.Table:
    return pa.table({"node": old_roots, "root": new_roots}).filter(
        old_roots != new_roots
    )


def _merge_overlapping_blocks(
    members: DataFrame, large_block_members: DataFrame
) -> DataFrame:
    """Merge large blocks that share members, where doing so reduces the number of pairs."""
    min_block_id = F.min("block").over(Window.partitionBy("doc_id"))
    blocks = materialize(
        large_block_members.withColumn("home", min_block_id)
        .groupBy("block")
        .agg(F.min("home").alias("family"), F.pow(F.count("*"), 2).alias("pairs"))
    )
    members_by_family = skew_join(members, blocks, ["block"], "inner").groupBy("family")
    merged_cost = members_by_family.agg(
        F.pow(F.count_distinct("doc_id"), 2).alias("together")
    )
    unmerged_cost = blocks.groupBy("family").agg(F.sum("pairs").alias("apart"))
    families_to_merge = merged_cost.join(unmerged_cost, "family").filter(
        "together < apart"
    )
    with_family = skew_join(
        members,
        materialize(blocks.join(families_to_merge, "family", "left_semi")),
        ["block"],
    )
    block_id = F.coalesce("family", "block").alias("block")
    return materialize(with_family.select(block_id, "doc_id", "size").distinct())


def _chunk_count(condition: Column, chunk_tokens: int) -> Column:
    n_tokens = F.when(
        condition, F.greatest("size", F.lit(_MIN_TOKENS_PER_SET))
    ).otherwise(0)
    return F.ceil(F.sum(F.least(n_tokens, F.lit(chunk_tokens))) / chunk_tokens)


def _with_chunk_counts(members: DataFrame, **count_exprs: Column) -> DataFrame:
    block_counts = members.groupBy("block").agg(
        *[expr.alias(name) for name, expr in count_exprs.items()]
    )
    return skew_join(members, materialize(block_counts), ["block"], "inner")


def _chunk_id(n_chunks: Column) -> Column:
    return F.pmod(F.xxhash64("block", "doc_id"), n_chunks)


def _ring_tiles() -> Column:
    """Pair each chunk with its two ring neighbours, which covers all pairs for up to 3 chunks."""
    n_chunks = F.col("chunks")
    chunk_id = _chunk_id(n_chunks)
    return F.when(n_chunks > 2, F.array(chunk_id, (chunk_id + 1) % n_chunks)).otherwise(
        F.array(F.lit(0))
    )


def _get_unresolved_blocks(members: DataFrame, roots: DataFrame) -> DataFrame | None:
    """Return the members of blocks with multiple groups, marking the largest group ``settled``."""
    with_groups = members.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    with_groups = materialize(
        with_groups.withColumn("group", F.coalesce("root", "doc_id")).drop("root")
    )
    largest_groups = materialize(
        with_groups.groupBy("block", "group")
        .count()
        .groupBy("block")
        .agg(
            F.max(F.struct("count", "group")).alias("largest"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    if largest_groups.isEmpty():
        return None
    is_settled = (F.col("group") == F.col("largest.group")).alias("settled")
    unresolved_members = skew_join(with_groups, largest_groups, ["block"], "inner")
    return materialize(unresolved_members.select(*with_groups.columns, is_settled))
