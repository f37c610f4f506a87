"""A blocked Bloom filter of the stored prefixes, kept as a table so that it has no size limit.

Each prefix sets two bits in each of the four 64-bit lanes of one block. At 16 prefixes per block,
that is 2.5 bytes per prefix, with a false positive rate of about 0.2%.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.operators.cells import distinct_prefixes

PREFIXES_PER_BLOCK = 16
_LANE_COLUMNS = ["lane0", "lane1", "lane2", "lane3"]


def build_prefix_filter(model: DataFrame) -> DataFrame:
    """Build the filter: one row per non-empty ``block``, with its lanes and total ``blocks``."""
    prefixes = distinct_prefixes(model)
    n_blocks = prefixes.select(F.ceil(F.count("*") / PREFIXES_PER_BLOCK)).scalar()
    return (
        prefixes.withColumn("blocks", n_blocks)
        .groupBy(_block_index("prefix", F.col("blocks")).alias("block"), "blocks")
        .agg(
            *[F.bit_or(_bit_mask("prefix", lane)).alias(lane) for lane in _LANE_COLUMNS]
        )
    )


def check_prefix_filter(
    prefix_filter: DataFrame, df: DataFrame, column: str
) -> DataFrame:
    """Add ``maybe_stored`` to rows of distinct texts. False means definitely not a prefix."""
    n_blocks = prefix_filter.select(F.max("blocks")).scalar()
    might_contain = F.lit(True)
    for lane in _LANE_COLUMNS:
        might_contain &= (
            F.col(lane)
            .bitwiseAND(_bit_mask(column, lane))
            .eqNullSafe(_bit_mask(column, lane))
        )
    return (
        df.withColumn("block", _block_index(column, n_blocks))
        .join(prefix_filter, "block", "left")
        .select(*df.columns, might_contain.alias("maybe_stored"))
    )


def _block_index(column: str, n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64(column), n_blocks)


def _bit_mask(column: str, lane: str) -> Column:
    def hash_to_bit(hash_index: int) -> Column:
        position = F.pmod(F.xxhash64(column, F.lit(lane), F.lit(hash_index)), F.lit(64))
        return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))

    return hash_to_bit(0).bitwiseOR(hash_to_bit(1))
