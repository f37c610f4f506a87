"""Incremental updates to a stored model from streams of counts or cell writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasecast.defaults import THRESHOLD, WORDS_PER_PREFIX, require_int
from phrasecast.operators.cells import CELL_KEY, live_model
from phrasecast.operators.counts import merge_counts
from phrasecast.operators.model import drop_unigrams, language_model, split_prefix
from phrasecast.sources import schemas
from phrasecast.sources.batch_tables import BatchTable, summing
from phrasecast.sources.count_files import get_malformed_lines, parse_valid_counts
from phrasecast.sources.models import open_cell_table, open_prefix_table
from phrasecast.streaming.batches import for_each_batch


def open_refreshed_model_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the model table maintained by ``keep_model_current``."""
    return open_prefix_table(spark, f"{output}/model")


def open_quarantined_lines_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the table of malformed count lines quarantined by ``keep_model_current``."""
    return BatchTable(
        spark, f"{output}/quarantine", f"{schemas.COUNT_LINES}, reason STRING"
    )


def keep_model_current(
    lines: DataFrame,
    output: str,
    every: str | None = None,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
) -> StreamingQuery:
    """Add incoming count lines to the running totals and rebuild the affected prefixes.

    The totals include phrases below the threshold, since later batches can push them over it. They
    are bucketed by prefix, so only totals for the affected prefixes are read, aggregated and ranked.
    """
    require_int("threshold", threshold)
    require_int("top_n", top_n, minimum=1)
    spark = lines.sparkSession
    schema = "prefix STRING, word STRING, cnt BIGINT"
    totals_table = BatchTable(
        spark, f"{output}/sums", schema, summing(*CELL_KEY), CELL_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_quarantined_lines_table(spark, output).append(
            batch_id, get_malformed_lines(batch_df)
        )
        totals_table.append(
            batch_id,
            split_prefix(merge_counts(drop_unigrams(parse_valid_counts(batch_df)))),
        )
        affected_df = totals_table.unmerged(totals_table.last_batch().select("prefix"))
        counts_df = merge_counts(
            affected_df.withColumn("phrase", F.concat_ws(" ", *CELL_KEY))
        )
        rebuilt_df = language_model(counts_df, threshold, top_n).withColumn(
            "written_at", F.now()
        )
        open_refreshed_model_table(spark, output).append(batch_id, rebuilt_df)

    return for_each_batch(lines, output, process_batch, every)


def open_mirrored_cells_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the live model table maintained by ``mirror_cells``."""
    return open_cell_table(spark, f"{output}/cells")


def mirror_cells(
    cells: DataFrame, output: str, every: str | None = None
) -> StreamingQuery:
    """Upsert cell writes into a table. The latest ``written_at`` wins, so late duplicates are safe."""
    mirror_table = open_mirrored_cells_table(cells.sparkSession, output)
    return for_each_batch(
        cells,
        output,
        lambda batch_df, batch_id: mirror_table.append(batch_id, live_model(batch_df)),
        every,
    )
