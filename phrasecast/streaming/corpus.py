"""Incremental phrase and word counts over a streaming corpus."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasecast.functions.times import to_micros, micros_between, utc_date
from phrasecast.operators.ngrams import count_ngrams
from phrasecast.operators.words import count_words
from phrasecast.sources import schemas
from phrasecast.sources.batch_tables import BatchTable, summing
from phrasecast.sources.counts import open_count_table
from phrasecast.streaming.batches import for_each_batch, drop_consecutive_duplicates


def open_phrase_counts_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the counts table maintained by ``keep_phrase_counts``."""
    return open_count_table(spark, f"{output}/counts", bucket_batches=False)


def keep_phrase_counts(
    lines: DataFrame, output: str, every: str | None = None, first_batch: int = 0
) -> StreamingQuery:
    """Incrementally update phrase counts, deduplicating lines by ``file_id`` and ``byte_offset``.

    A line may be redelivered at any time, so its key stays in the on-disk state store indefinitely.
    The counts are stored in a table rather than in state. Batch IDs in that table are offset by
    ``first_batch``, so the stream can continue a table that another job initialized.
    """
    counts_table = open_phrase_counts_table(lines.sparkSession, output)
    line_key = ["file_id", "byte_offset"]
    deduped_lines = drop_consecutive_duplicates(
        lines.select(*line_key, "line"), line_key
    ).dropDuplicates(line_key)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_table.append(first_batch + batch_id, count_ngrams(batch_df))

    return for_each_batch(deduped_lines, output, process_batch, every)


def open_daily_word_counts_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the counts table maintained by ``keep_daily_word_counts``."""
    schema = "written_day DATE, word STRING, cnt BIGINT"
    return BatchTable(spark, f"{output}/counts", schema, summing("written_day", "word"))


def open_rejected_lines_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the table of lines that ``keep_daily_word_counts`` rejected as ``undated`` or ``late``."""
    return BatchTable(
        spark, f"{output}/set_aside", f"{schemas.CORPUS_LINES}, reason STRING"
    )


def keep_daily_word_counts(
    lines: DataFrame, output: str, every: str | None = None, max_delay_hours: int = 24
) -> StreamingQuery:
    """Count words per UTC day of ``written_at``, routing late and undated lines to a reject table.

    Lateness is computed from each row's ``written_at`` and ``arrived_at`` rather than from a
    watermark, so the result does not depend on batch boundaries.
    """
    counts_table = open_daily_word_counts_table(lines.sparkSession, output)
    rejected_table = open_rejected_lines_table(lines.sparkSession, output)
    is_late = micros_between("written_at", "arrived_at") > to_micros(
        timedelta(hours=max_delay_hours)
    )
    reason = F.when(F.isnull("written_at"), "undated").when(is_late, "late")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        on_time_df = batch_df.filter(F.isnull("reason")).withColumn(
            "written_day", utc_date("written_at")
        )
        counts_table.append(batch_id, count_words(on_time_df, by=["written_day"]))
        rejected_table.append(batch_id, batch_df.filter(F.col("reason").isNotNull()))

    return for_each_batch(
        lines.withColumn("reason", reason), output, process_batch, every
    )
