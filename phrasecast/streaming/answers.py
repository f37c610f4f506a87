"""Streaming jobs that answer autocomplete requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasecast.operators.history import suggest_as_logged
from phrasecast.operators.requests import requested_prefixes
from phrasecast.operators.suggest import rank_answers
from phrasecast.sources.batch_tables import BatchTable
from phrasecast.sources.models import StoredModel, open_model
from phrasecast.streaming.batches import for_each_batch

_ANSWERS_SCHEMA = (
    "request_id BIGINT, status STRING, label STRING, probability DOUBLE, rank BIGINT, "
    "model_version BIGINT"
)


def open_answers_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the table that ``answer_stream`` appends to."""
    return BatchTable(spark, f"{output}/answers", _ANSWERS_SCHEMA)


def answer_stream(
    requests: DataFrame, model: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Answer each incoming request from a stored model, with the semantics of ``suggest_batch``.

    Each micro-batch uses the model's latest committed version or load and records it as
    ``model_version``, so loads take effect without a restart and uncommitted loads are never
    visible. The scan is pruned to the buckets of the requested prefixes and filtered to their cells.
    """

    def answer_batch(stored_model: StoredModel, batch_df: DataFrame) -> DataFrame:
        return rank_answers(stored_model.live, batch_df)

    return _start_answer_query(
        requests.select("request_id", "term"), model, output, every, answer_batch
    )


def answer_stream_as_logged(
    requests: DataFrame, model: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Point-in-time variant of ``answer_stream`` for batches spanning many loads, as in a backfill.

    Each request sees the cells as of its ``logged_at``, so the model must retain older cell
    versions, as a table from ``open_cell_history_table`` does.
    """

    def answer_batch(stored_model: StoredModel, batch_df: DataFrame) -> DataFrame:
        return suggest_as_logged(stored_model.cells, batch_df)

    return _start_answer_query(
        requests.select("request_id", "term", "logged_at"),
        model,
        output,
        every,
        answer_batch,
    )


def _start_answer_query(
    requests: DataFrame,
    model: str,
    output: str,
    every: str | None,
    answer_fn: Callable[[StoredModel, DataFrame], DataFrame],
) -> StreamingQuery:
    table = open_answers_table(requests.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_model = open_model(
            batch_df.sparkSession, model, requested_prefixes(batch_df)
        )
        version = F.lit(stored_model.version).cast("long")
        table.append(
            batch_id,
            answer_fn(stored_model, batch_df).withColumn("model_version", version),
        )

    return for_each_batch(requests, output, process_batch, every)
