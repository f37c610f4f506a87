"""Request stream monitoring: hit rates, top terms and typing sessions."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from phrasecast.functions.text import normalize_term
from phrasecast.functions.times import to_micros, micros_between, utc_date
from phrasecast.operators.requests import flag_stored, requested_prefixes
from phrasecast.operators.sessions import merge_sessions, single_request_sessions
from phrasecast.scaling.groups import top_per_group
from phrasecast.sources import schemas
from phrasecast.sources.batch_tables import BatchTable, replacing, summing
from phrasecast.sources.models import read_cells
from phrasecast.streaming.batches import for_each_batch, drop_consecutive_duplicates

MAX_DELAY = timedelta(hours=1)
"""Maximum delay between ``requested_at`` and ``logged_at`` before a request is considered late."""


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate by ``request_id`` regardless of arrival order. IDs stay in state indefinitely."""
    return drop_consecutive_duplicates(requests, ["request_id"]).dropDuplicates(
        ["request_id"]
    )


def _with_hit_flag(requests: DataFrame, model: str) -> DataFrame:
    """Add a ``hit`` column, reading only the requested prefixes from the latest stored model."""
    requested_cells = read_cells(
        requests.sparkSession, model, requested_prefixes(requests)
    )
    return flag_stored(requests, requested_cells, normalize_term("term"), "hit")


def _is_late() -> Column:
    return micros_between("requested_at", "logged_at") > to_micros(MAX_DELAY)


def _open_window_outcomes_table(spark: SparkSession, output: str) -> BatchTable:
    schema = "window_start TIMESTAMP, hits BIGINT, misses BIGINT, errors BIGINT"
    return BatchTable(spark, f"{output}/windows", schema, summing("window_start"))


def read_hit_rates(spark: SparkSession, output: str) -> DataFrame:
    """Read the windows written so far by ``monitor_hit_rates`` and add a ``hit_rate`` column."""
    total = F.col("hits") + F.col("misses") + F.col("errors")
    return (
        _open_window_outcomes_table(spark, output)
        .read()
        .withColumn("hit_rate", F.col("hits") / total)
    )


def open_late_requests_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the table of late requests excluded by ``monitor_hit_rates``."""
    return BatchTable(spark, f"{output}/late", schemas.TERM_REQUESTS)


def monitor_hit_rates(
    requests: DataFrame,
    model: str,
    output: str,
    every: str | None = None,
    window: str = "1 hour",
    slide: str = "15 minutes",
) -> StreamingQuery:
    """Count hits, misses and errors in sliding windows over ``requested_at``.

    Each micro-batch is checked against the latest model, so loads take effect without a restart.
    """
    spark = requests.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        open_late_requests_table(spark, output).append(
            batch_id, batch_df.filter(_is_late())
        )
        on_time_df = batch_df.filter(~_is_late()).select("requested_at", "term")
        is_hit, is_error = F.col("hit"), F.isnull("term")
        outcomes_df = (
            _with_hit_flag(on_time_df, model)
            .groupBy(
                F.window("requested_at", window, slide)["start"].alias("window_start")
            )
            .agg(
                F.count_if(is_hit).alias("hits"),
                F.count_if(~is_hit & ~is_error).alias("misses"),
                F.count_if(is_error).alias("errors"),
            )
        )
        _open_window_outcomes_table(spark, output).append(batch_id, outcomes_df)

    return for_each_batch(_deduplicate_requests(requests), output, process_batch, every)


def open_daily_top_terms_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the ranking table maintained by ``keep_top_terms``."""
    schema = "request_day DATE, rank BIGINT, typed STRING, requests BIGINT"
    return BatchTable(spark, f"{output}/ranking", schema, replacing("request_day"))


def keep_top_terms(
    requests: DataFrame, output: str, every: str | None = None, k: int = 10
) -> StreamingQuery:
    """Maintain the ``k`` most requested terms for each UTC day.

    Each request is counted once no matter how late it or its duplicates arrive, so its ID stays in
    the on-disk state store indefinitely.
    """
    spark = requests.sparkSession
    schema = "request_day DATE, typed STRING, requests BIGINT"
    key_cols = ["request_day", "typed"]
    counts_table = BatchTable(
        spark, f"{output}/demand", schema, summing(*key_cols), key_cols
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        counts_df = batch_df.groupBy("request_day", "typed").agg(
            F.count("*").alias("requests")
        )
        counts_table.append(batch_id, counts_df)
        affected_df = counts_table.read(counts_table.last_batch().select("request_day"))
        ranking_df = top_per_group(
            affected_df, ["request_day"], [F.desc("requests"), "typed"], k
        )
        open_daily_top_terms_table(spark, output).append(batch_id, ranking_df)

    terms = requests.select(
        "request_id",
        utc_date("requested_at").alias("request_day"),
        normalize_term("term").alias("typed"),
    )
    return for_each_batch(
        _deduplicate_requests(terms.filter("typed != ''")), output, process_batch, every
    )


def open_typing_sessions_table(spark: SparkSession, output: str) -> BatchTable:
    """Open the sessions table maintained by ``track_typing_sessions``."""
    schema = (
        "visitor_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, "
        "requests BIGINT, hits BIGINT, last_request_id BIGINT, last_term STRING"
    )
    return BatchTable(
        spark, f"{output}/sessions", schema, merge_sessions, ["visitor_id"]
    )


def track_typing_sessions(
    requests: DataFrame, model: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Sessionize each visitor's on-time requests and count the hits per session.

    Each micro-batch writes partial sessions, and the table merges overlapping or adjacent ones. The
    latest sessions are therefore readable immediately, and requests may arrive after any delay. A
    request is a hit if its term is in the stored model when its batch is processed.
    """
    sessions_table = open_typing_sessions_table(requests.sparkSession, output)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sessions_table.append(
            batch_id,
            merge_sessions(single_request_sessions(_with_hit_flag(batch_df, model))),
        )

    valid_requests = requests.filter(F.col("visitor_id").isNotNull() & ~_is_late())
    return for_each_batch(
        _deduplicate_requests(valid_requests), output, process_batch, every
    )
