"""Sessionize each visitor's requests by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from phrasecast.functions.times import to_micros, micros_between, count_whole_periods

SESSION_GAP = timedelta(minutes=5)
"""Inactivity longer than this starts a new session."""


def single_request_sessions(requests: DataFrame) -> DataFrame:
    """Convert each request, with a boolean ``hit``, to its own session for ``merge_sessions``."""
    return requests.select(
        "visitor_id",
        F.col("requested_at").alias("started_at"),
        F.col("requested_at").alias("ended_at"),
        F.lit(1).cast("long").alias("requests"),
        F.col("hit").cast("long").alias("hits"),
        F.col("request_id").alias("last_request_id"),
        F.col("term").alias("last_term"),
    )


def merge_sessions(pieces: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each visitor's sessions that overlap or are at most ``gap`` apart.

    Partial sessions that start in the same time bucket of length ``gap`` always belong together,
    so they are pre-aggregated before the shuffle. This limits the window to one row per visitor
    and bucket, even for high-volume bots.
    """
    time_bucket = count_whole_periods(F.unix_micros("started_at"), gap)
    visitor_window = Window.partitionBy("visitor_id").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized = (
        _combine_sessions(pieces.groupBy("visitor_id", time_bucket))
        .withColumn(
            "after_pause",
            micros_between(max_previous_end, "started_at") > to_micros(gap),
        )
        .withColumn("session", F.count_if("after_pause").over(visitor_window))
    )
    return _combine_sessions(sessionized.groupBy("visitor_id", "session"))


def _combine_sessions(pieces: GroupedData) -> DataFrame:
    combined = pieces.agg(
        F.min("started_at").alias("started_at"),
        F.sum("requests").alias("requests"),
        F.sum("hits").alias("hits"),
        F.max(F.struct("ended_at", "last_request_id", "last_term")).alias("last"),
    )
    return combined.select("visitor_id", "started_at", "requests", "hits", "last.*")
