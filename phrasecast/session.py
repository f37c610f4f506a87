"""SparkSession setup tuned for phrase counting. The library also works with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from phrasecast import files
from phrasecast.scaling.sizes import is_local

# Phrase counting shuffles roughly this many bytes per byte of text.
_SHUFFLE_GROWTH = 30
_BYTES_PER_PARTITION = 1 << 30
# Above this limit, shuffle blocks get too small to fetch efficiently; larger partitions spill instead.
_MAX_PARTITIONS = 100_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("phrasecast").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()


def configure_shuffle_partitions(spark: SparkSession, *input_paths: str) -> None:
    """Set the number of shuffle partitions from the input size, unless it is already configured.

    Adaptive query execution coalesces small partitions, but cannot split those of an aggregation.
    """
    conf_key = "spark.sql.shuffle.partitions"
    if spark.conf.get(conf_key, None) is None:
        input_bytes = sum(
            files.size_in_bytes(spark, path)
            for path in input_paths
            if files.exists(spark, path)
        )
        target_partitions = min(
            input_bytes * _SHUFFLE_GROWTH // _BYTES_PER_PARTITION, _MAX_PARTITIONS
        )
        cores = spark.sparkContext.defaultParallelism
        min_partitions = (
            cores if is_local(spark) else max(cores, int(spark.conf.get(conf_key)))
        )
        spark.conf.set(conf_key, max(target_partitions, min_partitions))
