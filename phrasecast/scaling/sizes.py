"""Input size estimates and the planning decisions based on them. None of these run a Spark job."""

from pyspark.sql import DataFrame, SparkSession

SMALL_INPUT_SETTING = "spark.phrasecast.smallInputBytes"
_SMALL_INPUT_BYTES = 16 << 20
_BYTES_PER_SCAN_TASK = 128 << 20
_STORED_BYTES_PER_TASK = 8 << 20
_MAX_TASKS = 100_000
_UNKNOWN_BYTES = 1 << 62


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, as in tests and experiments."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def estimate_input_bytes(df: DataFrame) -> int:
    """Return the total size of the source files or cached data, or a very large value if unknown."""
    leaves = df.select("*")._jdf.queryExecution().withCachedData().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    """Return whether the input is small enough for a single task to process."""
    threshold = df.sparkSession.conf.get(SMALL_INPUT_SETTING, str(_SMALL_INPUT_BYTES))
    return estimate_input_bytes(df) < int(threshold)


def estimate_num_tasks(
    df: DataFrame, bytes_per_task: int = _STORED_BYTES_PER_TASK
) -> int:
    """Return a task count that uses all cores and fits each partition in memory."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= _UNKNOWN_BYTES:
        return max(cores, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return max(cores, min(input_bytes // bytes_per_task, _MAX_TASKS))


def ensure_min_partitions(df: DataFrame, n_tasks: int | None = None) -> DataFrame:
    """Repartition to ``n_tasks`` (default: core count) if a scan has too few splits for all cores.

    Text grows about 20x when expanded into phrases, so shuffling a few files first pays off.
    A corpus that already has enough splits is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_input_bytes(df) < cores * _BYTES_PER_SCAN_TASK
        and len(df.inputFiles()) < cores
    ):
        return df.repartition(n_tasks or cores)
    return df


def repartition_before_fan_out(df: DataFrame) -> DataFrame:
    """Repartition a small intermediate result across all cores before a step that multiplies rows.

    Adaptive query execution would otherwise coalesce it into one partition based on its current size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if is_small(df) else df


def has_broadcast_hint(df: DataFrame) -> bool:
    """Return whether the root of the analyzed plan is a broadcast hint."""
    plan = df._jdf.queryExecution().analyzed()
    return plan.nodeName() == "ResolvedHint" and "broadcast" in plan.hints().toString()


def is_local_relation(df: DataFrame) -> bool:
    """Return whether the plan is a ``LocalRelation``, which can be collected without a job."""
    return (
        df.select("*")._jdf.queryExecution().optimizedPlan().nodeName()
        == "LocalRelation"
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a join side derived from exploded text.

    Spark's size estimates do not grow across ``explode``, so it can mistake such a side for one
    that is small enough to broadcast.
    """
    return df.hint("merge")
