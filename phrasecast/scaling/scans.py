"""Read text in small partitions so that tasks that expand it stay short as the table grows."""

import re
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from phrasecast.scaling.sizes import ensure_min_partitions, estimate_num_tasks

# Each scan adds planning time. Past this limit, splits grow again, up to Spark's maximum size.
_MAX_SCANS = 64


def read_in_small_partitions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table with a few megabytes or one row group per partition.

    Spark gives each core one split of up to 128 MB per scan, which takes minutes to count. A union
    of scans over a few files each produces smaller splits without a shuffle or a config change.
    """
    reader, cores = spark.read.schema(schema), spark.sparkContext.defaultParallelism
    df = reader.parquet(path)
    file_uris = sorted(df.inputFiles())
    n_tasks = estimate_num_tasks(df)
    if len(file_uris) < cores:
        return ensure_min_partitions(df, n_tasks)
    n_scans = min(n_tasks // cores, len(file_uris), _MAX_SCANS)
    if n_scans < 2:
        return df
    escaped_paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri)) for uri in file_uris
    ]
    reader = reader.option("basePath", path)
    return reduce(
        DataFrame.union,
        [reader.parquet(*escaped_paths[i::n_scans]) for i in range(n_scans)],
    )
