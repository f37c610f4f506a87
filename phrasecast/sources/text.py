"""Plain text I/O for the corpus and skip pattern files."""

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\ufeff"

MAX_PATTERNS = 10_000
"""Maximum number of skip patterns, capped because each becomes a literal in the query plan."""


def read_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """Read text files into a ``line`` column, searching directories recursively."""
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return reader.schema("line STRING").text(list(paths))


def write_lines(
    lines: DataFrame,
    path: str,
    partition_col: str | None = None,
    file_prefix: str = "part",
    compression: str | None = None,
) -> None:
    """Write the ``line`` column as text files, optionally partitioned by ``partition_col``.

    Output file names start with ``file_prefix``.
    """
    if partition_col:
        writer = _escape_leading_bom_per_folder(lines, partition_col).write.partitionBy(
            partition_col
        )
    else:
        writer = lines.select(escape_leading_bom(F.col("line"))).write
    writer.option("mapreduce.output.basename", file_prefix).text(path, compression)


def escape_leading_bom(line: Column) -> Column:
    """Escape a leading byte order mark (BOM) so that the line survives a write/read round trip.

    Readers strip U+FEFF from the start of a file, so it is doubled if it begins a task's first line.
    """
    is_first = F.monotonically_increasing_id() % (1 << 33) == 0
    needs_escape = is_first & line.startswith(BYTE_ORDER_MARK)
    return (
        F.when(needs_escape, F.concat(F.lit(BYTE_ORDER_MARK), line))
        .otherwise(line)
        .alias("line")
    )


def _escape_leading_bom_per_folder(lines: DataFrame, partition_col: str) -> DataFrame:
    """Like ``escape_leading_bom``, for partitioned writes where a task opens a file per directory.

    The few lines that start with U+FEFF are shuffled to dedicated tasks; no other line is shuffled.
    """
    n_tasks = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    line = F.col("line")
    has_bom = line.startswith(BYTE_ORDER_MARK).eqNullSafe(True)
    file_window = Window.partitionBy("_task", partition_col).orderBy(line)
    escaped = F.when(
        F.col("_place") == 1, F.concat(F.lit(BYTE_ORDER_MARK), line)
    ).otherwise(line)
    bom_lines = (
        lines.filter(has_bom)
        .withColumn("_task", F.spark_partition_id() % n_tasks)
        .repartitionById(n_tasks, "_task")
        .withColumn("_place", F.row_number().over(file_window))
        .select(escaped.alias("line"), partition_col, "_place")
    )
    other_lines = lines.filter(~has_bom).select(
        "line", partition_col, F.lit(0).alias("_place")
    )
    return (
        other_lines.union(bom_lines)
        .sortWithinPartitions(partition_col, "_place")
        .drop("_place")
    )


def read_skip_patterns(spark: SparkSession, *paths: str) -> list[str]:
    """Read skip patterns from the given files, one per line. Raises if a file cannot be read."""
    for path in paths:
        if not read_lines(spark, path).inputFiles():
            raise FileNotFoundError(
                f"no pattern file at {path}; names starting . or _ are hidden"
            )
    return collect_patterns(read_lines(spark, *paths).toDF("pattern")) if paths else []


def collect_patterns(patterns_df: DataFrame) -> list[str]:
    """Collect the distinct ``pattern`` values in code point order, the order they are applied in.

    Raises ``ValueError`` for an invalid Java regex, even if there is no text to apply it to.
    """
    distinct_df = (
        patterns_df.select("pattern").filter(F.col("pattern").isNotNull()).distinct()
    )
    patterns = sorted(row.pattern for row in distinct_df.take(MAX_PATTERNS + 1))
    if len(patterns) > MAX_PATTERNS:
        raise ValueError(f"more than {MAX_PATTERNS} distinct skip patterns")
    java_pattern = patterns_df.sparkSession._jvm.java.util.regex.Pattern
    for pattern in patterns:
        try:
            java_pattern.compile(pattern)
        except IllegalArgumentException as error:
            raise ValueError(f"invalid skip pattern {pattern!r}") from error
    return patterns
