"""Read and write count files: ``key<TAB>count`` lines without header, quoting or escaping.

These use Spark's text source, because the CSV source alters empty keys and keys containing quotes.
Counts in external files are limited to 12 digits. Files written here have a name prefix that lifts
the limit even after they are moved, so large sums are not dropped between jobs. An empty
``_WIDE_COUNTS`` marker file lifts it for a whole folder, and ``_WIDE_COUNTS-<name>`` for one file.
"""

import re
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast import files
from phrasecast.defaults import TOP_PHRASES
from phrasecast.functions.text import split_lines
from phrasecast.operators.counts import top_ngrams
from phrasecast.sources.text import BYTE_ORDER_MARK, read_lines, write_lines

# Extract fields from the `line` column. These are SQL strings so that catalog views can reuse them.
PHRASE_FIELD = r"substring_index(line, '\t', 1)"
COUNT_FIELD = r"substring_index(substring_index(line || '\t', '\t', 2), '\t', -1)"

INPUT_DIGITS = 12
BIGINT_DIGITS = 19
WIDE_FILE_NAME = "part-wide"
WIDE_COUNTS_MARKER = "_WIDE_COUNTS"

# File listings and scans put different numbers of slashes after the URI scheme.
_SCHEME = "^[^/]*/+"


class MalformedCountLine(ValueError):
    """Raised when a strict read encounters a line without a valid count."""


def count_value_sql(max_digits: int) -> str:
    """Build SQL that parses a line's count, or null unless it is 1 to ``max_digits`` ASCII digits."""
    is_number = rf"{COUNT_FIELD} RLIKE r'\A[0-9]{{1,{max_digits}}}\z'"
    return f"if({is_number}, try_cast({COUNT_FIELD} AS BIGINT), NULL)"


def count_value_by_file_sql(
    spark: SparkSession, input_files: Sequence[str], file_path_sql: str
) -> str:
    """Build SQL that parses a line's count using the digit limit of its source file.

    ``input_files`` holds the URIs returned by ``inputFiles``, and ``file_path_sql`` is a SQL
    expression for the path of a line's source file.
    """
    is_wide = (
        f"startswith(substring_index({file_path_sql}, '/', -1), '{WIDE_FILE_NAME}-')"
    )
    if wide_paths := [
        sql_string_literal(re.sub(_SCHEME, "", path))
        for path in _find_wide_count_paths(spark, input_files)
    ]:
        for suffix_pattern in ("$", "/[^/]*$"):
            path_sql = (
                f"regexp_replace({file_path_sql}, '{_SCHEME}|{suffix_pattern}', '')"
            )
            is_wide += f" OR {path_sql} IN ({', '.join(wide_paths)})"
    return f"if({is_wide}, {count_value_sql(BIGINT_DIGITS)}, {count_value_sql(INPUT_DIGITS)})"


def _find_wide_count_paths(
    spark: SparkSession, input_files: Sequence[str]
) -> list[str]:
    """Find folders and files with a wide-counts marker, skipping files with the wide name prefix."""
    names_by_folder: dict[str, list[str]] = {}
    for folder, _, name in (uri.rpartition("/") for uri in input_files):
        if not name.startswith(f"{WIDE_FILE_NAME}-"):
            names_by_folder.setdefault(folder, []).append(name)

    def find_marked_paths(folder: str) -> list[str]:
        children = set(files.child_names(spark, unquote(folder)))
        names = [
            x
            for x in names_by_folder[folder]
            if f"{WIDE_COUNTS_MARKER}-{unquote(x)}" in children
        ]
        return (
            [folder]
            if WIDE_COUNTS_MARKER in children
            else [f"{folder}/{x}" for x in names]
        )

    with ThreadPoolExecutor() as executor:
        return [
            path
            for paths in executor.map(find_marked_paths, names_by_folder)
            for path in paths
        ]


def sql_string_literal(text: str) -> str:
    """Quote and escape a string as a SQL literal."""
    return "'" + re.sub(r"(['\\])", r"\\\1", text) + "'"


def parse_count_lines(
    lines: DataFrame,
    strict: bool = False,
    count_sql: str = count_value_sql(INPUT_DIGITS),
) -> DataFrame:
    """Parse the ``line`` column, adding ``status``, ``phrase`` and ``cnt``.

    A valid count is 1 to 12 ASCII digits, unless ``count_sql`` overrides the parsing. Extra fields
    are ignored. ``status`` is ``ok``, ``no_count`` or ``bad_count``; for the last two, ``phrase``
    and ``cnt`` are null. With ``strict``, the lines are validated eagerly and any malformed line
    raises ``MalformedCountLine``.
    """
    is_valid = F.col("cnt").isNotNull()
    error_status = F.when(F.expr(COUNT_FIELD) != "", "bad_count").otherwise("no_count")
    parsed_df = lines.withColumn("cnt", F.expr(count_sql)).select(
        *lines.columns,
        F.when(is_valid, "ok").otherwise(error_status).alias("status"),
        F.when(is_valid, F.expr(PHRASE_FIELD)).alias("phrase"),
        "cnt",
    )
    if strict and (malformed_row := parsed_df.filter(~is_valid).first()):
        raise MalformedCountLine(f"{malformed_row.status}: {malformed_row.line!r}")
    return parsed_df


def parse_valid_counts(lines: DataFrame, strict: bool = False) -> DataFrame:
    """Return the well-formed lines, unaggregated, with ``phrase`` and ``cnt`` replacing ``line``."""
    return (
        parse_count_lines(lines, strict)
        .filter(F.col("cnt").isNotNull())
        .drop("line", "status")
    )


def get_malformed_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that ``parse_valid_counts`` rejects, each with its ``reason``."""
    malformed_df = parse_count_lines(lines).filter(F.col("cnt").isNull())
    return malformed_df.select(*lines.columns, F.col("status").alias("reason"))


def read_written_counts(
    spark: SparkSession, folder: str, key: str = "phrase"
) -> DataFrame:
    """Read back every row written by ``write_counts``, failing on any corrupt line."""
    return read_lines(spark, folder).select(
        F.expr(PHRASE_FIELD).alias(key), _parse_written_count()
    )


def _parse_written_count() -> Column:
    parse_error = F.raise_error(F.concat(F.lit("damaged count line: "), "line"))
    # Fast path: skip the regex when the parsed key and count round-trip to the original line.
    count = F.substring_index("line", "\t", -1).try_cast("long")
    rebuilt_line = F.concat_ws("\t", F.expr(PHRASE_FIELD), F.greatest(count, F.lit(0)))
    fast_path_count = F.when(F.col("line") == rebuilt_line, count)
    return F.coalesce(
        fast_path_count, F.expr(count_value_sql(BIGINT_DIGITS)), parse_error
    ).alias("cnt")


def write_counts(
    counts: DataFrame, folder: str, key: str = "phrase", folder_per: str | None = None
) -> None:
    """Write count files into a folder that must not exist yet.

    Each file is sorted by key, unless ``folder_per`` names a partition column such as ``run_id``.
    The ``_SUCCESS`` marker is written only after every file is in place.
    """
    files.require_path_absent(counts.sparkSession, folder)
    rows = counts if folder_per else counts.sortWithinPartitions(key)
    lines = rows.withColumn("line", F.concat_ws("\t", key, "cnt"))
    write_lines(lines, folder, folder_per, WIDE_FILE_NAME)


def export_top(counts: DataFrame, path: str, k: int = TOP_PHRASES) -> None:
    """Save the ``k`` most frequent phrases as a single count file, in rank order."""
    spark = counts.sparkSession
    files.require_path_absent(spark, path)
    top_rows = sorted(top_ngrams(counts, k).collect())
    text = "".join(f"{row.phrase}\t{row.cnt}\n" for row in top_rows)
    extra_bom = BYTE_ORDER_MARK if text.startswith(BYTE_ORDER_MARK) else ""
    folder, slash, name = path.rpartition("/")
    marker_path = f"{folder}{slash}{WIDE_COUNTS_MARKER}-{name}"
    if any(row.cnt >= 10**INPUT_DIGITS for row in top_rows) and not files.exists(
        spark, marker_path
    ):
        files.write_small_file(spark, marker_path, "")
    files.write_small_file(spark, path, extra_bom + text)


def read_top(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported ranking; ``rank`` is the line number."""
    text = F.regexp_replace("value", rf"\A{BYTE_ORDER_MARK}", "")
    lines = spark.read.text(path, wholetext=True).select(
        F.posexplode(split_lines(text)).alias("index", "line")
    )
    rank = (F.col("index") + 1).cast("long")
    return lines.select(
        rank.alias("rank"), F.expr(PHRASE_FIELD).alias("phrase"), _parse_written_count()
    )
