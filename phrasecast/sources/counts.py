"""Access stored phrase counts in either format: count files or count tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast import files
from phrasecast.operators.counts import merge_stored_counts
from phrasecast.sources.batch_tables import BatchTable, find_table
from phrasecast.sources.count_files import count_value_by_file_sql, parse_count_lines
from phrasecast.sources.tables import UnknownLayout, get_current_version, is_parquet
from phrasecast.sources.text import read_lines

PHRASE_COUNTS = "phrase-counts"

MANIFEST_PATH = "_contents/folders.txt"
"""One-line manifest: the newest and oldest active batch numbers, then all active folder names."""


class CountTable(BatchTable):
    """A batch table that also writes a manifest for plain SQL, which cannot see success markers."""

    def append(self, batch_id: int, rows: DataFrame) -> bool:
        """Append a batch. Retrying an interrupted append also writes its missing manifest."""
        is_new = super().append(batch_id, rows)
        compacted, batches = self._parts()
        parts = batches + compacted
        folder_names = [part.folder.rpartition("/")[2] for part in parts]
        if not files.exists(
            self.spark, manifest_path := f"{parts[0].folder}/{MANIFEST_PATH}"
        ):
            manifest = " ".join(
                [f"{parts[0].number:019d}", str(parts[-1].number), *folder_names]
            )
            files.write_small_file(self.spark, manifest_path, manifest)
        return is_new


def open_count_table(
    spark: SparkSession, path: str, bucket_batches: bool = True
) -> CountTable:
    """Open a count table that is updated incrementally from batches of new text."""
    schema = "phrase STRING, cnt BIGINT"
    merge = merge_stored_counts
    return CountTable(
        spark, path, schema, merge, ["phrase"], PHRASE_COUNTS, bucket_batches
    )


def read_count_records(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Read unaggregated records from count files or a count table.

    The columns are ``file_path``, ``line`` and those added by ``parse_count_lines``. Table records
    are always well-formed and have a null ``file_path`` and ``line``. Any other format raises
    ``UnknownLayout``.
    """
    if table_path := find_table(spark, path, PHRASE_COUNTS):
        null_source_cols = [
            F.lit(None).cast("string").alias(name) for name in ("file_path", "line")
        ]
        rows = open_count_table(spark, table_path).unmerged()
        return rows.select(
            *null_source_cols, F.lit("ok").alias("status"), "phrase", "cnt"
        )
    folder, input_files = find_count_files(spark, path)
    lines = read_lines(spark, folder).select("_metadata.file_path", "line")
    return parse_count_lines(
        lines, strict, count_value_by_file_sql(spark, input_files, "file_path")
    )


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return the ``file_path``, ``line`` and ``reason`` of each record without a valid count."""
    malformed_df = records.filter(F.col("cnt").isNull())
    return malformed_df.select("file_path", "line", F.col("status").alias("reason"))


def read_counts(
    spark: SparkSession,
    path: str,
    *more: str,
    key: str = "phrase",
    strict: bool = False,
) -> DataFrame:
    """Read one ``(key, cnt)`` row per well-formed record in the given count files or tables."""
    records = read_count_records(spark, path, strict)
    for other_path in more:
        records = records.union(read_count_records(spark, other_path, strict))
    return records.filter(F.col("cnt").isNotNull()).select(
        F.col("phrase").alias(key), "cnt"
    )


def find_count_files(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Resolve ``path`` to its current version, if any, and return that folder and its files."""
    version = get_current_version(spark, path)
    folder = version.folder if version else path
    input_files = read_lines(spark, folder).inputFiles()
    is_binary = any(uri.endswith((".parquet", ".orc")) for uri in input_files)
    if is_binary or (input_files and is_parquet(spark, unquote(input_files[0]))):
        raise UnknownLayout(
            f"{path} holds neither count files nor a table of phrase counts"
        )
    return folder, input_files
