"""A dataset is a folder with one ``<table>.parquet`` for each table in ``sources.schemas``."""

from pyspark.sql import DataFrame, SparkSession

from phrasecast.operators.cells import live_model
from phrasecast.operators.ngrams import count_ngrams, text_lines
from phrasecast.scaling.scans import read_in_small_partitions
from phrasecast.scaling.scratch import create_scratch_folder
from phrasecast.scaling.sizes import ensure_min_partitions
from phrasecast.sources import schemas
from phrasecast.sources.text import collect_patterns, write_lines


def path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return f"{data_dir}/{name}.parquet"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[name]).parquet(
        path(data_dir, name)
    )


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus lines with enough partitions to use all cores."""
    return ensure_min_partitions(table(spark, data_dir, "corpus_lines"))


def read_text_for_counting(
    spark: SparkSession, data_dir: str, name: str = "corpus_lines"
) -> DataFrame:
    """Read the corpus or another text table in partitions sized for counting all its phrases."""
    return read_in_small_partitions(
        spark, path(data_dir, name), schemas.SCHEMAS_BY_TABLE[name]
    )


def count_corpus_ngrams(
    spark: SparkSession, data_dir: str, selective: bool = False
) -> DataFrame:
    """Count every phrase in the corpus. See ``count_ngrams`` for ``selective``."""
    lines = (
        read_corpus(spark, data_dir)
        if selective
        else read_text_for_counting(spark, data_dir)
    )
    return count_ngrams(lines, selective=selective)


def read_fresh_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the texts that are not yet in the corpus."""
    return text_lines(
        ensure_min_partitions(table(spark, data_dir, "fresh_texts")),
        "body",
        ["text_id", "folder"],
    )


def model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the live model: the latest version of every stored cell."""
    return live_model(table(spark, data_dir, "model_cells"))


def read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the request log."""
    return table(spark, data_dir, "term_requests")


def skip_patterns(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the skip patterns in the order they are applied."""
    return collect_patterns(table(spark, data_dir, "skip_patterns"))


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in the shared scratch folder."""
    return f"{create_scratch_folder(spark)}/{name}"


def export_text_files(lines: DataFrame, folder_per: str | None = None) -> str:
    """Export a table of lines as text files and return the output folder."""
    folder = new_output_path(lines.sparkSession, "files")
    write_lines(lines, folder, folder_per)
    return folder


def export_corpus_files(spark: SparkSession, data_dir: str) -> str:
    """Export the corpus as gzipped text files, as is typical for large corpora; return the folder."""
    folder = new_output_path(spark, "files")
    write_lines(read_corpus(spark, data_dir), folder, compression="gzip")
    return folder
