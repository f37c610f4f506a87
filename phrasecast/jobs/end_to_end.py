"""End-to-end pipeline from text files to suggestions, resumable at stage boundaries."""

import json
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast import files
from phrasecast.defaults import THRESHOLD, WORDS_PER_PREFIX, require_int
from phrasecast.jobs.counting import count_phrases_in_files
from phrasecast.operators.model import language_model
from phrasecast.operators.requests import count_requests_per_term
from phrasecast.operators.suggest import collect_top_words
from phrasecast.sources import schemas
from phrasecast.sources.count_files import export_top, read_written_counts
from phrasecast.sources.models import read_model, write_model
from phrasecast.sources.tables import (
    get_current_version,
    publish,
    publish_table,
    read_table,
)

log = logging.getLogger(__name__)


def text_to_suggestions(
    spark: SparkSession,
    corpus: str,
    requests: str,
    output: str,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
) -> DataFrame:
    """Count and rank a corpus's phrases, build a model and suggest words for each requested term.

    Writes ``counts``, ``top_phrases.tsv``, ``model`` and ``suggestions`` under ``output``.
    Rerunning with the same arguments skips completed stages and runs the rest. Returns the stored
    suggestions.
    """
    require_int("threshold", threshold)
    require_int("top_n", top_n, minimum=1)
    register_run_arguments(
        spark,
        output,
        corpus=corpus,
        requests=requests,
        threshold=threshold,
        top_n=top_n,
    )
    counts_path, model_path, suggestions_path = (
        f"{output}/{name}" for name in ("counts", "model", "suggestions")
    )
    top_phrases_path = f"{output}/top_phrases.tsv"

    def run_if_incomplete(table_path: str, run_stage: Callable[[], object]) -> None:
        if get_current_version(spark, table_path):
            log.info("keeping the finished stage %s", table_path)
        else:
            run_stage()

    def publish_counts() -> None:
        publish(
            spark,
            counts_path,
            lambda output_dir: count_phrases_in_files(spark, corpus, output_dir),
        )

    def publish_suggestions() -> None:
        requests_df = read_table(spark, requests, schema=schemas.TERM_REQUESTS)
        publish_table(
            _suggestions_per_term(read_model(spark, model_path), requests_df, top_n),
            suggestions_path,
        )

    run_if_incomplete(counts_path, publish_counts)
    counts_df = read_written_counts(
        spark, get_current_version(spark, counts_path).folder
    )
    if not files.exists(spark, top_phrases_path):
        export_top(counts_df, top_phrases_path)
    model_df = language_model(counts_df, threshold, top_n)
    run_if_incomplete(model_path, lambda: write_model(model_df, model_path))
    run_if_incomplete(suggestions_path, publish_suggestions)
    return read_table(spark, suggestions_path)


def register_run_arguments(
    spark: SparkSession, output: str, **arguments: object
) -> None:
    """Record the run's arguments, or raise if ``output`` was created with different ones.

    This prevents stages built with other arguments from being treated as complete.
    """
    path = f"{output}/arguments.json"
    arguments_json = json.dumps(arguments)
    if not files.exists(spark, path):
        files.write_small_file(spark, path, arguments_json)
    elif (stored_json := spark.read.text(path).first().value) != arguments_json:
        raise ValueError(
            f"{output} belongs to a run with other arguments: {stored_json}"
        )


def _suggestions_per_term(
    model: DataFrame, requests: DataFrame, top_n: int
) -> DataFrame:
    suggestions_df = collect_top_words(model, top_n).select(
        F.col("prefix").alias("typed"),
        F.array_join("offers.word", " ").alias("suggestions"),
        F.col("offers")[0]["probability"].alias("top_probability"),
    )
    return count_requests_per_term(requests).join(suggestions_df, "typed", "left")
