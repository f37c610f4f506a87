"""Jobs that serve requests, or import and export models for the serving store."""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from phrasecast import files
from phrasecast.jobs.modeling import QUARANTINE
from phrasecast.operators import suggest
from phrasecast.operators.cells import model_rows
from phrasecast.operators.prefix_filter import build_prefix_filter
from phrasecast.operators.request_reports import hottest_prefixes
from phrasecast.operators.requests import requested_prefixes
from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import materialize
from phrasecast.scaling.sizes import ensure_min_partitions
from phrasecast.sources import row_dumps, schemas
from phrasecast.sources.models import read_cells, read_model, write_model
from phrasecast.sources.tables import publish_table, read_table

CACHED_PREFIXES = "prefixes"
"""Name of the side table that lists the cached prefixes and their hit counts."""


class FilterReport(NamedTuple):
    """The size of a stored prefix filter."""

    filter_bytes: int


def look_up_term(spark: SparkSession, model: str, term: str) -> DataFrame:
    """Return the ranked next words for a term, reading only that term's bucket of the model."""
    return suggest.suggest(_read_model_for_term(spark, model, term), term)


def reply_to_term(spark: SparkSession, model: str, term: str) -> str:
    """Return the JSON reply for a term from a stored model."""
    cells_df = suggest.lookup_term(_read_model_for_term(spark, model, term), term)
    row = suggest.suggestions_json(cells_df).first()
    return row.reply if row else suggest.EMPTY_REPLY


def _read_model_for_term(spark: SparkSession, model: str, term: str) -> DataFrame:
    request_df = spark.sql(
        "VALUES (CAST(:term AS STRING)) AS request(term)", {"term": term}
    )
    return read_model(spark, model, requested_prefixes(request_df))


def answer_requests(
    spark: SparkSession, model: str, requests: str, output: str
) -> None:
    """Write one JSON reply for each row of a requests table."""
    requests_df = read_table(spark, requests, schema=schemas.TERM_REQUESTS)
    model_df = read_model(spark, model, requested_prefixes(requests_df))
    publish_table(suggest.rendered_replies(model_df, requests_df), output)


def render_replies(spark: SparkSession, model: str, output: str) -> None:
    """Precompute and write the JSON reply for every prefix, for lookup by prefix."""
    publish_table(
        suggest.suggestions_json(read_model(spark, model)), output, ["prefix"]
    )


def store_wide_rows(spark: SparkSession, model: str, output: str) -> None:
    """Write the model in wide format: one row per prefix with a word-to-probability map."""
    publish_table(model_rows(read_model(spark, model)), output, ["prefix"])


def read_decoded_dumps(spark: SparkSession, dumps: str, family: str) -> DataFrame:
    """Read a table of store responses and decode all cells, including invalid ones."""
    responses_df = ensure_min_partitions(
        read_table(spark, dumps, schema=schemas.ROW_DUMPS)
    )
    return row_dumps.decode_cells(responses_df, family)


def import_dumps(
    spark: SparkSession, dumps: str, model: str, family: str = row_dumps.COLUMN_FAMILY
) -> None:
    """Decode a table of store responses into a stored model, with a ``quarantine`` side table."""
    cells_df = materialize(read_decoded_dumps(spark, dumps, family))
    write_model(
        row_dumps.get_latest_cells(cells_df),
        model,
        {QUARANTINE: row_dumps.get_invalid_cells(cells_df)},
    )


def export_dumps(
    spark: SparkSession, model: str, output: str, family: str = row_dumps.COLUMN_FAMILY
) -> None:
    """Write a model to a new directory as JSON Lines text files for bulk loading."""
    files.require_path_absent(spark, output)
    row_dumps.encode_model_rows(read_model(spark, model), family).select(
        "body"
    ).write.text(output)


def cache_hot_prefixes(
    spark: SparkSession,
    model: str,
    requests: str,
    output: str,
    share: Fraction = Fraction(4, 5),
) -> None:
    """Write the smallest subset of a model that covers ``share`` of the requests it can answer."""
    model_df = read_model(spark, model)
    requests_df = read_table(spark, requests, schema=schemas.TERM_REQUESTS)
    hot_prefixes_df = materialize(hottest_prefixes(model_df, requests_df, share))
    write_model(
        skew_join(model_df, hot_prefixes_df, ["prefix"], "left_semi"),
        output,
        {CACHED_PREFIXES: hot_prefixes_df},
    )


def store_prefix_filter(spark: SparkSession, model: str, output: str) -> FilterReport:
    """Write a compact membership filter that identifies terms definitely absent from a model."""
    filter_df = build_prefix_filter(read_cells(spark, model))
    version = publish_table(filter_df.hint("rebalance"), output)
    return FilterReport(files.size_in_bytes(spark, version.folder))
