"""Approximate queries that use compact sketches instead of full tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from phrasecast.functions.times import utc_date
from phrasecast.jobs.serving import store_prefix_filter
from phrasecast.operators import sketches
from phrasecast.operators.counts import merge_counts
from phrasecast.operators.prefix_filter import check_prefix_filter
from phrasecast.operators.requests import count_requests_per_term, distinct_typed_terms
from phrasecast.plans import dataset, sql
from phrasecast.sources.count_files import parse_valid_counts
from phrasecast.sources.tables import publish_table, read_table

log = logging.getLogger(__name__)


def approx_distinct_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily growth in distinct phrases, for capacity planning."""
    lines = dataset.read_corpus(spark, data_dir).withColumn(
        "arrival_day", utc_date("arrived_at")
    )
    growth = sketches.distinct_phrase_growth(lines, "arrival_day")
    return growth.withColumnRenamed("phrases", "day_phrases")


def approx_heavy_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters for each phrase length without keeping a count for every phrase."""
    heavy_hitters = sketches.find_heavy_hitters(dataset.read_corpus(spark, data_dir))
    return heavy_hitters.withColumnRenamed("cnt", "estimate")


APPROX_HEAVY_PHRASES_SQL = f"""
WITH {sql.COUNTS}
SELECT phrase, n, cnt AS estimate FROM counts QUALIFY 2000 * cnt >= sum(cnt) OVER (PARTITION BY n)
"""


def approx_phrase_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a count-min sketch of the corpus and estimate each term's frequency from it."""
    output_path = dataset.new_output_path(spark, "sketch")
    publish_table(
        sketches.build_count_min_sketch(dataset.read_corpus(spark, data_dir)),
        output_path,
    )
    terms = distinct_typed_terms(dataset.read_requests(spark, data_dir))
    return sketches.estimate_frequencies(read_table(spark, output_path), terms, "typed")


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the stored counts per phrase length, for picking a threshold."""
    lines = dataset.table(spark, data_dir, "count_lines")
    return sketches.count_quantiles(merge_counts(parse_valid_counts(lines)))


def prefix_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a membership filter of the model's prefixes and check each requested term against it."""
    output_path = dataset.new_output_path(spark, "filter")
    log.info(
        "%s",
        store_prefix_filter(spark, dataset.path(data_dir, "model_cells"), output_path),
    )
    request_counts = count_requests_per_term(dataset.read_requests(spark, data_dir))
    return check_prefix_filter(read_table(spark, output_path), request_counts, "typed")
