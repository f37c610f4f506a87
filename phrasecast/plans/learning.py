"""Queries that learn word classes, word similarity and rankings from the corpus and request log."""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from phrasecast.jobs.modeling import rerank_model
from phrasecast.operators import similar_words as similarity
from phrasecast.operators.word_classes import learn_word_classes
from phrasecast.plans import dataset
from phrasecast.sources.models import read_model

log = logging.getLogger(__name__)

TEST_PERIOD_START = datetime(2025, 3, 24, tzinfo=UTC)


def word_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster words into 32 classes by usage, as the basis for a compact class-based model."""
    clustering = learn_word_classes(dataset.read_corpus(spark, data_dir))
    log.info(
        "mutual information: %.4f bits, baseline %.4f",
        clustering.quality,
        clustering.baseline,
    )
    return clustering.assignment


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each frequent word's five nearest neighbours by next-word distribution."""
    return similarity.find_similar_words(dataset.read_corpus(spark, data_dir))


def suggestion_reranker(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_PERIOD_START
) -> DataFrame:
    """Rerank the live suggestions using visitors' past selections, and read the new model back."""
    model_path = dataset.path(data_dir, "model_cells")
    requests_path = dataset.path(data_dir, "term_requests")
    output_path = dataset.new_output_path(spark, "model")
    log.info(
        "%s", rerank_model(spark, model_path, requests_path, output_path, test_from)
    )
    return read_model(spark, output_path).select("prefix", "word", "score", "rank")
