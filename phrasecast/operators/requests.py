"""Prepare the request log for analysis. Rows that share a ``request_id`` are duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.functions.text import normalize_term
from phrasecast.operators.cells import distinct_prefixes
from phrasecast.scaling.joins import skew_join


def deduplicate_requests(requests: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on ``request_id``, ``term`` and ``columns``, and add the lookup key ``typed``."""
    deduplicated = requests.select("request_id", "term", *columns).distinct()
    return deduplicated.withColumn("typed", normalize_term("term"))


def distinct_typed_terms(requests: DataFrame) -> DataFrame:
    """Return the distinct non-empty normalized terms, as ``typed``."""
    return (
        requests.select(normalize_term("term").alias("typed"))
        .distinct()
        .filter("typed != ''")
    )


def requested_prefixes(requests: DataFrame) -> DataFrame:
    """Return each request's normalized term as ``prefix``, dropping nulls."""
    return requests.select(normalize_term("term").alias("prefix")).dropna()


def count_requests_per_term(requests: DataFrame) -> DataFrame:
    """Count distinct ``requests`` per normalized term ``typed``, including the empty term."""
    return (
        requests.filter(F.col("term").isNotNull())
        .groupBy(normalize_term("term").alias("typed"))
        .agg(F.count_distinct("request_id").alias("requests"))
    )


def flag_stored(
    df: DataFrame, model: DataFrame, text: Column, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether ``text`` is a prefix in the model."""
    stored_prefixes = distinct_prefixes(model).select(
        F.col("prefix").alias("_text"), F.lit(True).alias(flag_col)
    )
    flagged = skew_join(df.withColumn("_text", text), stored_prefixes, ["_text"])
    return flagged.drop("_text").fillna({flag_col: False})
