"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All but the
last preserve the input schema, regardless of column names or types. Empty input produces empty
output in every stage. A very long text is processed by a single task, using memory proportional to
its length; see each operator's docstring for details.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast.llm import bpe, curriculum, pii, queries
from phrasecast.llm.jaccard_join import drop_near_duplicates
from phrasecast.llm.pii_examples import generate_synthetic_examples
from phrasecast.llm.quality_rules import fit_log_ratios, evaluate_quality
from phrasecast.plans import dataset
from phrasecast.scaling.scratch import materialize_result, scratch_scope
from phrasecast.scaling.sizes import ensure_min_partitions
from phrasecast.session import build_session, configure_shuffle_partitions

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    Duplicate rows are either all kept or all dropped. Nulls in other columns have no effect.
    """
    log_ratios = fit_log_ratios(
        ensure_min_partitions(docs), queries.read_trusted_ids(spark, data_dir)
    )
    return _apply_preserving_schema(
        docs, lambda df: evaluate_quality(df, log_ratios).filter("kept")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove near-duplicate documents, keeping the smallest id in each cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles. One row
    is kept per duplicate id. Rows with a null id or no words never match and are kept.
    """
    return drop_near_duplicates(ensure_min_partitions(docs), width=5, threshold=0.8)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and update ``n_chars`` for redacted rows.

    No rows are dropped, and null texts remain null.
    """
    detector = pii.train_detector(generate_synthetic_examples(spark))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))

    def redact(df: DataFrame) -> DataFrame:
        redacted_df = pii.redact(pii.find_personal_data(df, detector))
        return (
            redacted_df.withColumn("n_chars", n_chars)
            if "n_chars" in df.columns
            else redacted_df
        )

    return _apply_preserving_schema(docs, redact)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times based on its source weight, in training order.

    Null is treated as a separate source, duplicate rows are counted separately, and texts with no
    words are dropped.
    """
    schedules = curriculum.assign_schedules_round_robin(*queries.SCHEDULES)
    return _apply_preserving_schema(
        docs, lambda df: curriculum.mix_sources(df, schedules)
    )


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each row's token ``ids``, along with digests of the ids and of the decoded text.

    ``sequence`` is the row's 0-based position in the stored mix, or null if the row was never
    stored. Duplicate rows are preserved, and a null text has no ids.
    """
    tokenizer_path = queries.get_tokenizer_path(queries.BYTE_BPE_FILE)
    texts = ensure_min_partitions(
        curriculum.with_sequence_number(docs).select("doc_id", "text", "sequence")
    )
    decoded = bpe.decode(bpe.encode(texts, tokenizer_path), tokenizer_path)
    return decoded.select("doc_id", *queries.round_trip_digests(), "ids", "sequence")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mix", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a dataset, materializing each result as Parquet in the shared directory."""
    docs = spark.read.parquet(dataset.path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="folder for the result, which must not exist yet"
    )
    args = parser.parse_args()
    spark = build_session()
    configure_shuffle_partitions(spark, dataset.path(args.data_dir, "documents"))
    with scratch_scope(spark):
        run(spark, args.data_dir).orderBy("sequence").write.parquet(args.output)


def _apply_preserving_schema(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply an operator and return only the input columns.

    Extra columns are temporarily renamed so that the operator cannot overwrite them.
    """
    aliases = [
        name if name in DOCUMENT_COLUMNS else f"extra{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        operator(ensure_min_partitions(docs).toDF(*aliases))
        .select(aliases)
        .toDF(*docs.columns)
    )


if __name__ == "__main__":
    main()
