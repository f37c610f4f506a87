from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from phrasecast.scaling.scratch import materialize
from tests.llm.support import (
    BYTE_BPE,
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    junk,
    prose,
    write_dataset,
)
from tests.support import make_df


def test_tokenized_output_reflects_every_stage(spark, tmp_path):
    clean_texts = [prose(i, 120) for i in range(80)]
    clean_texts[0] += " mail jo@example.org"  # synthetic address
    rejected_texts = [
        *map(junk, range(12)),
        None,
        "too short",
        clean_texts[1],
        clean_texts[2] + " indeed",
    ]
    data_dir = write_dataset(
        tmp_path, clean_texts + rejected_texts, dict.fromkeys(range(40), 1)
    )
    result = corpus_pipeline.run(spark, data_dir).collect()

    tokenizer = Tokenizer.from_file(BYTE_BPE)
    for row in result:
        assert tokenizer.decode(row.ids) == clean_texts[row.doc_id].replace(
            "jo@example.org", "[EMAIL]"
        )
    counts_by_source = Counter(row.doc_id % 4 for row in result)
    assert counts_by_source == {0: 40, 1: 13, 2: 27, 3: 40}


def test_tokenize_preserves_training_order_of_source_mix(spark, configure, tmp_path):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    data_dir = write_dataset(tmp_path, [prose(i, 5 + i) for i in range(60)])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    mixed_df = corpus_pipeline.mix_sources(spark, docs_df, data_dir)
    tokens_df = corpus_pipeline.tokenize(spark, materialize(mixed_df), data_dir)
    actual = sorted((row.sequence, row.doc_id) for row in tokens_df.collect())
    assert actual == list(enumerate(row.doc_id for row in mixed_df.collect()))


LONG_ROW = (4, prose(4, 200_000), "xx", "long", None)


@pytest.mark.parametrize(
    "rows", [[*EDGE_CASE_ROWS, LONG_ROW], []], ids=["odd", "empty"]
)
@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_schema(
    spark, tmp_path, name, stage, rows
):
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")) | {
        "headers": F.expr("map('a', 1)")
    }
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(extra_columns)
    result_df = stage(spark, docs_df, write_dataset(tmp_path, []))
    output_rows = result_df.collect()
    # In source_mix, the long text accounts for so much of the budget that the four short ones appear twice.
    expected_counts = {
        "quality_rules": 5,
        "near_duplicates": 5,
        "personal_data": 7,
        "source_mix": 9,
    }
    assert len(output_rows) == ((expected_counts | {"bpe": 7})[name] if rows else 0)
    if name != "bpe":
        assert result_df.dtypes == docs_df.dtypes
        assert all(
            row[column] == "extra"
            for row in output_rows
            for column in CONFLICTING_COLUMNS
        )
