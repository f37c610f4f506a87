"""Test every document operator with nulls, duplicates, hot keys, conflicting columns and empty input."""

import pytest
from pyspark.sql import functions as F

from phrasecast.llm import bpe, curriculum, pii
from phrasecast.llm.jaccard_join import drop_near_duplicates
from phrasecast.llm.licenses import scan_licenses
from phrasecast.llm.periodic_runs import find_runs
from phrasecast.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_statistics,
)
from phrasecast.llm.quality_rules import fit_log_ratios, evaluate_quality
from phrasecast.llm.token_counts import count_tokens
from phrasecast.scaling.hot_keys import ROWS_PER_TASK_SETTING
from tests.llm.support import (
    BYTE_BPE,
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    PIECE_BPE,
)
from tests.support import LARGE_INPUT_CONF, make_df


def classify(docs, detector):
    features_df = with_statistics(docs)
    labels_df = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    return score_quality(features_df, fit_quality_model(features_df, labels_df))


def round_trip(docs, detector):
    return bpe.decode(bpe.encode(docs, BYTE_BPE, common_words=5), BYTE_BPE)


OPERATORS = {
    "rules": lambda docs, _: evaluate_quality(docs, fit_log_ratios(docs, docs)),
    "classifier": classify,
    "bpe": round_trip,
    "token_counts": lambda docs, _: count_tokens(docs, PIECE_BPE),
    "licenses": lambda docs, _: scan_licenses(docs),
    "runs": lambda docs, _: find_runs(docs),
    "pii": lambda docs, detector: pii.redact(pii.find_personal_data(docs, detector)),
    "near_duplicates": lambda docs, _: drop_near_duplicates(docs),
    "mix": lambda docs, _: curriculum.mix_sources(
        docs, curriculum.assign_schedules_round_robin([1]), budget=2
    ),
}
OPERATORS_WITH_JOINS = ("rules", "classifier", "bpe", "near_duplicates", "mix")
EXPECTED_IDS = {"near_duplicates": [0, 1, 2, 3], "mix": [0, 0, 1, 1, 1, 1, 1, 1]}


@pytest.mark.parametrize(
    "name, settings",
    [
        *((x, {}) for x in OPERATORS),
        *((x, LARGE_INPUT_CONF) for x in OPERATORS_WITH_JOINS),
    ],
)
def test_handles_edge_case_rows_and_conflicting_columns(
    spark, detector, configure, name, settings
):
    configure(settings and settings | {ROWS_PER_TASK_SETTING: 1})
    extra_columns = {
        column: F.lit("extra") for column in [*CONFLICTING_COLUMNS, "dotted.name"]
    }
    docs = make_df(spark, DOCUMENTS_SCHEMA, EDGE_CASE_ROWS).withColumns(extra_columns)
    result = OPERATORS[name](
        docs.withColumn("headers", F.expr("map('a', 1)")), detector
    ).toArrow()
    assert all(headers == [("a", 1)] for headers in result["headers"].to_pylist())
    ids = sorted(doc_id or 0 for doc_id in result["doc_id"].to_pylist())
    assert ids == EXPECTED_IDS.get(name, [0, 1, 1, 1, 2, 3])
    assert len({column.lower() for column in result.column_names}) == result.num_columns
    assert set(result["text"].to_pylist()) <= {row[1] for row in EDGE_CASE_ROWS}
    for passthrough_column in ("row", "key", "dotted.name"):
        assert set(result[passthrough_column].to_pylist()) == {"extra"}


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, detector, name):
    assert (
        OPERATORS[name](make_df(spark, DOCUMENTS_SCHEMA, []), detector).collect() == []
    )
