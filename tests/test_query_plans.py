"""Tests for the physical plan properties that the core operators rely on at scale."""

import pytest

from phrasecast.operators.model import language_model
from phrasecast.operators.ngrams import count_ngrams
from phrasecast.plans import autocomplete, dataset
from phrasecast.scaling.joins import bloom_prefilter
from phrasecast.sources.row_dumps import build_replies_from_dumps
from tests.support import make_df, physical_plan, sample_dir


@pytest.fixture
def counts(spark):
    return count_ngrams(dataset.table(spark, sample_dir(), "corpus_lines"))


def test_count_ngrams_prunes_columns_tokenizes_once_and_uses_partial_aggregation(
    counts,
):
    plan = physical_plan(counts)
    assert "ReadSchema: struct<line:string>" in plan
    assert plan.count("regexp_replace") == 1
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_language_model_scans_input_once_and_salts_prefixes(counts):
    plan = physical_plan(language_model(counts))
    assert plan.count("FileScan") == 1
    assert "_salt" in plan
    assert "Join" not in plan and "Python" not in plan


def test_term_lookup_uses_predicate_pushdown(spark):
    assert "EqualTo(prefix,vu)" in physical_plan(
        autocomplete.suggest_term(spark, sample_dir())
    )


def test_bloom_prefilter_is_pushed_below_aggregation(spark, counts):
    plan = physical_plan(
        bloom_prefilter(counts, "phrase", make_df(spark, "wanted STRING", [("vu",)]))
    )
    assert plan.index("partial_count") < plan.index("BroadcastHashJoin")


def test_build_replies_from_dumps_does_not_shuffle(spark):
    dumps_df = dataset.table(spark, sample_dir(), "row_dumps")
    assert "Exchange" not in physical_plan(build_replies_from_dumps(dumps_df))
