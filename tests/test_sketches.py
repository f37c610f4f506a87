"""Sketch estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from phrasecast.jobs.serving import store_prefix_filter
from phrasecast.operators.prefix_filter import check_prefix_filter
from phrasecast.operators.sketches import count_quantiles
from phrasecast.plans import approximate, sql
from phrasecast.sources.models import write_model
from phrasecast.sources.tables import read_table
from tests import brute_force
from tests.support import collect_sorted, run_sql


def test_distinct_phrase_estimates_are_within_error_bound(spark, data_dir):
    counts = defaultdict(Counter)
    for arrived_at, line in brute_force.read_records(
        data_dir, "corpus_lines", "arrived_at", "line"
    ):
        for ngram in brute_force.runs(brute_force.words_of(line)):
            counts[arrived_at.date(), len(ngram)][ngram] += 1
    actual = collect_sorted(approximate.approx_distinct_phrases(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(counts)
    seen_ngrams = defaultdict(set)
    for day, n, occurrences, day_phrases, total_phrases in actual:
        seen_ngrams[n] |= counts[day, n].keys()
        assert occurrences == counts[day, n].total()
        for estimate, exact in [
            (day_phrases, len(counts[day, n])),
            (total_phrases, len(seen_ngrams[n])),
        ]:
            assert abs(estimate - exact) <= max(2, 0.05 * exact)


def test_frequency_estimates_never_undercount_and_rarely_exceed_error_bound(
    spark, data_dir
):
    counts = brute_force.count_runs(
        brute_force.read_column(data_dir, "corpus_lines", "line")
    )
    terms = brute_force.normalize_terms(
        brute_force.read_column(data_dir, "term_requests", "term")
    )
    actual = collect_sorted(approximate.approx_phrase_lookup(spark, data_dir))
    errors = [estimate - counts[tuple(term.split(" "))] for term, estimate in actual]
    assert [term for term, _ in actual] == sorted(terms - {""})
    assert min(errors) >= 0
    assert sum(
        error > math.ceil(counts.total() / 100_000) for error in errors
    ) <= 0.01 * len(actual)


def assert_quantiles(actual, counts_by_length):
    assert len(actual) == 4 * len(counts_by_length)
    for n, permille, cnt in actual:
        counts = sorted(counts_by_length[n])
        ranks = [rank for rank, value in enumerate(counts, start=1) if value == cnt]
        assert (
            min(abs(r - len(counts) * permille / 1000) for r in ranks)
            <= len(counts) / 2000 + 1
        )


def test_count_quantiles_of_stored_counts(spark, data_dir):
    counts_by_length = defaultdict(list)
    merged = run_sql(
        data_dir, f"WITH {sql.MERGED_COUNTS} FROM merged WHERE phrase <> ''"
    )
    for phrase, cnt in collect_sorted(merged):
        counts_by_length[phrase.count(" ") + 1].append(cnt)
    assert_quantiles(
        collect_sorted(approximate.approx_count_quantiles(spark, data_dir)),
        counts_by_length,
    )


def test_count_quantiles_when_input_exceeds_sketch_capacity(spark):
    counts_df = (
        spark.range(400_000)
        .selectExpr("hex(id) AS phrase", "id AS cnt")
        .repartition("phrase")
    )
    assert_quantiles(collect_sorted(count_quantiles(counts_df)), {1: range(400_000)})


def test_prefix_filter_has_no_false_negatives(spark, data_dir):
    live_model = brute_force.live_model(data_dir)
    terms = brute_force.normalize_terms(
        brute_force.read_column(data_dir, "term_requests", "term")
    )
    maybe_stored = dict(
        collect_sorted(approximate.prefix_filter(spark, data_dir).drop("requests"))
    )
    assert maybe_stored.keys() == terms
    assert all(maybe_stored[term] for term in terms & live_model.keys())
    assert sum(maybe_stored[term] for term in terms - live_model.keys()) <= 5


def test_prefix_filter_for_large_model_is_compact_with_few_false_positives(
    spark, tmp_path
):
    prefixes_df = spark.range(400_000).select("id", F.hex("id").alias("prefix"))
    cells_df = prefixes_df.filter("id < 200000").withColumns(
        {"word": F.lit("a"), "probability": F.lit(1.0)}
    )
    write_model(cells_df, str(tmp_path / "model"))
    report = store_prefix_filter(
        spark, str(tmp_path / "model"), str(tmp_path / "filter")
    )
    checked_df = check_prefix_filter(
        read_table(spark, str(tmp_path / "filter")), prefixes_df, "prefix"
    )
    positive_counts = dict(
        checked_df.filter("maybe_stored")
        .groupBy(F.col("id") < 200_000)
        .count()
        .collect()
    )
    assert positive_counts[True] == 200_000 and positive_counts[False] < 1000
    assert report.filter_bytes < 3 * 200_000
