import string
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasecast.llm import ngram_ratios, queries
from phrasecast.llm.boosting import fit_forest
from phrasecast.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_statistics,
)
from phrasecast.llm.quality_rules import LogRatios, fit_log_ratios, evaluate_quality
from phrasecast.scaling.joins import BROADCAST_SETTING
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    collect_by_doc_id,
    junk,
    prose,
    random_strings,
    write_dataset,
)
from tests.support import make_df, collect_sorted, sample_dir

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ZERO_LOG_RATIOS = LogRatios(np.zeros(16), 0.0)


def test_rule_counts_match_brute_force(spark):
    repetitive_texts = random_strings(1, ["a ", "b ", "a\n", "#é\t", "\n"], 300, 90)
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive_texts,
        *repetitive_texts[:5],
        "w " * 8,
        "w " * 9,
        "lorem ipsum " * 200_000,
    ]
    evaluated_df = evaluate_quality(make_documents_df(spark, texts), ZERO_LOG_RATIOS)
    assert collect_by_doc_id(evaluated_df, *COUNT_COLUMNS) == list(
        map(brute_force.rule_counts, texts)
    )


def test_rules_at_threshold_boundaries(spark):
    def make_text(n_distinct, n_repeated):
        return " ".join([*map(str, range(n_distinct)), *["again"] * n_repeated])

    docs_df = make_documents_df(
        spark, [make_text(19, 0), make_text(20, 0), make_text(21, 9), make_text(20, 9)]
    )
    evaluated_df = evaluate_quality(docs_df, ZERO_LOG_RATIOS, threshold=0.0)
    assert collect_by_doc_id(evaluated_df, "kept") == [False, True, True, False]


@pytest.mark.usefixtures("at_both_scales")
def test_log_ratio_rejects_junk_and_keeps_unlabelled_prose(spark):
    docs_df = make_documents_df(spark, [*map(prose, range(150)), *map(junk, range(30))])
    trusted_df = make_df(
        spark, "doc_id BIGINT", [(i,) for i in [*range(60), 0, None, 9999]]
    )
    evaluated_df = evaluate_quality(docs_df, fit_log_ratios(docs_df, trusted_df))
    assert collect_by_doc_id(evaluated_df, "base_failed", "kept") == [
        (False, i < 150) for i in range(180)
    ]


def test_log_ratio_is_independent_of_length_and_partitioning(spark):
    docs_df = make_documents_df(
        spark, [junk(1), " ".join([junk(1)] * 20), *map(prose, range(50))]
    )
    trusted_df = docs_df.filter("doc_id > 1")
    log_ratios = fit_log_ratios(docs_df, trusted_df)
    assert all(
        map(
            np.array_equal,
            log_ratios,
            fit_log_ratios(docs_df.repartition(7), trusted_df),
        )
    )
    single_ratio, repeated_ratio, *_ = collect_by_doc_id(
        evaluate_quality(docs_df, log_ratios), "log_ratio"
    )
    assert single_ratio == pytest.approx(repeated_ratio, rel=0.02)
    assert not fit_log_ratios(docs_df, trusted_df.limit(0)).by_bucket.any()


@pytest.mark.parametrize("n_texts", [100, 5000])
def test_rejects_spam_regardless_of_corpus_size(spark, n_texts):
    # The normal texts and the keyword spam are synthetic and differ only in vocabulary.
    def make_texts(prefix, vocab_size, count):
        word_ids = (
            np.random.default_rng(0).integers(vocab_size, size=(count, 400)).tolist()
        )
        return [" ".join(f"{prefix}{word_id}" for word_id in row) for row in word_ids]

    docs_df = make_documents_df(
        spark, [*make_texts("word", 3000, n_texts), *make_texts("offer", 50, 20)]
    )
    trusted_df = docs_df.filter(f"doc_id < {n_texts} AND doc_id % 3 = 0")
    evaluated_df = evaluate_quality(docs_df, fit_log_ratios(docs_df, trusted_df))
    assert collect_by_doc_id(evaluated_df, "kept") == [True] * n_texts + [False] * 20


@pytest.mark.parametrize("n_trusted", [1000, 100, 10])
def test_rejects_spam_and_gibberish_regardless_of_trusted_set_size(spark, n_trusted):
    # The keyword spam and the random letter strings are synthetic test data.
    spam = [
        " ".join(random_strings(n, ["buy", "cheap", "offer", "kalo"], 400, 2))
        for n in range(20)
    ]
    gibberish = [
        " ".join(random_strings(n, string.ascii_lowercase, 400, 9)) for n in range(20)
    ]
    docs_df = make_documents_df(spark, [*map(prose, range(3300)), *spam, *gibberish])
    evaluated_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.filter(f"doc_id < {n_trusted}"))
    )
    assert collect_by_doc_id(evaluated_df, "base_failed", "kept") == [
        (False, n < 3300) for n in range(3340)
    ]


@pytest.mark.parametrize("buckets", [1 << 21, 1 << 23])
def test_log_ratios_match_brute_force_for_any_bucket_count(spark, buckets):
    texts = [
        *(prose(n, 20) for n in range(6)),
        junk(1)[:60],
        "É! «x» 1.5%",
        "",
        None,
        prose(0, 20),
    ]
    docs_df = make_documents_df(spark, texts)
    evaluated_df = evaluate_quality(
        docs_df, fit_log_ratios(docs_df, docs_df.filter("doc_id < 3"), buckets)
    )
    assert collect_by_doc_id(evaluated_df, "log_ratio") == pytest.approx(
        brute_force.log_ratios(texts, 3)
    )


def test_task_lookup_requests_are_independent_of_row_order(
    spark, configure, monkeypatch
):
    configure({BROADCAST_SETTING: 0, "spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    texts = list(map(prose, range(30)))
    requests = []
    original_per_group = ngram_ratios._per_group
    ratio_table = fit_log_ratios(
        make_documents_df(spark, texts), make_documents_df(spark, texts[:9])
    ).by_bucket

    def spy_per_group(df, keys, *args):
        if keys == ["shard", "lane"]:
            requests.append(collect_sorted(df))
        return original_per_group(df, keys, *args)

    monkeypatch.setattr(ngram_ratios, "_per_group", spy_per_group)
    for ordered_texts in (texts, texts[::-1]):
        ngram_ratios.compute_mean_log_ratios(
            make_documents_df(spark, ordered_texts).coalesce(1), ratio_table
        )
    assert requests[0] == requests[1]


@pytest.mark.parametrize("limit, lanes", [(0, 1), (20_000, 3)])
def test_distributed_and_broadcast_log_ratios_give_same_scores(
    spark, configure, monkeypatch, limit, lanes
):
    texts = [*map(prose, range(40)), *map(junk, range(6)), *EDGE_CASE_TEXTS]
    docs_df = make_documents_df(spark, texts)
    trusted_df = docs_df.filter("doc_id < 20")
    input_df = make_documents_df(spark, [*texts, "words never counted"])
    input_df = input_df.union(input_df)
    expected = collect_by_doc_id(
        evaluate_quality(input_df, fit_log_ratios(docs_df, trusted_df)), "log_ratio"
    )
    configure({BROADCAST_SETTING: limit})
    monkeypatch.setattr(ngram_ratios, "_n_lanes", lambda docs, buckets: lanes)
    log_ratios = fit_log_ratios(docs_df, trusted_df)
    assert not isinstance(log_ratios.by_bucket, np.ndarray)
    assert collect_by_doc_id(
        evaluate_quality(input_df, log_ratios), "log_ratio"
    ) == pytest.approx(expected)
    assert evaluate_quality(
        docs_df.limit(0), fit_log_ratios(docs_df.limit(0), trusted_df)
    ).isEmpty()


def test_verdicts_match_reference_sql_and_labels(spark):
    data_dir = sample_dir("sf0.01")
    verdicts_df = queries.quality_verdicts(spark, data_dir)
    assert_matches_sql(verdicts_df, data_dir, "documents", queries.RULE_COUNTS_SQL)
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    keep_rates = dict(
        labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] == 1 and keep_rates[0] < 0.1


def test_forest_learns_feature_interaction_and_scores_match_in_numpy_and_sql(spark):
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (features[:, 0] > 0.3) ^ (features[:, 1] > -0.2)
    forest = fit_forest(features[:2000], labels[:2000], n_trees=20, depth=3)
    held_out_probs = forest.probabilities(features[2000:])
    assert np.mean((held_out_probs > 0.5) == labels[2000:]) > 0.96
    assert held_out_probs == pytest.approx(
        [brute_force.predict_forest_probability(forest, row) for row in features[2000:]]
    )

    features_df = make_df(
        spark, "doc_id BIGINT, x ARRAY<DOUBLE>", enumerate(features[2000:].tolist())
    )
    scored_df = features_df.withColumn(
        "p", F.expr(forest.probability_sql(["x[0]", "x[1]", "x[2]"]))
    )
    assert collect_by_doc_id(scored_df, "p") == pytest.approx(held_out_probs.tolist())


def test_statistics_match_brute_force(spark):
    fragments = ["a ", "a ", "AB! ", "é, ", "1.5\n", "#x? ", "longer; ", "\n"]
    texts = [*EDGE_CASE_TEXTS, junk(0), junk(1), *random_strings(3, fragments, 200, 60)]
    actual = collect_by_doc_id(
        with_statistics(make_documents_df(spark, texts)), "statistics"
    )
    assert np.allclose(
        actual, [brute_force.document_statistics(text) for text in texts]
    )


def test_classifier_accuracy_on_held_out_documents(spark):
    data_dir = sample_dir("sf0.1")
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert held_out_df.agg(F.avg(F.expr("int(predicted = quality)"))).first()[0] > 0.98


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    texts = [
        *(junk(i) if i % 4 == 0 else prose(i) for i in range(120)),
        *EDGE_CASE_TEXTS,
    ]
    is_held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(texts))]
    true_labels = {i: int(i % 4 > 0) for i in range(120)} | {120: None}
    flipped_labels = true_labels | {
        i: 1 - true_labels[i] for i in range(120) if is_held_out[i]
    }
    baseline_df, flipped_df = (
        queries.quality_scores(spark, write_dataset(tmp_path / name, texts, labels))
        for name, labels in [("honest", true_labels), ("flipped", flipped_labels)]
    )
    scores = collect_by_doc_id(baseline_df, "score")
    assert collect_by_doc_id(flipped_df, "held_out", "score") == list(
        zip(is_held_out, scores)
    )
    assert all(0 < score < 1 for score in scores)
    assert [int(score >= 0.3) for score in scores[:120]] == [
        true_labels[i] for i in range(120)
    ]


def test_fit_caps_sample_size_and_handles_empty_labels(spark):
    statistics_df = with_statistics(make_documents_df(spark, map(prose, range(30))))
    labels_df = statistics_df.select("doc_id", F.lit(1).alias("quality"))
    assert fit_quality_model(
        statistics_df, labels_df, max_rows=9
    ).prior == pytest.approx(np.log(10))
    untrained_model = fit_quality_model(statistics_df, labels_df.limit(0))
    assert set(
        collect_by_doc_id(score_quality(statistics_df, untrained_model), "score")
    ) == {0.5}
