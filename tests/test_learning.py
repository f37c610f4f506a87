import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from phrasecast.jobs.modeling import rerank_model
from phrasecast.operators.similar_words import RecallNotReached, find_similar_words
from phrasecast.operators.word_classes import TargetNotReached, learn_word_classes
from phrasecast.plans import dataset, learning
from phrasecast.sources.models import read_model
from tests import brute_force
from tests.support import make_lines_df, collect_sorted, sample_dir


def count_corpus_ngrams(data_dir, n):
    return brute_force.count_runs(
        brute_force.read_column(data_dir, "corpus_lines", "line"), [n]
    )


def class_mutual_information(bigrams, get_class):
    joint = Counter()
    left_totals = Counter()
    right_totals = Counter()
    for (first, second), cnt in bigrams.items():
        joint[get_class(first), get_class(second)] += cnt
        left_totals[get_class(first)] += cnt
        right_totals[get_class(second)] += cnt
    total = bigrams.total()
    bits = [
        n * math.log2(n * total / left_totals[a] / right_totals[b])
        for (a, b), n in joint.items()
    ]
    return sum(bits) / total


def test_word_classes_triple_baseline_mutual_information(spark):
    unigrams = count_corpus_ngrams(sample_dir(), 1)
    bigrams = count_corpus_ngrams(sample_dir(), 2)
    top_words = [
        word
        for (word,) in sorted(unigrams, key=lambda ngram: (-unigrams[ngram], ngram))[
            :31
        ]
    ]
    baseline = class_mutual_information(
        bigrams, lambda word: word if word in top_words else None
    )

    result = learn_word_classes(dataset.read_corpus(spark, sample_dir()))
    rows = collect_sorted(result.assignment)
    classes = {word: class_id for word, _, class_id in rows}
    assert {(word,): cnt for word, cnt, _ in rows} == unigrams
    assert set(classes.values()) <= set(range(32))
    assert result.baseline == pytest.approx(baseline)
    assert result.quality == pytest.approx(
        class_mutual_information(bigrams, classes.get)
    )
    assert result.quality > 3 * baseline


def test_word_classes_do_not_depend_on_partitioning(spark, odd_dir, request):
    lines_df = dataset.read_corpus(spark, odd_dir)
    params = {"n_classes": 4, "max_passes": 3, "target_factor": 1}
    expected = collect_sorted(learn_word_classes(lines_df, **params).assignment)
    request.getfixturevalue("as_if_large")
    salted = learn_word_classes(lines_df.repartition(3), **params)
    assert collect_sorted(salted.assignment) == expected
    assert len(expected) == len(count_corpus_ngrams(odd_dir, 1))


def test_word_classes_below_target_warn_and_are_near_local_optimum(spark):
    rng = random.Random(1)
    lines = [
        "a b c " * 30,
        *(" ".join(rng.choices("abcdeffghh", k=6)) for _ in range(9)),
    ]
    with pytest.warns(TargetNotReached):
        result = learn_word_classes(make_lines_df(spark, lines), n_classes=4)
    classes = {
        word: class_id for word, _, class_id in collect_sorted(result.assignment)
    }
    bigrams = brute_force.count_runs(lines, [2])
    candidates = [
        classes | {word: class_id} for word in classes for class_id in range(4)
    ]
    assert result.quality >= result.baseline
    assert (
        max(
            class_mutual_information(bigrams, candidate.get) for candidate in candidates
        )
        <= 1.01 * result.quality
    )


def test_similar_words_raises_when_target_recall_is_unreachable(spark):
    with pytest.raises(RecallNotReached, match="1.000"):
        find_similar_words(
            make_lines_df(spark, ["a x", "b x"]), min_pairs=1, target_recall=1.5
        )


def assert_neighbours_near_optimal(spark, data_dir):
    bigrams = count_corpus_ngrams(data_dir, 2)
    totals = Counter()
    for (word, _), cnt in bigrams.items():
        totals[word] += cnt
    row_index = {word: n for n, word in enumerate(w for w in totals if totals[w] >= 50)}
    column_index = {word: n for n, word in enumerate({second for _, second in bigrams})}
    sqrt_probs = np.zeros((len(row_index), len(column_index)))
    for (word, second), cnt in bigrams.items():
        if word in row_index:
            sqrt_probs[row_index[word], column_index[second]] = math.sqrt(
                cnt / totals[word]
            )
    exact_scores = sqrt_probs @ sqrt_probs.T
    np.fill_diagonal(exact_scores, 0)

    actual = collect_sorted(learning.similar_words(spark, data_dir))
    words_with_neighbours = {
        word for word, row in row_index.items() if exact_scores[row].max() > 0
    }
    assert {row[0] for row in actual} == words_with_neighbours
    for word in words_with_neighbours:
        _, ranks, neighbours, scores = zip(*[row for row in actual if row[0] == word])
        assert ranks == tuple(range(1, len(set(neighbours)) + 1)) and len(ranks) <= 5
        assert scores == tuple(sorted(scores, reverse=True)) and min(scores) > 0
        assert scores == pytest.approx(
            [exact_scores[row_index[word], row_index[other]] for other in neighbours]
        )
    assert sum(row[3] for row in actual) >= 0.95 * np.sort(exact_scores)[:, -5:].sum()


def test_similar_words_have_exact_scores_and_high_recall(spark):
    assert_neighbours_near_optimal(spark, sample_dir("sf0.01"))


@pytest.mark.usefixtures("as_if_large")
def test_similar_words_handles_edge_case_rows(spark, odd_dir):
    assert_neighbours_near_optimal(spark, odd_dir)


def test_reranker_improves_mean_reciprocal_rank_on_held_out_requests(spark, tmp_path):
    data_dir = sample_dir("sf0.1")
    input_paths = [
        dataset.path(data_dir, name) for name in ("model_cells", "term_requests")
    ]
    report = rerank_model(
        spark, *input_paths, str(tmp_path), learning.TEST_PERIOD_START
    )

    live_model = brute_force.live_model(data_dir)
    fields = ("request_id", "requested_at", "term", "next_word")
    examples = [
        (prefix, word)
        for _, requested_at, term, word in set(
            brute_force.read_records(data_dir, "term_requests", *fields)
        )
        for prefix in brute_force.normalize_terms([term])
        if requested_at >= learning.TEST_PERIOD_START
        and word is not None
        and prefix in live_model
    ]
    learned_ranks = {
        (r.prefix, r.word): r.rank for r in read_model(spark, str(tmp_path)).collect()
    }
    live_ranks = {
        (prefix, word): rank
        for prefix, words in live_model.items()
        for rank, word in enumerate(
            sorted(words, key=lambda w: (-words[w], w)), start=1
        )
    }
    mrrs = [
        np.mean([1 / ranks.get(e, math.inf) for e in examples])
        for ranks in (learned_ranks, live_ranks)
    ]
    assert learned_ranks.keys() == live_ranks.keys()
    assert tuple(report) == pytest.approx((len(examples), *mrrs))
    assert report.examples >= 2000 and report.learned > report.live


def test_reranker_has_no_label_leakage_from_test_period(spark, tmp_path, data_dir):
    is_test = F.col("requested_at") >= F.lit(learning.TEST_PERIOD_START)
    relabelled = F.when(is_test, "ol").otherwise(F.col("next_word"))
    requests_path = str(tmp_path / "requests")
    output_path = str(tmp_path / "model")
    dataset.read_requests(spark, data_dir).withColumn(
        "next_word", relabelled
    ).write.parquet(requests_path)
    model_path = dataset.path(data_dir, "model_cells")
    rerank_model(
        spark, model_path, requests_path, output_path, learning.TEST_PERIOD_START
    )
    original_df = learning.suggestion_reranker(spark, data_dir)
    assert collect_sorted(
        read_model(spark, output_path).select(original_df.columns)
    ) == collect_sorted(original_df)
