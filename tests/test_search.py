"""Tests that compare search and sampling operators with brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from phrasecast.operators import completion
from phrasecast.operators.history import suggest_as_of
from phrasecast.operators.repeats import find_long_repeated_phrases
from phrasecast.operators.term_repair import correct_typos, split_joined_words
from phrasecast.plans import autocomplete, dataset
from phrasecast.plans.completion import generate_text
from phrasecast.sources import schemas
from tests import brute_force
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    collect_sorted,
    sample_dir,
)

CELLS_SCHEMA = "prefix STRING, word STRING, probability DOUBLE"
TERMS_SCHEMA = "request_id BIGINT, term STRING"


def find_repeated_phrases(lines):
    """Find maximal repeated phrases by extending them word by word while they occur in at least three files."""
    tokenized = {
        (file_id, tuple(brute_force.words_of(line))) for file_id, line in lines
    }
    candidates = [
        (file_id, words, start)
        for file_id, words in tokenized
        for start in range(len(words))
    ]
    n_files, n = {}, 6
    while candidates := [c for c in candidates if c[2] + n <= len(c[1])]:
        files_by_phrase = defaultdict(set)
        for file_id, words, start in candidates:
            files_by_phrase[words[start : start + n]].add(file_id)
        n_files |= {
            phrase: len(files)
            for phrase, files in files_by_phrase.items()
            if len(files) > 2
        }
        candidates = [c for c in candidates if c[1][c[2] : c[2] + n] in n_files]
        n += 1
    subsumed = {
        (subphrase, files)
        for p, files in n_files.items()
        for subphrase in (p[1:], p[:-1])
    }
    return [(" ".join(p), len(p), files) for p, files in n_files.items() - subsumed]


@pytest.mark.usefixtures("at_both_scales")
def test_finds_nested_overlapping_and_periodic_repeats(spark):
    rng = random.Random(5)
    base_text = rng.choices("abcdefgh", k=300)
    texts = [rng.choices("xy", k=rng.randint(4, 25)) for _ in range(120)]
    texts += [base_text[rng.randrange(150) :][: rng.randrange(300)] for _ in range(25)]
    texts += [["p", "q", "p"] * rng.randint(1, 40) for _ in range(12)]
    lines = [(rng.randrange(9), " ".join(words)) for words in texts + texts[::7]] + [
        (1, None)
    ]
    expected = find_repeated_phrases(lines)
    assert max(n for _, n, _ in expected) > 100
    actual_df = find_long_repeated_phrases(
        make_df(spark, "file_id BIGINT, line STRING", lines)
    )
    assert_same_rows(actual_df, expected)


def test_finds_repeats_in_very_long_lines_of_one_repeated_word(spark):
    lines = [
        (file_id, "la " * n)
        for file_id, n in enumerate([50_000, 50_000, 50_001, 40_000])
    ]
    actual_df = find_long_repeated_phrases(
        make_df(spark, "file_id BIGINT, line STRING", lines)
    )
    assert collect_sorted(actual_df) == [
        (" ".join(["la"] * n), n, x) for n, x in [(40_000, 4), (50_000, 3)]
    ]


def test_split_joined_words_segments_very_long_term(spark):
    long_word = "x" * 16 + "y" * 984
    counts = [("ab", 50), ("a", 10), ("b", 10), (long_word, 20), ("x" * 16 + "z", 10)]
    words = ["ab"] * 5000 + [long_word] + ["ab"] * 4500
    requests_df = make_df(
        spark, TERMS_SCHEMA, [(1, "".join(words)), (2, "".join(words) + "q")]
    )
    actual_df = split_joined_words(
        make_df(spark, "word STRING, cnt BIGINT", counts), requests_df
    )
    score = 9500 * math.log(0.5) + math.log(0.2)
    assert_same_rows(actual_df, [("".join(words), " ".join(words), score)])


def test_split_joined_words_returns_most_likely_segmentation(spark, data_dir):
    counts = brute_force.count_runs(
        brute_force.read_column(data_dir, "corpus_lines", "line"), [1]
    )
    scores = {
        word: math.log(n / counts.total()) for (word,), n in counts.items() if n > 2
    }

    @cache
    def best_score(suffix):
        split_scores = [
            score + best_score(suffix[len(w) :])
            for w, score in scores.items()
            if suffix.startswith(w)
        ]
        return max(split_scores, default=-math.inf) if suffix else 0.0

    terms = brute_force.normalize_terms(
        brute_force.read_column(data_dir, "term_requests", "term")
    )
    segmentable = {
        term for term in terms - scores.keys() - {""} if best_score(term) > -math.inf
    }
    actual = collect_sorted(autocomplete.split_joined_words(spark, data_dir))
    assert segmentable
    assert [term for term, _, _ in actual] == sorted(segmentable)
    for term, words, log_probability in actual:
        assert words.replace(" ", "") == term
        assert log_probability == pytest.approx(best_score(term), abs=1e-9)
        assert log_probability == pytest.approx(
            sum(scores[word] for word in words.split(" "))
        )


def test_typo_candidates_are_all_prefixes_at_edit_distance_one(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices("ab😀", k=rng.randint(1, 5))) for _ in range(260)]
    prefixes = set(texts[:60])
    request_counts = Counter(texts[60:])

    def find_prefixes_within_one_edit(term):
        splits = [
            (term[:i], term[i + skip :])
            for i in range(len(term) + 1)
            for skip in (0, 1)
        ]
        return prefixes & {
            head + char + tail for head, tail in splits for char in ["", *"ab😀"]
        }

    expected = [
        (
            term,
            len(candidates),
            min(candidates, key=lambda prefix: (-request_counts[prefix], prefix)),
            "w",
        )
        for term in request_counts.keys() - prefixes
        if (candidates := find_prefixes_within_one_edit(term))
    ]
    model_df = make_df(spark, CELLS_SCHEMA, [(prefix, "w", 1.0) for prefix in prefixes])
    assert_same_rows(
        correct_typos(model_df, make_df(spark, TERMS_SCHEMA, enumerate(texts[60:]))),
        expected,
    )


@pytest.mark.usefixtures("at_both_scales")
def test_suggest_as_of_handles_prefix_with_hundreds_of_versions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = random.Random(4)
    load_times = [timestamp_at(hours=hour) for hour in range(300)]
    cells = [
        ("a", f"w{rng.randrange(40)}", rng.randint(1, 9) / 9, load_time)
        for load_time in load_times
    ]
    requests = [
        (n, None, timestamp_at(hours=n / 2), timestamp_at(), "A", None)
        for n in range(-2, 603)
    ]
    expected = []
    for request_id, _, requested_at, *_ in requests:
        snapshot = {
            word: probability
            for _, word, probability, written_at in cells
            if written_at <= requested_at
        }
        top_word = min(snapshot, key=lambda word: (-snapshot[word], word), default=None)
        expected.append((request_id, len(snapshot), top_word, snapshot.get(top_word)))
    history_df = make_df(spark, schemas.MODEL_CELLS, cells)
    requests_df = make_df(spark, schemas.TERM_REQUESTS, requests)
    assert_same_rows(suggest_as_of(history_df, requests_df), expected)


def test_greedy_completion_retains_words_beyond_current_context(spark):
    cells = [("a", "b", 0.5), ("b", "c", 0.5), ("c", "x", 1.0), ("a b c", "y", 1.0)]
    model_df = make_df(spark, CELLS_SCHEMA, cells)
    expected = [
        ("a", "b c y", 3, 0.25),
        ("b", "c x", 2, 0.5),
        ("c", "x", 1, 1.0),
        ("a b c", "y", 1, 1.0),
    ]
    assert_same_rows(completion.greedy_completions(model_df), expected)


def test_beam_search_breaks_ties_caused_by_rounding(spark):
    lower, higher = 0.9, math.nextafter(0.9, 1)
    first_prob = next(
        n / 1000 for n in range(560, 1000) if n / 1000 * lower == n / 1000 * higher
    )
    model_df = make_df(
        spark,
        CELLS_SCHEMA,
        [("s", "t", first_prob), ("t", "a", lower), ("t", "z", higher)],
    )
    beam_df = completion.beam_completions(
        model_df, make_df(spark, TERMS_SCHEMA, [(1, "s")]), width=1, max_words=2
    )
    assert collect_sorted(beam_df) == [("s", 1, "t a", first_prob * lower)]


def test_beam_search_breaks_ties_caused_by_underflow(spark):
    model_df = make_df(
        spark,
        CELLS_SCHEMA,
        [("s", "t", 1e-200), ("t", "a", 1e-201), ("t", "z", 1e-200)],
    )
    beam_df = completion.beam_completions(
        model_df, make_df(spark, TERMS_SCHEMA, [(1, "s")]), width=1, max_words=2
    )
    assert collect_sorted(beam_df) == [("s", 1, "t a", 0.0)]


def test_generated_text_follows_model_until_word_limit_or_unknown_context(
    spark, data_dir
):
    model = brute_force.live_model(data_dir)
    generated = collect_sorted(generate_text(spark, data_dir))
    assert [prefix for prefix, _, _ in generated] == sorted(model)
    for text, continuation, n_words in generated:
        for word in continuation.split():
            assert word in model[brute_force.find_longest_context(text, model)]
            text += f" {word}"
        assert n_words == len(continuation.split())
        assert n_words == 10 or brute_force.find_longest_context(text, model) is None


def test_random_completions_depend_on_seed_but_not_partitioning(spark):
    model_df = dataset.model(spark, sample_dir())
    samples = collect_sorted(completion.random_completions(model_df, max_words=2))
    assert samples == collect_sorted(
        completion.random_completions(model_df.repartition(3), max_words=2)
    )
    assert samples != collect_sorted(
        completion.random_completions(model_df, max_words=2, seed=2)
    )


def test_random_completions_sample_proportionally_and_independently(spark):
    weights = {"a": 0.9, "b": 0.3, "c": 0.2, "d": 0.1}
    prefixes = [*map(str, range(5000)), *weights]
    cells = [
        (x, word, p * 1e-10 ** len(x)) for x in prefixes for word, p in weights.items()
    ]
    samples = collect_sorted(
        completion.random_completions(make_df(spark, CELLS_SCHEMA, cells), max_words=2)
    )
    observed = Counter(words for _, words, _ in samples)
    assert len(observed) == 16
    for words, count in observed.items():
        expected = len(samples) * math.prod(
            weights[word] / 1.5 for word in words.split()
        )
        assert abs(count - expected) < 4 * math.sqrt(expected)
