"""Test typo correction and word completion against brute-force results and on very long words."""

import random

import pytest

from phrasecast.operators.term_repair import complete_partial_words, correct_typos
from tests.support import make_df, sort_rows, collect_sorted, total_shuffle_write_bytes

CELLS_SCHEMA = "prefix STRING, word STRING, probability DOUBLE"
COUNTS_SCHEMA = "phrase STRING, cnt BIGINT"
TERMS_SCHEMA = "request_id BIGINT, term STRING"


def texts(seed, alphabet, count):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(0, 6))).strip()
        for _ in range(count)
    ]


def is_one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_corrections_match_brute_force_search(spark):
    prefixes = set(texts(1, "aab 😀", 150))
    terms = texts(2, "aab 😀", 400)
    expected = []
    for term in set(terms) - prefixes - {""}:
        if candidates := [
            prefix for prefix in prefixes if is_one_edit_apart(term, prefix)
        ]:
            best_match = min(
                candidates, key=lambda prefix: (-terms.count(prefix), prefix)
            )
            expected.append((term, len(candidates), best_match, f"{best_match}!"))
    model_df = make_df(
        spark, CELLS_SCHEMA, [(prefix, f"{prefix}!", 1.0) for prefix in prefixes]
    )
    assert collect_sorted(
        correct_typos(model_df, make_df(spark, TERMS_SCHEMA, enumerate(terms)))
    ) == sort_rows(expected)


def test_completions_match_brute_force_search(spark):
    counts = {phrase: len(phrase) % 3 + 2 for phrase in texts(3, "abc ", 900) if phrase}
    terms, expected = texts(4, "abc ", 200), []
    for term in set(terms) - {""}:
        candidates = [
            x for x in counts if x.startswith(term) and x[len(term) :].isalpha()
        ]
        top_matches = sorted((-counts[x], x) for x in candidates if counts[x] > 2)[:5]
        expected += [
            (term, rank, x, -neg_count)
            for rank, (neg_count, x) in enumerate(top_matches, 1)
        ]
    requests_df = make_df(spark, TERMS_SCHEMA, enumerate(terms))
    result_df = complete_partial_words(
        make_df(spark, COUNTS_SCHEMA, counts.items()), requests_df
    )
    assert collect_sorted(result_df) == sort_rows(expected)


def mistyped(spark, word):
    terms = [
        word[:777] + word[778:],
        word[:-9] + "!" + word[-9:],
        "!" + word[1:],
        "!!" + word[2:],
    ]
    requests_df = make_df(spark, TERMS_SCHEMA, enumerate(terms))
    result_df = correct_typos(
        make_df(spark, CELLS_SCHEMA, [(word, "x", 1.0)]), requests_df
    )
    assert collect_sorted(result_df) == sort_rows(
        (term, 1, word, "x") for term in terms[:3]
    )


def half_typed(spark, word):
    terms = [word[:5], word[:-1], word[:-2] + "!", word]
    requests_df = make_df(spark, TERMS_SCHEMA, enumerate(terms))
    result_df = complete_partial_words(
        make_df(spark, COUNTS_SCHEMA, [(word, 3)]), requests_df
    )
    assert collect_sorted(result_df) == sort_rows(
        (term, 1, word, 3) for term in terms[:2]
    )


@pytest.mark.parametrize("check", [mistyped, half_typed])
def test_shuffle_size_scales_linearly_with_word_length(spark, check):
    shuffle_bytes = []
    for word_length in (20_000, 40_000):
        bytes_before = total_shuffle_write_bytes(spark)
        check(
            spark,
            "".join(
                random.Random(0).choices("abcdefghijklmnopqrstuvwxyz", k=word_length)
            ),
        )
        shuffle_bytes.append(total_shuffle_write_bytes(spark) - bytes_before)
    assert shuffle_bytes[0] < 8 << 20 and shuffle_bytes[1] < 2.2 * shuffle_bytes[0]
