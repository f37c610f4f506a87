import random
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from phrasecast.functions import encoding, phrases, text, times
from phrasecast.functions.numbers import ascending_sequence, exact_product
from tests.support import timestamp_at, make_df


@pytest.fixture
def evaluate(spark):
    """Return a helper that checks a column function against an input-to-expected-output dict."""

    def assert_outputs(column_fn, cases, data_type="STRING"):
        input_df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        actual = input_df.select(column_fn(F.col("value")).alias("result")).toArrow()[
            "result"
        ]
        assert dict(zip(cases, actual.to_pylist())) == cases

    return assert_outputs


def test_split_lines_matches_file_reader_line_endings(evaluate):
    cases = {
        None: None,
        "": [],
        "\n": [""],
        "a": ["a"],
        "a\r\nb\rc\n": ["a", "b", "c"],
        "a\n\r\n": ["a", ""],
        "a\x0b\f\u2028b": ["a\x0b\f\u2028b"],
    }
    evaluate(text.split_lines, cases)


def test_tokenize_letters_keeps_only_ascii_letters(evaluate):
    cases = {
        "Don't stop: 4th café": ["don", "t", "stop", "th", "caf"],
        "\u212aelvin \u0130stanbul": ["elvin", "stanbul"],
        "<td>rowsPerSecond=0,": ["td", "rowspersecond"],
        "123 !!!": [],
        None: None,
    }
    evaluate(text.tokenize_letters, cases)


def test_tokenize_letters_legacy_options(evaluate):
    lower_first_cases = {"\u212aelvin \u0130stanbul": ["kelvin", "i", "stanbul"]}
    evaluate(
        lambda line: text.tokenize_letters(line, lower_first=True), lower_first_cases
    )
    evaluate(
        lambda line: text.tokenize_letters(line, keep_empty=True),
        {"12": [""], "A": ["a"]},
    )


def test_tokenize_whitespace_does_not_split_on_vertical_tab_or_nbsp(evaluate):
    evaluate(
        text.tokenize_whitespace,
        {"a\x0bb c\xa0d\fe\t": ["a\x0bb", "c\xa0d", "e"], " ": []},
    )


def test_case_folding_follows_full_unicode_rules(evaluate):
    lines = ["\u0130\u212a", "ΟΔΟΣ ΣΑΣ", "STRAßE É"]
    evaluate(
        lambda line: text.fold_case(line, False), {line: line.lower() for line in lines}
    )


def test_patterns_apply_in_order_and_inside_words(evaluate):
    evaluate(
        lambda line: text.remove_patterns(line, ["ab", "bc", "to"]),
        {"abc town": "c wn"},
    )
    evaluate(
        lambda line: text.remove_patterns(line, ["bc", "ab", ""]), {"abc😀": "a😀"}
    )
    evaluate(
        lambda line: text.remove_patterns(line, [r"(?<=a)b", r"(.)\1"]), {"abccb": "ab"}
    )


def test_long_pattern_lists_apply_in_order(evaluate):
    patterns = [f"<{i}>" for i in range(400)]
    cases = {"<39<1>9><<399>1>": "<1>", None: None}
    evaluate(lambda line: text.remove_patterns(line, patterns), cases)


def test_normalize_term_only_trims_and_lowercases_ascii(evaluate):
    cases = {
        "\0 The  CAT,\x0b\r\n": "the  cat,",
        "\fÉ\0A\xa0": "\fÉ\0a\xa0",
        " ": "",
        None: None,
    }
    evaluate(text.normalize_term, cases)


def test_phrase_prefixes_and_suffixes_split_on_spaces(evaluate):
    evaluate(
        phrases.drop_last_word,
        {"é 😀 c": "é 😀", "a": "", "a ": "a", " a": "", "a  b": "a "},
    )
    evaluate(phrases.drop_first_word, {"é 😀 c": "😀 c", "a": "", "a ": "", " a": "a"})
    suffix_cases = {"a b c d": ["d", "c d", "b c d"], "a": ["a"]}
    evaluate(lambda phrase: phrases.phrase_suffixes(phrase, 3), suffix_cases)


def test_probabilities_use_shortest_round_trip_format(spark, evaluate):
    cases = {1.0: "1.0", 0.25: "0.25", 0.001: "0.001", 1e-4: "1.0E-4", 1e-10: "1.0E-10"}
    evaluate(encoding.probability_text, cases, "DOUBLE")

    rng = random.Random(1)
    values = [2.0**-n for n in range(90)] + [rng.random() ** 9 for _ in range(2000)]
    text_col = encoding.probability_text(F.col("p")).alias("text")
    formatted_df = make_df(spark, "p DOUBLE", zip(values)).select("p", text_col)
    assert [
        row
        for row in formatted_df.collect()
        if Decimal(row[1]) != Decimal(repr(row[0]))
    ] == []


def test_base64_decodes_strictly_and_encodes_without_line_breaks(evaluate):
    cases = {
        "w6k=": "é",
        "": "",
        "w6k": None,
        "w6k=\n": None,
        "%%?*": None,
        "/w==": None,
    }
    evaluate(encoding.from_base64, cases)
    evaluate(encoding.to_base64, {"abc" * 100: "YWJj" * 100})


def test_parse_decimal_accepts_only_decimal_notation(evaluate):
    cases = {
        "1.0E-4": 1e-4,
        "-.5": -0.5,
        "NaN": None,
        "1d": None,
        "0x1p0": None,
        "1\n": None,
    }
    evaluate(encoding.parse_decimal, cases)


def test_days_and_weeks_start_at_utc_midnight(evaluate):
    monday = timestamp_at()
    just_before = timestamp_at() - timedelta(microseconds=1)
    evaluate(
        times.utc_date,
        {monday: date(2025, 3, 3), just_before: date(2025, 3, 2)},
        "TIMESTAMP",
    )
    week_cases = {monday: date(2025, 3, 3), just_before: date(2025, 2, 24)}
    evaluate(times.utc_week_start, week_cases, "TIMESTAMP")


def test_ascending_sequence_is_null_when_stop_precedes_start(evaluate):
    evaluate(
        lambda stop: ascending_sequence(1, stop),
        {2: [1, 2], 1: [1], 0: None, None: None},
        "INT",
    )


def test_exact_product_does_not_overflow(evaluate):
    evaluate(
        lambda count: exact_product(count, count),
        {2**62 + 1: (2**62 + 1) ** 2},
        "BIGINT",
    )
