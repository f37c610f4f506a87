"""Line splitting, tokenization and lookup-term normalization for raw text."""

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character rules that define line, word and term boundaries.
LINE_BREAK_PATTERN = r"\r\n|\r|\n"
WORD_PATTERN = r"[^ \t\n\r\f]+"
TERM_TRIM_CHARS = " \t\n\r\0\x0b"

# Matches any run of non-letters except a single space, the common case that needs no replacement.
_IRREGULAR_SEPARATOR_PATTERN = "[^a-zA-Z](?:[^a-zA-Z]+|(?<! ))"

# Expressions nested much deeper than this cause a stack overflow in Spark's analyzer.
_MAX_NESTED_PATTERNS = 50


def split_lines(text: Column | str) -> Column:
    """Split text into lines as if it were read from a file.

    A trailing line terminator does not add a line, and an empty string has no lines.
    """
    parts = F.split(text, LINE_BREAK_PATTERN)
    is_unterminated = ~F.right(text, F.lit(1)).isin("", "\r", "\n")
    return F.when(is_unterminated, parts).otherwise(
        F.slice(parts, 1, F.array_size(parts) - 1)
    )


def normalize_letters(text: Column | str, lower_first: bool = False) -> Column:
    """Extract runs of ASCII letters, lowercase them and join them with single spaces.

    ``lower_first`` lowercases the text before extraction. This only affects the Kelvin sign and
    the dotted capital I, whose lowercase forms contain ASCII letters.
    """
    source = F.lower(text) if lower_first else text
    return F.lower(F.trim(F.regexp_replace(source, _IRREGULAR_SEPARATOR_PATTERN, " ")))


def tokenize_letters(
    text: Column | str, lower_first: bool = False, keep_empty: bool = False
) -> Column:
    """Tokenize text into lowercase ASCII words. Markup is not stripped, so tag names become words.

    With ``keep_empty``, text without letters yields one empty token instead of none. Some legacy
    count files were generated this way and contain the empty phrase.
    """
    words = F.split(normalize_letters(text, lower_first), " ")
    return words if keep_empty else F.array_remove(words, "")


def tokenize_whitespace(text: Column | str) -> Column:
    """Tokenize on spaces, tabs, line breaks and form feeds, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def fold_case(text: Column, case_sensitive: bool = True) -> Column:
    """Lowercase text using full Unicode rules, unless ``case_sensitive`` is set."""
    return text if case_sensitive else F.lower(text)


def remove_patterns(text: Column, patterns: Sequence[str]) -> Column:
    """Remove the matches of each Java regex in order, including matches inside words.

    Each pattern runs on the previous one's output, so a single alternation would not be equivalent.
    """
    if len(patterns) <= _MAX_NESTED_PATTERNS:
        return reduce(
            lambda acc, pattern: F.regexp_replace(acc, pattern, ""), patterns, text
        )
    groups = [
        patterns[start : start + _MAX_NESTED_PATTERNS]
        for start in range(0, len(patterns), _MAX_NESTED_PATTERNS)
    ]
    group_indices = F.sequence(F.lit(0), F.lit(len(groups) - 1))
    return F.aggregate(
        group_indices,
        text,
        lambda acc, index: _remove_pattern_group(acc, index, groups),
    )


def lengths_per_removal_step(text: Column, patterns: Sequence[str]) -> Column:
    """Return the text length before each pattern is applied, followed by the final length."""
    groups = [[pattern] for pattern in patterns] + [[]]

    def apply_step(state: Column, step: Column) -> Column:
        return F.struct(
            _remove_pattern_group(state["rest"], step, groups).alias("rest"),
            F.array_append(state["lengths"], F.length(state["rest"])).alias("lengths"),
        )

    initial_state = F.struct(
        text.alias("rest"), F.array().cast("array<int>").alias("lengths")
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(len(patterns))), initial_state, apply_step
    )["lengths"]


def _remove_pattern_group(
    text: Column, index: Column, groups: Sequence[Sequence[str]]
) -> Column:
    """Apply ``groups[index]``. Patterns are passed as literals so each is compiled only once."""
    case_expr = F.when(index == 0, remove_patterns(text, groups[0]))
    for i, group in enumerate(groups[1:], start=1):
        case_expr = case_expr.when(index == i, remove_patterns(text, group))
    return case_expr


def normalize_term(term: Column | str) -> Column:
    """Normalize a search term for lookup by trimming it and lowercasing only A-Z."""
    trimmed = F.btrim(term, F.lit(TERM_TRIM_CHARS))
    return F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
