"""Helpers for slicing phrases. A phrase is a string of words joined by single spaces."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def phrase_length(phrase: Column | str) -> Column:
    """Return the word count, computed as the number of spaces plus one."""
    n_spaces = F.octet_length(phrase) - F.octet_length(F.replace(phrase, F.lit(" ")))
    return (n_spaces + 1).cast("long")


def last_words(phrase: Column | str, count: int = 1) -> Column:
    """Return the last ``count`` words, or the whole phrase if it is shorter."""
    return F.substring_index(phrase, " ", -count)


def drop_last_word(phrase: Column | str) -> Column:
    """Return the text before the last space, or an empty string for a single word."""
    n_prefix_bytes = F.octet_length(phrase) - F.octet_length(last_words(phrase)) - 1
    return F.substr(_bytes(phrase), F.lit(1), n_prefix_bytes).cast("string")


def drop_first_word(phrase: Column | str) -> Column:
    """Return the text after the first space, or an empty string for a single word."""
    start = F.octet_length(F.substring_index(phrase, " ", 1)) + 2
    return F.substr(_bytes(phrase), start).cast("string")


def _bytes(phrase: Column | str) -> Column:
    """Cast to binary. Slicing UTF-8 bytes at a space is safe and avoids counting characters."""
    return (F.col(phrase) if isinstance(phrase, str) else phrase).cast("binary")


def phrase_prefixes(phrase: Column | str, max_words: int) -> Column:
    """Return an array of the prefixes of 1 to ``max_words`` words, shortest first."""
    return F.array_distinct(
        F.array(*[F.substring_index(phrase, " ", n) for n in range(1, max_words + 1)])
    )


def phrase_suffixes(phrase: Column | str, max_words: int) -> Column:
    """Return an array of the suffixes of 1 to ``max_words`` words, shortest first."""
    return F.array_distinct(
        F.array(*[last_words(phrase, n) for n in range(1, max_words + 1)])
    )


def slice_phrase(
    words: Column | str, start: Column | int, count: Column | int
) -> Column:
    """Join ``count`` words of an array into a phrase, from the 1-based position ``start``."""
    return F.concat_ws(" ", F.slice(words, start, count))
