"""Queries that normalize text and split it into lines, words and n-grams."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast.functions import text
from phrasecast.operators import ngrams
from phrasecast.plans import dataset, sql
from phrasecast.scaling.sizes import ensure_min_partitions

_LINE_KEY = ["file_id", "byte_offset"]


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split texts into lines the same way a text file reader would."""
    return ngrams.text_lines(
        dataset.table(spark, data_dir, "fresh_texts"), "body", ["text_id"]
    )


TEXT_LINES_SQL = (
    f"SELECT text_id, line_no, line FROM ({sql.lines_query('fresh_texts', 'body')})"
)


def tokenize_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize raw HTML to the lowercase alphabetic tokens used for n-gram counting."""
    pages = ensure_min_partitions(dataset.table(spark, data_dir, "pages"))
    normalized = pages.select(
        "page_id", text.normalize_letters("html").alias("normalized")
    )
    n_words = F.array_size(text.tokenize_whitespace("normalized"))
    return normalized.withColumn("n_words", n_words.cast("long"))


TOKENIZE_PAGES_SQL = f"""
SELECT page_id, array_to_string(words, ' ') AS normalized, len(words) AS n_words
FROM (SELECT page_id, {sql.letter_words('html')} AS words FROM pages)
"""


def expand_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index every n-gram occurrence in the fresh texts by text, line and position."""
    return ngrams.expand_ngrams(
        dataset.read_fresh_lines(spark, data_dir), ["text_id", "line_no"]
    )


EXPAND_NGRAMS_SQL = f"""
WITH {sql.FRESH_PHRASES} SELECT text_id, line_no, word_no, n, phrase FROM fresh_phrases
"""


def normalize_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each corpus line to lowercase alphabetic tokens."""
    normalized = text.normalize_letters("line").alias("normalized")
    return dataset.read_corpus(spark, data_dir).select(*_LINE_KEY, normalized)


NORMALIZE_LETTERS_SQL = f"""
SELECT file_id, byte_offset, array_to_string({sql.letter_words('line')}, ' ') AS normalized
FROM corpus_lines
"""


def tokenize_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each corpus line into alphabetic tokens with their positions."""
    return _explode_words_with_positions(spark, data_dir, text.tokenize_letters("line"))


def tokenize_whitespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each corpus line into whitespace-separated tokens with their positions."""
    return _explode_words_with_positions(
        spark, data_dir, text.tokenize_whitespace("line")
    )


def _explode_words_with_positions(
    spark: SparkSession, data_dir: str, words: Column
) -> DataFrame:
    exploded = dataset.read_corpus(spark, data_dir).select(
        *_LINE_KEY, F.posexplode(words).alias("word_no", "word")
    )
    return exploded.withColumn("word_no", (F.col("word_no") + 1).cast("long"))


_WORDS_IN_PLACE = """
SELECT file_id, byte_offset, generate_subscripts(words, 1) AS word_no, unnest(words) AS word
FROM (SELECT *, {words} AS words FROM corpus_lines)
"""
TOKENIZE_LETTERS_SQL = _WORDS_IN_PLACE.format(words=sql.letter_words("line"))
TOKENIZE_WHITESPACE_SQL = _WORDS_IN_PLACE.format(words=sql.whitespace_words("line"))


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each corpus line as the case-insensitive word count does."""
    folded = text.fold_case(F.col("line"), case_sensitive=False).alias("folded")
    return dataset.table(spark, data_dir, "corpus_lines").select(*_LINE_KEY, folded)


FOLD_CASE_SQL = f"SELECT file_id, byte_offset, {sql.unicode_lower('line')} AS folded FROM corpus_lines"


def normalize_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each request's term to its lookup key."""
    lookup_key = text.normalize_term("term").alias("typed")
    return dataset.read_requests(spark, data_dir).select("request_id", lookup_key)


NORMALIZE_TERM_SQL = (
    f"SELECT request_id, {sql.typed('term')} AS typed FROM term_requests"
)
