"""Find repeated phrases of any length, at a cost roughly linear in that length."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from phrasecast.defaults import MAX_WORDS, THRESHOLD, require_int
from phrasecast.functions.numbers import ascending_sequence
from phrasecast.functions.phrases import phrase_length, slice_phrase
from phrasecast.functions.text import normalize_letters
from phrasecast.operators.branch_points import END_MARKER, find_branch_points
from phrasecast.scaling.joins import skew_join, bloom_prefilter
from phrasecast.scaling.parcels import (
    Batches,
    coalesce_batches,
    shuffle_and_apply,
    max_rows_in_memory,
    num_tasks_for_rows,
)
from phrasecast.scaling.scratch import COMPACT_CODEC, materialize
from phrasecast.scaling.sizes import repartition_before_fan_out, is_small

_SEED_BITS = 48


def find_long_repeated_phrases(
    lines: DataFrame, min_words: int = MAX_WORDS + 1, threshold: int = THRESHOLD
) -> DataFrame:
    """Return each ``phrase`` of ``n >= min_words`` words whose ``n_files`` exceeds ``threshold``.

    Only closed phrases are returned: a phrase is excluded if a one-word extension at either end
    occurs in as many files. Lines must have a ``file_id``. The result is exact, and phrases are
    never extended iteratively:

    1. Lines are reduced to passages in which every n-gram of ``min_words`` words (a seed) is
       frequent. Passages are then deduplicated.
    2. A result can only start and end where its occurrences differ in the adjacent word. Starts
       are found from the seeds, and ends are the branch points of the suffixes at those starts.
    3. Files are counted only for those candidates and their one-word extensions. Phrase text is
       built only for the final results.
    """
    require_int("min_words", min_words, minimum=1)
    normalized = lines.select(
        normalize_letters("line").alias("text"), "file_id"
    ).dropna()
    file_count_bound = F.when(F.min("file_id") == F.max("file_id"), 1).otherwise(
        F.count("*")
    )
    texts = normalized.groupBy("text").agg(file_count_bound.alias("files"))
    texts = materialize(
        texts.withColumn("text_no", F.monotonically_increasing_id()), COMPACT_CODEC
    )
    text_passages = materialize(
        _extract_candidate_passages(texts, min_words, threshold)
    )
    word_hashes = F.transform(F.split("passage", " "), lambda word: F.xxhash64(word))
    passages = materialize(
        text_passages.drop("text_id").distinct().withColumn("hashes", word_hashes)
    )
    text_files = materialize(
        normalized.select(_digest("text").alias("text_id"), "file_id").distinct()
    )
    passage_files = materialize(
        skew_join(text_files, text_passages, ["text_id"], "inner")
        .select("passage_id", "file_id")
        .distinct()
    )
    branches = find_branch_points(
        _find_left_maximal_suffixes(passages, min_words), passages, min_words
    )
    phrase = slice_phrase("words", F.col("start") + 1, F.col("n"))
    return (
        _find_closed_phrases(branches, passage_files, threshold)
        .groupBy("passage_id")
        .agg(F.collect_list(F.struct("start", "n", "n_files")).alias("found"))
        .join(passages, "passage_id")
        .withColumn("words", F.split("passage", " "))
        .select("words", F.inline("found"))
        .select(phrase.alias("phrase"), F.col("n").cast("long"), "n_files")
    )


def _digest(column: str) -> Column:
    return F.unhex(F.md5(column))


def _explode_seeds(texts: DataFrame, column: str, min_words: int) -> DataFrame:
    """Explode texts into one row per ``seed``, with its ``start`` and the word ``before`` it."""
    start = F.col("start")
    return (
        texts.withColumn("words", F.split(column, " "))
        .withColumn(
            "start",
            F.explode(ascending_sequence(1, F.array_size("words") - min_words + 1)),
        )
        .withColumn("seed", slice_phrase("words", start, min_words))
        .withColumn("before", F.get("words", start - 2))
        .drop("words", column)
    )


def _extract_candidate_passages(
    texts: DataFrame, min_words: int, threshold: int
) -> DataFrame:
    """Return each ``text_id`` with its maximal spans of consecutive frequent seeds as ``passage``.

    Seeds are counted by hash, and a file may be counted once per line. Both can only overcount,
    which may lengthen a passage but never drops a phrase.
    """
    seed_hash = F.shiftrightunsigned(F.xxhash64("seed"), 64 - _SEED_BITS).alias("seed")
    seeds = _explode_seeds(repartition_before_fan_out(texts), "text", min_words)
    seeds = seeds.select("text_no", "files", "start", seed_hash)
    n_words = texts.agg(F.sum(phrase_length("text"))).first()[0] or 0
    frequent_seeds = materialize(_find_frequent_seeds(seeds, n_words, threshold))
    if not is_small(texts):
        seeds = materialize(
            bloom_prefilter(seeds.drop("files"), "seed", frequent_seeds), COMPACT_CODEC
        )
    span_id = F.col("start") - F.row_number().over(
        Window.partitionBy("text_no").orderBy("start")
    )
    passage = slice_phrase("words", F.col("start"), F.col("seeds") + min_words - 1)
    return (
        skew_join(seeds.drop("files"), frequent_seeds, ["seed"], "left_semi")
        .withColumn("stretch", span_id)
        .groupBy("text_no", "stretch")
        .agg(F.min("start").alias("start"), F.count("*").cast("int").alias("seeds"))
        .groupBy("text_no")
        .agg(F.collect_list(F.struct("start", "seeds")).alias("stretches"))
        .join(texts, "text_no", "left")
        .withColumns({"text_id": _digest("text"), "words": F.split("text", " ")})
        .select("text_id", "words", F.inline("stretches"))
        .select("text_id", passage.alias("passage"))
        .withColumn("passage_id", _digest("passage"))
    )


def _find_frequent_seeds(seeds: DataFrame, n_rows: int, threshold: int) -> DataFrame:
    """Return each ``seed`` whose ``files`` sum to more than ``threshold``.

    Nearly all seeds occur once, so a hash table of a whole task's seeds would just spill. They are
    pre-aggregated in bounded batches instead, which is enough to reduce skew from hot seeds.
    """
    max_batch_rows = max_rows_in_memory(seeds.sparkSession)

    def sum_by_key(table: pa.Table) -> pa.Table:
        sums = table.group_by("key", use_threads=False).aggregate([("files", "sum")])
        return sums.rename_columns({"files_sum": "files"})

    def pre_aggregate(batches: Batches) -> Iterator[pa.Table]:
        for sums in map(sum_by_key, coalesce_batches(batches, max_batch_rows)):
            yield sums.append_column("text", pa.repeat(b"", sums.num_rows))

    def merge_and_filter(table: pa.Table) -> Iterator[pa.Table]:
        sums = sum_by_key(table)
        yield pa.table(
            {"seed": sums["key"].filter(pc.greater(sums["files"], threshold))}
        )

    keyed = seeds.select(F.col("seed").alias("key"), "files")
    n_tasks = num_tasks_for_rows(seeds.sparkSession, n_rows)
    return shuffle_and_apply(
        keyed, ["key", "files"], n_tasks, merge_and_filter, "seed BIGINT", pre_aggregate
    )


def _find_left_maximal_suffixes(passages: DataFrame, min_words: int) -> DataFrame:
    """Return candidate start positions: those whose seed does not always follow the same word."""
    seeds = _explode_seeds(passages.drop("hashes"), "passage", min_words).select(
        "passage_id",
        F.xxhash64("seed").alias("seed"),
        (F.col("start") - 1).alias("start"),
        F.when(F.isnull("before"), END_MARKER)
        .otherwise(F.xxhash64("before"))
        .alias("before"),
    )
    is_left_maximal = (F.min("before") != F.max("before")) | (
        F.min("before") == END_MARKER
    )
    left_maximal_seeds = (
        seeds.groupBy("seed").agg(is_left_maximal.alias("opens")).filter("opens")
    )
    return skew_join(
        seeds, materialize(left_maximal_seeds), ["seed"], "left_semi"
    ).drop("seed")


def _find_closed_phrases(
    branches: DataFrame, passage_files: DataFrame, threshold: int
) -> DataFrame:
    """Return one location and ``n_files`` for each frequent, closed candidate.

    A candidate is closed if none of its one-word extensions occurs in as many files.
    """
    right_extension = F.when(~F.col("ends"), F.xxhash64("tail"))
    extensions = F.posexplode(
        F.array(
            F.lit(END_MARKER), F.nullif("before", F.lit(END_MARKER)), right_extension
        )
    )
    variants = branches.select(
        "passage_id", "head", extensions.alias("side", "extension")
    ).dropna()
    is_unextended = F.col("side") == 0
    closed = (
        skew_join(
            repartition_before_fan_out(passage_files), variants, ["passage_id"], "inner"
        )
        .groupBy("head", "side", "extension")
        .agg(F.count_distinct("file_id").alias("files"))
        .groupBy("head")
        .agg(
            F.max(F.when(is_unextended, F.col("files"))).alias("n_files"),
            F.max(F.when(is_unextended, 0).otherwise(F.col("files"))).alias(
                "extended_files"
            ),
        )
        .filter(F.col("n_files") > F.greatest("extended_files", F.lit(threshold)))
    )
    locations = branches.groupBy("head").agg(
        F.min(F.struct("passage_id", "start", "n")).alias("at")
    )
    return closed.join(locations, "head").select("at.*", "n_files")
