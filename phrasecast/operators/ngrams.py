"""Split texts into lines, extract their n-grams and count them."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from phrasecast.defaults import MAX_WORDS, require_int
from phrasecast.functions.numbers import ascending_sequence
from phrasecast.functions.phrases import slice_phrase
from phrasecast.functions.text import split_lines, tokenize_letters
from phrasecast.operators.sorted_runs import count_sorted_runs
from phrasecast.scaling.hot_keys import find_hot_keys
from phrasecast.scaling.joins import bloom_prefilter
from phrasecast.scaling.scratch import materialize
from phrasecast.scaling.sizes import is_small, disable_broadcast, estimate_num_tasks

_MIN_BYTES_PER_TASK = 64 << 10


def text_lines(texts: DataFrame, column: str, keep: Sequence[str] = ()) -> DataFrame:
    """Explode a text column into lines: the ``keep`` columns, 1-based ``line_no`` and ``line``."""
    lines = texts.select(
        *keep, F.posexplode(split_lines(column)).alias("line_no", "line")
    )
    return lines.withColumn("line_no", (F.col("line_no") + 1).cast("long"))


def expand_ngrams(
    lines: DataFrame,
    keep: Sequence[str] = (),
    min_n: int = 1,
    max_n: int = MAX_WORDS,
    words: Column | None = None,
) -> DataFrame:
    """Explode each line into its n-grams of ``min_n`` to ``max_n`` words, including overlaps.

    Rows have the ``keep`` columns, ``word_no`` (the 1-based start position), ``n`` and
    ``phrase``. ``words`` overrides the default tokenizer with another array of words.
    """
    n, word_no = F.col("n"), F.col("word_no")
    return (
        _explode_ngram_lengths(lines, keep, min_n, max_n, words)
        .withColumn("word_no", F.explode(_start_positions()))
        .select(
            *keep,
            word_no.cast("long"),
            n.cast("long"),
            slice_phrase("words", word_no, n).alias("phrase"),
        )
    )


def _explode_ngram_lengths(
    lines: DataFrame, keep: Sequence[str], min_n: int, max_n: int, words: Column | None
) -> DataFrame:
    """Return each line's ``words`` once for every n-gram length ``n`` that fits in the line."""
    require_int("min_n", min_n, minimum=1)
    require_int("max_n", max_n, minimum=min_n)
    words = tokenize_letters("line") if words is None else words
    lengths = ascending_sequence(
        min_n, F.least(F.zeroifnull(F.array_size("words")), F.lit(max_n))
    )
    return lines.select(*keep, words.alias("words")).withColumn("n", F.explode(lengths))


def _start_positions() -> Column:
    return F.sequence(F.lit(1), F.array_size("words") - F.col("n") + 1)


def summarize_ngrams(
    lines: DataFrame,
    aggregate_fn: Callable[[DataFrame, list[str]], DataFrame],
    keep: Sequence[str] = (),
    min_n: int = 1,
    max_n: int = MAX_WORDS,
    words: Column | None = None,
) -> DataFrame:
    """Aggregate the occurrences of each phrase, shuffling at most one row per word of the text.

    ``aggregate_fn`` receives the occurrences (``phrase`` and the ``keep`` columns) and the names of
    the columns it must use as the phrase key in every grouping and window.

    For a large corpus, only the longest n-gram (the run) starting at each word is shuffled, and the
    shorter phrases are derived from it after the shuffle (Berberich and Bedathur, 2013). Runs are
    partitioned by their shortest prefix that is not a hot key, so all occurrences of a phrase land
    in one task of bounded size. The few hot phrases are aggregated map-side. Sampling affects only
    how rows are routed, not the result.
    """
    require_int("min_n", min_n, minimum=1)
    require_int("max_n", max_n, minimum=min_n)

    def explode_prefixes(
        runs: DataFrame, min_length: Column | int, max_length: Column
    ) -> DataFrame:
        with_lengths = runs.withColumn(
            "_n", F.explode(ascending_sequence(min_length, max_length))
        )
        return with_lengths.withColumn(
            "phrase", F.expr("substring_index(_run, ' ', _n)")
        )

    def explode_all_prefixes(sample: DataFrame) -> DataFrame:
        return explode_prefixes(
            _explode_longest_runs(sample, (), min_n, max_n, words), 0, F.col("_size")
        )

    hot_keys = (
        find_hot_keys(lines, ["phrase"], explode_all_prefixes)
        if max_n > max(min_n, 2)
        else {}
    )
    if not hot_keys:
        return aggregate_fn(expand_ngrams(lines, keep, min_n, max_n, words), ["phrase"])

    # The empty phrase is a prefix of every run, so the hottest key's task count covers all runs.
    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(parallelism, *hot_keys.values()),
        estimate_num_tasks(lines, _MIN_BYTES_PER_TASK),
    )
    # Exploding a one-element array stops Spark from re-evaluating the expression at each use.
    runs = _explode_longest_runs(lines, keep, min_n, max_n, words).withColumn(
        "_hot", F.explode(F.array(_hot_prefix_length(list(hot_keys), max_n)))
    )
    partition_id = F.pmod(
        F.xxhash64(F.expr("substring_index(_run, ' ', _hot + 1)")), F.lit(n_tasks)
    )
    partitioned_runs = (
        runs.filter(F.col("_hot") < F.col("_size"))
        .withColumn("_task", partition_id.cast("int"))
        .repartitionById(n_tasks, "_task")
    )
    cold_ngrams = explode_prefixes(
        partitioned_runs, F.greatest(F.col("_hot") + 1, F.lit(min_n)), F.col("_size")
    )
    hot_aggregates = aggregate_fn(
        explode_prefixes(runs, min_n, F.col("_hot")), ["phrase"]
    )
    return (
        aggregate_fn(cold_ngrams, ["phrase", "_task"])
        .drop("_task")
        .unionByName(hot_aggregates)
    )


def _explode_longest_runs(
    lines: DataFrame, keep: Sequence[str], min_n: int, max_n: int, words: Column | None
) -> DataFrame:
    """Return the ``_run`` of up to ``max_n`` words starting at each word, with its ``_size``."""
    words = tokenize_letters("line") if words is None else words
    size = F.least(F.array_size("words") - F.col("_start") + 1, F.lit(max_n))
    return (
        lines.select(*keep, F.explode(F.array(words)).alias("words"))
        .withColumn(
            "_start",
            F.explode(ascending_sequence(1, F.array_size("words") - min_n + 1)),
        )
        .select(
            *keep,
            slice_phrase("words", F.col("_start"), max_n).alias("_run"),
            size.alias("_size"),
        )
    )


def _hot_prefix_length(hot_hashes: Sequence[int], max_n: int) -> Column:
    """Return the length in words up to which every prefix of a run hashes to a hot key."""
    hash_literals = ", ".join(f"{value}L" for value in hot_hashes)
    cases = [
        f"WHEN xxhash64(substring_index(_run, ' ', {n + 1})) NOT IN ({hash_literals}) THEN {n}"
        for n in range(max_n)
    ]
    return F.expr(f"CASE {' '.join(cases)} ELSE _size END")


def count_ngrams(
    lines: DataFrame,
    by: Sequence[str] = (),
    min_n: int = 1,
    max_n: int = MAX_WORDS,
    words: Column | None = None,
    selective: bool = False,
    needed_above: int = 0,
    prefix_needed_above: int = 0,
) -> DataFrame:
    """Count the occurrences of each phrase per ``by`` group, as ``phrase`` and ``cnt``.

    Common phrases are pre-aggregated map-side, so they cause no skew. With ``selective``, all
    phrases are. Use it when keeping only a few phrases, because a filter on the phrase is then
    pushed down before the shuffle.

    Callers that apply a threshold afterwards can pass it as a pruning hint. For a large corpus,
    most rare phrases are then omitted: those with a count of at most ``needed_above``, and all
    continuations of a prefix that is continued at most ``prefix_needed_above`` times. The counts
    that are returned are exact.
    """
    require_int("min_n", min_n, minimum=1)
    require_int("max_n", max_n, minimum=min_n)

    def count_phrases(occurrences: DataFrame, phrase_cols: list[str]) -> DataFrame:
        return occurrences.groupBy(*by, *phrase_cols).agg(F.count("*").alias("cnt"))

    if selective:
        return count_phrases(expand_ngrams(lines, by, min_n, max_n, words), ["phrase"])
    group_types = [field.dataType for field in lines.select(*by).schema]
    if is_small(lines) or group_types not in ([], [StringType()]):
        return summarize_ngrams(lines, count_phrases, by, min_n, max_n, words)
    group_col = by[0] if by else None
    return count_sorted_runs(
        lines, words, group_col, min_n, max_n, needed_above, prefix_needed_above
    )


def count_word_pairs(lines: DataFrame) -> DataFrame:
    """Count bigrams, as ``first_word``, ``second_word`` and ``cnt``."""
    return count_ngrams(lines, min_n=2, max_n=2).select(
        F.substring_index("phrase", " ", 1).alias("first_word"),
        F.substring_index("phrase", " ", -1).alias("second_word"),
        "cnt",
    )


def count_vocabulary(lines: DataFrame) -> DataFrame:
    """Count the occurrences of each alphabetic ``word``."""
    words = lines.select(F.explode(tokenize_letters("line")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("cnt"))


def count_occurrences(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the n-gram ``occurrences`` of each length ``n``, using only line lengths."""
    return (
        lines.select(
            *by, F.zeroifnull(F.array_size(tokenize_letters("line"))).alias("size")
        )
        .withColumn(
            "n", F.explode(ascending_sequence(1, F.least("size", F.lit(MAX_WORDS))))
        )
        .groupBy(*by, F.col("n").cast("long").alias("n"))
        .agg(F.sum(F.col("size") - F.col("n") + 1).alias("occurrences"))
    )


def compare_tokenizing_rules(lines: DataFrame) -> DataFrame:
    """Return the phrases whose counts differ between the two legacy tokenizers.

    ``strip_first_cnt`` strips non-letters first and counts a line without letters as the empty
    phrase; ``lower_first_cnt`` lowercases first and ignores such lines. Only lines that tokenize
    differently can change a count, so the corpus is counted once, for just their phrases.
    """
    strip_first = tokenize_letters("line", keep_empty=True)
    lower_first = tokenize_letters("line", lower_first=True)
    tokenizations = lines.filter(strip_first != lower_first).select(
        F.explode(F.create_map(F.lit(-1), strip_first, F.lit(1), lower_first)).alias(
            "sign", "read"
        )
    )
    differences = materialize(
        expand_ngrams(tokenizations, ["sign"], words=F.col("read"))
        .groupBy("phrase")
        .agg(F.sum("sign").alias("gain"))
        .filter(F.col("gain") != 0)
    )
    counts = count_ngrams(lines, words=strip_first, selective=True)
    counts = bloom_prefilter(counts, "phrase", differences.select("phrase"))
    return differences.join(disable_broadcast(counts), "phrase", "left").select(
        "phrase",
        F.zeroifnull("cnt").alias("strip_first_cnt"),
        (F.zeroifnull("cnt") + F.col("gain")).alias("lower_first_cnt"),
    )
