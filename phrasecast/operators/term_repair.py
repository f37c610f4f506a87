"""Handle terms that exact lookup misses: partial words, typos and missing spaces."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import THRESHOLD, WORDS_PER_PREFIX
from phrasecast.functions.fingerprints import (
    HASH_HALVES,
    Fingerprints,
    explode_characters,
    next_character,
)
from phrasecast.functions.numbers import ascending_sequence
from phrasecast.functions.phrases import last_words
from phrasecast.operators.cells import value_at_max_probability
from phrasecast.operators.model import filter_min_count
from phrasecast.operators.requests import count_requests_per_term, distinct_typed_terms
from phrasecast.scaling.groups import top_per_group
from phrasecast.scaling.joins import skew_join, bloom_prefilter
from phrasecast.scaling.scratch import materialize, materialize_if_large
from phrasecast.scaling.sizes import repartition_before_fan_out, disable_broadcast

# Longer words are joined on this many leading letters and then compared in full.
_INDEXED_LETTERS = 16
# Terms are split into chunks of this many letters, so exploded rows don't copy a whole long term.
_CHUNK_LETTERS = 128

_TERM_IS_LONGER, _TERM_IS_SHORTER = -1, -2


def complete_partial_words(
    counts: DataFrame,
    requests: DataFrame,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
) -> DataFrame:
    """Return the most frequent phrases that extend only the last word of each ``typed`` term.

    Each phrase is exploded into every stem it completes, which makes this an equi-join. Stems are
    shuffled as fingerprints and phrases as IDs, so the cost is linear in word length.
    """
    terms = _with_ordered_ids(distinct_typed_terms(requests))
    fingerprints = Fingerprints.at_random()

    def shortest_stem(text_col: str) -> Column:
        return F.left(text_col, F.length(text_col) - F.length(last_words(text_col)) + 1)

    def explode_stems(df: DataFrame, text_col: str) -> DataFrame:
        seeded = df.withColumns(fingerprints.of_start(shortest_stem(text_col)))
        characters = explode_characters(
            seeded, F.substr(last_words(text_col), F.lit(2)), *HASH_HALVES
        )
        return characters.withColumns(fingerprints.so_far()).withColumn(
            "is_whole", F.isnull("character")
        )

    shortest_stems = terms.select(shortest_stem("typed").alias("stem"))
    candidates = bloom_prefilter(counts, shortest_stem("phrase"), shortest_stems)
    frequent = materialize(
        filter_min_count(candidates, threshold).select("phrase", "cnt")
    )
    phrases = _with_ordered_ids(frequent.orderBy(F.desc("cnt"), "phrase"))
    top_phrases = top_per_group(
        explode_stems(phrases, "phrase").filter("NOT is_whole"),
        HASH_HALVES,
        ["number"],
        top_n,
    )
    term_keys = (
        explode_stems(terms, "typed")
        .filter("is_whole")
        .join(terms, "number")
        .select("typed", *HASH_HALVES)
    )
    # A phrase completes at most one term per letter, so neither join can be skewed.
    completions = term_keys.join(disable_broadcast(top_phrases), HASH_HALVES).join(
        phrases, "number"
    )
    return completions.select("typed", "rank", "phrase", "cnt")


def correct_typos(model: DataFrame, requests: DataFrame) -> DataFrame:
    """Match each unknown term to the prefixes one insertion, deletion or substitution away.

    ``candidates`` is the number of matches, ``corrected`` the most requested one and ``label`` its
    most likely next word. Terms and prefixes are joined on single-character deletion keys. Each
    matching pair shares exactly one key, so prefixes are aggregated per key and pairs are never
    enumerated. Keys are shuffled as fingerprints and texts as IDs, so the cost is linear in text
    length.
    """
    request_counts = count_requests_per_term(requests).withColumnRenamed(
        "typed", "text"
    )
    labels = model.groupBy(F.col("prefix").alias("text")).agg(
        value_at_max_probability("word").alias("label")
    )
    texts = _with_ordered_ids(
        labels.join(request_counts, "text", "full").orderBy(F.desc("requests"), "text")
    )
    prefixes = texts.filter(F.col("label").isNotNull())
    max_prefix_length = prefixes.select(F.max(F.length("text"))).scalar()
    unknown_terms = texts.filter(
        F.isnull("label") & F.length("text").between(1, max_prefix_length + 1)
    )

    join_keys = [*HASH_HALVES, "edit"]
    fingerprints = Fingerprints.at_random()
    prefixes_per_key = (
        _generate_edit_keys(
            prefixes, fingerprints, whole=_TERM_IS_LONGER, shortened=_TERM_IS_SHORTER
        )
        .groupBy(*join_keys)
        .agg(F.count("*").alias("found"), F.min("number").alias("best"))
    )
    # A key is shared by at most one term per character and position, so this join cannot be skewed.
    matched = (
        _generate_edit_keys(
            unknown_terms,
            fingerprints,
            whole=_TERM_IS_SHORTER,
            shortened=_TERM_IS_LONGER,
        )
        .join(disable_broadcast(prefixes_per_key), join_keys)
        .groupBy("number")
        .agg(F.sum("found").alias("candidates"), F.min("best").alias("best"))
        .join(unknown_terms.select("number", F.col("text").alias("typed")), "number")
    )
    prefix_lookup = prefixes.select("number", "text", "label").toDF(
        "best", "corrected", "label"
    )
    corrected = skew_join(
        materialize_if_large(matched), prefix_lookup, ["best"], "inner"
    )
    return corrected.select("typed", "candidates", "corrected", "label")


def _with_ordered_ids(df: DataFrame) -> DataFrame:
    """Add a monotonically increasing, non-consecutive ID as ``number`` and materialize the result."""
    return materialize(df.withColumn("number", F.monotonically_increasing_id()))


def _generate_edit_keys(
    texts: DataFrame, fingerprints: Fingerprints, whole: int, shortened: int
) -> DataFrame:
    """Return each text's ``number`` with the join keys that match texts at edit distance one.

    A key is an ``edit`` code and the fingerprint of the remaining text. ``whole`` and ``shortened``
    are the codes for edits in which this side is unchanged or drops a character, respectively. In a
    substitution both sides drop one, and ``edit`` is its position.
    """
    character = F.col("character")
    # Deleting any character in a run of repeats gives the same text, so use only the last one.
    is_run_end = ~character.eqNullSafe(next_character())
    edits = F.when(character.isNull(), F.array(F.lit(whole))).otherwise(
        F.array("position", F.when(is_run_end, shortened))
    )
    return (
        explode_characters(texts, F.col("text"))
        .withColumns(fingerprints.without_character() | {"edits": edits})
        .select("number", *HASH_HALVES, F.explode("edits").alias("edit"))
        .filter(F.col("edit").isNotNull())
    )


def split_joined_words(
    vocabulary: DataFrame, requests: DataFrame, threshold: int = THRESHOLD
) -> DataFrame:
    """Return each unknown term's most likely segmentation into ``words``, with its log probability.

    ``vocabulary`` has ``word`` and ``cnt``; only known words, those above the threshold, are used.
    A join finds every known word inside every term, identified by term ID and offset. Dynamic
    programming then selects the best segmentation, in time linear in the term's length.
    """
    vocabulary = materialize(vocabulary)
    total_count = vocabulary.select(F.sum("cnt")).scalar()
    known_words = filter_min_count(vocabulary, threshold).select(
        F.left("word", F.lit(_INDEXED_LETTERS)).alias("piece"),
        F.substr("word", F.lit(_INDEXED_LETTERS + 1)).alias("rest"),
        F.log(F.col("cnt") / total_count).alias("score"),
    )
    terms = materialize(
        distinct_typed_terms(requests)
        .filter(F.col("typed").rlike(r"\A[a-z]+\z"))
        .join(
            known_words.select(F.concat("piece", "rest").alias("typed")),
            "typed",
            "left_anti",
        )
        .withColumn("term_no", F.monotonically_increasing_id())
    )
    candidate = F.struct("start", F.length("piece").alias("size"), "rest", "score")
    candidates = (
        skew_join(
            disable_broadcast(_explode_substrings(terms)),
            known_words,
            ["piece"],
            "inner",
        )
        .groupBy("term_no")
        .agg(F.sort_array(F.collect_list(candidate)).alias("options"))
    )

    @F.arrow_udf("ARRAY<STRUCT<words: STRING, log_probability: DOUBLE>>")
    def segment_terms(typed: pa.Array, candidate_lists: pa.Array) -> pa.Array:
        result_type = pa.list_(
            pa.struct({"words": pa.string(), "log_probability": pa.float64()})
        )
        results = [
            _best_segmentation(term.as_py(), words.as_py())
            for term, words in zip(typed, candidate_lists)
        ]
        return pa.array(results, result_type)

    return terms.join(candidates, "term_no").select(
        "typed", F.inline(segment_terms("typed", "options"))
    )


def _explode_substrings(terms: DataFrame) -> DataFrame:
    """Return every substring of up to ``_INDEXED_LETTERS`` letters as ``term_no``, ``start``, ``piece``."""
    chunk_start = F.col("first")
    offset = F.col("step")
    chunk_starts = F.sequence(
        F.lit(0), F.octet_length("letters") - 1, F.lit(_CHUNK_LETTERS)
    )
    chunk = F.substring(
        "letters", chunk_start + 1, _CHUNK_LETTERS + _INDEXED_LETTERS - 1
    )
    chunks = (
        terms.select("term_no", F.col("typed").cast("binary").alias("letters"))
        .withColumn("first", F.explode(chunk_starts))
        .select("term_no", "first", chunk.cast("string").alias("stretch"))
    )
    length = F.octet_length("stretch")
    return (
        repartition_before_fan_out(chunks)
        .withColumn(
            "step",
            F.explode(
                ascending_sequence(0, F.least(length, F.lit(_CHUNK_LETTERS)) - 1)
            ),
        )
        .withColumn(
            "size",
            F.explode(
                ascending_sequence(1, F.least(length - offset, F.lit(_INDEXED_LETTERS)))
            ),
        )
        .withColumn("piece", F.substr("stretch", offset + 1, "size"))
        .select("term_no", (chunk_start + offset).alias("start"), "piece")
    )


def _best_segmentation(typed: str, candidates: list[dict]) -> list[tuple[str, float]]:
    """Return a term's highest-scoring segmentation, if any. ``candidates`` must be sorted by start."""
    best = {0: (0.0, 0)}  # end offset -> (score, start offset of the last word)
    for start, size, suffix, score in map(dict.values, candidates):
        if start in best and typed.startswith(suffix, start + size):
            end = start + size + len(suffix)
            entry = (best[start][0] + score, start)
            best[end] = max(entry, best.get(end, entry))
    if len(typed) not in best:
        return []
    words, end = [], len(typed)
    while end:
        words.append(typed[best[end][1] : end])
        end = best[end][1]
    return [(" ".join(reversed(words)), best[len(typed)][0])]
