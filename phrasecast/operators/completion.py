"""Multi-word completions by greedy decoding, beam search or random sampling.

A text's context is its longest word suffix that is a prefix in the model. All texts are extended
together, with one join per step.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import MAX_CONTEXT_WORDS, require_int
from phrasecast.functions.numbers import uniform_hash
from phrasecast.functions.phrases import phrase_prefixes, last_words, phrase_suffixes
from phrasecast.operators.cells import CELL_KEY, value_at_max_probability
from phrasecast.operators.requests import count_requests_per_term
from phrasecast.operators.suggest import join_longest_context
from phrasecast.scaling.groups import (
    sum_before,
    top_per_group,
    with_running_aggregates,
    with_totals,
)
from phrasecast.scaling.joins import broadcast_if_small, skew_join, bloom_prefilter
from phrasecast.scaling.scratch import (
    materialize,
    materialize_result,
    materialize_if_large,
)
from phrasecast.scaling.sizes import (
    repartition_before_fan_out,
    has_broadcast_hint,
    is_small,
)

# Two probabilities closer than this ratio can give the same product in double precision.
_NEAR_TIE_RATIO = 1 - 2.0**-50
# The size of a broadcast row in bytes, excluding its text.
_ROW_OVERHEAD_BYTES = 64


def greedy_completions(model: DataFrame, max_words: int = 10) -> DataFrame:
    """Repeatedly extend every ``prefix`` with its most probable next word.

    A text's continuation depends only on its state: its longest suffix that begins some prefix.
    Each state has one successor, so each self-join doubles the path length (pointer jumping).
    """
    require_int("max_words", max_words, minimum=1)
    top_words = materialize(
        model.groupBy("prefix").agg(
            value_at_max_probability(F.struct("word", "probability")).alias("step")
        )
    )
    subprefixes = F.array_append(
        phrase_prefixes("prefix", MAX_CONTEXT_WORDS), F.col("prefix")
    )
    states = materialize(
        top_words.select(F.explode(subprefixes).alias("prefix")).distinct()
    )

    transitions = join_longest_context(
        repartition_before_fan_out(states).toDF("state"), "state", top_words
    ).drop("prefix")
    transitions = materialize(transitions)
    next_states = join_longest_context(
        transitions, F.concat_ws(" ", "state", "step.word"), states
    )
    paths = transitions.join(
        next_states.select("state", F.col("prefix").alias("end")), "state", "left"
    )
    paths = paths.select("state", F.array("step").alias("steps"), "end")

    for _ in range((max_words - 1).bit_length()):
        paths = materialize(paths)
        extended_steps = F.concat("steps", F.coalesce("more", F.array()))
        paths = skew_join(paths, paths.toDF("end", "more", "new_end"), ["end"]).select(
            "state",
            F.slice(extended_steps, 1, max_words).alias("steps"),
            F.col("new_end").alias("end"),
        )

    path_probability = F.aggregate(
        "steps.probability", F.lit(1.0), lambda acc, p: acc * p
    )
    return (
        top_words.join(paths.withColumnRenamed("state", "prefix"), "prefix", "left")
        .select(
            "prefix",
            F.concat_ws(" ", "steps.word").alias("completion"),
            F.array_size("steps").cast("long").alias("n_words"),
            path_probability.alias("probability"),
        )
        .fillna({"n_words": 0, "probability": 1.0})
    )


def beam_completions(
    model: DataFrame, requests: DataFrame, width: int = 3, max_words: int = 4
) -> DataFrame:
    """Return up to ``width`` ranked completions for each requested term that is a stored prefix.

    A text's ``score`` is the product of its words' probabilities; ties are broken by text.
    """
    require_int("width", width, minimum=1)
    require_int("max_words", max_words, minimum=1)
    candidates = materialize(
        _select_beam_candidates(
            materialize_if_large(model.select(*CELL_KEY, "probability")), width
        )
    )
    beam = (
        count_requests_per_term(requests)
        .join(candidates.select(F.col("prefix").alias("typed")), "typed", "left_semi")
        .select("typed", F.col("typed").alias("text"), F.lit(1.0).alias("score"))
    )
    for _ in range(max_words):
        beam = materialize(beam)
        matched = join_longest_context(beam, "text", candidates).select(
            *beam.columns, "options"
        )
        extended = (
            beam.join(matched, beam.columns, "left")
            .select("typed", "text", "score", F.inline_outer("options"))
            .select(
                "typed",
                F.concat_ws(" ", "text", "word").alias("text"),
                (F.col("score") * F.coalesce("probability", F.lit(1.0))).alias("score"),
            )
        )
        beam = top_per_group(extended, ["typed"], [F.desc("score"), "text"], width)
    return beam.select(
        "typed", "rank", _generated_suffix("typed").alias("completion"), "score"
    )


def _select_beam_candidates(model: DataFrame, width: int) -> DataFrame:
    """Prune each ``prefix`` to the only words that can enter a beam, collected as ``options``.

    These are the ``width`` most probable words, plus any close enough that their scores may tie.
    Scores that underflow to zero all tie, so the first ``width`` words in sort order are kept too.
    """
    top_words = top_per_group(model, ["prefix"], [F.desc("probability")], width)
    cutoffs = top_words.groupBy("prefix").agg(
        (F.min("probability") * _NEAR_TIE_RATIO).alias("floor")
    )
    above_cutoff = skew_join(model, cutoffs, ["prefix"], "inner").filter(
        "probability >= floor"
    )
    first_by_word = top_per_group(model, ["prefix"], ["word"], width).select(
        model.columns
    )
    return (
        top_per_group(above_cutoff, ["prefix", "probability"], ["word"], width)
        .select(model.columns)
        .union(first_by_word)
        .groupBy("prefix")
        .agg(F.collect_set(F.struct("word", "probability")).alias("options"))
    )


def random_completions(
    model: DataFrame, max_words: int = 10, seed: int = 1
) -> DataFrame:
    """Extend every ``prefix`` with words sampled in proportion to their probabilities.

    Each draw is a hash of the seed, the prefix and the step, so the result is deterministic
    regardless of input order, partitioning and task retries.
    """
    require_int("max_words", max_words, minimum=1)
    sampling_table = materialize(
        _build_sampling_table(
            materialize_if_large(model.select(*CELL_KEY, "probability"))
        )
    )
    contexts = materialize(sampling_table.select("prefix", "slots").distinct())
    walks = [
        repartition_before_fan_out(contexts).select(
            F.col("prefix").alias("start"),
            F.col("prefix").alias("text"),
            F.lit(0).alias("n_words"),
        )
    ]
    for step in range(1, max_words + 1):
        sample_step = partial(
            _sample_next_words, walks[-1], contexts, sampling_table, seed, step
        )
        walks.append(materialize_result(model.sparkSession, sample_step))
    return (
        reduce(DataFrame.union, walks)
        .groupBy(F.col("start").alias("prefix"))
        .agg(
            F.max_by("text", "n_words").alias("text"), F.max("n_words").alias("n_words")
        )
        .select(
            "prefix",
            _generated_suffix("prefix").alias("completion"),
            F.col("n_words").cast("long"),
        )
    )


def _sample_next_words(
    walks: DataFrame, contexts: DataFrame, wheel: DataFrame, seed: int, step: int
) -> DataFrame:
    """Extend each random walk by one sampled word, dropping walks that have no context.

    Walks quickly converge on the same common words. For a large model, the context is therefore
    looked up once per distinct suffix, and the model is prefiltered to the prefixes in use before
    the joins.
    """
    if is_small(wheel):
        with_context = join_longest_context(walks, "text", contexts)
    else:
        walks = walks.withColumn("ending", last_words("text", MAX_CONTEXT_WORDS))
        suffixes = materialize(walks.select("ending").distinct())
        candidate_contexts = suffixes.select(
            F.explode(phrase_suffixes("ending", MAX_CONTEXT_WORDS))
        )
        contexts = bloom_prefilter(contexts, "prefix", candidate_contexts)
        context_lookup = materialize(join_longest_context(suffixes, "ending", contexts))
        wheel = bloom_prefilter(wheel, "prefix", context_lookup.select("prefix")).drop(
            "slots"
        )
        wheel = broadcast_if_small(
            wheel, F.octet_length(F.concat(*CELL_KEY)) + _ROW_OVERHEAD_BYTES
        )
        context_lookup = broadcast_if_small(
            context_lookup, 2 * F.octet_length("ending") + _ROW_OVERHEAD_BYTES
        )
        with_context = skew_join(walks, context_lookup, ["ending"], "inner")
    draw = uniform_hash(F.lit(seed), "start", F.lit(step)) * F.col("slots")
    draws = with_context.select(
        "start", "text", "prefix", draw.alias("spin"), F.floor(draw).alias("slot")
    )
    draws = draws if has_broadcast_hint(wheel) else materialize_if_large(draws)
    sampled = skew_join(draws, wheel, ["prefix", "slot"], "inner").filter(
        (F.col("low") <= F.col("spin")) & (F.col("spin") < F.col("high"))
    )
    text = F.concat_ws(" ", "text", "word").alias("text")
    return sampled.select("start", text, F.lit(step).alias("n_words"))


def _build_sampling_table(model: DataFrame) -> DataFrame:
    """Build each prefix's cumulative distribution, scaled to its number of words, ``slots``.

    A word covers the interval from ``low`` to ``high`` and has one row per unit-width ``slot`` that
    it overlaps. A draw thus joins to about two words, however many its prefix has. Sums are decimal
    so that they do not depend on the order of addition. Masses are relative to the most probable
    word's, which makes their 24 digits more precise than any draw, however small the probabilities.
    """
    mass = (F.col("probability") / F.col("peak")).cast("decimal(26,24)")
    scaled = with_totals(model, ["prefix"], peak=F.max("probability")).withColumn(
        "mass", mass
    )
    with_sums = with_totals(
        materialize_if_large(scaled),
        ["prefix"],
        total=F.sum("mass"),
        slots=F.count("*"),
    )
    cumulative = with_running_aggregates(
        materialize_if_large(with_sums),
        ["prefix"],
        ["word"],
        before=sum_before(F.col("mass")),
    )

    def scale_to_slots(cumulative_mass: Column) -> Column:
        return (
            cumulative_mass.cast("double")
            / F.col("total").cast("double")
            * F.col("slots")
        )

    preceding_mass = F.col("before").cast("decimal(36,24)")
    return cumulative.select(
        *CELL_KEY,
        "slots",
        scale_to_slots(preceding_mass).alias("low"),
        scale_to_slots(preceding_mass + F.col("mass")).alias("high"),
    ).withColumn("slot", F.explode(F.sequence(F.floor("low"), F.ceil("high") - 1)))


def _generated_suffix(prefix_col: str) -> Column:
    return F.substr("text", F.length(prefix_col) + 2)
