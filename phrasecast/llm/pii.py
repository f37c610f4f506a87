"""Finding and redacting personal data with built-in expressions alone, and without a shuffle.

Well-formed emails, IPv4 addresses, card numbers and international phone numbers are always found.
Beyond those, generators propose overlapping candidates, boosted trees score each by its format and
context, and a calibrated threshold per kind selects. The trees run as a SQL expression.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.llm.boosting import Forest, fit_forest
from phrasecast.llm.columns import (
    bind_once,
    text_or_empty,
    restore_passthrough_columns,
    prefix_scan,
    alias_passthrough_columns,
    with_struct_fields,
)
from phrasecast.llm.pii_candidates import (
    PII_KINDS,
    TRIGGER_PATTERN,
    between,
    find_candidate_spans,
    find_high_confidence_spans,
    encode_fixed_width,
)

_UNREACHABLE_THRESHOLD = 2.0


class Detector(NamedTuple):
    """Trees over candidate features, and the probability that each kind has to reach."""

    forest: Forest
    thresholds: dict[str, float]


def train_detector(
    examples: DataFrame,
    precision: float = 0.98,
    max_candidates: int = 50_000,
    n_trees: int = 40,
    depth: int = 5,
) -> Detector:
    """Learn from rows of ``text`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    A candidate is positive if it starts with a whole annotated span of its kind. A mere fragment
    of a span teaches nothing, since it would be redacted anyway. At most ``max_candidates``, chosen
    by hash, are used.

    Texts that are alike can share a column ``family``; else each is its own. Three families in four
    fit the trees, and the others, which the fit never saw, set each kind's threshold to the lowest
    that keeps ``precision``. A kind without evidence is never selected, so a detector trained on
    nothing finds just the well-formed spans.
    """
    family = F.xxhash64("family" if "family" in examples.columns else "text").alias(
        "lot"
    )
    found = F.col("found")
    is_annotated = F.exists(
        "spans",
        lambda span: (span["kind"] == found["kind"])
        & (span["start"] == found["start"])
        & (span["end"] <= found["end"]),
    )
    is_fragment = F.exists(
        "spans",
        lambda span: (span["start"] <= found["start"])
        & (found["end"] <= span["end"])
        & (F.length(found["value"]) < span["end"] - span["start"]),
    )
    sample = (
        examples.select(text_or_empty("text").alias("text"), "spans", family)
        .withColumn("found", F.explode(find_candidate_spans(F.col("text"))))
        .filter(is_annotated | ~is_fragment)
        .select(
            "lot",
            F.xxhash64("text").alias("draw"),
            "found.*",
            is_annotated.alias("label"),
        )
        .orderBy("draw", "lot", "kind", "start", "end", "label")
        .select("lot", "kind", "features", "label")
        .take(max_candidates)
    )
    if not sample:
        return Detector(fit_forest(np.zeros((0, 1)), np.zeros(0), 0, depth), {})
    lots, kinds, features, labels = zip(*sample)
    kinds, features, labels = (
        np.array(kinds),
        np.array(features),
        np.array(labels, bool),
    )
    held_out = np.array(lots) % 4 == 0
    forest = fit_forest(features[~held_out], labels[~held_out], n_trees, depth)
    scores = forest.probabilities(features)
    of_kind = {kind: held_out & (kinds == kind) for kind in PII_KINDS}
    thresholds = {
        kind: calibrate_threshold(scores[x], labels[x], precision)
        for kind, x in of_kind.items()
    }
    return Detector(forest, thresholds)


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """The threshold with the best recall at a precision, halfway to the next lower score."""
    levels, level_of = np.unique(-scores, return_inverse=True)
    positives = np.bincount(level_of, labels, len(levels))
    precise = np.cumsum(positives) >= precision * np.cumsum(np.bincount(level_of))
    usable = np.flatnonzero(precise & (positives > 0))
    if len(usable) == 0:
        return _UNREACHABLE_THRESHOLD
    return float(-np.append(levels, 0)[usable[-1] : usable[-1] + 2].mean())


def find_personal_data(docs: DataFrame, detector: Detector) -> DataFrame:
    """Add ``spans``: the personal data in each whole text, ordered by ``start``.

    A span has ``start`` and ``end`` in code points, a ``kind`` from ``KINDS``, ``certain`` for the
    well-formed ones and a ``score``. Certain spans all stay, even where they overlap. A learned
    span goes if it lies within another; of equal ones, the best scored stays. A null or empty text
    has no spans, and an empty table stays empty. Every row stays, repeated ones too. Other columns
    pass through whatever they hold, unless they are named ``spans``. A very long text needs about
    20 bytes of heap per character.
    """
    text = F.col("text")
    searched = F.when(text_or_empty(text).rlike(TRIGGER_PATTERN), text_or_empty(text))
    texts = docs.select(
        *alias_passthrough_columns(docs), F.explode(F.array(searched)).alias("text")
    )
    proposals = F.struct(
        F.when(text.isNotNull(), find_high_confidence_spans(text)).alias("certain"),
        F.when(text.isNotNull(), find_candidate_spans(text)).alias("candidates"),
    )
    certain = F.transform(
        "certain", lambda span: _build_finding(span, True, F.lit(1.0))
    )
    spans = _drop_nested_spans(
        F.concat(certain, _filter_by_threshold("candidates", detector))
    )
    found = with_struct_fields(
        with_struct_fields(texts, proposals), F.struct(spans.alias("spans"))
    )
    return restore_passthrough_columns(found, docs, "spans")


def redact(found: DataFrame) -> DataFrame:
    """Replace the ``spans`` in ``text`` by their kind, as in ``[EMAIL]``.

    Overlapping spans become one mark, named after the first. A null text stays null.
    """
    spans = F.col("spans")

    def rewritten(wide: Column) -> Column:
        def pieces(reach: Column) -> Column:
            def up_to(span: Column, place: Column) -> Column:
                hidden_until = F.coalesce(F.get(reach, place - 1), F.lit(0))
                mark = F.format_string("[%s]", F.upper(span["kind"]))
                piece = F.concat(between(wide, hidden_until, span["start"]), mark)
                return F.when(span["start"] >= hidden_until, piece)

            rest = F.substr("text", F.element_at(reach, -1) + 1)
            return F.concat(F.array_join(F.transform(spans, up_to), ""), rest)

        return bind_once(prefix_scan(spans["end"], F.greatest), pieces)

    text = F.when(
        F.size(spans) > 0,
        bind_once(encode_fixed_width(text_or_empty("text")), rewritten),
    )
    return with_struct_fields(
        found, F.struct(text.otherwise(F.col("text")).alias("text"))
    )


def _build_finding(span: Column, certain: bool, score: Column) -> Column:
    located = [span[name].alias(name) for name in ("start", "end", "kind")]
    return F.struct(*located, F.lit(certain).alias("certain"), score.alias("score"))


def _filter_by_threshold(candidates: str, detector: Detector) -> Column:
    """The candidates whose probability reaches the threshold of their kind."""
    features = [
        f"one.features[{i}]" for i in range(detector.forest.features.max(initial=0) + 1)
    ]
    scores = F.expr(
        f"transform({candidates}, one -> {detector.forest.probability_sql(features)})"
    )
    scored = F.zip_with(
        candidates, scores, lambda span, score: _build_finding(span, False, score)
    )
    thresholds = [
        (kind, detector.thresholds.get(kind, _UNREACHABLE_THRESHOLD))
        for kind in PII_KINDS
    ]
    needed = F.create_map(*[F.lit(x) for pair in thresholds for x in pair])
    return F.filter(scored, lambda span: span["score"] >= needed[span["kind"]])


def _drop_nested_spans(spans: Column) -> Column:
    """Order spans by start, and drop the learned ones that reach no further than an earlier one."""

    def sort_key(span: Column) -> Column:
        order = span["start"], -span["end"], ~span["certain"], -span["score"]
        return F.struct(
            *[x.alias(f"key{i}") for i, x in enumerate(order)], span.alias("span")
        )

    def uncovered(ordered: Column) -> Column:
        def beyond(reach: Column) -> Column:
            return F.filter(
                ordered,
                lambda span, i: span["certain"]
                | (i == 0)
                | (span["end"] > F.get(reach, i - 1)),
            )

        return bind_once(prefix_scan(ordered["end"], F.greatest), beyond)

    ordered = F.sort_array(F.transform(spans, sort_key))["span"]
    return F.coalesce(bind_once(ordered, uncovered), F.array())
