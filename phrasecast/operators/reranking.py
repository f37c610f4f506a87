"""Rerank suggestions using the next words that visitors accepted."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phrasecast.functions.phrases import last_words
from phrasecast.operators.cells import CELL_KEY, distinct_prefixes
from phrasecast.operators.request_reports import count_accepted_words
from phrasecast.scaling.groups import with_rank, with_totals
from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import materialize_if_large


class RankingQuality(NamedTuple):
    """Mean reciprocal ranks of the word that was typed next; None if there are no examples."""

    examples: int
    learned: float | None
    live: float | None


def rerank(
    model: DataFrame,
    requests: DataFrame,
    prior_strength: float = 3.0,
    sharing: float = 0.3,
) -> DataFrame:
    """Compute a learned ``score`` per cell and derive its ``rank`` and ``probability``.

    The score is a Dirichlet posterior count. The stored probability, returned as ``prior``, is
    weighted as ``prior_strength`` observations. Each acceptance of the word after this prefix adds
    one, and each acceptance after another term with the same last word adds ``sharing``. A prefix
    with no observations keeps its stored order.
    """
    accepted_counts = materialize_if_large(count_accepted_words(requests))
    last_word_counts = accepted_counts.groupBy(
        last_words("prefix").alias("last_word"), "word"
    ).agg(F.sum("accepted").alias("accepted_anywhere"))
    cells = materialize_if_large(
        model.select(*CELL_KEY, "probability", last_words("prefix").alias("last_word"))
    )
    prefix_count = F.zeroifnull("accepted")
    pooled_count = F.zeroifnull("accepted_anywhere")
    score = (
        prior_strength * F.col("probability")
        + prefix_count
        + sharing * (pooled_count - prefix_count)
    )
    scored = (
        skew_join(cells, last_word_counts, ["last_word", "word"])
        .join(accepted_counts, CELL_KEY, "left")
        .select(*CELL_KEY, F.col("probability").alias("prior"), score.alias("score"))
    )
    scored_with_totals = with_totals(
        materialize_if_large(scored), ["prefix"], total=F.sum("score")
    )
    ranked = with_rank(
        materialize_if_large(scored_with_totals),
        ["prefix"],
        [F.desc("score"), F.desc("prior"), "word"],
    )
    return ranked.withColumn("probability", F.col("score") / F.col("total")).drop(
        "total"
    )


def evaluate_ranking(reranked: DataFrame, requests: DataFrame) -> RankingQuality:
    """Evaluate the reranked and stored orders on labelled requests for the reranked prefixes."""
    ranks = with_rank(reranked, ["prefix"], [F.desc("prior"), "word"], name="live_rank")
    examples = skew_join(
        count_accepted_words(requests),
        distinct_prefixes(reranked),
        ["prefix"],
        "left_semi",
    )
    weight = F.col("accepted")
    mrr_exprs = [
        F.sum(F.zeroifnull(weight / F.col(rank_col))) / F.sum(weight)
        for rank_col in ("rank", "live_rank")
    ]
    metrics = examples.join(ranks, CELL_KEY, "left").agg(
        F.zeroifnull(F.sum(weight)), *mrr_exprs
    )
    return RankingQuality(*metrics.first())
