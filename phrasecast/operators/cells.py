"""Versioning, ranking, upserting and diffing a stored model.

A store holds cells, ``(prefix, word, probability, written_at)``. Loads are append-only; the live
model is the latest version of each cell.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phrasecast.defaults import WORDS_PER_PREFIX
from phrasecast.functions.numbers import exact_product
from phrasecast.scaling.groups import top_per_group, with_rank, with_totals
from phrasecast.scaling.scratch import materialize_if_large

CELL_KEY = ["prefix", "word"]


def live_model(cells: DataFrame) -> DataFrame:
    """Return the latest version of each cell, regardless of row order."""
    return cells.groupBy(*CELL_KEY).agg(*_latest_version_aggregates())


def build_snapshot(cells: DataFrame) -> DataFrame:
    """Return the live model with each cell's number of ``versions`` and its ``rank``."""
    version_count = F.count_distinct("written_at").alias("versions")
    return rank_suggestions(
        cells.groupBy(*CELL_KEY).agg(*_latest_version_aggregates(), version_count)
    )


def _latest_version_aggregates() -> list[Column]:
    return [
        F.max_by("probability", "written_at").alias("probability"),
        F.max("written_at").alias("written_at"),
    ]


def rank_suggestions(model: DataFrame) -> DataFrame:
    """Add a ``rank`` within each prefix, by descending probability with ties broken by word."""
    return with_rank(
        materialize_if_large(model.drop("rank")),
        ["prefix"],
        [F.desc("probability"), "word"],
    )


def top_words_per_prefix(model: DataFrame, top_n: int = WORDS_PER_PREFIX) -> DataFrame:
    """Return the first ``top_n`` rows of ``rank_suggestions`` per prefix, without a full ranking."""
    cells = model.select(*CELL_KEY, "probability")
    return top_per_group(cells, ["prefix"], [F.desc("probability"), "word"], top_n)


def value_at_max_probability(
    value: Column | str, probability_col: str = "probability"
) -> Column:
    """Aggregate to the value of the top-ranked row, ignoring rows with a null probability."""
    has_probability = F.col(probability_col).isNotNull()
    return F.min_by(
        value, F.when(has_probability, F.struct(-F.col(probability_col), "word"))
    )


def distinct_prefixes(model: DataFrame) -> DataFrame:
    """Return the distinct ``prefix`` values of a model or a cell history."""
    return model.select("prefix").distinct()


def model_rows(model: DataFrame) -> DataFrame:
    """Return one wide row per ``prefix``, with a word-to-probability map ``probs``."""
    entries = F.sort_array(F.collect_list(F.struct("word", "probability")))
    return model.groupBy("prefix").agg(F.map_from_entries(entries).alias("probs"))


def upsert_model(old: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert ``new`` into ``old``. ``action`` marks each cell as inserted, replaced or kept.

    Nothing is deleted or renormalized, so a prefix can keep words that the new model dropped.
    """
    action = (
        F.when(F.isnull("old_probability"), "inserted")
        .when(F.isnull("new_probability"), "kept")
        .otherwise("replaced")
    )
    probability = F.coalesce("new_probability", "old_probability").alias("probability")
    return _outer_join_models(old, new, "probability").select(
        *CELL_KEY, probability, action.alias("action")
    )


def classify_upsert_actions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the ``upsert_model`` ``action`` for each cell of ``new``; kept cells are omitted."""
    existing = old.select(*CELL_KEY, F.lit("replaced").alias("action"))
    return (
        new.select(*CELL_KEY)
        .join(existing, CELL_KEY, "left")
        .fillna({"action": "inserted"})
    )


def differing_cells(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return cells whose ``old_probability`` and ``new_probability`` differ; null means absent."""
    return _outer_join_models(old, new, "probability").filter(
        "NOT old_probability <=> new_probability"
    )


def mark_stale(model: DataFrame) -> DataFrame:
    """Add a ``stale`` flag, true for live cells older than the latest load of their prefix."""
    with_last_load = with_totals(
        materialize_if_large(model), ["prefix"], last_load=F.max("written_at")
    )
    return with_last_load.withColumn(
        "stale", F.col("written_at") < F.col("last_load")
    ).drop("last_load")


def summarize_stale_prefixes(flagged_cells: DataFrame) -> DataFrame:
    """Summarize how stale cells distort each affected prefix, from the output of ``mark_stale``."""
    return (
        flagged_cells.groupBy("prefix")
        .agg(
            F.count("*").alias("live_words"),
            F.count_if("stale").alias("stale_words"),
            F.sum("probability").alias("probability_sum"),
            value_at_max_probability("stale").alias("stale_on_top"),
        )
        .filter(F.col("stale_words") > 0)
    )


def compute_model_drift(live: DataFrame, new: DataFrame) -> DataFrame:
    """Return both top words, ``shared_words`` and ``distance`` for each prefix in either model.

    ``distance`` is the total variation distance: half the sum of absolute differences, treating an
    absent word as having probability 0.
    """
    abs_diff = F.abs(F.zeroifnull("new_probability") - F.zeroifnull("old_probability"))
    return (
        _outer_join_models(live, new, "probability")
        .groupBy("prefix")
        .agg(
            value_at_max_probability("word", "old_probability").alias("live_top"),
            value_at_max_probability("word", "new_probability").alias("new_top"),
            F.count(F.col("old_probability") + F.col("new_probability")).alias(
                "shared_words"
            ),
            (F.sum(abs_diff) / 2).alias("distance"),
        )
    )


def diff_models(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cells that differ between two models, each with the ``action`` to apply.

    Probabilities are compared as exact fractions of ``cnt`` and ``total``. The action is ``insert``,
    ``update``, ``delete``, or ``recount`` when the counts change but the probability does not.
    """
    probability_changed = exact_product(
        F.col("old_cnt"), F.col("new_total")
    ) != exact_product(F.col("new_cnt"), F.col("old_total"))
    action = (
        F.when(F.isnull("old_cnt"), "insert")
        .when(F.isnull("new_cnt"), "delete")
        .when(probability_changed, "update")
        .when(F.col("old_cnt") != F.col("new_cnt"), "recount")
    )
    return (
        _outer_join_models(old, new, "probability", "cnt", "total")
        .select(
            *CELL_KEY,
            action.alias("action"),
            "old_probability",
            "new_probability",
            "new_cnt",
            "new_total",
        )
        .filter(F.col("action").isNotNull())
    )


def apply_changes(model: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply a change set from ``diff_models`` and re-rank the model."""
    columns = [*CELL_KEY, "cnt", "total", "probability"]
    unchanged = model.select(*columns).join(changes, CELL_KEY, "left_anti")
    upserts = changes.filter(F.col("action") != "delete").select(
        *CELL_KEY, "new_cnt", "new_total", "new_probability"
    )
    return rank_suggestions(unchanged.union(upserts))


def _outer_join_models(old: DataFrame, new: DataFrame, *value_cols: str) -> DataFrame:
    """Full outer join two models, prefixing their value columns with ``old_`` and ``new_``."""

    def prefix_columns(model: DataFrame, side: str) -> DataFrame:
        return model.select(
            *CELL_KEY, *[F.col(name).alias(f"{side}_{name}") for name in value_cols]
        )

    return prefix_columns(old, "old").join(prefix_columns(new, "new"), CELL_KEY, "full")
