"""Jobs that build and maintain stored next-word models."""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast import files
from phrasecast.defaults import THRESHOLD, WORDS_PER_PREFIX, require_int
from phrasecast.functions.phrases import drop_last_word
from phrasecast.functions.times import to_micros
from phrasecast.operators import backoff, cells, reranking
from phrasecast.operators.counts import merge_counts, merge_stored_counts
from phrasecast.operators.heldout import ORDERS
from phrasecast.operators.kneser_ney import kneser_ney_model
from phrasecast.operators.model import language_model, model_from_texts
from phrasecast.operators.ngrams import count_ngrams
from phrasecast.scaling.joins import bloom_prefilter
from phrasecast.scaling.scratch import materialize, scratch_scope
from phrasecast.scaling.sizes import ensure_min_partitions
from phrasecast.sources import schemas
from phrasecast.sources.arpa import write_arpa
from phrasecast.sources.batch_tables import find_table
from phrasecast.sources.counts import (
    PHRASE_COUNTS,
    read_count_records,
    get_malformed_records,
)
from phrasecast.sources.models import (
    append_load,
    get_latest_write_micros,
    read_cells,
    read_model,
    require_columns,
    write_model,
)
from phrasecast.sources.tables import publish_in_chunks, read_table

# Names of the side tables published alongside a model.
QUARANTINE = "quarantine"
ACTIONS = "actions"
CHANGES = "changes"
REMOVED = "removed"

_LOAD_STEP = timedelta(seconds=1)


class PruningReport(NamedTuple):
    """Multi-word phrase counts and held-out perplexity, before and after pruning."""

    full_phrases: int
    pruned_phrases: int
    full_perplexity: float | None
    pruned_perplexity: float | None


def build_model(
    spark: SparkSession,
    counts: str,
    model: str,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
    strict: bool = False,
) -> None:
    """Build a model from count files or a count table, fully overwriting any existing model.

    Malformed lines go to the model's ``quarantine`` side table, or fail the job if ``strict``.
    """
    model_df, quarantine_df = _build_model_from_counts(
        spark, counts, threshold, top_n, strict
    )
    write_model(model_df, model, {QUARANTINE: quarantine_df})


def load_into_model(
    spark: SparkSession,
    counts: str,
    model: str,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
    strict: bool = False,
    output: str | None = None,
) -> None:
    """Build a model from counts and upsert its cells into an existing stored model.

    Only the new cells are written, timestamped one second after the store's latest write. The
    ``actions`` side table records whether each was an insert or an update; all other cells keep
    their values and timestamps. Readers see the old model until the load completes, and repeating
    a load does not change any probability. If ``output`` is set, the model is copied there and the
    upsert is applied to the copy. This is required for streaming tables and plain files.
    """
    model_df, quarantine_df = _build_model_from_counts(
        spark, counts, threshold, top_n, strict
    )
    latest_micros = get_latest_write_micros(spark, model)
    load_ts = F.timestamp_micros(
        F.lit(0 if latest_micros is None else latest_micros + to_micros(_LOAD_STEP))
    )
    with scratch_scope(spark):
        updates_df = materialize(
            model_df.select(*cells.CELL_KEY, "probability", load_ts.alias("written_at"))
        )
        actions_df = cells.classify_upsert_actions(
            read_model(spark, model, updates_df.select("prefix")), updates_df
        )
        base_df = read_model(spark, model) if output and output != model else None
        append_load(
            updates_df,
            output or model,
            {QUARANTINE: quarantine_df, ACTIONS: actions_df},
            base_df,
        )


def _build_model_from_counts(
    spark: SparkSession, counts: str, threshold: int, top_n: int, strict: bool
) -> tuple[DataFrame, DataFrame]:
    require_int("threshold", threshold)
    require_int("top_n", top_n, minimum=1)
    records_df = read_count_records(spark, counts, strict)
    merge_fn = (
        merge_stored_counts
        if find_table(spark, counts, PHRASE_COUNTS)
        else merge_counts
    )
    model_df = language_model(
        merge_fn(records_df.filter("cnt IS NOT NULL")), threshold, top_n
    )
    return model_df, get_malformed_records(records_df)


def build_model_from_table(
    spark: SparkSession,
    table: str,
    column: str,
    model: str,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
) -> None:
    """Build and write a model directly from the text column of a Parquet table."""
    texts_df = ensure_min_partitions(read_table(spark, table))
    write_model(model_from_texts(texts_df, column, threshold, top_n), model)


def update_model(
    spark: SparkSession,
    model: str,
    old_counts: DataFrame,
    new_lines: DataFrame,
    threshold: int = THRESHOLD,
    top_n: int = WORDS_PER_PREFIX,
) -> None:
    """Incrementally update the model built from ``old_counts`` with new lines, including deletes.

    Only prefixes followed by a word in the new lines can change. Changed probabilities are
    published to the ``changes`` side table for stores that mirror the model. The model must still
    have its count columns, which are lost after an upsert, import or cleanup.
    """
    old_model_df = read_model(spark, model)
    require_columns(old_model_df.columns, ["cnt", "total"], model)
    new_counts_df = materialize(count_ngrams(new_lines, min_n=2))
    affected_prefixes_df = materialize(
        new_counts_df.select(drop_last_word("phrase").alias("prefix")).distinct()
    )
    counts_df = merge_counts(
        bloom_prefilter(old_counts, drop_last_word("phrase"), affected_prefixes_df),
        new_counts_df,
    )
    changes_df = materialize(
        cells.diff_models(
            old_model_df.join(affected_prefixes_df, "prefix", "left_semi"),
            language_model(counts_df, threshold, top_n).join(
                affected_prefixes_df, "prefix", "left_semi"
            ),
        )
    )
    probability_changes_df = changes_df.filter(F.col("action") != "recount").drop(
        "new_cnt", "new_total"
    )
    write_model(
        cells.apply_changes(old_model_df, changes_df),
        model,
        {CHANGES: probability_changes_df},
    )


def snapshot_model(spark: SparkSession, history: str, model: str) -> None:
    """Compact a history of cell versions into a ranked snapshot, overwriting any existing one."""
    write_model(cells.build_snapshot(read_cells(spark, history)), model)


def remove_stale_words(spark: SparkSession, history: str, model: str) -> DataFrame:
    """Write the current model without the stale cells left over from earlier loads.

    Stale cells go to the ``removed`` side table. Returns a summary of the affected prefixes.
    """
    current_df = read_model(spark, history).select(
        *cells.CELL_KEY, "probability", "written_at"
    )
    flagged_df = materialize(cells.mark_stale(current_df))
    stale_df = flagged_df.filter("stale").drop("stale")
    write_model(
        flagged_df.filter("NOT stale").drop("stale"), model, {REMOVED: stale_df}
    )
    return cells.summarize_stale_prefixes(flagged_df)


def rerank_model(
    spark: SparkSession, model: str, requests: str, output: str, test_from: datetime
) -> reranking.RankingQuality:
    """Write a model reranked on the requests before ``test_from`` and evaluate it on the rest."""
    requests_df = read_table(spark, requests, schema=schemas.TERM_REQUESTS)
    is_test = F.col("requested_at") >= F.lit(test_from)
    write_model(
        reranking.rerank(read_model(spark, model), requests_df.filter(~is_test)), output
    )
    return reranking.evaluate_ranking(
        read_model(spark, output), requests_df.filter(is_test)
    )


def store_kneser_ney_model(lines: DataFrame, output: str) -> None:
    """Estimate an interpolated Kneser-Ney model from the lines and write it for lookup by phrase.

    The files for each n-gram order are sorted and cover disjoint key ranges, so a lookup reads one
    file per order.
    """
    with scratch_scope(lines.sparkSession):
        model_df = kneser_ney_model(lines)
        dfs_by_order = [model_df.filter(F.col("n") == n).drop("n") for n in ORDERS]
        publish_in_chunks(
            [df.sortWithinPartitions("phrase") for df in dfs_by_order], output
        )


def export_katz_model(lines: DataFrame, output: str) -> None:
    """Estimate a Katz back-off model from the lines and write it to a new directory as ARPA text."""
    files.require_path_absent(lines.sparkSession, output)
    with scratch_scope(lines.sparkSession):
        write_arpa(backoff.backoff_model(backoff.katz_estimates(lines)), output)


def export_pruned_model(
    lines: DataFrame, test_lines: DataFrame, output: str, max_phrases: int | None = None
) -> PruningReport:
    """Write an entropy-pruned Katz model as ARPA text and report the effect on perplexity.

    ``max_phrases`` limits the number of multi-word phrases; by default, 10% of them are kept.
    """
    files.require_path_absent(lines.sparkSession, output)
    with scratch_scope(lines.sparkSession):
        estimates_df = backoff.katz_estimates(lines)
        full_size = estimates_df.filter(F.col("n") > 1).count()
        pruned_size = (
            full_size // 10 if max_phrases is None else min(max_phrases, full_size)
        )
        pruned_model_df = materialize(
            backoff.backoff_model(backoff.prune_by_entropy(estimates_df, pruned_size))
        )
        write_arpa(pruned_model_df, output)
        full_model_df = backoff.backoff_model(estimates_df, for_lines=test_lines)
        return PruningReport(
            full_phrases=full_size,
            pruned_phrases=pruned_size,
            full_perplexity=backoff.perplexity(full_model_df, test_lines),
            pruned_perplexity=backoff.perplexity(pruned_model_df, test_lines),
        )
