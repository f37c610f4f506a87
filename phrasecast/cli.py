"""Command-line interface. Each command runs one job and exposes its parameters as arguments."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from phrasecast.jobs import counting, end_to_end, modeling, serving, upkeep
from phrasecast.plans import named_queries
from phrasecast.scaling.scratch import scratch_scope
from phrasecast.scaling.sizes import ensure_min_partitions
from phrasecast.session import build_session, configure_shuffle_partitions
from phrasecast.sources import catalog, schemas
from phrasecast.sources.counts import read_counts
from phrasecast.sources.text import read_lines
from phrasecast.streaming import answers, corpus, models, monitoring
from phrasecast.streaming.batches import read_input_stream

Reader = Callable[[SparkSession, str], DataFrame]

# Cap the micro-batch size so that a failure during a large backlog only reprocesses one batch.
_BYTES_PER_BATCH = 64 << 30


class Command(NamedTuple):
    """A job and the readers that load its DataFrame parameters from paths."""

    job: Callable
    readers: Mapping[str, Reader] = {}


def run_query(spark: SparkSession, name: str, data_dir: str, output: str) -> None:
    """Run a named query on a dataset and write the result to a new Parquet directory."""
    queries = named_queries()
    if name not in queries:
        raise ValueError(
            f"unknown query {name!r}; choose from {', '.join(sorted(queries))}"
        )
    queries[name](spark, data_dir).write.parquet(output)


def print_reply(spark: SparkSession, model: str, term: str) -> None:
    """Look up a term in a stored model and print the JSON response."""
    print(serving.reply_to_term(spark, model, term))


def _read_text(spark: SparkSession, path: str) -> DataFrame:
    return ensure_min_partitions(read_lines(spark, path))


def _inbox_reader(schema: str) -> Reader:
    return lambda spark, path: read_input_stream(spark, path, schema, _BYTES_PER_BATCH)


_CORPUS_INBOX_READERS = {"lines": _inbox_reader(schemas.CORPUS_LINES)}
_REQUEST_INBOX_READERS = {"requests": _inbox_reader(schemas.TERM_REQUESTS)}

COMMANDS = {
    "count-phrases": Command(counting.count_phrases_in_files),
    "count-words": Command(counting.count_words_in_files),
    "merge-counts": Command(counting.merge_count_files),
    "add-counts": Command(counting.add_to_counts, {"lines": _read_text}),
    "add-count-files": Command(counting.add_count_files),
    "top-phrases": Command(counting.export_top_phrases),
    "declare-counts": Command(catalog.declare_counts_table),
    "drop-counts": Command(catalog.drop_counts_table),
    "build-model": Command(modeling.build_model),
    "model-from-table": Command(modeling.build_model_from_table),
    "load-model": Command(modeling.load_into_model),
    "update-model": Command(
        modeling.update_model, {"old_counts": read_counts, "new_lines": _read_text}
    ),
    "snapshot-model": Command(modeling.snapshot_model),
    "remove-stale-words": Command(modeling.remove_stale_words),
    "rerank-model": Command(modeling.rerank_model),
    "kneser-ney": Command(modeling.store_kneser_ney_model, {"lines": _read_text}),
    "export-arpa": Command(modeling.export_katz_model, {"lines": _read_text}),
    "prune-arpa": Command(
        modeling.export_pruned_model, {"lines": _read_text, "test_lines": _read_text}
    ),
    "suggest": Command(print_reply),
    "answer-requests": Command(serving.answer_requests),
    "render-replies": Command(serving.render_replies),
    "wide-rows": Command(serving.store_wide_rows),
    "import-dumps": Command(serving.import_dumps),
    "export-dumps": Command(serving.export_dumps),
    "cache-prefixes": Command(serving.cache_hot_prefixes),
    "prefix-filter": Command(serving.store_prefix_filter),
    "text-to-suggestions": Command(end_to_end.text_to_suggestions),
    "keep-model-store": Command(
        upkeep.keep_model_store, {"cells": _inbox_reader(schemas.MODEL_CELLS)}
    ),
    "keep-count-store": Command(
        upkeep.keep_count_store, {**_CORPUS_INBOX_READERS, "new_lines": _read_text}
    ),
    "migrate-store": Command(upkeep.migrate_store),
    "stream-answers": Command(answers.answer_stream, _REQUEST_INBOX_READERS),
    "stream-phrase-counts": Command(corpus.keep_phrase_counts, _CORPUS_INBOX_READERS),
    "stream-word-counts": Command(corpus.keep_daily_word_counts, _CORPUS_INBOX_READERS),
    "stream-model": Command(
        models.keep_model_current, {"lines": _inbox_reader(schemas.COUNT_LINES)}
    ),
    "stream-cells": Command(
        models.mirror_cells, {"cells": _inbox_reader(schemas.MODEL_CELLS)}
    ),
    "stream-top-terms": Command(monitoring.keep_top_terms, _REQUEST_INBOX_READERS),
    "stream-hit-rates": Command(monitoring.monitor_hit_rates, _REQUEST_INBOX_READERS),
    "stream-sessions": Command(
        monitoring.track_typing_sessions, _REQUEST_INBOX_READERS
    ),
    "query": Command(run_query),
}


def _parse_datetime(text: str) -> datetime:
    """Parse an ISO 8601 date or datetime, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    int | None: {"type": int},
    Fraction: {"type": Fraction},
    datetime: {"type": _parse_datetime},
    Sequence[str]: {"nargs": "+"},
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the job signatures.

    Parameters without a default become positional arguments; the rest become options.
    """
    parser = argparse.ArgumentParser(prog="phrasecast")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        description = inspect.getdoc(command.job).replace("``", "")
        summary = description.splitlines()[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in inspect.signature(command.job).parameters.values():
            kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
            if parameter.default is not parameter.empty:
                flag = "--" + parameter.name.replace("_", "-")
                subparser.add_argument(
                    flag, default=parameter.default, help="[%(default)s]", **kwargs
                )
            elif parameter.annotation is not SparkSession:
                subparser.add_argument(parameter.name, **kwargs)
    return parser


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a parsed command to completion and print its report, if any, as JSON."""
    job_kwargs = vars(args).copy()
    job, readers = COMMANDS[job_kwargs.pop("command")]
    for name, reader in readers.items():
        job_kwargs[name] = reader(spark, job_kwargs[name])
    if "spark" in inspect.signature(job).parameters:
        job_kwargs["spark"] = spark
    with scratch_scope(spark):
        result = job(**job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, tuple):
        print(json.dumps(result._asdict()))


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command. Exits with a non-zero status on failure."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("phrasecast").setLevel(logging.INFO)
    spark = build_session()
    input_arg_names = ("corpus", "counts", "lines", "table", "data_dir")
    configure_shuffle_partitions(
        spark, *[getattr(args, name) for name in input_arg_names if name in args]
    )
    try:
        run(spark, args)
    finally:
        spark.stop()
