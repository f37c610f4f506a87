"""Queries that backfill a streaming job from a full table, and read back the job's output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast.functions.times import to_micros, count_whole_periods
from phrasecast.plans import dataset, sql
from phrasecast.plans.autocomplete import SUGGEST_BATCH_SQL
from phrasecast.scaling.scratch import create_scratch_folder
from phrasecast.sources import schemas
from phrasecast.sources.models import open_cell_history_table, read_model, write_model
from phrasecast.streaming import answers, corpus, models, monitoring
from phrasecast.streaming.batches import read_input_stream
from phrasecast.streaming.replay import await_available_data, append_input_files, replay

RELOAD_INTERVAL = timedelta(days=4)

_ON_TIME = "logged_at <= requested_at + INTERVAL 1 HOUR"


def _publish_live_model(spark: SparkSession, data_dir: str) -> str:
    """Write the live model in the bucketed layout that streams should read, and return its path."""
    model_path = dataset.new_output_path(spark, "model")
    write_model(dataset.model(spark, data_dir), model_path)
    return model_path


def suggest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer autocomplete requests from the stored model as they arrive."""
    model_path = _publish_live_model(spark, data_dir)
    output_path = create_scratch_folder(spark)
    replay(
        dataset.read_requests(spark, data_dir),
        F.unix_micros("logged_at"),
        lambda requests: answers.answer_stream(requests, model_path, output_path),
    )
    return answers.open_answers_table(spark, output_path).read().drop("model_version")


SUGGEST_STREAM_SQL = SUGGEST_BATCH_SQL


def suggest_stream_reloading(
    spark: SparkSession, data_dir: str, reload_every: timedelta = RELOAD_INTERVAL
) -> DataFrame:
    """Answer the request stream with a single running query while model updates are published.

    Each request is answered from the model as of its ``logged_at``; later writes are ignored.
    For each interval that contains requests, the cells written before its end are appended to the
    model. The interval only affects ``model_version``, which is the sequence number of that append.
    """
    cells = dataset.table(spark, data_dir, "model_cells")
    requests = dataset.read_requests(spark, data_dir)
    model_path, input_path, output_path = (
        create_scratch_folder(spark) for _ in range(3)
    )
    stream = read_input_stream(spark, input_path, schemas.TERM_REQUESTS)
    interval_start = count_whole_periods(
        F.unix_micros("logged_at"), reload_every
    ) * to_micros(reload_every)
    reload_times = sorted(
        row[0] for row in requests.select(interval_start).distinct().collect()
    )  # Only one row per interval
    written_micros = F.unix_micros("written_at")
    query = answers.answer_stream_as_logged(
        stream, model_path, output_path, every="100 milliseconds"
    )
    try:
        pending_cells = cells
        for version, start_micros in enumerate(reload_times, 1):
            end_micros = start_micros + to_micros(reload_every)
            open_cell_history_table(spark, model_path).append(
                version, pending_cells.filter(written_micros < end_micros)
            )
            pending_cells = cells.filter(written_micros >= end_micros)
            append_input_files(
                requests.filter(interval_start == start_micros), input_path
            )
            await_available_data(query)
    finally:
        query.stop()
    return answers.open_answers_table(spark, output_path).read()


SUGGEST_STREAM_RELOADING_SQL = f"""
WITH timed AS (
    SELECT *, floor(epoch(logged_at) / {RELOAD_INTERVAL.total_seconds()})
              * {RELOAD_INTERVAL.total_seconds()} AS opens
    FROM term_requests),
periods AS (
    SELECT opens, row_number() OVER (ORDER BY opens) AS model_version FROM timed GROUP BY opens),
asked AS (
    SELECT request_id, {sql.typed('term')} AS prefix, logged_at, model_version
    FROM timed JOIN periods USING (opens)),
seen AS (
    SELECT prefix, logged_at, word, arg_max(probability, written_at) AS probability
    FROM asked JOIN model_cells USING (prefix) WHERE written_at <= logged_at GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY prefix, logged_at ORDER BY probability DESC, word)
              AS rank
    FROM seen)
SELECT request_id,
       CASE WHEN prefix IS NULL THEN 'error' WHEN word IS NULL THEN 'miss' ELSE 'hit' END AS status,
       word AS label, probability, rank, model_version
FROM asked LEFT JOIN ranked USING (prefix, logged_at)
"""


def stream_ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update n-gram counts as corpus files arrive, deduplicating redelivered lines."""
    output_path = create_scratch_folder(spark)
    replay(
        dataset.table(spark, data_dir, "corpus_lines"),
        F.unix_micros("arrived_at"),
        lambda lines: corpus.keep_phrase_counts(lines, output_path),
    )
    return corpus.open_phrase_counts_table(spark, output_path).read()


STREAM_NGRAM_COUNTS_SQL = f"""
SELECT phrase, count(*) AS cnt
FROM ({sql.phrases_query('(SELECT DISTINCT * FROM corpus_lines)')}) GROUP BY phrase
"""


def stream_daily_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed words per ``written_at`` date, excluding lines over 24 hours late."""
    output_path = create_scratch_folder(spark)
    replay(
        dataset.read_corpus(spark, data_dir),
        F.unix_micros("arrived_at"),
        lambda lines: corpus.keep_daily_word_counts(lines, output_path),
    )
    return corpus.open_daily_word_counts_table(spark, output_path).read()


STREAM_DAILY_WORD_COUNTS_SQL = f"""
SELECT written_day, word, count(*) AS cnt
FROM (SELECT {sql.utc_date('written_at')} AS written_day, unnest({sql.whitespace_words('line')}) AS word
      FROM corpus_lines WHERE arrived_at <= written_at + INTERVAL 24 HOUR)
GROUP BY ALL
"""


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored model as count lines from all counting runs arrive."""
    output_path = create_scratch_folder(spark)
    replay(
        dataset.table(spark, data_dir, "count_lines"),
        F.col("line_no"),
        lambda lines: models.keep_model_current(lines, output_path),
    )
    return read_model(spark, output_path).select(
        "prefix", "word", "cnt", "probability", "rank"
    )


STREAM_MODEL_REFRESH_SQL = f"""
WITH {sql.MERGED_COUNTS} SELECT prefix, word, cnt, probability, rank FROM ({sql.model_query('merged')})
"""


def stream_cell_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of cell writes into a table that mirrors the model store."""
    output_path = create_scratch_folder(spark)
    replay(
        dataset.table(spark, data_dir, "model_cells"),
        F.unix_micros("written_at"),
        lambda cells: models.mirror_cells(cells, output_path),
    )
    return models.open_mirrored_cells_table(spark, output_path).read()


STREAM_CELL_UPSERTS_SQL = (
    f"WITH {sql.LIVE} SELECT prefix, word, probability, written_at FROM live"
)


def stream_hit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor hits, misses and errors over sliding one-hour windows of the request stream."""
    model_path = _publish_live_model(spark, data_dir)
    output_path = create_scratch_folder(spark)
    replay(
        dataset.read_requests(spark, data_dir),
        F.unix_micros("logged_at"),
        lambda requests: monitoring.monitor_hit_rates(
            requests, model_path, output_path
        ),
    )
    return monitoring.read_hit_rates(spark, output_path)


STREAM_HIT_RATES_SQL = f"""
WITH {sql.REQUESTS},
windowed AS (
    SELECT to_timestamp((floor(epoch(requested_at) / 900) - unnest(range(4))) * 900)
           AS window_start,
           term IS NULL AS error, coalesce(typed {sql.IS_STORED}, false) AS hit
    FROM requests WHERE {_ON_TIME})
SELECT window_start, count(*) FILTER (hit) AS hits,
       count(*) FILTER (NOT hit AND NOT error) AS misses,
       count(*) FILTER (error) AS errors, hits / count(*) AS hit_rate
FROM windowed GROUP BY window_start
"""


def stream_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the ten most requested terms per day from the request stream."""
    output_path = create_scratch_folder(spark)
    replay(
        dataset.read_requests(spark, data_dir),
        F.unix_micros("logged_at"),
        lambda requests: monitoring.keep_top_terms(requests, output_path),
    )
    return monitoring.open_daily_top_terms_table(spark, output_path).read()


STREAM_TOP_TERMS_SQL = f"""
WITH {sql.REQUESTS}
SELECT request_day,
       row_number() OVER (PARTITION BY request_day ORDER BY requests DESC, typed) AS rank,
       typed, requests
FROM (SELECT {sql.utc_date('requested_at')} AS request_day, typed, count(*) AS requests
      FROM requests WHERE typed <> '' GROUP BY ALL)
QUALIFY rank <= 10
"""


def stream_typing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream by visitor, and count the hits in each typing session."""
    model_path = _publish_live_model(spark, data_dir)
    output_path = create_scratch_folder(spark)
    replay(
        dataset.read_requests(spark, data_dir),
        F.unix_micros("logged_at"),
        lambda requests: monitoring.track_typing_sessions(
            requests, model_path, output_path
        ),
    )
    return (
        monitoring.open_typing_sessions_table(spark, output_path)
        .read()
        .drop("last_request_id")
    )


STREAM_TYPING_SESSIONS_SQL = f"""
WITH {sql.REQUESTS},
gaps AS (
    SELECT *, typed {sql.IS_STORED} AS hit,
           requested_at > lag(requested_at) OVER visit + INTERVAL 5 MINUTE AS after_pause
    FROM requests WHERE visitor_id IS NOT NULL AND {_ON_TIME}
    WINDOW visit AS (PARTITION BY visitor_id ORDER BY requested_at, request_id)),
numbered AS (
    SELECT *, count(*) FILTER (after_pause)
              OVER (PARTITION BY visitor_id ORDER BY requested_at, request_id) AS session
    FROM gaps)
SELECT visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS requests, count(*) FILTER (hit) AS hits,
       last(term ORDER BY requested_at, request_id) AS last_term
FROM numbered GROUP BY visitor_id, session
"""
