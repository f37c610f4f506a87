"""Tests for streaming jobs, with a restart for each delivery and a forced replay of each batch."""

from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from phrasecast.plans import streams
from phrasecast.sources import schemas
from phrasecast.sources.batch_tables import BatchTable
from phrasecast.sources.models import read_model, write_model
from phrasecast.streaming import answers, corpus, models, monitoring
from phrasecast.streaming.batches import read_input_stream, drop_consecutive_duplicates
from phrasecast.streaming.replay import await_available_data, append_input_files
from tests.support import (
    assert_same_rows,
    timestamp_at,
    make_df,
    physical_plan,
    collect_sorted,
    write_table,
)

CELLS_SCHEMA = "prefix STRING, word STRING, probability DOUBLE"


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def model_of_a(spark, tmp_path):
    write_model(
        make_df(spark, CELLS_SCHEMA, [("a", "x", 1.0)]), str(tmp_path / "model")
    )
    return str(tmp_path / "model")


@pytest.fixture
def inbox(tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": 2})
    (tmp_path / "inbox").mkdir()
    return str(tmp_path / "inbox")


@pytest.fixture
def feed(spark, inbox, monkeypatch):
    """Return a function that sends rows to a job, fails it after its first write and restarts it."""
    original_append = BatchTable.append

    def append_and_crash(table, batch, rows):
        original_append(table, batch, rows)
        raise OSError("lost the cluster")

    def run_with_restart(start_job, schema, rows):
        append_input_files(make_df(spark, schema, rows).coalesce(1), inbox)
        stream = read_input_stream(spark, inbox, schema)
        with monkeypatch.context() as patched:
            patched.setattr(BatchTable, "append", append_and_crash)
            with pytest.raises(StreamingQueryException, match="lost the cluster"):
                start_job(stream).awaitTermination()
        start_job(stream).awaitTermination()

    return run_with_restart


def make_request(request_id, term, minutes=0.0, delay=0.0, visitor=1):
    return (
        request_id,
        visitor,
        timestamp_at(minutes=minutes),
        timestamp_at(minutes=minutes + delay),
        term,
        None,
    )


def test_consecutive_duplicates_are_dropped_before_shuffle(spark):
    duplicates_df = spark.range(30_000, numPartitions=2).selectExpr(
        "greatest(id, 29990) AS key"
    )
    deduplicated_rows = collect_sorted(
        drop_consecutive_duplicates(duplicates_df, ["key"])
    )
    assert len(deduplicated_rows) < 20
    assert set(deduplicated_rows) == set(collect_sorted(duplicates_df))


def test_answers_are_written_exactly_once_per_delivery(spark, tmp_path, feed, output):
    model_path = str(tmp_path / "model")
    write_model(make_df(spark, CELLS_SCHEMA, [("a", "x", 1.0)]), model_path)
    for rows in (
        [make_request(1, "A"), make_request(2, None)],
        [make_request(1, "A"), make_request(3, "b")],
    ):
        feed(
            lambda s: answers.answer_stream(s, model_path, output),
            schemas.TERM_REQUESTS,
            rows,
        )
    answers_df = (
        answers.open_answers_table(spark, output)
        .read()
        .select("request_id", "status", "label")
    )
    assert collect_sorted(answers_df) == [(1, "hit", "x")] * 2 + [
        (2, "error", None),
        (3, "miss", None),
    ]


def test_running_query_reloads_each_new_model_version(spark, tmp_path, inbox, output):
    model_path = str(tmp_path / "model")
    stream = read_input_stream(spark, inbox, schemas.TERM_REQUESTS)
    query = answers.answer_stream(stream, model_path, output, every="50 milliseconds")
    try:
        for request_id, word in enumerate(["old", "new"]):
            write_model(make_df(spark, CELLS_SCHEMA, [("a", word, 1.0)]), model_path)
            append_input_files(
                make_df(spark, schemas.TERM_REQUESTS, [make_request(request_id, "a")]),
                inbox,
            )
            await_available_data(query)
    finally:
        query.stop()
    answers_df = (
        answers.open_answers_table(spark, output)
        .read()
        .select("request_id", "label", "model_version")
    )
    assert collect_sorted(answers_df) == [(0, "old", 1), (1, "new", 2)]


def test_redelivered_line_is_deduplicated_regardless_of_lateness(spark, feed, output):
    def start_job(stream):
        return corpus.keep_phrase_counts(stream, output)

    duplicate_line = (1, 0, None, None, timestamp_at(), "a b")
    feed(
        start_job,
        schemas.CORPUS_LINES,
        [
            duplicate_line,
            duplicate_line,
            (2, 0, None, None, timestamp_at(days=900), "a"),
        ],
    )
    assert collect_sorted(corpus.open_phrase_counts_table(spark, output).read()) == [
        ("a", 2),
        ("a b", 1),
        ("b", 1),
    ]
    feed(
        start_job,
        schemas.CORPUS_LINES,
        [duplicate_line, (1, 4, None, None, timestamp_at(), "a b")],
    )
    assert collect_sorted(corpus.open_phrase_counts_table(spark, output).read()) == [
        ("a", 3),
        ("a b", 2),
        ("b", 2),
    ]


def test_late_and_undated_lines_are_routed_to_rejected_table(spark, feed, output):
    on_time = (1, 0, None, timestamp_at(hours=23), timestamp_at(hours=47), "Hi,")
    late = (2, 0, None, timestamp_at(), timestamp_at(hours=24.001), "late")
    undated = (3, 0, None, None, timestamp_at(), "undated")
    for rows in ([on_time, late], [on_time, undated]):
        feed(
            lambda s: corpus.keep_daily_word_counts(s, output),
            schemas.CORPUS_LINES,
            rows,
        )
    assert collect_sorted(
        corpus.open_daily_word_counts_table(spark, output).read()
    ) == [(date(2025, 3, 3), "Hi,", 2)]
    rejected_df = corpus.open_rejected_lines_table(spark, output).read()
    assert collect_sorted(rejected_df) == [(*late, "late"), (*undated, "undated")]


def test_small_counts_accumulate_across_batches_and_update_top_n(spark, feed, output):
    def process_batch(*lines):
        rows = [(1, line_number, line) for line_number, line in enumerate(lines)]
        feed(
            lambda s: models.keep_model_current(s, output, top_n=1),
            schemas.COUNT_LINES,
            rows,
        )
        return read_model(spark, output).select(
            "prefix", "word", "cnt", "probability", "rank"
        )

    unchanged_row = ("b", "z", 9, 1.0, 1)
    initial_model_df = process_batch("a x\t3", "a y\t2", "b z\t9", "bad")
    assert_same_rows(initial_model_df, [("a", "x", 3, 1.0, 1), unchanged_row])
    assert_same_rows(process_batch("a y\t2"), [("a", "y", 4, 4 / 7, 1), unchanged_row])
    assert collect_sorted(
        models.open_quarantined_lines_table(spark, output).read()
    ) == [(1, 3, "bad", "no_count")]


def test_upsert_does_not_overwrite_newer_cell_with_older(spark, feed, output):
    newer = ("a", "x", 0.2, timestamp_at(days=2))
    older = ("a", "x", 0.9, timestamp_at())
    late_insert = ("a", "y", 0.1, timestamp_at())
    for rows in ([newer, newer], [older, late_insert]):
        feed(
            lambda stream: models.mirror_cells(stream, output),
            schemas.MODEL_CELLS,
            rows,
        )
    assert collect_sorted(models.open_mirrored_cells_table(spark, output).read()) == [
        newer,
        late_insert,
    ]


def test_request_is_counted_in_four_sliding_windows_unless_late(
    spark, feed, model_of_a, output
):
    def start_job(stream):
        return monitoring.monitor_hit_rates(stream, model_of_a, output)

    late_request = make_request(4, "a", delay=60.01)
    feed(
        start_job,
        schemas.TERM_REQUESTS,
        [make_request(1, " A"), make_request(2, None, minutes=15)],
    )
    feed(
        start_job,
        schemas.TERM_REQUESTS,
        [make_request(1, " A"), make_request(3, "b", delay=60), late_request],
    )
    shared_windows = [
        (timestamp_at(minutes=start), 1, 1, 1, 1 / 3) for start in (-30, -15, 0)
    ]
    expected = [
        (timestamp_at(minutes=-45), 1, 1, 0, 0.5),
        *shared_windows,
        (timestamp_at(minutes=15), 0, 0, 1, 0.0),
    ]
    assert_same_rows(monitoring.read_hit_rates(spark, output), expected)
    assert collect_sorted(
        monitoring.open_late_requests_table(spark, output).read()
    ) == [late_request]


def test_running_monitor_reloads_new_model_version(spark, inbox, model_of_a, output):
    stream = read_input_stream(spark, inbox, schemas.TERM_REQUESTS)
    query = monitoring.monitor_hit_rates(
        stream, model_of_a, output, every="100 milliseconds"
    )
    try:
        append_input_files(
            make_df(spark, schemas.TERM_REQUESTS, [make_request(1, "b")]), inbox
        )
        await_available_data(query)
        write_model(make_df(spark, CELLS_SCHEMA, [("b", "y", 1.0)]), model_of_a)
        append_input_files(
            make_df(spark, schemas.TERM_REQUESTS, [make_request(2, "b")]), inbox
        )
        await_available_data(query)
    finally:
        query.stop()
    hit_rates_df = monitoring.read_hit_rates(spark, output)
    assert collect_sorted(hit_rates_df.select("hits", "misses")) == [(1, 1)] * 4


def test_late_requests_update_top_terms_for_their_event_date(spark, feed, output):
    def process_batch(*rows):
        feed(
            lambda s: monitoring.keep_top_terms(s, output, k=1),
            schemas.TERM_REQUESTS,
            rows,
        )
        return collect_sorted(
            monitoring.open_daily_top_terms_table(spark, output).read()
        )

    monday = date(2025, 3, 3)
    tuesday_row = (date(2025, 3, 4), 1, "c", 1)
    first_batch = [
        make_request(1, "a"),
        make_request(2, "b"),
        make_request(3, "c", minutes=1440),
        make_request(4, " "),
    ]
    assert process_batch(*first_batch) == [(monday, 1, "a", 1), tuesday_row]
    assert process_batch(first_batch[0], make_request(5, "B", delay=99999)) == [
        (monday, 1, "b", 2),
        tuesday_row,
    ]


def test_delayed_request_merges_two_open_sessions(spark, feed, model_of_a, output):
    def start_job(stream):
        return monitoring.track_typing_sessions(stream, model_of_a, output)

    def process_batch(*rows):
        feed(start_job, schemas.TERM_REQUESTS, rows)
        return collect_sorted(
            monitoring.open_typing_sessions_table(spark, output)
            .read()
            .drop("last_request_id")
        )

    minute_10 = timestamp_at(minutes=10)
    assert process_batch(make_request(1, "a"), make_request(2, None, minutes=10)) == [
        (1, timestamp_at(), timestamp_at(), 1, 1, "a"),
        (1, minute_10, minute_10, 1, 0, None),
    ]
    assert process_batch(
        make_request(3, "a", minutes=5, delay=60), make_request(4, "b", minutes=600)
    ) == [
        (1, timestamp_at(), minute_10, 3, 2, None),
        (1, timestamp_at(hours=10), timestamp_at(hours=10), 1, 0, "b"),
    ]
    assert process_batch(make_request(5, "c", minutes=15)) == [
        (1, timestamp_at(), timestamp_at(minutes=15), 4, 2, "c"),
        (1, timestamp_at(hours=10), timestamp_at(hours=10), 1, 0, "b"),
    ]


def test_out_of_order_batches_do_not_lose_requests(spark, tmp_path, inbox):
    requests = [
        make_request(n, "a", minutes=4 * n, delay=61 * (n % 50 == 49))
        for n in range(600)
    ]
    model_path, rates_path, sessions_path = (
        str(tmp_path / name) for name in ("model", "rates", "sessions")
    )
    write_model(make_df(spark, CELLS_SCHEMA, []), model_path)
    stream = read_input_stream(spark, inbox, schemas.TERM_REQUESTS)
    for batch_index in range(3):
        append_input_files(
            make_df(
                spark, schemas.TERM_REQUESTS, requests[batch_index::3] + requests[:9]
            ),
            inbox,
        )
        monitoring.monitor_hit_rates(stream, model_path, rates_path).awaitTermination()
        monitoring.track_typing_sessions(
            stream, model_path, sessions_path
        ).awaitTermination()
    assert (
        sum(
            row.misses for row in monitoring.read_hit_rates(spark, rates_path).collect()
        )
        == 4 * 588
    )
    assert monitoring.open_late_requests_table(spark, rates_path).read().count() == 12
    sessions_df = (
        monitoring.open_typing_sessions_table(spark, sessions_path)
        .read()
        .select("requests")
    )
    assert collect_sorted(sessions_df) == [(49,)] * 12


def test_model_reloading_is_point_in_time_correct(spark, tmp_path):
    cells = [("a", "x", 1 / day, timestamp_at(days=day - 0.5)) for day in (1, 2, 4)]
    write_table(tmp_path / "model_cells.parquet", schemas.MODEL_CELLS, cells)
    requests = [make_request(day, "a", minutes=1440 * day + 1) for day in range(4)]
    write_table(tmp_path / "term_requests.parquet", schemas.TERM_REQUESTS, requests)
    result_df = streams.suggest_stream_reloading(
        spark, str(tmp_path), timedelta(days=1)
    )
    actual = collect_sorted(
        result_df.select("request_id", "probability", "model_version")
    )
    assert actual == [(0, None, 1), (1, 1.0, 2), (2, 0.5, 3), (3, 0.5, 4)]


def test_model_reloading_applies_each_closely_spaced_load(spark, tmp_path):
    loads = [("x", 0.5, 1), ("y", 0.25, 2), ("x", 0.125, 3)]
    cells = [
        ("a", word, probability, timestamp_at(minutes=minute))
        for word, probability, minute in loads
    ]
    write_table(tmp_path / "model_cells.parquet", schemas.MODEL_CELLS, cells)
    requests = [make_request(minute, "a", minutes=minute) for minute in range(4)]
    write_table(tmp_path / "term_requests.parquet", schemas.TERM_REQUESTS, requests)
    result_df = streams.suggest_stream_reloading(spark, str(tmp_path))
    assert collect_sorted(result_df.select("request_id", "rank", "label")) == [
        (0, None, None),
        (1, 1, "x"),
        (2, 1, "x"),
        (2, 2, "y"),
        (3, 1, "y"),
        (3, 2, "x"),
    ]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("job", ["answers", "hit_rates", "sessions", "refresh"])
def test_batch_prefix_filter_is_pushed_down_to_scan(
    spark, tmp_path, inbox, output, monkeypatch, job
):
    model_path = str(tmp_path / "model")
    plans = []
    original_write = DataFrameWriter.parquet
    write_model(
        make_df(spark, CELLS_SCHEMA, [("a", "x", 1.0), ("b", "y", 1.0)]), model_path
    )
    start_job = {
        "answers": lambda s: answers.answer_stream(s, model_path, output),
        "hit_rates": lambda s: monitoring.monitor_hit_rates(s, model_path, output),
        "sessions": lambda s: monitoring.track_typing_sessions(s, model_path, output),
        "refresh": lambda s: models.keep_model_current(s, output),
    }[job]
    schema = schemas.TERM_REQUESTS
    row = make_request(1, "A")
    if job == "refresh":
        schema = schemas.COUNT_LINES
        row = (1, 1, "a x\t3")

    def capture_plan_and_write(writer, path):
        plans.append(physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    append_input_files(make_df(spark, schema, [row]), inbox)
    start_job(read_input_stream(spark, inbox, schema)).awaitTermination()
    assert "EqualTo(prefix,a)" in next(
        plan for plan in plans if "FileScan parquet [prefix" in plan
    )
