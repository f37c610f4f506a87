"""A lookup reads only the buckets of its prefixes, and a load writes only its own cells."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from phrasecast.jobs import modeling, serving
from phrasecast.operators.suggest import reply_to_requests, suggest_batch
from phrasecast.plans import streams
from phrasecast.scaling.sizes import SMALL_INPUT_SETTING
from phrasecast.sources import batch_tables, schemas
from phrasecast.sources.buckets import BUCKET_ROWS_SETTING
from phrasecast.sources.models import (
    open_cell_history_table,
    open_cell_table,
    open_model,
    read_cells,
    read_model,
    write_model,
)
from phrasecast.sources.tables import UnknownLayout, read_table
from phrasecast.streaming import answers, models, monitoring
from phrasecast.streaming.batches import read_input_stream
from phrasecast.streaming.replay import append_input_files
from tests.support import (
    timestamp_at,
    make_df,
    sort_rows,
    physical_plan,
    collect_sorted,
    write_table,
    write_text_files,
)

N_PREFIXES, N_BUCKETS = 8000, 32


@pytest.fixture(autouse=True)
def small_buckets(configure):
    no_guessed_broadcasts = {"spark.sql.autoBroadcastJoinThreshold": -1}
    configure(
        {SMALL_INPUT_SETTING: 0, BUCKET_ROWS_SETTING: 500, **no_guessed_broadcasts}
    )


def make_cells(prefixes):
    return [
        (prefix, *word, timestamp_at())
        for prefix in prefixes
        for word in [("x", 0.75), ("y", 0.25)]
    ]


@pytest.fixture
def model(spark, tmp_path):
    cells = make_cells(f"p{number}" for number in range(N_PREFIXES))
    write_model(make_df(spark, schemas.MODEL_CELLS, cells), str(tmp_path / "model"))
    return str(tmp_path / "model")


@pytest.fixture
def batch(spark):
    """A thousand prefixes that lie in the buckets 0 to 4."""
    prefixes = spark.range(N_PREFIXES).select(
        F.concat(F.lit("p"), "id").alias("prefix")
    )
    chosen = prefixes.filter(F.pmod(F.xxhash64("prefix"), F.lit(N_BUCKETS)) < 5).take(
        1000
    )
    assert len(chosen) == 1000
    return [row.prefix for row in chosen]


def make_prefix_df(spark, prefixes):
    return make_df(spark, "prefix STRING", [(prefix,) for prefix in prefixes])


def bucket_of(path):
    return int(re.search(rf"bucket_of_{N_BUCKETS}=(\d+)", str(path))[1])


def corrupt_other_buckets(folder):
    """Deliberately corrupt all buckets but the batch's, so that reading one fails."""
    others = [
        path
        for path in Path(folder).rglob("bucket_of_*/*.parquet")
        if bucket_of(path) >= 5
    ]
    assert len(others) >= N_BUCKETS - 5
    for path in others:
        path.write_bytes(b"ruined")


def get_file_sizes(folder):
    return {
        path: path.stat().st_size for path in Path(folder).rglob("*") if path.is_file()
    }


def test_a_batch_of_prefixes_reads_only_their_buckets_and_shuffles_no_cell(
    spark, model, batch
):
    found = read_model(spark, model, make_prefix_df(spark, batch * 2))
    assert set(map(bucket_of, found.inputFiles())) == {0, 1, 2, 3, 4}
    model_side, _, key_side = physical_plan(found).partition("FileScan parquet [prefix")
    assert "BroadcastHashJoin" in model_side and "Exchange" not in model_side
    assert "BroadcastExchange" in key_side
    assert collect_sorted(found) == sort_rows(make_cells(batch))


def test_one_term_reads_one_bucket(spark, model, batch):
    corrupt_other_buckets(model)
    opened = read_cells(spark, model, make_prefix_df(spark, ["unknown"])).inputFiles()
    assert len(set(map(bucket_of, opened))) == 1
    found = serving.look_up_term(spark, model, f" {batch[0].upper()}")
    assert collect_sorted(found) == [("x", 0.75, 1), ("y", 0.25, 2)]
    assert collect_sorted(read_model(spark, model, make_prefix_df(spark, []))) == []
    with pytest.raises(ValueError, match="term is required"):
        serving.reply_to_term(spark, model, None)


def test_finding_the_bucket_of_a_term_takes_no_job(spark, model, configure):
    configure({SMALL_INPUT_SETTING: 1 << 20})
    read_model(spark, model)  # the first reader of a version learns its columns
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    before = scheduler.numTotalJobs()
    found = serving.look_up_term(spark, model, "P7 ")
    assert scheduler.numTotalJobs() == before
    assert len(
        set(map(bucket_of, found.inputFiles()))
    ) == 1 and "Join" not in physical_plan(found)
    assert collect_sorted(found) == [("x", 0.75, 1), ("y", 0.25, 2)]


def test_request_jobs_and_streams_open_no_other_bucket(spark, tmp_path, model, batch):
    corrupt_other_buckets(model)
    log = [
        (number, 1, timestamp_at(), timestamp_at(), term, None)
        for number, term in enumerate(batch)
    ]
    write_table(tmp_path / "log" / "1.parquet", schemas.TERM_REQUESTS, log)
    stream = read_input_stream(spark, str(tmp_path / "log"), schemas.TERM_REQUESTS)

    def run(job):
        job(stream, model, str(tmp_path / job.__name__)).awaitTermination()
        return str(tmp_path / job.__name__)

    for job in (answers.answer_stream, answers.answer_stream_as_logged):
        assert (
            answers.open_answers_table(spark, run(job))
            .read()
            .filter("status = 'hit'")
            .count()
            == 2000
        )
    assert (
        monitoring.read_hit_rates(spark, run(monitoring.monitor_hit_rates)).first().hits
        == 1000
    )
    sessions = monitoring.open_typing_sessions_table(
        spark, run(monitoring.track_typing_sessions)
    )
    assert sessions.read().first().hits == 1000
    serving.answer_requests(
        spark, model, str(tmp_path / "log"), str(tmp_path / "replies")
    )
    assert (
        read_table(spark, str(tmp_path / "replies")).filter("reply != '[]'").count()
        == 1000
    )


def test_a_refresh_reads_only_the_sums_of_its_own_prefixes(spark, tmp_path, batch):
    inbox = str(tmp_path / "inbox")
    output = str(tmp_path / "output")

    def arrive(lines):
        append_input_files(
            make_df(spark, schemas.COUNT_LINES, [(1, 1, line) for line in lines]), inbox
        )
        stream = read_input_stream(spark, inbox, schemas.COUNT_LINES)
        models.keep_model_current(stream, output, top_n=1).awaitTermination()

    arrive(f"p{number} {word}\t3" for number in range(N_PREFIXES) for word in "xy")
    corrupt_other_buckets(f"{output}/sums")
    arrive(f"{prefix} y\t6" for prefix in batch)
    words = Counter(
        collect_sorted(read_model(spark, output).select("word", "probability"))
    )
    assert words == {("x", 0.5): N_PREFIXES - 1000, ("y", 0.75): 1000}


@pytest.mark.parametrize("answer", [suggest_batch, reply_to_requests])
def test_prefixes_that_nobody_asks_for_are_neither_ranked_nor_rendered(
    spark, model, answer
):
    unread = F.when(F.col("prefix") == "p1", F.col("word")).otherwise(
        F.raise_error(F.lit("read"))
    )
    requests = make_df(spark, "request_id BIGINT, term STRING", [(1, "P1")])
    assert answer(
        read_model(spark, model).withColumn("word", unread), requests
    ).collect()


def test_a_hot_prefix_is_written_by_several_tasks(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    cells = [("the", f"w{number}", 0.001, timestamp_at()) for number in range(4000)]
    write_model(make_df(spark, schemas.MODEL_CELLS, cells), str(tmp_path))
    assert (
        max(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        < 1500
    )
    assert collect_sorted(read_table(spark, str(tmp_path))) == sort_rows(cells)
    also_empty_buckets = make_prefix_df(spark, [*"abcdefg", "the"])
    assert read_model(spark, str(tmp_path), also_empty_buckets).count() == 4000


def test_a_load_writes_its_own_cells_and_reads_only_their_buckets(
    spark, tmp_path, model, batch
):
    def load(name, prefixes):
        lines = "".join(f"{prefix} y\t9\n{prefix} {name}\t3\n" for prefix in prefixes)
        before = get_file_sizes(model)
        modeling.load_into_model(
            spark, write_text_files(tmp_path / name, a=lines), model
        )
        assert before.items() <= get_file_sizes(model).items()
        added = [
            path
            for path in get_file_sizes(model).keys() - before
            if path.suffix == ".parquet"
        ]
        return sum(pq.read_metadata(path).num_rows for path in added)

    cells_and_their_actions = 2 * 2
    assert load("v", batch[:3]) == 3 * cells_and_their_actions
    assert read_model(spark, model).count() == 2 * N_PREFIXES + 3
    corrupt_other_buckets(model)
    assert load("w", batch) == 1000 * cells_and_their_actions
    actions = Counter(
        collect_sorted(read_table(spark, model, modeling.ACTIONS).drop("prefix"))
    )
    assert actions == {("y", "replaced"): 1000, ("w", "inserted"): 1000}
    assert collect_sorted(
        read_model(spark, model, make_prefix_df(spark, batch[:1])).drop("prefix")
    ) == [
        ("v", 0.25, timestamp_at(seconds=1)),
        ("w", 0.25, timestamp_at(seconds=2)),
        ("x", 0.75, timestamp_at()),
        ("y", 0.75, timestamp_at(seconds=2)),
    ]


def test_neither_a_first_load_nor_one_after_an_empty_load_scans(
    spark, tmp_path, model, batch
):
    corrupt_other_buckets(model)
    for number, lines in enumerate(
        ["", f"{batch[0]} v\t3\n", "", f"{batch[0]} w\t3\n"]
    ):
        modeling.load_into_model(
            spark, write_text_files(tmp_path / f"load{number}", a=lines), model
        )
    found = read_model(spark, model, make_prefix_df(spark, batch[:1])).select(
        "word", "written_at"
    )
    assert dict(collect_sorted(found)) == {
        "v": timestamp_at(seconds=1),
        "w": timestamp_at(seconds=2),
        "x": timestamp_at(),
        "y": timestamp_at(),
    }


def test_loads_count_as_versions_and_a_stopped_one_leaves_no_trace(
    spark, tmp_path, monkeypatch
):
    model = str(tmp_path / "model")
    counts = write_text_files(tmp_path / "counts", a="a z\t3\n")

    def state():
        stored = open_model(spark, model)
        return stored.version, [
            word for (word,) in collect_sorted(stored.live.select("word"))
        ]

    def write_and_stop(rows, folder, sort_by):
        batch_tables.write_parquet(rows, folder)
        raise KeyboardInterrupt

    write_model(make_df(spark, schemas.MODEL_CELLS, make_cells("a")), model)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(batch_tables, "write_buckets", write_and_stop)
        modeling.load_into_model(spark, counts, model)
    assert state() == (1, ["x", "y"])
    modeling.load_into_model(spark, counts, model)
    assert state() == (2, ["x", "y", "z"])
    with pytest.raises(UnknownLayout, match="read_model"):
        read_table(spark, model)
    write_model(make_df(spark, schemas.MODEL_CELLS, []), model)
    assert state() == (3, [])


def test_a_streams_table_takes_no_load_in_place(spark, tmp_path):
    open_cell_table(spark, str(tmp_path / "kept")).append(
        0, make_df(spark, schemas.MODEL_CELLS, [])
    )
    with pytest.raises(UnknownLayout, match="another output"):
        modeling.load_into_model(
            spark, write_text_files(tmp_path / "c", a=""), str(tmp_path / "kept")
        )


def test_a_history_keeps_its_versions_through_compaction(spark, tmp_path, configure):
    configure({SMALL_INPUT_SETTING: 1 << 20})
    versions = [("a", "x", 1 / day, timestamp_at(days=day)) for day in range(1, 10)]
    history = open_cell_history_table(spark, str(tmp_path))
    for number, version in enumerate(versions):
        history.append(number, make_df(spark, schemas.MODEL_CELLS, [version]))
    stored = open_model(spark, str(tmp_path))
    assert any("compacted" in path for path in stored.cells.inputFiles())
    assert (collect_sorted(stored.cells), collect_sorted(stored.live)) == (
        versions,
        versions[-1:],
    )


def test_reloading_writes_each_load_once(spark, tmp_path, configure, monkeypatch):
    configure({SMALL_INPUT_SETTING: 1 << 20})
    cells = [(f"p{day}", "x", 1.0, timestamp_at(days=day)) for day in range(-1, 2)]
    log = [
        (day, 1, timestamp_at(), timestamp_at(days=day), "p0", None) for day in range(2)
    ]
    write_table(tmp_path / "model_cells.parquet", schemas.MODEL_CELLS, cells)
    write_table(tmp_path / "term_requests.parquet", schemas.TERM_REQUESTS, log)
    written, write = [], batch_tables.write_buckets

    def record(rows, folder, sort_by):
        written.append(collect_sorted(rows.drop("batch")))
        write(rows, folder, sort_by)

    monkeypatch.setattr(batch_tables, "write_buckets", record)
    streams.suggest_stream_reloading(
        spark, str(tmp_path), timestamp_at(days=1) - timestamp_at()
    )
    assert written == [cells[:2], cells[2:]]
