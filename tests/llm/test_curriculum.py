import random
from collections import Counter

import numpy as np
import pytest

from phrasecast.llm import queries
from phrasecast.llm.curriculum import (
    assign_schedules_by_source,
    assign_schedules_round_robin,
    mix_sources,
)
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, write_dataset
from tests.support import make_df, physical_plan, collect_sorted, write_table

DOCUMENTS_SCHEMA = "doc_id BIGINT, text STRING, source STRING"


def make_corpus(doc_counts):
    rng = random.Random(8)
    sources = [
        source for source, n_documents in doc_counts.items() for _ in range(n_documents)
    ]
    return [
        (i, "word " * rng.randint(1, 9), source) for i, source in enumerate(sources)
    ]


def test_targets_are_redistributed_until_none_exceeds_its_cap(spark, tmp_path):
    rows = make_corpus(
        {"hot": 900, "B": 40, "é": 350, "😀": 3, "\uffff": 300, None: 60, "": 99}
    )
    rows += [(-1 - i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS[:-1])] + [
        (-99, None, "void")
    ]
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    doc_info = {
        i: (source, len(brute_force.split_words(text))) for i, text, source in rows
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for source, size in doc_info.values():
        source_sizes[source] += size
    targets = brute_force.mix_targets(source_sizes)

    actual = collect_sorted(queries.source_mix(spark, str(tmp_path)))
    assert len(actual) == len(rows)
    for doc_id, size, source_size, target, sampled_size, *_ in actual:
        source = doc_info[doc_id][0]
        assert (size, source_size) == (doc_info[doc_id][1], source_sizes[source])
        assert target == pytest.approx(targets[source])
        assert sampled_size in (0, size, 2 * size)
        sampled_sizes[source] += sampled_size
    assert all(
        abs(sampled_sizes[source] - target) <= 4.5 for source, target in targets.items()
    )


def test_report_preserves_duplicate_rows_including_empty_documents(spark, tmp_path):
    rows = [(1, "a b", "s"), (2, "", "s"), (None, None, None)] * 2
    write_table(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    result_df = queries.source_mix(spark, str(tmp_path)).select("doc_id", "taken")
    assert collect_sorted(result_df) == [
        (1, 2),
        (1, 4),
        (2, 0),
        (2, 0),
        (None, 0),
        (None, 0),
    ]


def test_each_source_follows_its_schedule(spark):
    schedules = {"early": [2, 0], "late": [0, 0, 4], "steady": [1]}
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        make_corpus(dict.fromkeys([*schedules, "unnamed"], 500)),
    )
    mix = mix_sources(docs, assign_schedules_by_source(schedules), budget=1).collect()
    assert [row.position for row in mix] == sorted(row.position for row in mix)
    assert {row.source for row in mix} == set(schedules)

    positions = np.linspace(0, 1, 2001)
    for source, weights in schedules.items():
        cumulative_weights = np.cumsum(
            np.interp(positions, np.linspace(0, 1, len(weights)), weights)
        )
        source_rows = [row for row in mix if row.source == source]
        for position, expected_fraction in zip(
            positions[::100], cumulative_weights[::100] / cumulative_weights[-1]
        ):
            cumulative_size = sum(
                row.size for row in source_rows if row.position <= position
            )
            assert cumulative_size / source_rows[0].target == pytest.approx(
                expected_fraction, abs=0.005
            )
        assert [row.epoch for row in source_rows] == sorted(
            row.epoch for row in source_rows
        )


def test_order_depends_on_seed_but_not_on_partitioning(spark, configure):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*make_corpus({"a": 90, "b": 30}), (-1, EDGE_CASE_TEXTS[-1], "c")],
    )

    def collect_mix(df, seed=0):
        return (
            mix_sources(df, assign_schedules_round_robin([1, 3], [2]), seed=seed)
            .drop("text")
            .collect()
        )

    baseline = collect_mix(docs)
    configure({"spark.sql.shuffle.partitions": 3})
    assert collect_mix(docs.repartition(5)) == baseline != collect_mix(docs, seed=1)


def test_plan_has_no_python_udfs_or_whole_source_windows(spark):
    plan = physical_plan(
        mix_sources(
            make_df(spark, DOCUMENTS_SCHEMA, make_corpus({"a": 5})),
            assign_schedules_round_robin([1]),
        )
    )
    assert "Python" not in plan and "Arrow" not in plan
    assert "rangepartitioning(position" in plan
    assert all("slice" in line for line in plan.splitlines() if "Window" in line)


def test_query_runs_range_sort_and_reports_first_row_index(
    spark, tmp_path, written_plans
):
    data_dir = write_dataset(tmp_path, [None, *("word " * n for n in range(1, 40))])
    actual = (
        queries.source_mix(spark, data_dir).select("doc_id", "first_place").collect()
    )
    assert any("rangepartitioning(position" in plan for plan in written_plans)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    ordered_ids = [
        row.doc_id
        for row in mix_sources(
            docs, assign_schedules_round_robin(*queries.SCHEDULES)
        ).collect()
    ]
    assert dict(actual) == {
        n: ordered_ids.index(n) if n in ordered_ids else None for n in range(40)
    }


@pytest.mark.parametrize("weights", [[], [-1], [float("nan")]])
def test_rejects_invalid_schedules(spark, weights):
    with pytest.raises(ValueError, match="schedule"):
        assign_schedules_round_robin(weights)
