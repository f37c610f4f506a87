"""All texts here are synthetic test data, and most are deliberately degenerate."""

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from phrasecast.llm import queries, suffix_arrays
from phrasecast.llm.periodic_runs import find_runs, longest_run
from phrasecast.llm.suffix_arrays import SuffixArray, find_maximal_repetitions
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    prose,
    random_strings,
    write_dataset,
)
from tests.support import physical_plan

_REPEATED_UNITS = st.tuples(st.lists(st.integers(2, 4), max_size=4), st.integers(1, 6))
TOKENS = st.lists(_REPEATED_UNITS, max_size=6).map(
    lambda units: [0, *(token for unit, copies in units for token in unit * copies), 1]
)


def collect_runs_and_remainder(spark, texts, *limits):
    rows = collect_by_doc_id(
        find_runs(make_documents_df(spark, texts), *limits), "runs", "collapsed"
    )
    return [
        ([tuple(run.values()) for run in runs], collapsed) for runs, collapsed in rows
    ]


def fibonacci_words(n_words):
    previous, current = "a", "ab"
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current[:n_words])


@given(TOKENS)
@settings(deadline=None, database=None)
def test_suffix_array_and_branching_squares_match_definitions(tokens):
    def lcp_length(i, j):
        return len(os.path.commonprefix([tokens[i:], tokens[j:]]))

    suffix_array = SuffixArray.of(np.array(tokens))
    positions = range(len(tokens))
    suffixes = sorted(positions, key=lambda i: tokens[i:])
    assert suffix_array.suffixes.tolist() == suffixes
    assert suffix_array.ranks[suffixes].tolist() == list(positions)
    assert suffix_array.lcp.tolist() == [0, *map(lcp_length, suffixes, suffixes[1:]), 0]
    squares = [
        (2 * j - i, j - i)
        for j in positions
        for i in range(j)
        if lcp_length(i, j) == j - i
    ]
    assert sorted(
        x for batch in suffix_array.branching_squares() for x in zip(*batch)
    ) == sorted(squares)


@pytest.mark.parametrize("at_once", [1, 7, 1 << 19])
def test_repetitions_are_independent_of_batch_size(monkeypatch, at_once):
    monkeypatch.setattr(suffix_arrays, "_TESTS_AT_ONCE", at_once)
    for text in [
        fibonacci_words(150),
        *random_strings(1, ["a ", "b ", "a b ", "a a c " * 3], 40, 20),
    ]:
        starts, ends, periods = find_maximal_repetitions(
            np.array([0, *map(ord, text.split()), 1])
        )
        expected, _ = brute_force.periodic_runs(text, 2, 2)
        assert [*zip(starts - 1, ends - starts, periods)] == expected


@pytest.mark.parametrize("limits", [(6, 4), (0, 2), (12, 3)])
def test_runs_and_collapsed_texts_match_brute_force(spark, limits):
    fragments = [
        "a ",
        "b\n",
        "A ",
        "a\xa0a ",
        "a b " * 4,
        "a " * 6,
        "a a a a a a b " * 4,
    ]
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        fibonacci_words(400),
        *random_strings(2, fragments, 300, 12),
    ]
    expected = [brute_force.periodic_runs(text, *limits) for text in texts]
    assert collect_runs_and_remainder(spark, texts, *limits) == expected


def test_runs_do_not_cross_document_boundaries(spark):
    assert (
        collect_runs_and_remainder(spark, ["no " * 5] * 40)
        == [([], "no no no no no")] * 40
    )


def test_detects_very_long_runs_and_periods_in_full(spark):
    passage = [f"w{n}" for n in random.Random(0).sample(range(10**6), 30_000)]
    texts = [
        "ha " * 400_000 + "! ha ho",
        " ".join(["start", *passage * 4, *passage[:7], "end"]),
    ]
    assert collect_runs_and_remainder(spark, texts) == [
        ([(0, 400_000, 1)], "ha ! ha ho"),
        ([(1, 120_007, 30_000)], " ".join(["start", *passage, "end"])),
    ]


def test_longest_run_breaks_ties_by_earliest_start(spark):
    texts = ["x " * 6 + "a b " * 4 + "y " * 8, "none", None]
    runs_df = find_runs(make_documents_df(spark, texts)).withColumn(
        "longest", longest_run("runs")
    )
    assert collect_by_doc_id(runs_df, "longest") == [
        {"start": 6, "length": 8, "period": 2},
        None,
        None,
    ]


def test_find_runs_evaluates_udf_once_without_shuffle(spark):
    plan = physical_plan(
        find_runs(make_documents_df(spark, ["a"])).filter("size(runs) > 0")
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_query_collapses_repetitions_and_preserves_prose(spark, tmp_path):
    data_dir = write_dataset(tmp_path, [prose(1), "and so " + "on and " * 9 + "off"])
    actual = collect_by_doc_id(
        queries.collapsed_documents(spark, data_dir), "collapsed"
    )
    assert actual == [" ".join(prose(1).split()), "and so on and off"]


def test_rejects_min_copies_below_two(spark):
    with pytest.raises(ValueError, match="min_copies"):
        find_runs(make_documents_df(spark, []), min_copies=1)
