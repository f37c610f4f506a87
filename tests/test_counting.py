import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from phrasecast.jobs import counting
from phrasecast.operators.counts import find_inconsistent_counts, merge_counts
from phrasecast.operators.ngrams import count_ngrams, expand_ngrams, text_lines
from phrasecast.sources import catalog, count_files
from phrasecast.sources.counts import read_counts
from phrasecast.sources.text import read_lines
from tests import brute_force
from tests.odd_dataset import EDGE_CASE_LINES
from tests.support import (
    assert_same_rows,
    make_df,
    make_lines_df,
    read_part_files,
    collect_sorted,
    write_text_files,
)

CAT_LINES = ["The cat sat.", "the CAT ran", "", "123 !!!", "Don't stop"]
FOX_TEXT = "Red fox, red hen!\nThe fox ran to town.\n"


def expected_phrase_counts(lines):
    return [
        (" ".join(ngram), cnt) for ngram, cnt in brute_force.count_runs(lines).items()
    ]


def read_output_counts(output_dir):
    pairs = [line.split("\t") for part in read_part_files(output_dir) for line in part]
    return {key: int(cnt) for key, cnt in pairs}


def test_phrases_span_sentence_boundaries_but_not_line_breaks(spark):
    texts_df = make_df(spark, "text STRING", [("\n".join(CAT_LINES),), ("Go. Go! go",)])
    counts = dict(count_ngrams(text_lines(texts_df, "text")).collect())
    assert len(counts) == 18
    assert (counts["the cat"], counts["don t stop"], counts["go go"]) == (2, 1, 2)
    assert "sat the" not in counts


def test_line_of_n_words_yields_5n_minus_10_ngrams(spark):
    lines_df = make_lines_df(spark, ["a b c d e f", "a b c d", "a b", "", None])
    ngrams_per_line_df = expand_ngrams(lines_df, keep=["line"]).groupBy("line").count()
    assert_same_rows(
        ngrams_per_line_df, [("a b c d e f", 20), ("a b c d", 10), ("a b", 3)]
    )


def test_merged_shard_counts_match_full_corpus_counts(spark):
    shard_dfs = [
        count_ngrams(make_lines_df(spark, shard))
        for shard in (EDGE_CASE_LINES, CAT_LINES, EDGE_CASE_LINES)
    ]
    merged_df = merge_counts(*shard_dfs)
    assert_same_rows(merged_df, expected_phrase_counts(EDGE_CASE_LINES * 2 + CAT_LINES))
    assert find_inconsistent_counts(merged_df).isEmpty()


def test_phrase_job_writes_sorted_text_files(spark, tmp_path):
    corpus_dir = write_text_files(tmp_path / "in", a="\r\n".join(CAT_LINES), empty="")
    write_text_files(tmp_path / "in" / "nested", b="one two\rthree")
    counting.count_phrases_in_files(spark, corpus_dir, str(tmp_path / "out"))
    assert read_output_counts(tmp_path / "out") == dict(
        expected_phrase_counts([*CAT_LINES, "one two", "three"])
    )
    assert all(part == sorted(part) for part in read_part_files(tmp_path / "out"))
    assert (tmp_path / "out" / "_SUCCESS").exists()


def test_phrase_job_can_count_lines_without_letters(spark, tmp_path):
    corpus_dir = write_text_files(tmp_path / "in", a="Go\n\n12\n")
    counting.count_phrases_in_files(
        spark, corpus_dir, str(tmp_path / "out"), keep_empty=True
    )
    assert read_output_counts(tmp_path / "out") == {"go": 1, "": 2}


@pytest.mark.parametrize(
    "job",
    [
        counting.count_phrases_in_files,
        counting.count_words_in_files,
        counting.export_top_phrases,
    ],
)
def test_jobs_fail_if_output_exists(spark, tmp_path, job):
    output_dir = write_text_files(tmp_path / "out", precious="kept")
    with pytest.raises(FileExistsError):
        job(spark, write_text_files(tmp_path / "in", a="a\t1"), output_dir)
    assert (tmp_path / "out" / "precious.txt").read_text() == "kept"


@pytest.mark.parametrize(
    "job", [counting.count_phrases_in_files, counting.count_words_in_files]
)
def test_failed_job_writes_no_success_marker(spark, tmp_path, job):
    corpus_dir = write_text_files(tmp_path / "in", a=FOX_TEXT)
    # Add a deliberately corrupt gzip file to make the job fail.
    (tmp_path / "in" / "b.txt.gz").write_bytes(b"not gzip at all")
    with pytest.raises(Py4JJavaError):
        job(spark, corpus_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    "case_sensitive, patterns, expected",
    [
        (True, None, "Red The fox fox, hen! ran red to town."),
        (True, "\\.\n,\n!\nto", "Red The fox fox hen ran red wn"),
        (False, "\\.\n,\n!\n\nto\n", "fox fox hen ran red red the wn"),
        (False, "Red", "fox fox, hen! ran red red the to town."),
        (True, ".", ""),
    ],
)
def test_word_job_folds_case_before_skip_patterns_and_reports_total(
    spark, tmp_path, case_sensitive, patterns, expected
):
    corpus_dir = write_text_files(tmp_path / "in", a=FOX_TEXT)
    skip_files = (
        [write_text_files(tmp_path / name, list=patterns) for name in "xy"]
        if patterns
        else []
    )
    output_dir = tmp_path / "out"
    report = counting.count_words_in_files(
        spark, corpus_dir, str(output_dir), case_sensitive, skip_files
    )
    words = expected.split()
    assert read_output_counts(output_dir) == {word: words.count(word) for word in words}
    assert report.input_words == len(words)


def test_word_job_fails_on_bad_pattern_files(spark, tmp_path):
    corpus_dir = write_text_files(tmp_path / "in", a="")
    output_dir = str(tmp_path / "out")
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        counting.count_words_in_files(
            spark, corpus_dir, output_dir, skip_files=[str(tmp_path / "none")]
        )
    hidden_file = write_text_files(tmp_path / "hidden", _list="a") + "/_list.txt"
    with pytest.raises(FileNotFoundError):
        counting.count_words_in_files(
            spark, corpus_dir, output_dir, skip_files=[hidden_file]
        )
    invalid_regex_dir = write_text_files(tmp_path / "skip", list="(unclosed")
    with pytest.raises(ValueError, match="unclosed"):
        counting.count_words_in_files(
            spark, corpus_dir, output_dir, skip_files=[invalid_regex_dir]
        )
    assert not (tmp_path / "out").exists()


def test_count_files_round_trip_keys_with_special_characters(spark, tmp_path):
    rows = [("", 1), ('"hi"', 2), (" a, b ", 0), ("\\N", 2**35), ("#é\0\u2028\x0b", 5)]
    count_files.write_counts(
        make_df(spark, "phrase STRING, cnt BIGINT", rows), str(tmp_path / "out")
    )
    assert_same_rows(read_counts(spark, str(tmp_path / "out"), strict=True), rows)


@pytest.mark.parametrize(
    "line, fault", [("a b", "no_count"), ("12", "no_count"), ("a\tx", "bad_count")]
)
def test_strict_read_reports_why_line_is_malformed(spark, tmp_path, line, fault):
    counts_dir = write_text_files(tmp_path, counts=f"a b\t3\textra\n{line}\n")
    assert collect_sorted(read_counts(spark, counts_dir)) == [("a b", 3)]
    with pytest.raises(count_files.MalformedCountLine, match=fault):
        read_counts(spark, counts_dir, strict=True)


def test_merge_job_reports_skipped_lines(spark, tmp_path):
    run_dirs = [
        write_text_files(tmp_path / "1", a="a\t1\n\t2\nbad\n"),
        write_text_files(tmp_path / "2", a="a\t4\n\n"),
    ]
    report = counting.merge_count_files(spark, run_dirs, str(tmp_path / "out"))
    assert read_output_counts(tmp_path / "out") == {"a": 5, "": 2}
    assert report == counting.MergeReport(merged_lines=3, skipped_lines=2)


def test_top_phrases_are_exported_to_single_file_in_rank_order(spark, tmp_path):
    counts_dir = write_text_files(
        tmp_path / "it's here", a="b\t2\nc\t1\n\t3\nbad\n", b="c\t1\na\t2\nz\t9\n"
    )
    counting.export_top_phrases(spark, counts_dir, str(tmp_path / "top.tsv"), k=4)
    assert (tmp_path / "top.tsv").read_text() == "z\t9\n\t3\na\t2\nb\t2\n"


def test_counts_table_reads_files_in_place_and_keeps_them_on_drop(spark, tmp_path):
    write_text_files(tmp_path / "run_id=1", a='"a\t1\n\t2\n')
    write_text_files(tmp_path / "run_id=2", a="b\t-1\nno tab\n")
    catalog.declare_counts_table(spark, "runs", str(tmp_path), by_run=True)
    expected = [('"a', 1, 1), ("", 2, 1), ("b", None, 2), ("no tab", None, 2)]
    assert_same_rows(spark.sql("SELECT phrase, cnt, run_id FROM runs"), expected)
    catalog.drop_counts_table(spark, "runs")
    assert not spark.catalog.tableExists("runs")
    assert read_lines(spark, str(tmp_path)).count() == 4


def test_add_to_counts_is_idempotent_per_batch(spark, tmp_path):
    batches = [
        (1, CAT_LINES[:1]),
        (2, CAT_LINES[1:]),
        (2, CAT_LINES[1:]),
        (1, CAT_LINES[:1]),
    ]
    added = [
        counting.add_to_counts(
            spark, str(tmp_path), batch_id, make_lines_df(spark, lines)
        )
        for batch_id, lines in batches
    ]
    assert added == [True, True, False, False]
    assert_same_rows(
        counting.open_count_table(spark, str(tmp_path)).read(),
        expected_phrase_counts(CAT_LINES),
    )
