"""Queries over the count files from earlier counting runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast.functions.numbers import sum_if
from phrasecast.jobs import counting
from phrasecast.operators import counts
from phrasecast.plans import dataset, sql
from phrasecast.scaling.scratch import materialize
from phrasecast.sources import count_files
from phrasecast.sources.catalog import temporary_counts_table

log = logging.getLogger(__name__)


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dataset.table(spark, data_dir, "count_lines")


def read_counts(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Parse each count line into typed values or an error status; ``strict`` fails on errors."""
    return count_files.parse_count_lines(_lines(spark, data_dir), strict).drop("line")


READ_COUNTS_SQL = f"""
WITH {sql.PARSED_COUNTS}
SELECT run_id, line_no,
       CASE WHEN cnt IS NOT NULL THEN 'ok' WHEN field <> '' THEN 'bad_count' ELSE 'no_count' END
       AS status,
       CASE WHEN cnt IS NOT NULL THEN phrase END AS phrase, cnt
FROM parsed
"""


def write_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the valid count lines as clean, sorted count files, then read them back."""
    output_path = dataset.new_output_path(spark, "counts")
    count_files.write_counts(
        count_files.parse_valid_counts(_lines(spark, data_dir)), output_path
    )
    return count_files.read_written_counts(spark, output_path)


WRITE_COUNTS_SQL = (
    f"WITH {sql.PARSED_COUNTS} SELECT phrase, cnt FROM parsed WHERE cnt IS NOT NULL"
)


def counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a SQL table over count files partitioned by run, and query each run's totals."""
    lines = _lines(spark, data_dir).filter(F.col("line") != "")
    folder = dataset.export_text_files(lines, folder_per="run_id")
    with temporary_counts_table(spark, folder, by_run=True) as table:
        run_totals = spark.sql(f"""
            SELECT run_id, count(*) AS n_lines, count_if(cnt IS NULL) AS null_counts,
                   count(DISTINCT if(cnt IS NULL, NULL, phrase)) AS phrases,
                   coalesce(sum(cnt), 0) AS total_cnt
            FROM {table} GROUP BY run_id
        """)
        return materialize(run_totals)


COUNTS_TABLE_SQL = f"""
WITH {sql.PARSED_COUNTS}
SELECT run_id, count(*) AS n_lines, count(*) - count(cnt) AS null_counts,
       count(DISTINCT phrase) FILTER (cnt IS NOT NULL) AS phrases,
       coalesce(sum(cnt), 0)::BIGINT AS total_cnt
FROM parsed WHERE line <> '' GROUP BY run_id
"""


def merge_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the count files of all runs and read the result back with each phrase's run count."""
    lines = _lines(spark, data_dir)
    output_path = dataset.new_output_path(spark, "counts")
    log.info(
        "%s",
        counting.merge_count_files(
            spark, [dataset.export_text_files(lines)], output_path
        ),
    )
    run_counts = counts.count_runs_per_phrase(count_files.parse_valid_counts(lines))
    return count_files.read_written_counts(spark, output_path).join(
        run_counts, "phrase", "left"
    )


MERGE_COUNTS_SQL = f"""
WITH {sql.PARSED_COUNTS}
SELECT phrase, sum(cnt)::BIGINT AS cnt, count(DISTINCT run_id) AS runs
FROM parsed WHERE cnt IS NOT NULL GROUP BY phrase
"""


def top_ngrams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank phrases via a SQL table over the count files, export the top 100 and read them back."""
    output_path = dataset.new_output_path(spark, "top_phrases.tsv")
    counting.export_top_phrases(
        spark, dataset.export_text_files(_lines(spark, data_dir)), output_path
    )
    return count_files.read_top(spark, output_path)


TOP_NGRAMS_JOB_SQL = f"""
WITH {sql.MERGED_COUNTS}
SELECT row_number() OVER (ORDER BY cnt DESC, phrase) AS rank, phrase, cnt
FROM merged QUALIFY rank <= 100
"""


def incremental_count_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored counts with the fresh texts, without recounting the existing corpus."""
    path = dataset.new_output_path(spark, "counts")
    count_table = counting.open_count_table(spark, path)
    old_batch_id, new_batch_id = 0, 1
    old_counts = counts.merge_counts(
        count_files.parse_valid_counts(_lines(spark, data_dir))
    )
    count_table.append(old_batch_id, old_counts)
    counting.add_to_counts(
        spark, path, new_batch_id, dataset.read_fresh_lines(spark, data_dir)
    )
    return (
        count_table.unmerged()
        .groupBy("phrase")
        .agg(
            sum_if(F.col("batch") == old_batch_id, "cnt").alias("old_cnt"),
            sum_if(F.col("batch") == new_batch_id, "cnt").alias("added_cnt"),
            F.sum("cnt").alias("cnt"),
        )
    )


INCREMENTAL_COUNT_UPDATE_SQL = f"""
WITH {sql.MERGED_COUNTS}, {sql.FRESH_PHRASES},
added AS (SELECT phrase, count(*) AS found FROM fresh_phrases GROUP BY phrase)
SELECT phrase, coalesce(merged.cnt, 0) AS old_cnt, coalesce(found, 0) AS added_cnt,
       old_cnt + added_cnt AS cnt
FROM merged FULL JOIN added USING (phrase)
"""


def count_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing or duplicate lines: in a run, a phrase's count cannot exceed a subphrase's."""
    valid_counts = count_files.parse_valid_counts(_lines(spark, data_dir))
    return counts.find_inconsistent_counts(valid_counts, by=["run_id"])


COUNT_CONSISTENCY_CHECK_SQL = f"""
WITH {sql.PARSED_COUNTS},
sums AS (
    SELECT run_id, phrase, sum(cnt)::BIGINT AS cnt FROM parsed WHERE cnt IS NOT NULL GROUP BY ALL),
sides AS (
    SELECT *, unnest(['prefix', 'suffix']) AS side,
           unnest([regexp_replace(phrase, ' [^ ]*$', ''), regexp_replace(phrase, '^[^ ]* ', '')])
           AS part
    FROM sums WHERE contains(phrase, ' '))
SELECT s.run_id, s.phrase, side, s.cnt, coalesce(p.cnt, 0) AS side_cnt
FROM sides s LEFT JOIN sums p ON p.run_id = s.run_id AND p.phrase = s.part
WHERE s.cnt > side_cnt
"""
