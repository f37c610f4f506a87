"""Queries that run end-to-end maintenance on a model store or a count store."""

import logging
from contextlib import ExitStack
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast.jobs import counting, upkeep
from phrasecast.operators.counts import merge_counts
from phrasecast.operators.words import count_words
from phrasecast.plans import dataset, sql
from phrasecast.plans.store import DUMP_CELLS
from phrasecast.scaling.scratch import create_scratch_folder
from phrasecast.sources.catalog import rank_counts_table, temporary_counts_table
from phrasecast.sources.count_files import read_top, parse_valid_counts, write_counts
from phrasecast.sources.models import read_model
from phrasecast.sources.row_dumps import COLUMN_FAMILY, encode_column_name
from phrasecast.streaming.replay import create_backlog_stream

log = logging.getLogger(__name__)


def model_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror cell writes, load a new model, remove stale words, snapshot and answer requests."""
    cell_stream = create_backlog_stream(
        dataset.table(spark, data_dir, "model_cells"), F.unix_micros("written_at")
    )
    counts_path = dataset.export_text_files(
        dataset.table(spark, data_dir, "count_lines")
    )
    requests_path = dataset.path(data_dir, "term_requests")
    return upkeep.keep_model_store(
        cell_stream, counts_path, requests_path, create_scratch_folder(spark)
    )


MODEL_STORE_JOB_SQL = f"""
WITH {sql.MERGED_COUNTS}, {sql.REQUESTS},
versions AS (
    SELECT * FROM model_cells
    UNION
    SELECT prefix, word, probability,
           (SELECT coalesce(max(written_at) + INTERVAL 1 SECOND, 'epoch') FROM model_cells)
    FROM ({sql.model_query('merged')})),
fresh AS (SELECT * FROM versions QUALIFY written_at = max(written_at) OVER (PARTITION BY prefix))
SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY probability DESC, word) AS rank
FROM fresh WHERE prefix IN (SELECT typed FROM requests)
"""


def count_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge counts from files, the corpus stream and fresh texts; return top phrases and model."""
    outputs = upkeep.keep_count_store(
        dataset.export_text_files(dataset.table(spark, data_dir, "count_lines")),
        create_backlog_stream(
            dataset.table(spark, data_dir, "corpus_lines"), F.unix_micros("arrived_at")
        ),
        dataset.read_fresh_lines(spark, data_dir),
        create_scratch_folder(spark),
    )
    top_phrases = read_top(spark, outputs.top_phrases).withColumn("kind", F.lit("top"))
    phrase = F.concat_ws(" ", "prefix", "word").alias("phrase")
    model = read_model(spark, outputs.model)
    model = model.select(
        F.lit("model").alias("kind"), phrase, "cnt", "rank", "probability"
    )
    return model.unionByName(top_phrases, allowMissingColumns=True)


COUNT_STORE_JOB_SQL = f"""
WITH {sql.MERGED_COUNTS}, {sql.FRESH_PHRASES},
sums AS (
    SELECT phrase, sum(cnt)::BIGINT AS cnt
    FROM (SELECT * FROM merged UNION ALL SELECT phrase, 1 FROM fresh_phrases UNION ALL
          SELECT phrase, 1 FROM ({sql.phrases_query('(SELECT DISTINCT * FROM corpus_lines)')}))
    GROUP BY phrase)
SELECT 'model' AS kind, prefix || ' ' || word AS phrase, cnt, rank, probability
FROM ({sql.model_query('sums')})
UNION ALL
SELECT 'top', phrase, cnt, row_number() OVER (ORDER BY cnt DESC, phrase) AS rank, NULL
FROM sums QUALIFY rank <= 100
"""


def count_catalog_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register word counts, per-run counts and a count store as catalog tables, and rank each.

    The fresh texts are added to the count store after it is registered. A separate session queries
    the tables by name to rank them.
    """
    root = create_scratch_folder(spark)
    paths = {label: f"{root}/{label}" for label in ("words", "runs", "store")}
    valid_counts = parse_valid_counts(dataset.table(spark, data_dir, "count_lines"))
    write_counts(
        count_words(dataset.read_corpus(spark, data_dir)), paths["words"], key="word"
    )
    write_counts(
        merge_counts(valid_counts, by=["run_id"]), paths["runs"], folder_per="run_id"
    )
    counting.add_count_files(
        spark, paths["store"], 0, paths["runs"], f"{root}/quarantine"
    )

    reader_session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    reader_session.conf.set(partitions_key, spark.conf.get(partitions_key))
    with ExitStack() as stack:
        table_names = {
            label: stack.enter_context(
                temporary_counts_table(spark, path, label == "runs")
            )
            for label, path in paths.items()
        }
        counting.add_to_counts(
            spark, paths["store"], 1, dataset.read_fresh_lines(spark, data_dir)
        )
        rankings = [
            rank_counts_table(reader_session, name).select(
                F.lit(label).alias("table_name"), "*"
            )
            for label, name in table_names.items()
        ]
        reduce(DataFrame.union, rankings).write.parquet(f"{root}/rankings")
    return spark.read.parquet(f"{root}/rankings")


COUNT_CATALOG_JOB_SQL = f"""
WITH {sql.MERGED_COUNTS}, {sql.FRESH_PHRASES},
counted(table_name, phrase, cnt) AS (
    SELECT 'words', unnest({sql.whitespace_words('line')}), 1 FROM corpus_lines
    UNION ALL SELECT unnest(['runs', 'store']), * FROM merged
    UNION ALL SELECT 'store', phrase, 1 FROM fresh_phrases),
sums AS (SELECT table_name, phrase, sum(cnt)::BIGINT AS cnt FROM counted GROUP BY ALL)
SELECT table_name, row_number() OVER (whole ORDER BY cnt DESC, phrase) AS rank, phrase, cnt,
       count(*) OVER whole AS phrases, (sum(cnt) OVER whole)::BIGINT AS total_cnt
FROM sums WINDOW whole AS (PARTITION BY table_name) QUALIFY rank <= 100
"""


def store_migration_job(
    spark: SparkSession,
    data_dir: str,
    read_family: str = COLUMN_FAMILY,
    write_family: str = "f1",
) -> DataFrame:
    """Merge the row dumps into the model, and export it under a different column family."""
    input_paths = [
        dataset.path(data_dir, name) for name in ("row_dumps", "model_cells")
    ]
    output_path = create_scratch_folder(spark)
    log.info(
        "%s",
        upkeep.migrate_store(
            spark, *input_paths, output_path, read_family, write_family
        ),
    )
    return read_model(spark, f"{output_path}/model").withColumn(
        "cell_column", encode_column_name(write_family)
    )


STORE_MIGRATION_JOB_SQL = f"""{DUMP_CELLS},
versions AS (
    SELECT *, 'store' AS source, NULL AS dump_id FROM model_cells
    UNION ALL
    SELECT prefix, word, probability, fetched_at, 'dump', dump_id
    FROM dump_cells WHERE prefix IS NOT NULL)
SELECT * EXCLUDE (dump_id), to_base64(encode('f1:' || word)) AS cell_column FROM versions
QUALIFY 1 = row_number() OVER (
    PARTITION BY prefix, word
    ORDER BY written_at DESC, source = 'dump', dump_id DESC, probability DESC)
"""
