"""Multi-step store maintenance jobs. Rerunning a job resumes after its last completed step."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast import files
from phrasecast.jobs import counting, modeling, serving
from phrasecast.jobs.end_to_end import register_run_arguments
from phrasecast.operators.cells import CELL_KEY, differing_cells
from phrasecast.operators.requests import requested_prefixes
from phrasecast.scaling.scratch import materialize
from phrasecast.sources import row_dumps, schemas
from phrasecast.sources.models import read_cells, read_model, write_model
from phrasecast.sources.tables import (
    get_current_version,
    publish,
    publish_table,
    read_table,
)
from phrasecast.streaming.corpus import keep_phrase_counts, open_phrase_counts_table
from phrasecast.streaming.models import mirror_cells

_FILES_BATCH, _TEXTS_BATCH, _FIRST_STREAM_BATCH = range(3)


class CountStoreOutputs(NamedTuple):
    """Paths of the top phrases and the model for a count store's current state."""

    top_phrases: str
    model: str


class MigrationReport(NamedTuple):
    """The export path and the number of cells that differ after an export/import round trip."""

    export: str
    differing_cells: int


def keep_model_store(
    cells: DataFrame, counts: str, requests: str, output: str
) -> DataFrame:
    """Mirror a stream of cell writes, load a model, clean up, snapshot and answer the requests.

    The stream writes to ``mirror`` under ``output``. The load, cleanup and ranked snapshot are
    published as versions 1 to 3 of ``model``, so a rerun never repeats a completed step. Returns
    the ``answers`` table, which holds the snapshot's cells for all requested terms.
    """
    spark = cells.sparkSession
    register_run_arguments(spark, output, counts=counts, requests=requests)
    mirror_path, model_path, answers_path = (
        f"{output}/{name}" for name in ("mirror", "model", "answers")
    )
    mirror_cells(cells, mirror_path).awaitTermination()
    steps = [
        partial(
            modeling.load_into_model, spark, counts, mirror_path, output=model_path
        ),
        partial(modeling.remove_stale_words, spark, model_path, model_path),
        partial(modeling.snapshot_model, spark, model_path, model_path),
    ]
    current_version = get_current_version(spark, model_path)
    for step in steps[current_version.number if current_version else 0 :]:
        step()
    if not get_current_version(spark, answers_path):
        prefixes_df = requested_prefixes(
            read_table(spark, requests, schema=schemas.TERM_REQUESTS)
        )
        publish_table(
            read_model(spark, model_path, prefixes_df).drop("versions"), answers_path
        )
    return read_table(spark, answers_path)


def keep_count_store(
    counts: str, lines: DataFrame, new_lines: DataFrame, output: str
) -> CountStoreOutputs:
    """Ingest count files, a corpus stream and new text into one count table and publish results.

    The files and ``new_lines`` are each ingested exactly once, as a single batch. Every run
    processes new data from the ``lines`` stream and republishes the top phrases and the model if
    there was any. Malformed count lines go to ``quarantine`` under ``output``.
    """
    spark = lines.sparkSession
    register_run_arguments(spark, output, counts=counts)
    table = open_phrase_counts_table(spark, output)
    counting.add_count_files(
        spark, table.path, _FILES_BATCH, counts, f"{output}/quarantine"
    )
    counting.add_to_counts(spark, table.path, _TEXTS_BATCH, new_lines)
    keep_phrase_counts(
        lines, output, first_batch=_FIRST_STREAM_BATCH
    ).awaitTermination()

    outputs = CountStoreOutputs(
        f"{output}/top-{table.last_number():08d}.tsv", f"{output}/model"
    )
    if not files.exists(spark, outputs.top_phrases):
        modeling.build_model(spark, table.path, outputs.model)
        counting.export_top_phrases(spark, table.path, outputs.top_phrases)
    return outputs


def migrate_store(
    spark: SparkSession,
    dumps: str,
    model: str,
    output: str,
    read_family: str = row_dumps.COLUMN_FAMILY,
    write_family: str = row_dumps.COLUMN_FAMILY,
) -> MigrationReport:
    """Merge a source store's dumps with a stored model and export the result for a target store.

    Dumped cells use their fetch time as the write timestamp. The latest version of each cell is
    kept; ties prefer the stored version, then the later dump. Under ``output``, the job writes the
    merged ``model`` with its ``quarantine``, the ``export``, and any ``differences`` found by
    re-importing the export.
    """
    register_run_arguments(
        spark, output, dumps=dumps, model=model, families=[read_family, write_family]
    )
    merged_path, export_path, differences_path = (
        f"{output}/{name}" for name in ("model", "export", "differences")
    )
    if not get_current_version(spark, merged_path):
        decoded_df = materialize(serving.read_decoded_dumps(spark, dumps, read_family))
        side_tables = {modeling.QUARANTINE: row_dumps.get_invalid_cells(decoded_df)}
        write_model(
            _merge_cell_versions(read_cells(spark, model), decoded_df),
            merged_path,
            side_tables,
        )
    export_version = get_current_version(spark, export_path) or publish(
        spark,
        export_path,
        lambda folder: serving.export_dumps(spark, merged_path, folder, write_family),
    )
    if not get_current_version(spark, differences_path):
        bodies_df = row_dumps.read_exported_rows(spark, export_version.folder).select(
            "body"
        )
        imported_df = row_dumps.decode_model_rows(bodies_df, write_family)
        publish_table(
            differing_cells(read_model(spark, merged_path), imported_df),
            differences_path,
        )
    return MigrationReport(
        export_version.folder, read_table(spark, differences_path).count()
    )


def _merge_cell_versions(stored_df: DataFrame, decoded_df: DataFrame) -> DataFrame:
    """Return the latest version of each cell, with its ``source``."""
    dumped_df = decoded_df.filter(F.isnull("reason")).withColumnRenamed(
        "fetched_at", "written_at"
    )
    columns = [*CELL_KEY, "probability", "written_at"]
    versions_df = stored_df.select(*columns).unionByName(
        dumped_df.select(*columns, "dump_id"), allowMissingColumns=True
    )
    version_key = F.struct(
        "written_at", F.isnull("dump_id").alias("stored"), "dump_id", "probability"
    )
    source = F.when(F.col("winner.stored"), "store").otherwise("dump").alias("source")
    latest_df = versions_df.groupBy(*CELL_KEY).agg(F.max(version_key).alias("winner"))
    return latest_df.select(
        *CELL_KEY, "winner.probability", "winner.written_at", source
    )
