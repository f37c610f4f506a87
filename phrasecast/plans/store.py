"""Queries that load, compact, clean, compare, import and export the stored model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast.jobs import modeling, serving
from phrasecast.operators import cells
from phrasecast.operators.model import language_model, model_from_lines
from phrasecast.operators.ngrams import count_ngrams
from phrasecast.plans import dataset, sql
from phrasecast.scaling.scratch import COMPACT_CODEC, materialize
from phrasecast.scaling.sizes import ensure_min_partitions
from phrasecast.sources import row_dumps
from phrasecast.sources.models import read_model, write_model
from phrasecast.sources.tables import read_table


def model_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a model built from count files into the stored live model, and read the result back."""
    model_path = dataset.new_output_path(spark, "model")
    write_model(dataset.model(spark, data_dir), model_path)
    counts_path = dataset.export_text_files(
        dataset.table(spark, data_dir, "count_lines")
    )
    modeling.load_into_model(spark, counts_path, model_path)
    actions = read_table(spark, model_path, modeling.ACTIONS)
    upserted = (
        read_model(spark, model_path)
        .drop("written_at")
        .join(actions, cells.CELL_KEY, "left")
    )
    return upserted.fillna({"action": "kept"})


_UPSERTED = """
SELECT prefix, word, coalesce(built.probability, live.probability) AS probability,
       CASE WHEN live.rank IS NULL THEN 'inserted' WHEN built.rank IS NULL THEN 'kept'
            ELSE 'replaced' END AS action
FROM live FULL JOIN built USING (prefix, word)
"""
MODEL_UPSERT_JOB_SQL = f"""
WITH {sql.LIVE}, {sql.MERGED_COUNTS}, built AS ({sql.model_query('merged')}) {_UPSERTED}
"""


def upsert_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the result of upserting the corpus model into the live model."""
    rebuilt_model = model_from_lines(dataset.read_text_for_counting(spark, data_dir))
    return cells.upsert_model(dataset.model(spark, data_dir), rebuilt_model)


_LIVE_AND_REBUILT = (
    f"WITH {sql.LIVE}, {sql.COUNTS}, built AS ({sql.model_query('counts')})"
)
UPSERT_MODEL_SQL = f"{_LIVE_AND_REBUILT} {_UPSERTED}"


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-prefix drift between the live model and one rebuilt from the corpus."""
    rebuilt_model = model_from_lines(dataset.read_text_for_counting(spark, data_dir))
    return cells.compute_model_drift(dataset.model(spark, data_dir), rebuilt_model)


MODEL_DRIFT_SQL = f"""{_LIVE_AND_REBUILT}
SELECT prefix, min(word) FILTER (live.rank = 1) AS live_top,
       min(word) FILTER (built.rank = 1) AS new_top, count(live.rank + built.rank) AS shared_words,
       sum(abs(coalesce(live.probability, 0) - coalesce(built.probability, 0))) / 2 AS distance
FROM live FULL JOIN built USING (prefix, word) GROUP BY prefix
"""


def incremental_model_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the stored corpus model with the fresh texts; return the change set."""
    model_path = dataset.new_output_path(spark, "model")
    old_counts = materialize(
        count_ngrams(dataset.read_text_for_counting(spark, data_dir), min_n=2),
        COMPACT_CODEC,
    )
    write_model(language_model(old_counts), model_path)
    modeling.update_model(
        spark, model_path, old_counts, dataset.read_fresh_lines(spark, data_dir)
    )
    return read_table(spark, model_path, modeling.CHANGES)


INCREMENTAL_MODEL_CHANGES_SQL = f"""
WITH {sql.COUNTS}, {sql.FRESH_PHRASES},
grown AS (
    SELECT phrase, count(*) AS cnt
    FROM (SELECT phrase FROM corpus_phrases UNION ALL SELECT phrase FROM fresh_phrases)
    GROUP BY phrase)
SELECT prefix, word,
       CASE WHEN o.cnt IS NULL THEN 'insert' WHEN g.cnt IS NULL THEN 'delete' ELSE 'update' END
       AS action,
       o.probability AS old_probability, g.probability AS new_probability
FROM ({sql.model_query('counts')}) o FULL JOIN ({sql.model_query('grown')}) g USING (prefix, word)
WHERE coalesce(o.cnt * g.total <> g.cnt * o.total, true)
"""


def rank_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all of the live model's words within each prefix, in suggestion order."""
    return cells.rank_suggestions(dataset.model(spark, data_dir).drop("written_at"))


RANK_SUGGESTIONS_SQL = (
    f"WITH {sql.LIVE} SELECT prefix, word, probability, rank FROM live"
)


def model_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the cell versions into a stored, ranked snapshot, and read it back."""
    output_path = dataset.new_output_path(spark, "snapshot")
    modeling.snapshot_model(spark, dataset.path(data_dir, "model_cells"), output_path)
    return read_model(spark, output_path)


MODEL_SNAPSHOT_SQL = f"WITH {sql.LIVE} SELECT * FROM live"


def model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live model as one wide row per prefix, then read back and summarize each row."""
    output_path = dataset.new_output_path(spark, "rows")
    serving.store_wide_rows(spark, dataset.path(data_dir, "model_cells"), output_path)
    probability_sum = F.aggregate(
        F.map_values("probs"), F.lit(0.0), lambda acc, p: acc + p
    )
    return read_table(spark, output_path).select(
        "prefix",
        F.size("probs").cast("long").alias("n_words"),
        F.array_join(F.sort_array(F.map_keys("probs")), " ").alias("words"),
        probability_sum.alias("probability_sum"),
    )


MODEL_ROWS_SQL = f"""
WITH {sql.LIVE}
SELECT prefix, count(*) AS n_words, string_agg(word, ' ' ORDER BY word) AS words,
       sum(probability) AS probability_sum
FROM live GROUP BY prefix
"""


def stale_word_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the model without stale words from earlier loads, and report the affected prefixes."""
    history_path = dataset.path(data_dir, "model_cells")
    return modeling.remove_stale_words(
        spark, history_path, dataset.new_output_path(spark, "model")
    )


STALE_WORD_CLEANUP_SQL = f"""
WITH {sql.LIVE}
SELECT prefix, count(*) AS live_words, count(*) FILTER (stale) AS stale_words,
       sum(probability) AS probability_sum, bool_or(stale AND rank = 1) AS stale_on_top
FROM (SELECT *, written_at < max(written_at) OVER (PARTITION BY prefix) AS stale FROM live)
GROUP BY prefix HAVING stale_words > 0
"""


def _decode_json_sql(json_expr: str) -> str:
    decoded = f"try(decode(from_base64({json_expr} ->> '$')))"
    return f"CASE WHEN json_type({json_expr}) = 'VARCHAR' THEN {decoded} END"


DUMP_CELLS = rf"""
WITH bodies AS (
    SELECT dump_id, fetched_at, CASE WHEN json_valid(body) THEN body -> '$.Row[0]' END AS first_row
    FROM row_dumps),
listed AS (
    SELECT *, unnest(CASE WHEN json_type(first_row -> '$.Cell') = 'ARRAY'
                          THEN first_row -> '$.Cell[*]' ELSE [first_row -> '$.Cell'] END) AS cell
    FROM bodies),
decoded AS (
    SELECT dump_id, fetched_at, {_decode_json_sql("(first_row -> '$.key')")} AS prefix,
           replace({_decode_json_sql("(cell -> '/column')")}, 'prob:', '') AS word,
           {_decode_json_sql("(cell -> '/$')")} AS written
    FROM listed),
dump_cells AS (
    SELECT *, try_cast(written AS DOUBLE) AS probability FROM decoded
    WHERE word IS NOT NULL
      AND regexp_full_match(written, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))"""


def decode_model_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all valid cells in the row dumps, including those from older fetches."""
    decoded = row_dumps.decode_model_rows(
        ensure_min_partitions(dataset.table(spark, data_dir, "row_dumps"))
    )
    return decoded.select("dump_id", "prefix", "word", "probability")


DECODE_MODEL_ROWS_SQL = f"""{DUMP_CELLS}
SELECT dump_id, prefix, word, probability FROM dump_cells WHERE prefix IS NOT NULL
"""


def dump_import_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import row dumps as a stored model, quarantining malformed ones, and read it back."""
    output_path = dataset.new_output_path(spark, "model")
    serving.import_dumps(spark, dataset.path(data_dir, "row_dumps"), output_path)
    return read_model(spark, output_path).drop("written_at")


DUMP_IMPORT_JOB_SQL = f"""{DUMP_CELLS}
SELECT prefix, word, probability, dump_id FROM dump_cells WHERE prefix IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY prefix, word ORDER BY fetched_at DESC, dump_id DESC, probability DESC)
"""


def dump_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each raw row dump into the autocomplete reply that a client would receive."""
    return row_dumps.build_replies_from_dumps(
        ensure_min_partitions(dataset.table(spark, data_dir, "row_dumps"))
    )


DUMP_REPLIES_SQL = f"""{DUMP_CELLS},
replies AS (
    SELECT dump_id, to_json(list(struct_pack(label := word, probability := written)
                                 ORDER BY probability DESC, word, written))::VARCHAR AS reply
    FROM dump_cells GROUP BY dump_id)
SELECT dump_id, coalesce(reply, '[]') AS reply FROM row_dumps LEFT JOIN replies USING (dump_id)
"""


def dump_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live model as JSON rows for bulk loading into the store, and read them back."""
    output_path = dataset.new_output_path(spark, "dumps")
    serving.export_dumps(spark, dataset.path(data_dir, "model_cells"), output_path)
    return row_dumps.read_exported_rows(spark, output_path)


DUMP_EXPORT_SQL = f"""
WITH {sql.LIVE},
encoded AS (
    SELECT prefix, word,
           struct_pack("column" := to_base64(encode('prob:' || word)),
                       "$" := to_base64(encode({sql.format_probability('probability')}))) AS cell
    FROM live)
SELECT prefix, to_json(struct_pack("Row" := [struct_pack(
           "key" := to_base64(encode(prefix)),
           "Cell" := list(cell ORDER BY word))]))::VARCHAR AS body
FROM encoded GROUP BY prefix
"""
