"""Encode and decode the JSON row format of a wide-column serving store.

A body looks like ``{"Row":[{"key":K,"Cell":[{"column":C,"$":V}]}]}``. K is the prefix, C is the
column family plus the word, and V is the probability as text, all base64-encoded. ``Cell`` may also
be a single object.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast.functions.encoding import (
    from_base64,
    parse_decimal,
    probability_text,
    build_reply_entry,
    build_reply_json,
    to_base64,
)
from phrasecast.sources.text import read_lines

COLUMN_FAMILY = "prob"
"""The column family that holds the probabilities."""

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_cells(dumps: DataFrame, family: str = COLUMN_FAMILY) -> DataFrame:
    """Decode each ``body`` into one row per cell, or a single row if it has no cells.

    ``body`` is replaced by ``cell_no``, ``prefix``, ``word``, ``probability`` and ``reason``. Fields
    that cannot be decoded are null. ``reason`` says why a row is invalid and is null if it is valid.
    """
    # Explode before decoding: lambdas get neither codegen nor subexpression elimination in Spark.
    exploded_df = _parse_bodies(dumps).select(
        "*", F.posexplode_outer("cells").alias("index", "cell")
    )
    decoded_df = exploded_df.withColumn("cell", _decode_cell(F.col("cell"), family))
    # The generator blocks predicate pushdown, so downstream filters do not decode each cell again.
    cells = decoded_df.withColumn("cell", F.explode(F.array("cell")))
    cell_error = (
        F.when(F.isnull("prefix"), "bad_key")
        .when(F.isnull("index"), "no_cells")
        .when(F.isnull("cell.word"), "bad_column")
        .when(F.isnull("cell.value"), "bad_value")
        .when(F.isnull("probability"), "not_a_number")
    )
    return cells.withColumn("probability", parse_decimal(F.col("cell.value"))).select(
        *dumps.drop("body").columns,
        (F.col("index") + 1).alias("cell_no"),
        "prefix",
        "cell.word",
        "probability",
        F.coalesce("body_fault", cell_error).alias("reason"),
    )


def _decode_cell(cell: Column, family: str) -> Column:
    """Decode a cell into a struct of ``word`` and ``value``, each null if it cannot be decoded."""
    word = F.replace(
        from_base64(_get_json_string(cell, "$.column")), F.lit(f"{family}:")
    )
    value = from_base64(_get_json_string(cell, "$['$']"))
    return F.struct(word.alias("word"), value.alias("value"))


def _parse_bodies(dumps: DataFrame) -> DataFrame:
    """Parse ``body``, adding ``body_fault``, ``prefix`` and a ``cells`` array of JSON values."""
    # The parser stops after the first value, so append a sentinel to detect trailing content.
    # The sentinel is the body's hash, which the body itself cannot contain.
    sentinel = F.hex(F.xxhash64("body"))
    wrapped = _wrap_with_sentinel(F.col("body"), sentinel)
    parsed = F.coalesce(
        F.try_parse_json(wrapped), F.try_parse_json(_drop_duplicate_keys(wrapped))
    )
    is_valid_json = _get_json_string(F.col("json"), "$[1]").eqNullSafe(sentinel)
    cell_array = F.try_variant_get("json", "$[0].Row[0].Cell", "array<variant>")
    single_cell = F.try_variant_get("json", "$[0].Row[0].Cell", "variant")
    single_cell_array = F.when(single_cell.isNotNull(), F.array(single_cell)).otherwise(
        F.array()
    )
    return dumps.withColumn("json", parsed).withColumns(
        {
            "body_fault": F.when(F.isnull("body"), "no_body").when(
                ~is_valid_json, "not_json"
            ),
            "prefix": from_base64(_get_json_string(F.col("json"), "$[0].Row[0].key")),
            "cells": F.when(
                is_valid_json, F.coalesce(cell_array, single_cell_array)
            ).otherwise(F.array()),
        }
    )


def _wrap_with_sentinel(body: Column, sentinel: Column) -> Column:
    return F.concat(F.lit("["), body, F.lit(',"'), sentinel, F.lit('"]'))


def _drop_duplicate_keys(wrapped: Column) -> Column:
    """Reserialize a wrapped body with only the known fields.

    JSON allows duplicate keys, but the variant parser rejects them.
    """
    body, sentinel = (
        F.get(F.from_json(wrapped, "ARRAY<STRING>", _STRICT_JSON_OPTIONS), i)
        for i in (0, 1)
    )
    rows = F.from_json(body, "Row ARRAY<STRUCT<key: STRING, Cell: STRING>>")["Row"]
    cells_schema = "ARRAY<STRUCT<column: STRING, `$`: STRING>>"
    parsed_rows = F.transform(
        rows, lambda row: row.withField("Cell", F.from_json(row["Cell"], cells_schema))
    )
    rewritten = _wrap_with_sentinel(
        F.to_json(F.struct(parsed_rows.alias("Row"))), sentinel
    )
    return F.when(wrapped.rlike(r"\A\[\s*\{"), rewritten)


def decode_model_rows(dumps: DataFrame, family: str = COLUMN_FAMILY) -> DataFrame:
    """Return each valid cell's ``prefix``, ``word`` and ``probability`` with its dump's columns."""
    return decode_cells(dumps, family).filter(F.isnull("reason")).drop("reason")


def get_latest_cells(cells: DataFrame) -> DataFrame:
    """Deduplicate ``decode_cells`` output to the latest valid fetch per prefix and word."""
    latest = F.max(F.struct("fetched_at", "dump_id", "probability"))
    return (
        cells.filter(F.isnull("reason"))
        .groupBy("prefix", "word")
        .agg(latest.alias("winner"))
        .select(
            "prefix",
            "word",
            "winner.probability",
            "winner.dump_id",
            "winner.fetched_at",
        )
        .withColumnRenamed("fetched_at", "written_at")
    )


def get_invalid_cells(cells: DataFrame) -> DataFrame:
    """Return the invalid rows that ``get_latest_cells`` drops, each with its ``reason``.

    ``cell_no`` is null when the error applies to the whole body.
    """
    return cells.filter(F.col("reason").isNotNull()).select(
        "dump_id", "cell_no", "reason"
    )


def build_replies_from_dumps(
    dumps: DataFrame, family: str = COLUMN_FAMILY
) -> DataFrame:
    """Build the autocomplete ``reply`` for each store response, keeping probability text as is."""

    def build_entry(cell: Column) -> Column:
        probability = parse_decimal(cell["value"])
        is_valid = cell["word"].isNotNull() & probability.isNotNull()
        return F.when(
            is_valid, build_reply_entry(cell["word"], probability, cell["value"])
        )

    cells = F.transform("cells", lambda cell: _decode_cell(cell, family))
    reply = build_reply_json(F.array_compact(F.transform(cells, build_entry)))
    return _parse_bodies(dumps).select("dump_id", reply.alias("reply"))


def encode_column_name(family: str) -> Column:
    """Return the base64-encoded ``<family>:<word>`` column name for each row."""
    return to_base64(F.concat(F.lit(f"{family}:"), "word"))


def encode_model_rows(model: DataFrame, family: str = COLUMN_FAMILY) -> DataFrame:
    """Encode a model as one JSON ``body`` per ``prefix``, with cells sorted by word."""
    cell = F.struct(
        encode_column_name(family).alias("column"),
        to_base64(probability_text(F.col("probability"))).alias("$"),
    )
    cells = F.sort_array(F.collect_list(F.struct("word", cell.alias("cell"))))["cell"]
    row = F.struct(to_base64(F.col("prefix")).alias("key"), cells.alias("Cell"))
    return model.groupBy("prefix").agg(
        F.to_json(F.struct(F.array(row).alias("Row"))).alias("body")
    )


def read_exported_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``prefix`` and ``body`` from text files with one JSON body per line."""
    key = F.get_json_object("line", "$.Row[0].key")
    return (
        read_lines(spark, folder)
        .select(from_base64(key), "line")
        .toDF("prefix", "body")
    )


def _get_json_string(json: Column, path: str) -> Column:
    """Extract the string at a JSON path. Numbers and other types yield null rather than a cast."""
    value = F.try_variant_get(json, path, "variant")
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))
