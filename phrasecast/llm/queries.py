"""Queries that apply each operator to a full dataset table with its standard parameters.

Each query takes a Spark session and the dataset directory. Tokenizer files are loaded from the
directory set in the ``TOKENIZER_DIR`` environment variable. The ``*_SQL`` constants are DuckDB
reference queries for a result, or its model-independent columns; the tests compare against them.
"""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from phrasecast.llm import bpe, curriculum, pii
from phrasecast.llm.exact_search import build_index, search_index
from phrasecast.llm.html_extraction import extract_main_text, infer_wrappers
from phrasecast.llm.jaccard_join import find_near_duplicate_groups
from phrasecast.llm.license_templates import BASE_PHRASES
from phrasecast.llm.licenses import scan_licenses
from phrasecast.llm.neighbours import find_nearest_neighbours
from phrasecast.llm.periodic_runs import find_runs
from phrasecast.llm.pii_candidates import HIGH_CONFIDENCE_RULES, PII_KINDS
from phrasecast.llm.pii_examples import generate_synthetic_examples
from phrasecast.llm.prefix_trie import build_prefix_trie
from phrasecast.llm.quality_classifier import (
    fit_quality_model,
    score_quality,
    with_statistics,
)
from phrasecast.llm.quality_rules import fit_log_ratios, evaluate_quality
from phrasecast.llm.token_counts import count_tokens
from phrasecast.plans import dataset
from phrasecast.scaling.scratch import materialize
from phrasecast.scaling.sizes import ensure_min_partitions

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_BPE_FILE = "piece_bpe_32k.model"

SCHEDULES = ((4, 3, 2), (0.5, 1, 1.5), (1.5, 2, 2.5))
"""Mean weights of 3, 1 and 2. Training favours high-weight sources first, then evens out."""


def table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read the given columns of a table, with enough partitions to use all cores."""
    return ensure_min_partitions(
        spark.read.parquet(dataset.path(data_dir, name)).select(*columns)
    )


def get_tokenizer_path(filename: str) -> str:
    """Return the path of a tokenizer file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not labelled as toxic."""
    labels = spark.read.parquet(dataset.path(data_dir, "labels"))
    return labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1").select("doc_id")


def round_trip_digests() -> list[Column]:
    """Return columns for the length and hash of ``ids`` and the hash of the decoded ``text``."""
    ids_csv = F.btrim(
        F.to_json("ids"), F.lit("[]")
    )  # Much faster than casting each ID to a string
    return [
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    ]


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document passes the quality rules and resembles the trusted documents."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return evaluate_quality(
        docs, fit_log_ratios(docs, read_trusted_ids(spark, data_dir))
    ).drop("text")


RULE_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')]
           AS lines
    FROM documents),
placed AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split),
windows AS (
    SELECT doc_id, place,
           list(word) OVER (PARTITION BY doc_id ORDER BY place
                            ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS eight
    FROM placed),
twice AS (
    SELECT * FROM windows WHERE len(eight) = 8
    QUALIFY count(*) OVER (PARTITION BY doc_id, eight) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT place) AS n
    FROM (SELECT doc_id, place + unnest(range(8)) AS place FROM twice) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    tokenizer_path = get_tokenizer_path(BYTE_BPE_FILE)
    decoded = bpe.decode(bpe.encode(docs, tokenizer_path), tokenizer_path)
    return decoded.select("doc_id", *round_trip_digests())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens and the characters that fit in a 4,096-token context window."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return count_tokens(docs, get_tokenizer_path(PIECE_BPE_FILE), limit=4096).drop(
        "text"
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates linked by a Jaccard similarity >= 0.9 on three-word shingles."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    return find_near_duplicate_groups(docs, width=3, threshold=0.9)


_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE placed AS (
    SELECT doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
           unnest(words) AS word
    FROM (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words
          FROM documents)),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 90 * (x.n + y.n - common)),
reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, coalesce(n, 0) AS n_shingles, min(other) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id) GROUP BY ALL
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count and first and last positions in the training mix.

    The mix is sorted and materialized; ``first_place`` is the 0-based row index of the first copy.
    """
    docs = table(spark, data_dir, "documents", "doc_id", "text", "source")
    mix = curriculum.mix_sources(
        docs, curriculum.assign_schedules_round_robin(*SCHEDULES), keep_unused=True
    )
    ordered_mix = curriculum.with_sequence_number(materialize(mix.drop("text")))
    # Duplicate rows with no words share an offset, so explode their group to restore the row count.
    return (
        ordered_mix.groupBy(
            "doc_id", "size", "source_size", "target", "source", "offset"
        )
        .agg(
            (F.count("position") * F.col("size")).alias("taken"),
            F.min("position").alias("first_position"),
            F.max("position").alias("last_position"),
            F.min(F.when(F.col("position").isNotNull(), F.col("sequence"))).alias(
                "first_place"
            ),
            F.count_if(F.zeroifnull("epoch") == 0).alias("rows"),
        )
        .withColumn("rows", F.explode(F.sequence(F.lit(1), "rows")))
        .drop("source", "offset", "rows")
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each web page."""
    pages = table(spark, data_dir, "pages", "page_id", "url", "html")
    extracted = extract_main_text(pages, infer_wrappers(pages))
    return extracted.drop("html").withColumn("n_chars", F.length("text").cast("long"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, of every twentieth embedding."""
    vectors = table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


NEAREST_VECTORS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
      AND list_bool_or([x <> 0 FOR x IN embedding])),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector) AS score
    FROM usable q JOIN usable c ON len(q.vector) = len(c.vector) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences mentioned in each document."""
    scanned = scan_licenses(table(spark, data_dir, "documents", "doc_id", "text")).drop(
        "text"
    )
    return scanned.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


LICENSE_MENTIONS_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
onwards AS (
    SELECT doc_id, place - 1 AS place,
           string_agg(word || ' ', '') OVER (PARTITION BY doc_id ORDER BY place
                                             ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS ahead
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split)),
mentions AS (
    SELECT doc_id, count(*) AS n, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS found
    FROM onwards JOIN (VALUES {", ".join(map(str, BASE_PHRASES.items()))}) base(phrase, label)
         ON starts_with(ahead, phrase || ' ')
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, coalesce(n, 0) AS n_base, first_word, last_word,
       coalesce(found, '') AS base_labels
FROM split LEFT JOIN mentions USING (doc_id)
"""


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's high-confidence PII, and all detected spans."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    detections = pii.find_personal_data(
        docs, pii.train_detector(generate_synthetic_examples(spark))
    )
    high_confidence_spans = F.filter("spans", lambda span: span["certain"])

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        by_kind = F.concat(*[filter_by_kind(spans, kind) for kind in PII_KINDS])
        entries = F.transform(
            by_kind, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(entries, ",")

    return detections.select(
        "doc_id",
        *[
            F.size(filter_by_kind(high_confidence_spans, kind))
            .cast("long")
            .alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_RULES
        ],
        F.sha2(serialize_spans(high_confidence_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model with a 20% holdout set and score every document."""
    docs = table(spark, data_dir, "documents", "doc_id", "text")
    labels = spark.read.parquet(dataset.path(data_dir, "labels"))
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    features = materialize(with_statistics(docs).drop("text"))
    scored = score_quality(
        features, fit_quality_model(features, labels.filter(~is_held_out))
    )
    predicted = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def exact_top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 inner products for every twentieth embedding, quantizing vectors to 1/64."""
    vectors = table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return search_index(
        build_index(vectors), vectors.filter(F.col("vec_id") % 20 == 0), k=20
    )


EXACT_TOP_SCORES_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS steps FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.steps, c.steps)::BIGINT AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored QUALIFY rank <= 20
"""


def collapsed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's runs of repeated words and collapse each run to a single copy."""
    return find_runs(table(spark, data_dir, "documents", "doc_id", "text")).drop("text")


def conversation_trie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every distinct conversation prefix and the savings from sharing it."""
    return build_prefix_trie(
        spark.read.parquet(dataset.path(data_dir, "conversations"))
    ).nodes


QUERIES = (
    quality_verdicts,
    bpe_round_trip,
    token_counts,
    jaccard_components,
    source_mix,
    main_text,
    nearest_vectors,
    license_scan,
    personal_data,
    quality_scores,
    exact_top_scores,
    collapsed_documents,
    conversation_trie,
)
