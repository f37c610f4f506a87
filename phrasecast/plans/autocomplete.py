"""Queries that answer autocomplete requests."""

from pyspark.sql import DataFrame, SparkSession

from phrasecast.jobs import serving
from phrasecast.jobs.end_to_end import text_to_suggestions
from phrasecast.operators import suggest as answering
from phrasecast.operators import term_repair
from phrasecast.operators.model import model_from_lines
from phrasecast.operators.ngrams import count_vocabulary
from phrasecast.plans import dataset, sql
from phrasecast.sources.tables import read_table

SAMPLE_TERM = "  Vu "


def suggest_term(
    spark: SparkSession, data_dir: str, term: str = SAMPLE_TERM
) -> DataFrame:
    """Look up the ranked next words for one term in the stored model."""
    return serving.look_up_term(spark, dataset.path(data_dir, "model_cells"), term)


SUGGEST_TERM_SQL = f"""
WITH {sql.LIVE} SELECT word AS label, probability, rank FROM live WHERE prefix = 'vu'
"""


def suggest(spark: SparkSession, data_dir: str, term: str = SAMPLE_TERM) -> DataFrame:
    """Preview one term's suggestions from the corpus model, counting only that term's phrases."""
    return answering.suggest(
        model_from_lines(dataset.read_text_for_counting(spark, data_dir)), term
    )


SUGGEST_SQL = f"""
WITH {sql.COUNTS}
SELECT word AS label, probability, rank FROM ({sql.model_query('counts')}) WHERE prefix = 'vu'
"""


def suggest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranked suggestions for every logged request, with a hit, miss or error status."""
    model = dataset.model(spark, data_dir)
    requests = dataset.read_requests(spark, data_dir)
    return answering.suggest_batch(model, requests)


SUGGEST_BATCH_SQL = f"""
WITH {sql.LIVE}
SELECT request_id,
       CASE WHEN term IS NULL THEN 'error' WHEN word IS NULL THEN 'miss' ELSE 'hit' END AS status,
       word AS label, probability, rank
FROM term_requests LEFT JOIN live ON prefix = {sql.typed('term')}
"""


def suggestions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render and write the JSON reply for every live prefix, then read the replies back."""
    output_path = dataset.new_output_path(spark, "replies")
    serving.render_replies(spark, dataset.path(data_dir, "model_cells"), output_path)
    return read_table(spark, output_path)


SUGGESTIONS_JSON_SQL = f"""
WITH {sql.LIVE}
SELECT prefix,
       to_json(list(struct_pack(label := word, probability := {sql.format_probability('probability')})
                    ORDER BY rank))::VARCHAR AS reply
FROM live GROUP BY prefix
"""


def autocomplete_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the JSON reply to every logged request, then read the replies back."""
    model_path = dataset.path(data_dir, "model_cells")
    requests_path = dataset.path(data_dir, "term_requests")
    output_path = dataset.new_output_path(spark, "replies")
    serving.answer_requests(spark, model_path, requests_path, output_path)
    return read_table(spark, output_path)


AUTOCOMPLETE_JOB_SQL = f"""
SELECT request_id, CASE WHEN term IS NULL THEN 'error' ELSE coalesce(reply, '[]') END AS reply
FROM term_requests LEFT JOIN ({SUGGESTIONS_JSON_SQL}) ON prefix = {sql.typed('term')}
"""


def text_to_suggestions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the resumable pipeline from text files to suggestions for every requested term."""
    corpus_path = dataset.export_corpus_files(spark, data_dir)
    requests_path = dataset.path(data_dir, "term_requests")
    return text_to_suggestions(
        spark, corpus_path, requests_path, dataset.new_output_path(spark, "stages")
    )


TEXT_TO_SUGGESTIONS_JOB_SQL = f"""
WITH {sql.COUNTS}, {sql.REQUESTS},
demand AS (SELECT typed, count(*) AS requests FROM requests WHERE term IS NOT NULL GROUP BY typed)
SELECT typed, requests, string_agg(word, ' ' ORDER BY rank) AS suggestions,
       max(probability) AS top_probability
FROM demand LEFT JOIN ({sql.model_query('counts')}) ON prefix = typed GROUP BY typed, requests
"""


def suggest_backoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each request by backing off to its longest word suffix found in the live model."""
    model = dataset.model(spark, data_dir)
    requests = dataset.read_requests(spark, data_dir)
    return answering.suggest_with_backoff(model, requests)


SUGGEST_BACKOFF_SQL = f"""
WITH {sql.LIVE}, {sql.REQUESTS},
endings AS (
    SELECT request_id, array_to_string({sql.letter_words('term')}, ' ') AS words,
           unnest(range(1, least(4, len({sql.letter_words('term')})) + 1)) AS size
    FROM requests)
SELECT request_id, rank, prefix, word AS label, probability
FROM endings JOIN live ON prefix = {sql.last_words('words', 'size')} AND rank <= 5
QUALIFY size = max(size) OVER (PARTITION BY request_id)
"""


def complete_partial_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete each term's partial last word using the most frequent corpus phrases."""
    counts = dataset.count_corpus_ngrams(spark, data_dir, selective=True)
    requests = dataset.read_requests(spark, data_dir)
    return term_repair.complete_partial_words(counts, requests)


COMPLETE_PARTIAL_WORD_SQL = f"""
WITH {sql.COUNTS}, {sql.REQUESTS},
cuts AS (SELECT *, unnest(range(1, length(phrase))) AS cut FROM counts WHERE cnt > 2)
SELECT phrase[:cut] AS typed,
       row_number() OVER (PARTITION BY typed ORDER BY cnt DESC, phrase) AS rank, phrase, cnt
FROM cuts
WHERE phrase[:cut] IN (SELECT typed FROM requests) AND NOT contains(phrase[cut + 1:], ' ')
QUALIFY rank <= 5
"""


def suggest_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct each mistyped term to a live prefix at edit distance one, with its top next word."""
    model = dataset.model(spark, data_dir)
    requests = dataset.read_requests(spark, data_dir)
    return term_repair.correct_typos(model, requests)


SUGGEST_FUZZY_SQL = f"""
WITH {sql.LIVE}, {sql.REQUESTS},
demand AS (SELECT typed, count(*) AS asked FROM requests GROUP BY typed),
terms AS (
    SELECT typed, unnest(range(length(typed) + 1)) AS i
    FROM demand WHERE typed <> '' AND typed NOT {sql.IS_STORED}),
gaps AS (
    SELECT prefix, left(prefix, j) AS head, substr(prefix, j + 2) AS tail
    FROM (SELECT prefix, unnest(range(length(prefix))) AS j FROM live WHERE rank = 1)),
near AS (
    SELECT typed, prefix
    FROM terms JOIN gaps ON head = left(typed, i) AND tail = substr(typed, i + 1)
    UNION
    SELECT typed, prefix
    FROM terms JOIN gaps ON head = left(typed, i) AND tail = substr(typed, i + 2)
    UNION
    SELECT typed, prefix FROM terms JOIN live ON prefix = left(typed, i) || substr(typed, i + 2))
SELECT near.typed, count(*) OVER (PARTITION BY near.typed) AS candidates, prefix AS corrected,
       word AS label
FROM near JOIN live USING (prefix) LEFT JOIN demand ON demand.typed = prefix
WHERE rank = 1
QUALIFY 1 = row_number() OVER (PARTITION BY near.typed ORDER BY asked DESC NULLS LAST, prefix)
"""


def split_joined_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing spaces in terms using the most likely word segmentation."""
    vocabulary = count_vocabulary(dataset.read_corpus(spark, data_dir))
    return term_repair.split_joined_words(
        vocabulary, dataset.read_requests(spark, data_dir)
    )
