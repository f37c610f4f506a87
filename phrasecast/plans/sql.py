"""Shared DuckDB SQL fragments for the reference queries. Most constants are CTE definitions."""


def letter_words(text: str) -> str:
    """Return SQL that tokenizes text into a list of lowercased runs of ASCII letters."""
    return (
        f"list_transform(regexp_extract_all({text}, '[a-zA-Z]+'), lambda w: lower(w))"
    )


def whitespace_words(text: str) -> str:
    """Return SQL that tokenizes text into a list of whitespace-separated words."""
    return rf"regexp_extract_all({text}, '[^ \t\n\r\f]+')"


def unicode_lower(text: str) -> str:
    """Return SQL for Unicode lowercasing, adding two cases DuckDB lacks: dotted I, final sigma."""
    final_sigma_pattern = r"([\p{Lu}\p{Ll}])Σ([^\p{Lu}\p{Ll}]|$)"
    sigma_replaced = rf"regexp_replace({text}, '{final_sigma_pattern}', '\1ς\2', 'g')"
    return f"lower(replace({sigma_replaced}, 'İ', 'i' || chr(775)))"


def typed(term: str) -> str:
    """Return SQL that normalizes a term to its lookup key: trimmed and ASCII-lowercased."""
    trim_chars = "' ' || chr(9) || chr(10) || chr(13) || chr(0) || chr(11)"
    case_mapping = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    return f"translate(trim({term}, {trim_chars}), {case_mapping})"


def utc_date(timestamp: str) -> str:
    """Return SQL for the UTC date of a timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def last_words(text: str, count: str) -> str:
    """Return SQL for the last ``count`` words of a phrase, or the whole phrase if it is shorter."""
    words = f"string_split({text}, ' ')"
    return f"array_to_string({words}[greatest(1, len({words}) - {count} + 1):], ' ')"


def format_probability(value: str) -> str:
    """Return SQL that formats a probability for replies: ``0.25`` or, below 0.001, ``1.0E-4``."""
    digits = f"trim(replace(split_part({value}::VARCHAR, 'e', 1), '.', ''), '0')"
    exponent = f"split_part(printf('%.15e', {value}), 'e', 2)::INT"
    fraction = f"coalesce(nullif({digits}[2:], ''), '0')"
    scientific = f"{digits}[1] || '.' || {fraction} || 'E' || {exponent}"
    return f"CASE WHEN {value} >= 0.001 THEN {value}::VARCHAR ELSE {scientific} END"


def lines_query(table: str, column: str) -> str:
    """Return a query that explodes a text column into ``line_no`` and ``line``, keeping other columns."""
    return rf"""
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS line_no, unnest(parts) AS line
    FROM (
        SELECT * EXCLUDE ({column}),
               regexp_split_to_array(regexp_replace({column}, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n')
               AS parts
        FROM {table} WHERE {column} <> '')"""


def phrases_query(lines_table: str, words_expr: str = letter_words("line")) -> str:
    """Return a query that explodes lines into n-grams, with ``word_no``, ``n`` and ``phrase``."""
    return f"""
    WITH numbered AS MATERIALIZED (
        SELECT row_number() OVER () AS line_id, {words_expr} AS words, * REPLACE (NULL AS line)
        FROM {lines_table}),
    tokens AS (
        SELECT * EXCLUDE (words), generate_subscripts(words, 1) AS word_no, unnest(words) AS w1
        FROM numbered),
    runs AS (
        SELECT *, w1 || ' ' || lead(w1, 1) OVER l AS w2, w2 || ' ' || lead(w1, 2) OVER l AS w3,
               w3 || ' ' || lead(w1, 3) OVER l AS w4, w4 || ' ' || lead(w1, 4) OVER l AS w5
        FROM tokens WINDOW l AS (PARTITION BY line_id ORDER BY word_no))
    SELECT * FROM (
        SELECT * EXCLUDE (line, w1, w2, w3, w4, w5), unnest(range(1, 6)) AS n,
               unnest([w1, w2, w3, w4, w5]) AS phrase
        FROM runs)
    WHERE phrase IS NOT NULL"""


PREFIX_AND_WORD = "regexp_replace(phrase, ' ?[^ ]*$', '') AS prefix, string_split(phrase, ' ')[-1] AS word"


def distribution_query(counts_table: str, partition_by: str = "prefix") -> str:
    """Return a query for next words above the threshold, with ``total``, ``probability``, ``rank``."""
    return f"""
    SELECT *, (sum(cnt) OVER (PARTITION BY {partition_by}))::BIGINT AS total, cnt / total AS probability,
           row_number() OVER (PARTITION BY {partition_by} ORDER BY cnt DESC, word) AS rank
    FROM (SELECT {PREFIX_AND_WORD}, * EXCLUDE (phrase)
          FROM {counts_table} WHERE cnt > 2 AND contains(phrase, ' '))"""


def model_query(counts_table: str, partition_by: str = "prefix") -> str:
    """Return a query for the five most probable next words per prefix."""
    return f"SELECT * FROM ({distribution_query(counts_table, partition_by)}) WHERE rank <= 5"


def strip_patterns(text: str) -> str:
    """Return SQL that removes skip pattern matches from text. Requires the ``PATTERNS`` CTE."""
    text_and_patterns = (
        f"list_prepend({text}, (SELECT list(pattern ORDER BY step) FROM patterns))"
    )
    return f"list_reduce({text_and_patterns}, lambda rest, pattern: regexp_replace(rest, pattern, '', 'g'))"


PATTERNS = """patterns AS (
    SELECT pattern, row_number() OVER (ORDER BY pattern) AS step
    FROM (SELECT DISTINCT pattern FROM skip_patterns WHERE pattern IS NOT NULL))"""

CORPUS_PHRASES = f"corpus_phrases AS ({phrases_query('corpus_lines')})"

COUNTS = f"""{CORPUS_PHRASES},
counts AS (SELECT phrase, n, count(*) AS cnt FROM corpus_phrases GROUP BY ALL)"""

FRESH_PHRASES = f"""fresh_lines AS ({lines_query('fresh_texts', 'body')}),
fresh_phrases AS ({phrases_query('fresh_lines')})"""

PARSED_COUNTS = """parsed AS (
    SELECT *, split_part(line, chr(9), 1) AS phrase, split_part(line, chr(9), 2) AS field,
           CASE WHEN regexp_full_match(field, '[0-9]{1,12}') THEN field::BIGINT END AS cnt
    FROM count_lines)"""

MERGED_COUNTS = f"""{PARSED_COUNTS},
merged AS (SELECT phrase, sum(cnt)::BIGINT AS cnt FROM parsed WHERE cnt IS NOT NULL GROUP BY ALL)"""

LIVE = """live AS (
    SELECT *, row_number() OVER (PARTITION BY prefix ORDER BY probability DESC, word) AS rank
    FROM (SELECT prefix, word, arg_max(probability, written_at) AS probability,
                 max(written_at) AS written_at, count(DISTINCT written_at) AS versions
          FROM model_cells GROUP BY prefix, word))"""

REQUESTS = f"""requests AS (
    SELECT *, {typed('term')} AS typed FROM (SELECT DISTINCT * FROM term_requests))"""

IS_STORED = "IN (SELECT prefix FROM model_cells)"
