"""Shared test data and helpers for the operator tests. All texts are synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from phrasecast.llm import queries
from tests.support import assert_same_rows, make_df, collect_sorted, write_table

BYTE_BPE = queries.get_tokenizer_path(queries.BYTE_BPE_FILE)
PIECE_BPE = queries.get_tokenizer_path(queries.PIECE_BPE_FILE)

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
LABELS_SCHEMA = "doc_id BIGINT, quality INT, toxic INT"

_SYLLABLES = "ka lo mi ne ru sa te vo é ßi".split()
_VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ["", *_SYLLABLES]
]
_WEIGHTS = [1 / rank for rank in range(1, len(_VOCABULARY) + 1)]


def prose(seed: int, n_words: int = 80) -> str:
    """Generate synthetic sentences with a Zipf-like word distribution."""
    rng = random.Random(seed)
    words = rng.choices(_VOCABULARY, _WEIGHTS, k=n_words)
    return "".join(
        word + rng.choice([" "] * 14 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def junk(seed: int) -> str:
    """Generate low-quality text: a navigation menu, all caps or symbol noise."""
    words = prose(seed).split()
    return [" | ".join(words), "!! ".join(words).upper(), "$$$ ".join(words)][seed % 3]


def random_strings(
    seed: int, alphabet: Iterable[str], count: int, max_length: int
) -> list[str]:
    """Generate random strings of 1 to ``max_length`` characters or fragments from ``alphabet``."""
    rng, alphabet = random.Random(seed), list(alphabet)
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "a\x00b \x1c \x85 \xa0 \u2028 \u3000 c",
    "\ufeffÀ İ \u212a 😀 👩\u200d👩\u200d👧 中文 ▁ ﬁ",
    "it's  <|endoftext|><s> </s>\n\n\n  x<unk>  ",
    "same line\nsame line\r\n \n \nsame line\n",
    "x" * 5000,
    prose(0, 30_000),
]
EDGE_CASE_ROWS = [
    (1, prose(1), "xx", "a", 1),
    (1, prose(1), "xx", "a", 1),
    (1, prose(2, 60), None, "a", None),
    (None, prose(3), "xx", None, 3),
    (2, None, None, None, None),
    (3, "", "xx", "", 0),
]
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key size ids spans Score kept labels n_words n_tokens position statistics words "
    "input0 mark trusted place found group block source_size certain candidates runs ranks lane"
).split()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, "doc_id BIGINT, text STRING", enumerate(texts))


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` ordered by ``doc_id``, as tuples or, for a single column, as scalars."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [column.to_pylist() for column in table.columns[1:]]
    return list(zip(*values)) if len(values) > 1 else values[0]


def write_dataset(
    data_dir, texts: list, quality_labels: dict[int, int] | None = None
) -> str:
    rows = [
        (i, text, "xx", f"s{i % 4}", len(text or "")) for i, text in enumerate(texts)
    ]
    write_table(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, rows)
    write_table(
        data_dir / "labels.parquet",
        LABELS_SCHEMA,
        [(*x, 0) for x in (quality_labels or {}).items()],
    )
    return str(data_dir)


def assert_matches_sql(df: DataFrame, data_dir: str, table: str, sql: str) -> None:
    """Assert that ``df`` has the same types and rows as a DuckDB query over ``table``.

    Only the columns returned by the query are compared.
    """
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected: pa.Table = connection.sql(sql).to_arrow_table()
    actual = df.select(expected.schema.names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, collect_sorted(expected))
