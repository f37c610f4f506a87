"""A small edge-case dataset. All of its text, including the corrupted parts, is synthetic test data.

It contains nulls, duplicates, ties, boundary values, and hot keys that make up a third of their table.
"""

import base64
import json
import random
from pathlib import Path

from phrasecast.sources import schemas
from tests.support import timestamp_at, write_table

WORDS = "vu vu vu ek ek ol ith thou kelvin kel vin a ab abc".split()

EDGE_CASE_LINES = [
    None,
    "",
    " \t ",
    "123 !!!",
    "\u212aelvin \u0130stanbul kelvin",
    "\u212a",
    "Don't stop: 4th café, ΟΔΟΣ 😀",
    'a\x0bb c\xa0d\fe \u2028 "quoted" back\\slash\tnul\0',
    "<tr><td><a href=//node-10.example.org/>[[Vu|ek]]</a></td></tr>",
    "x" * 1200 + " vu",
    "vu " * 40,
    "* without  thought, to town.  ",
]

EDGE_CASE_COUNT_LINES = [
    None,
    "",
    "vu ek",
    "17",
    "vu ek\t",
    "\t7",
    "vu ek\t-3",
    "vu ek\t+3",
    "vu ek\t 3",
    "vu ek\t3\u2028",
    "vu ek\t1,000",
    "vu ek\t1.0",
    "vu ek\t٣",
    "vu ek\t1234567890123",
    "vu big\t999999999999",
    "vu zero\t0",
    "vu ol\t007\textra\tfields",
    '"vu" \\é\t5',
    "vu  two spaces\t4",
    "trailing \t4",
    " leading\t4",
    "Vu \uffee\t9",
    "Vu 😀\t9",
]

EDGE_CASE_TERMS = [
    None,
    "",
    " \0\t",
    "  Vu ",
    "\x0bVU EK\r\n",
    "vu  ek",
    "vu,",
    "vu\f",
    "\xa0vu",
    "v",
    "vuu",
    "uv",
    "vu e",
    "vuek",
    "kelvinvu",
    "É",
    "é",
    "😀u",
    "v%",
    "v_",
    "12",
    "a b c d vu ek",
    "x" * 1200 + "vu",
]


def encode_base64(text: str | bytes) -> str:
    return base64.b64encode(text.encode() if isinstance(text, str) else text).decode()


def make_cell(word: str, value: str) -> dict:
    return {
        "column": encode_base64(f"prob:{word}"),
        "timestamp": 1,
        "$": encode_base64(value),
    }


def body(prefix: str, cells: object, **json_kwargs: object) -> str:
    return json.dumps(
        {"Row": [{"key": encode_base64(prefix), "Cell": cells}]}, **json_kwargs
    )


EDGE_CASE_BODIES = [
    None,
    "",
    "Not found",
    "<html><body>502</body></html>",
    "[]",
    '{"Row":[]}',
    '{"Row":{"key":"dnU="}}',
    '{"Row":[{"key":"dnU="}]}',
    body("cut", [make_cell("ek", "0.5")])[:-2],
    body("trailing", [make_cell("ek", "0.5")]) + " x",
    body("quotes", [make_cell("ek", "0.5")]).replace('"', "'"),
    json.dumps({"Row": [{"Cell": make_cell("keyless", "0.5")}]}),
    json.dumps(
        {
            "Row": [
                {"key": "%%", "Cell": make_cell("ek", "0.5")},
                {"key": encode_base64("second")},
            ]
        }
    ),
    body("vu", make_cell("ek", "1.0")),
    body(
        "vu",
        [
            make_cell("ek", "0.2"),
            make_cell("ek", "0.20"),
            make_cell("ek", "0.7"),
            make_cell("ol", "1.0E-4"),
        ],
    ),
    body(
        "é 😀",
        [
            make_cell('"q"\\', "0.25"),
            make_cell("prob:é", ".5"),
            make_cell("x" * 90, "2e-1"),
        ],
        indent=2,
    ),
    body(
        "odd",
        [
            make_cell("nan", "NaN"),
            make_cell("suffix", "1d"),
            make_cell("padded", " 1"),
            7,
            None,
            {},
        ],
    ),
    body(
        "bad",
        [
            {"column": "%%?*", "$": encode_base64("1")},
            {"column": encode_base64(b"\xff"), "$": "MQ=="},
        ],
    ),
    body(
        "half",
        [
            {"column": encode_base64("prob:a")},
            {"column": 1234, "$": "MQ=="},
            make_cell("b", "1"),
        ],
    ),
]


def write_edge_case_dataset(output_dir: Path) -> str:
    """Write every table of the edge-case dataset to `output_dir` as Parquet."""
    rng = random.Random(7)

    def random_phrase(max_words: int) -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(1, max_words)))

    def with_duplicates(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, 10) + [rows[-1]] * (len(rows) // 2)
        return rng.sample(rows, len(rows))

    lines = EDGE_CASE_LINES * 3 + [random_phrase(12) for _ in range(150)]
    folders = [None, "", "Hot", "hot", "hot", "hot", "a/b=é"]
    corpus_rows = []
    for line_number, line in enumerate(lines):
        hours = rng.choice([0, 23.99, 167.99, 168, 170, 336, 24 * 7 * 15])
        written_at = rng.choice([None] + [timestamp_at(hours=hours)] * 9)
        arrived_at = timestamp_at(hours=hours + rng.choice([-30, 0, 1, 24, 24.001, 70]))
        file_id = rng.choice([0, 0, 0, 1, 2, 3, 4, 5])
        corpus_rows.append(
            (file_id, line_number, rng.choice(folders), written_at, arrived_at, line)
        )

    line_endings = ["\n", "\r", "\r\n", "\n\r"]
    texts = [None, "", "\n", "\r\n\r\n", "vu ek", "vu ek", "a\x0bb\fc\u2028d\n\n"] + [
        "".join(
            (line or "") + rng.choice(line_endings) for line in rng.sample(lines, 5)
        )
        + random_phrase(3)
        for _ in range(20)
    ]
    count_lines = EDGE_CASE_COUNT_LINES + [
        f"{random_phrase(3)}\t{rng.randint(1, 3)}" for _ in range(200)
    ]
    patterns = [
        r"\.",
        ",",
        ",",
        "",
        None,
        "ith",
        "thou",
        "Vu",
        "  +$",
        r"^\* ",
        "<[^<>]*>",
        "\xa0",
    ]

    prefixes = (
        ["vu"] * 30
        + ["é", "", "Vu", "a b c d e", "vu  ek"]
        + [random_phrase(4) for _ in range(50)]
    )
    probabilities = [1.0, 0.5, 0.5, 0.25, 1 / 3, 0.001, 1e-4, 2.5e-9]
    cells = {
        (
            prefix,
            rng.choice([*WORDS, 'q"\\', "é"]),
            timestamp_at(days=rng.randint(0, 6)),
        ): (rng.choice(probabilities))
        for prefix in prefixes * 3
    }

    requests = []
    for request_id, term in enumerate(
        EDGE_CASE_TERMS * 2 + [random_phrase(3) for _ in range(150)] + ["vu"] * 100
    ):
        minutes = rng.choice([0, 1, 3, 22]) * 1440 + rng.choice(
            [-0.01, 0, 5, 10.01, 15, 60, 200]
        )
        logged_at = timestamp_at(
            minutes=minutes + rng.choice([-500, 0, 0, 1, 60, 60.01, 4000])
        )
        visitor_id = rng.choice([None, 1, 1, 1, 2, 3])
        next_word = rng.choice([None, "Ek", *WORDS])
        requests.append(
            (
                request_id,
                visitor_id,
                timestamp_at(minutes=minutes),
                logged_at,
                term,
                next_word,
            )
        )

    tables = {
        "corpus_lines": with_duplicates(corpus_rows),
        "fresh_texts": [(n, rng.choice(folders), text) for n, text in enumerate(texts)],
        "count_lines": with_duplicates(
            [(n % 3, n, line) for n, line in enumerate(count_lines)]
        ),
        "skip_patterns": [
            (f"list{n % 2}", n, pattern) for n, pattern in enumerate(patterns)
        ],
        "model_cells": with_duplicates(
            [(p, w, value, timestamp) for (p, w, timestamp), value in cells.items()]
        ),
        "row_dumps": [
            (n, timestamp_at(days=n // 8), text)
            for n, text in enumerate(EDGE_CASE_BODIES)
        ],
        "term_requests": with_duplicates(requests),
        "documents": list(enumerate(texts)),
        "pages": list(enumerate(EDGE_CASE_LINES + texts)),
    }
    for name, rows in tables.items():
        write_table(
            output_dir / f"{name}.parquet", schemas.SCHEMAS_BY_TABLE[name], rows
        )
    return str(output_dir)
