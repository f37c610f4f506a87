import random

import pytest

from phrasecast.llm import queries
from phrasecast.llm.license_templates import TEMPLATES, Template
from phrasecast.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    make_documents_df,
    collect_by_doc_id,
    prose,
    random_strings,
)
from tests.support import sample_dir

BSD_LICENSE_TEXT = next(
    template.text for template in TEMPLATES if template.label == "bsd"
)


def test_base_phrases_match_brute_force(spark):
    fragments = [
        "GNU general ",
        "Public_",
        "license",
        "Apache-",
        "CC ",
        "by",
        "MIT\n",
        *" é/",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "ends in mit",
        "license starts",
        *random_strings(5, fragments, 500, 25),
    ]
    result_df = scan_licenses(make_documents_df(spark, texts))
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
    assert collect_by_doc_id(result_df, *columns) == list(
        map(brute_force.license_mentions, texts)
    )


def test_each_notice_matches_only_its_own_template_label(spark):
    texts = [
        f"{prose(i)}\n{t.text.upper()}\n{prose(i)}" for i, t in enumerate(TEMPLATES)
    ]
    actual = collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts)), "base_labels", "labels", "score"
    )
    for template, (base_labels, labels, score) in zip(TEMPLATES, actual):
        assert (labels, score) == (sorted({template.label, *base_labels}), 1.0)


def test_fuzzy_match_allows_rewording_but_requires_key_phrases_and_word_order(spark):
    texts = [
        BSD_LICENSE_TEXT.replace(
            "Redistribution and use", "Any redistribution or other use"
        ),
        BSD_LICENSE_TEXT.replace("are permitted", "are not permitted"),
        " ".join(reversed(BSD_LICENSE_TEXT.split())),
        "see the Apache license",
        prose(1),
    ]
    assert collect_by_doc_id(
        scan_licenses(make_documents_df(spark, texts)), "labels", "score"
    ) == [
        (["bsd"], pytest.approx(19 / 21)),
        ([], 0.0),
        ([], 0.0),
        (["apache"], 0.5),
        ([], 0.0),
    ]


def test_detects_license_and_version_from_spdx_headers(spark):
    labels_by_header = {
        "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
        "# SPDX-License-Identifier: LGPL-3.0-only": ["lgpl-3.0"],
        "/* spdx-license-identifier: (BSD-3-Clause) */": ["bsd"],
        "SPDX-License-Identifier: GPL-1.0": [],
        "an SPDX license identifier, as they say at MIT": [],
    }
    assert collect_by_doc_id(
        scan_licenses(make_documents_df(spark, labels_by_header)), "labels"
    ) == [*labels_by_header.values()]


def test_indexed_search_matches_exhaustive_alignment(spark):
    rng = random.Random(3)
    notice = list("abcdeabfghijckl")

    def min_edit_distance(words):
        row = [0] * (len(words) + 1)
        for notice_word in notice:
            prev_row, row = row, [row[0] + 1]
            for j, word in enumerate(words):
                row.append(
                    min(
                        prev_row[j] + (word != notice_word),
                        prev_row[j + 1] + 1,
                        row[j] + 1,
                    )
                )
        return min(row)

    texts = [
        rng.choices("abcx", k=5) + notice + rng.choices("jklx", k=5) for _ in range(300)
    ]
    for words in texts:
        for pos in rng.choices(range(18), k=rng.randint(0, 8)):
            words[pos : pos + rng.randint(0, 1)] = rng.choices(
                "abfx", k=rng.randint(0, 1)
            )
    docs = make_documents_df(spark, map(" ".join, texts))
    scores = collect_by_doc_id(
        scan_licenses(docs, [Template("own", " ".join(notice), ())]), "score"
    )
    assert scores == [
        1 - edits / 15 if edits <= 3 else 0 for edits in map(min_edit_distance, texts)
    ]


def test_query_matches_reference_sql(spark):
    result_df = queries.license_scan(spark, sample_dir("sf0.01"))
    assert_matches_sql(
        result_df, sample_dir("sf0.01"), "documents", queries.LICENSE_MENTIONS_SQL
    )
