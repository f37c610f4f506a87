"""All addresses, numbers and credentials here are synthetic test data."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from phrasecast.llm import pii, queries
from phrasecast.llm.pii_examples import generate_synthetic_examples
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    collect_by_doc_id,
    random_strings,
    write_dataset,
)
from tests.support import physical_plan

FRAGMENTS = [
    *"ab_@@..-+ ()01😀\n",
    "255.",
    "256",
    "007.",
    "x.y",
    "4111 1111",
    "1111-1111",
    "+49 30",
]


def redact_texts(spark, detector, texts):
    detected_df = pii.find_personal_data(make_documents_df(spark, texts), detector)
    return collect_by_doc_id(pii.redact(detected_df), "text")


def test_well_formed_spans_match_brute_force(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_strings(6, FRAGMENTS, 1500, 25),
        *random_strings(7, FRAGMENTS[-7:], 500, 9),
    ]
    texts += random_strings(8, ["255.", "256", "007.", "1.", " "], 200, 9)
    texts += [
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "1.2.3.999 0001.2.3.4",
        "é 4111 1111 1111 1111",
    ]
    result_df = queries.personal_data(spark, write_dataset(tmp_path, texts))
    total_counts = Counter()
    for text, (*counts, digest, spans) in zip(
        texts, collect_by_doc_id(result_df, *result_df.columns[1:])
    ):
        expected = brute_force.find_pii_spans(text)
        kind_counts = Counter(kind for kind, _, _ in expected)
        serialized_spans = [":".join(map(str, span)) for span in expected]
        assert counts == [
            kind_counts[kind] for kind in ("email", "ip", "card", "phone")
        ], text
        assert digest == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert [
            span for span in spans.split(",") if span in serialized_spans
        ] == serialized_spans
        total_counts += kind_counts
    assert min(total_counts.values()) > 10 and len(total_counts) == 4


def test_redacts_ambiguous_spans_based_on_format_and_context(spark, detector):
    checksum = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    redactions = {
        "Write to jo [at] example [dot] org today": "Write to [EMAIL] today",
        "Please call (212) 555-0147 tonight": "Please call [PHONE] tonight",
        "paid with 4111111111111112 again": "paid with [CARD] again",
        "her SSN is 078-05-1120.": "her SSN is [NATIONAL_ID].",
        "send it to DE00 1234 5678 9012 3456 78, thanks": "send it to [IBAN], thanks",
        "seen from 2001:db8::ff00:42 twice": "seen from [IP] twice",
        f'token = "{checksum}"': 'token = "[SECRET]"',
    }
    non_pii_texts = [
        f"fixed in commit {checksum}",
        "your order 4111111111111112 has shipped",
        "on 2024-03-15 at 12:30:45",
        "about 12 500 000 people lived there in 1990-2005",
        "sold 12 @ 1.30 each",
        None,
        "",
    ]
    assert redact_texts(spark, detector, [*redactions, *non_pii_texts]) == [
        *redactions.values(),
        *non_pii_texts,
    ]


def test_held_out_precision_and_recall(spark, detector):
    held_out_df = generate_synthetic_examples(spark, 1500, seed=99).withColumnRenamed(
        "spans", "truth"
    )
    is_correct, is_detected = [], []
    for row in pii.find_personal_data(held_out_df, detector).collect():
        true_spans = {(span.kind, span.start) for span in row.truth}
        predicted_spans = {(span.kind, span.start) for span in row.spans}
        is_correct += [
            (span.kind, span.start) in true_spans
            for span in row.spans
            if not span.certain
        ]
        is_detected += [span in predicted_spans for span in true_spans]
    assert np.mean(is_correct) > 0.97 and np.mean(is_detected) > 0.97


# Handwritten independently of the masks. Braces mark the spans that should be redacted.
ANNOTATED_SAMPLES = """
Mobile: {07700 900123}
Ring me on {020 7946 0958}
You can reach me at {415-555-0132} after six.
Our office: {(312) 555-0188}, closed on Sundays
Tel: {0161 496 0753}
Telefon: {030/2312534}
Appelez le {01 99 00 42 17} demain
Her cell is {646.555.0110}
Fax {0113 496 0021} or write to us
For bookings phone {(02) 5550 1234}.
WhatsApp {0491 570 156}
Ask for Sam on {202-555-0173}
Charged to Visa {4000 1234 5678 9011} yesterday
Card no. {5100-1234-5678-9012}
amex {3400 123456 78901}
SSN: {000-12-3456}
His social security number is {987654320}.
Pay into {GB00 TEST 1234 5612 3456 78} by Friday
The gateway is {2001:db8:85a3::8a2e:370:7334}.
ping {fe80::1ff:fe23:4567:890a} first
contact {sam(at)example(dot)com} for details
Schreib an {jürgen@beispiel.example}
export API_KEY={q7Zt2Lw9Xk4Rb8Nc1Vm5Hs3J}
Authorization: Bearer {a1B2c3D4e5F6g7H8i9J0k1L2m3N4}
He got the call on 2024-03-15
The mobile market grew in 2019-2020
Revenue: 2019 2020 2021 2022
x = a[1::2]
Phone sales reached 1 250 000 units
The phone was released on 09.11.2007
They will call in 2025/26 at the latest
Credit fell to 350 000 000 euros
The card index covers 1914-1918
Cell counts were 120 340 560 per plate
Olympic years: 1996 2000 2004 2008
return std::vector<int>(a::b);
odd = values[::2]
The server restarted at 23:59:58
Logged from 2023-11-02 14:05 onwards
ISBN 9780000000003 is out of print
Order 123-456-7890 left the warehouse
See pages 1021-1044 of the report
The population rose to 8336817 by then
Pi is about 3.14159265358979
Timestamp 1700000000 is in November
The lottery drew 12 19 23 41
Security spending was 741.25 million
A key result appeared in docs/2021/annual-report_v2
The object id is 123e4567-e89b-12d3-a456-426614174000
Merged as 3f786850e387550fdab836ed7e6dc881de23001b last week
""".strip().split("\n")


def test_precision_and_recall_on_handwritten_sentences(spark, detector):
    texts = [re.sub("[{}]", "", line) for line in ANNOTATED_SAMPLES]
    redacted = [
        re.sub(r"\[[A-Z_]+\]", "#", text)
        for text in redact_texts(spark, detector, texts)
    ]
    is_correct = [
        text == re.sub("{.*}", "#", line)
        for text, line in zip(redacted, ANNOTATED_SAMPLES)
    ]
    recall = np.mean(
        [x for x, line in zip(is_correct, ANNOTATED_SAMPLES) if "{" in line]
    )
    precision = np.mean([x for x, text in zip(is_correct, redacted) if "#" in text])
    assert precision >= 0.9 and recall >= 0.9
    assert all(is_correct[:2]) and all(is_correct[24:28])


def test_does_not_redact_codes_quantities_or_identifiers_resembling_pii(
    spark, detector
):
    # All values are synthetic test data.
    non_pii_texts = [
        "ZIP 94103-1234 is in the city",
        "The matrix has 1024 2048 4096 8192 rows",
        "Ports 8080 8081 8082 8083 are open",
        "primary key customer_address_line_1",
        "token count_of_tokens_in_batch_2",
        "MAC 00:1a:2b:3c:4d:5e is the device",
        "They ran 100 200 1500 metres",
        "Product AB12 CDEF 3456 7890 is sold out",
    ]
    redactions = {
        "My number is 07700 900456": "My number is [PHONE]",
        "Sprich mit mir: 0171 3920042": "Sprich mit mir: [PHONE]",
        "password: hunter2hunter2hunter2": "password: [SECRET]",
    }
    assert redact_texts(spark, detector, [*non_pii_texts, *redactions]) == [
        *non_pii_texts,
        *redactions.values(),
    ]


def test_merges_overlapping_spans_and_preserves_surrounding_text(spark, detector):
    texts = ["😀 a@10.0.0.1\ufeffb@c.de", "\ufeff1.2.3.4 x 1.2.3.4", "a@b.c_d@e.f"]
    expected = ["😀 [EMAIL]\ufeff[EMAIL]", "\ufeff[IP] x [IP]", "[EMAIL][EMAIL]"]
    assert redact_texts(spark, detector, texts) == expected


def test_handles_long_runs_and_thousands_of_spans(spark, detector):
    texts = [
        "(" + "a" * 300_000,
        "x@" + "y." * 100_000 + "z",
        "1 " * 100_000,
        "é a@b.cc, " * 5000,
    ]
    assert redact_texts(spark, detector, texts) == [
        texts[0],
        "[EMAIL]",
        texts[2],
        "é [EMAIL], " * 5000,
    ]


def test_untrained_detector_finds_only_well_formed_spans(spark):
    untrained_detector = pii.train_detector(generate_synthetic_examples(spark, 0))
    assert redact_texts(spark, untrained_detector, ["a@b.cc or (212) 555-0147"]) == [
        "[EMAIL] or (212) 555-0147"
    ]


@pytest.mark.parametrize("precision, expected", [(1.0, 0.7), (0.75, 0.3), (0.1, 0.3)])
def test_calibrated_threshold_meets_target_precision(precision, expected):
    scores = np.array([0.9, 0.8, 0.6, 0.4, 0.2])
    labels = np.array([1, 1, 0, 1, 0], bool)
    assert pii.calibrate_threshold(scores, labels, precision) == pytest.approx(expected)
    assert pii.calibrate_threshold(scores, labels & False, precision) > 1


def test_redaction_plan_has_no_python_udf_or_shuffle(spark, detector):
    plan = physical_plan(
        pii.redact(pii.find_personal_data(make_documents_df(spark, ["a"]), detector))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
