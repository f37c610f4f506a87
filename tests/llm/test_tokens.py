"""Test BPE encoding and prefix token counts against the reference tokenizer libraries."""

import hashlib
from itertools import batched

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phrasecast.llm import bpe, queries
from phrasecast.llm.token_counts import (
    count_tokens,
    truncate_to_budget,
    with_prefix_counts,
)
from tests.llm.support import (
    BYTE_BPE,
    EDGE_CASE_TEXTS,
    PIECE_BPE,
    make_documents_df,
    collect_by_doc_id,
    prose,
    random_strings,
    write_dataset,
)
from tests.support import make_df, physical_plan, collect_sorted

FRAGMENTS = [
    *"aeht  \n\r\t'.,;)=-1é\xa0\x1c\x85\u180e\u200b\u2028▁中😀",
    "the",
    "ing",
    "'s",
    "    ",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *random_strings(2, [*FRAGMENTS, "<|endoftext|>"], 400, 30),
    " " * 70,
    "=" * 70,
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(BYTE_BPE)


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece.SentencePieceProcessor(model_file=PIECE_BPE)


@pytest.mark.parametrize("common_words", [0, 50, 100_000])
def test_token_ids_match_library_for_any_broadcast_size(spark, tokenizer, common_words):
    decoded_df = bpe.decode(
        bpe.encode(make_documents_df(spark, TEXTS), BYTE_BPE, common_words), BYTE_BPE
    )
    texts = [text or "" for text in TEXTS]
    expected = [
        (tokenizer.encode(text, add_special_tokens=False).ids, text) for text in texts
    ]
    assert collect_by_doc_id(decoded_df, "ids", "text") == expected


def test_encode_scans_texts_only_twice(spark, written_plans):
    encoded_df = bpe.encode(
        make_documents_df(spark, TEXTS).repartition(2), BYTE_BPE, common_words=50
    )
    plans = [*written_plans, physical_plan(encoded_df)]
    assert sum("makeValid" in plan for plan in plans) == 2


def test_spark_and_arrow_word_splitting_agree_for_every_character(spark):
    characters = [chr(code) for code in range(0x10100) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"a{x}.{x} b," for x in batch) for batch in batched(characters, 500)
    ]
    texts += [text or "" for text in TEXTS] + ["1." * 100_000]
    words_df = make_documents_df(spark, texts).withColumn(
        "words", bpe.split_words(F.col("text"))
    )
    assert (
        collect_by_doc_id(words_df, "words")
        == bpe.split_words_arrow(pa.array(texts)).to_pylist()
    )


def test_varint_encoding_round_trips_ranks_of_any_size():
    ranks = np.array(
        [0, 1, 127, 128, 16_383, 16_384, 2**21, 2**28, 2**32 - 1, 0], np.uint32
    )
    encoded = bpe._encode_varints(ranks)
    assert list(map(len, encoded.to_pylist())) == [1, 1, 1, 2, 2, 3, 4, 5, 5, 1]
    assert bpe._decode_varints(encoded)[0].tolist() == ranks.tolist()


def test_null_and_empty_texts_have_no_token_ids(spark):
    assert collect_by_doc_id(
        bpe.encode(make_documents_df(spark, [None, ""]), BYTE_BPE), "ids"
    ) == [[], []]


def test_rows_with_duplicate_doc_ids_are_encoded_independently(spark):
    rows = [
        (1, "alpha beta"),
        (1, "alpha beta"),
        (1, "gamma"),
        (None, "delta"),
        (None, "alpha"),
    ]
    encoded_df = bpe.encode(
        make_df(spark, "doc_id BIGINT, text STRING", rows), BYTE_BPE, common_words=0
    )
    actual = collect_sorted(bpe.decode(encoded_df, BYTE_BPE).drop("ids"))
    assert sorted(actual, key=str) == sorted(rows, key=str)


def test_decode_matches_library_for_arbitrary_ids(spark, tokenizer, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 3})
    emoji_ids = tokenizer.encode("😀中").ids
    id_lists = [
        emoji_ids[:1],
        emoji_ids[1:],
        [],
        [50256, 64],
        [99999, 65],
        list(range(90, 260)),
        [],
        [7],
    ]
    ids_df = make_df(
        spark, "doc_id BIGINT, ids ARRAY<INT>", enumerate([*id_lists, None, [None, 64]])
    )
    decoded_df = bpe.decode(ids_df, BYTE_BPE)
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert collect_by_doc_id(decoded_df, "text") == [*expected, "", "a"]
    assert "hashpartitioning" not in physical_plan(decoded_df)


def test_word_table_has_one_row_per_distinct_word(spark):
    word_table = bpe.build_word_table(
        make_documents_df(spark, ["a b b", "a b\n"]), BYTE_BPE
    )
    assert collect_sorted(word_table) == [
        ("\n", 1, [198]),
        (" b", 3, [275]),
        ("a", 2, [64]),
    ]


def test_rejects_tokenizer_that_normalizes_input(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(
            make_documents_df(spark, ["a"]),
            queries.get_tokenizer_path("word_bpe_49k.json"),
        )


def test_round_trip_digests(spark, tmp_path):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    actual = collect_sorted(
        queries.bpe_round_trip(spark, write_dataset(tmp_path, ["a b", None]))
    )
    assert actual == [
        (0, 2, digest("64,275"), digest("a b")),
        (1, 0, digest(""), digest("")),
    ]


def test_prefix_counts_match_encoding_each_prefix_separately(spark, pieces):
    texts = [text for text in [*TEXTS, prose(3)] if len(text or "") < 1000]
    counts_per_doc = collect_by_doc_id(
        with_prefix_counts(make_documents_df(spark, texts), PIECE_BPE), "prefix_counts"
    )
    for text, counts in zip(texts, counts_per_doc):
        prefixes = [(text or "")[:n] for n in range(len(text or "") + 1)]
        assert counts == [len(pieces.encode(prefix)) for prefix in prefixes], text
    assert any(counts != sorted(counts) for counts in counts_per_doc)


def test_full_text_token_counts_match_library(spark, pieces, tmp_path):
    counts_df = queries.token_counts(spark, write_dataset(tmp_path, TEXTS))
    sizes = [
        (len((text or "").encode()), len(pieces.encode(text or ""))) for text in TEXTS
    ]
    expected = [(n_bytes, n_tokens, n_tokens > 4096) for n_bytes, n_tokens in sizes]
    assert collect_by_doc_id(counts_df, "n_bytes", "n_tokens", "over_limit") == expected


@pytest.mark.parametrize("budget", [0, 1, 6])
def test_truncation_keeps_longest_prefix_within_budget(spark, pieces, budget):
    texts = [
        "",
        "the",
        "international relations",
        *random_strings(4, FRAGMENTS, 60, 20),
    ]
    docs_df = with_prefix_counts(
        count_tokens(make_documents_df(spark, texts), PIECE_BPE, budget), PIECE_BPE
    )
    docs_df = docs_df.withColumn(
        "cut", truncate_to_budget(F.col("text"), F.col("prefix_counts"), budget)
    )
    for text, actual in zip(
        texts, collect_by_doc_id(docs_df, "fitting_chars", "cut", "over_limit")
    ):
        max_chars = max(
            n for n in range(len(text) + 1) if len(pieces.encode(text[:n])) <= budget
        )
        assert actual == (max_chars, text[:max_chars], max_chars < len(text))
