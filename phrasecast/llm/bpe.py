"""Byte-level BPE tokenization using a lookup table of distinct words.

Spark splits the texts into words, the tokenizer encodes each distinct word in the corpus once, and
the token ids are joined back to every occurrence. The texts are read twice. The first pass counts
the words. The second stores each text as the frequency ranks of its common words, typically one or
two bytes each, plus a list of its rare words. Common words account for all the skew, so they get
their ids through a broadcast join. Rare words go through a shuffle join, and their ids then replace
the placeholders left in each text. Decoding looks up the bytes of each token id.

The broadcast joins run on Arrow lists, which avoids creating a Spark row per word and token.
"""

import io
import json
import os
import re
from collections.abc import Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import AddedToken, Tokenizer, models, pre_tokenizers

from phrasecast.llm.batches import (
    SLICE_BYTES,
    to_list_array,
    from_raw_bytes,
    hash_strings,
    lengths_to_offsets,
    to_raw_bytes,
    release_memory,
    releasing_memory,
    slice_batches,
    slices,
    to_numpy,
    configure_arrow_batch_size,
)
from phrasecast.llm.columns import (
    text_or_empty,
    restore_passthrough_columns,
    alias_passthrough_columns,
    with_struct_fields,
)
from phrasecast.scaling.joins import skew_join
from phrasecast.scaling.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    materialize_in_folder,
)
from phrasecast.scaling.sizes import repartition_before_fan_out, disable_broadcast

_MAX_COMMON_WORD_BYTES = 32
_PACK_BATCH_SIZE = 1 << 16
_RARE_WORD_RANK = 0
"""The placeholder rank for any word that is not in the common-word lexicon."""

# Bytes that a byte-level vocabulary maps to the same code point. The rest map to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Non-ASCII Unicode whitespace, with each character's UTF-8 bytes read as a little-endian integer.
_MULTIBYTE_WHITESPACE = [
    int.from_bytes(chr(code).encode(), "little")
    for code in (
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
]


def split_words(text: Column) -> Column:
    """Split text into words at boundaries that no token can span.

    Splits occur before whitespace, and between an ASCII letter and a following period or comma.
    """
    word_pattern = r"(?U)\s*+\S[^\s.,]*+(?:(?<![A-Za-z])[.,][^\s.,]*+)*+|\s++"
    return F.regexp_extract_all(text, F.lit(word_pattern), 0)


def split_words_arrow(texts: pa.Array) -> pa.ListArray:
    """Split an Arrow array like ``split_words``, using offsets into the input's byte buffer."""
    data, offsets = to_raw_bytes(texts)
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    lead_indices = np.flatnonzero(data >= 0xC2)
    lead_indices = lead_indices[
        np.isin(data[lead_indices], [space & 0xFF for space in _MULTIBYTE_WHITESPACE])
    ]
    for byte_offsets in (np.arange(2), np.arange(3)):
        utf8_values = (
            data.take(lead_indices[:, None] + byte_offsets, mode="clip")
            @ 256**byte_offsets
        )
        is_space[
            lead_indices[np.isin(utf8_values, _MULTIBYTE_WHITESPACE), None]
            + byte_offsets
        ] = True
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = is_space[1:] > is_space[:-1]
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_start[punct_indices] = (data[punct_indices - 1] | 0x20) - np.uint8(ord("a")) < 26
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_list_array(
        from_raw_bytes(data, starts, pa.string()), np.searchsorted(starts, offsets)
    )


def build_word_table(
    docs: DataFrame, tokenizer_path: str, packed: bool = False
) -> DataFrame:
    """Return each distinct ``word`` with its count ``cnt`` and its token ``ids``.

    The ids are varint-encoded binary if ``packed`` is set, and an integer array otherwise.
    """
    definition = json.dumps(_read_tokenizer_definition(tokenizer_path))

    @F.arrow_udf("binary" if packed else "array<int>")
    @releasing_memory
    def encode_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for words in (
            chunk for batch in batches for chunk in batched(to_numpy(batch), 1000)
        ):
            tokenizer = tokenizer or _build_word_encoder(json.loads(definition))
            encodings = tokenizer.encode_batch_fast(
                list(words), add_special_tokens=False
            )
            ids = pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
            yield (
                _concat_binaries(
                    _encode_varints(to_numpy(ids.values)), _list_offsets(ids)
                )
                if packed
                else ids
            )

    words = docs.select(F.explode(split_words(text_or_empty("text"))).alias("word"))
    counts = repartition_before_fan_out(
        words.groupBy("word").agg(F.count("*").alias("cnt"))
    )
    return counts.withColumn("ids", encode_words("word"))


def encode(
    docs: DataFrame, tokenizer_path: str, common_words: int = 1_000_000
) -> DataFrame:
    """Replace ``text`` with token ``ids`` identical to those from tokenizing the whole text.

    No special tokens are added, but any that appear literally in a text get their ids. Null or
    empty text yields no ids. Each input row produces one output row, including duplicates, and
    empty input produces empty output. Other columns pass through unchanged unless named ``ids``. A
    very long text needs about 40 bytes of memory per input byte. The broadcast holds at most
    ``common_words`` words of up to 32 bytes each; this limit does not affect the result.
    """
    spark = docs.sparkSession
    passthrough_df = docs.drop("text")
    configure_arrow_batch_size(spark)
    texts = docs.select(
        *alias_passthrough_columns(passthrough_df), text_or_empty("text").alias("text")
    )
    ranked_folder = create_scratch_folder(spark)
    rare_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        word_table = materialize(build_word_table(docs, tokenizer_path, packed=True))
        is_common = _is_common(word_table, common_words)
        lexicon, ids_by_rank = map(
            spark.sparkContext.broadcast, _pack_lexicon(word_table.filter(is_common))
        )
        release_memory()
        ranked_df = materialize_in_folder(
            _encode_word_ranks(texts, lexicon), ranked_folder, compression="zstd"
        )
        rare_ids_df = materialize_in_folder(
            _lookup_rare_ids(ranked_df, word_table.filter(~is_common)), rare_folder
        )
    joined_df = ranked_df.join(rare_ids_df.hint("shuffle_hash"), "row", "left").drop(
        "row", "rare_words"
    )

    @releasing_memory
    def add_token_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (common_ids,) = _decompress_columns(ids_by_rank.value)
        for batch in slice_batches(batches, "ranks", SLICE_BYTES // 4):
            ids = _merge_token_ids(
                batch["ranks"], common_ids, batch["rare_ids"].flatten()
            )
            yield batch.drop_columns(["ranks", "rare_ids"]).append_column("ids", ids)

    schema = _extend_schema(texts.drop("text"), "ids ARRAY<INT>")
    return restore_passthrough_columns(
        repartition_before_fan_out(joined_df).mapInArrow(add_token_ids, schema),
        passthrough_df,
        "ids",
    )


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids``, including special tokens, into a ``text`` column.

    Null and unknown ids are skipped, and a null list decodes to an empty string. Invalid UTF-8,
    such as a truncated multibyte character, becomes U+FFFD. All rows and columns are preserved,
    except that an existing ``text`` column is replaced.
    """
    configure_arrow_batch_size(df.sparkSession)
    token_bytes = _get_token_bytes(_read_tokenizer_definition(tokenizer_path))
    unknown_id = len(token_bytes)
    bytes_by_id = pa.array([*token_bytes, b""], pa.binary())

    @F.arrow_udf("string")
    @releasing_memory
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in (batch[chunk] for batch in batches for chunk in slices(batch)):
            ids = to_numpy(pc.fill_null(id_lists.flatten(), unknown_id))
            tokens = bytes_by_id.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
            data, offsets = to_raw_bytes(tokens)
            texts = np.split(data, offsets[_list_offsets(id_lists)[1:-1]])
            yield pa.array(
                [str(text, "utf-8", "replace") for text in texts], pa.string()
            )

    return with_struct_fields(df, F.struct(decode_ids("ids").alias("text")))


class _Lexicon(NamedTuple):
    """Common words sorted by hash. The empty string is the placeholder for rare words."""

    hashes: pa.Array
    words: pa.Array
    ranks: pa.Array

    def ranks_of(self, words: pa.Array) -> np.ndarray:
        """Look up each word's rank by hash, comparing the strings to rule out collisions."""
        hashes = hash_strings(words)
        order = np.argsort(hashes)
        ranks = np.empty(len(words), np.uint32)
        indices = np.searchsorted(to_numpy(self.hashes)[:-1], hashes[order])
        is_match = to_numpy(pc.equal(self.words.take(indices), words.take(order)))
        ranks[order] = np.where(
            is_match, to_numpy(self.ranks)[indices], _RARE_WORD_RANK
        )
        return ranks


def _pack_lexicon(common: DataFrame) -> tuple[bytes, bytes]:
    """Serialize and compress the lexicon and the token ids of each rank.

    Only running tasks hold them fully decompressed.
    """
    table = common.select("word", "cnt", "ids").toArrow()
    placeholder = pa.table([[""], [np.iinfo(np.int64).max], [b""]], schema=table.schema)
    words, counts, ids = (
        x.combine_chunks() for x in pa.concat_tables([placeholder, table]).columns
    )
    del table
    release_memory()
    by_count = np.argsort(to_numpy(counts))[::-1]
    ranks = np.empty(len(words), np.uint32)
    ranks[by_count] = np.arange(len(words), dtype=np.uint32)
    chunks = [
        slice(i, i + _PACK_BATCH_SIZE) for i in range(0, len(words), _PACK_BATCH_SIZE)
    ]
    hashes = np.concatenate([hash_strings(words[chunk]) for chunk in chunks])
    by_hash = map(np.argsort(hashes).__getitem__, chunks)
    return (
        _compress_columns(
            [hashes[indices], words.take(indices), ranks[indices]]
            for indices in by_hash
        ),
        _compress_columns(
            [to_list_array(*_decode_varints(ids.take(by_count[chunk])))]
            for chunk in chunks
        ),
    )


def _compress_columns(chunks: Iterator[list]) -> bytes:
    """Serialize consecutive chunks of columns as a zstd-compressed Arrow IPC stream."""
    batches = (
        pa.record_batch(chunk, [*map(str, range(len(chunk)))]) for chunk in chunks
    )
    first_batch, sink = next(batches), io.BytesIO()
    write_options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, first_batch.schema, options=write_options) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
    return sink.getvalue()


def _decompress_columns(packed: bytes) -> list[pa.Array]:
    read_options = pa.ipc.IpcReadOptions(use_threads=False)
    table = pa.ipc.open_stream(packed, options=read_options).read_all()
    return [column.combine_chunks() for column in table.columns]


def _is_common(word_table: DataFrame, limit: int) -> Column:
    """Return a predicate for the most frequent short words.

    It uses the lowest count threshold that at most ``limit`` short words exceed.
    """
    is_short = F.octet_length("word") <= _MAX_COMMON_WORD_BYTES
    histogram = (
        word_table.filter(is_short)
        .groupBy("cnt")
        .count()
        .orderBy(F.desc("cnt"))
        .limit(limit + 1)
    )
    counts, n_words = (column.to_numpy() for column in histogram.toArrow())
    return is_short & (
        F.col("cnt") > int(counts[np.cumsum(n_words) > limit].max(initial=0))
    )


def _encode_word_ranks(texts: DataFrame, lexicon: Broadcast) -> DataFrame:
    """Replace ``text`` with its word ``ranks``, its ``rare_words`` and a unique ``row`` id."""

    @releasing_memory
    def lookup_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_lexicon = _Lexicon(*_decompress_columns(lexicon.value))
        for batch in slice_batches(batches, "text"):
            word_lists = split_words_arrow(batch["text"])
            words = word_lists.flatten().dictionary_encode()
            offsets = _list_offsets(word_lists)
            ranks = common_lexicon.ranks_of(words.dictionary)
            codes = to_numpy(words.indices)
            rare_indices = np.flatnonzero((ranks == _RARE_WORD_RANK)[codes])
            rare_words = to_list_array(
                words.dictionary.take(codes[rare_indices]),
                np.searchsorted(rare_indices, offsets),
            )
            output = batch.drop_columns("text").append_column("rare_words", rare_words)
            yield output.append_column(
                "ranks", _concat_binaries(_encode_varints(ranks).take(codes), offsets)
            )

    schema = _extend_schema(
        texts.drop("text"), "rare_words ARRAY<STRING>, ranks BINARY"
    )
    return texts.mapInArrow(lookup_ranks, schema).withColumn(
        "row", F.monotonically_increasing_id()
    )


def _lookup_rare_ids(ranked_df: DataFrame, rare_word_table: DataFrame) -> DataFrame:
    """Collect the token ids of each ``row``'s rare words, ordered by position."""
    occurrences = ranked_df.select(
        "row", F.posexplode("rare_words").alias("position", "word")
    )
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "ids")))[
        "ids"
    ].alias("rare_ids")
    return (
        skew_join(disable_broadcast(occurrences), rare_word_table, ["word"], "inner")
        .groupBy("row")
        .agg(ordered_ids)
    )


def _merge_token_ids(
    packed_ranks: pa.Array, common: pa.ListArray, packed_rare_ids: pa.Array
) -> pa.ListArray:
    """Map each text's ranks to token ids, filling the n-th placeholder from the n-th rare word."""
    (ranks, offsets), (rare_ids, rare_starts) = _decode_varints(
        packed_ranks
    ), _decode_varints(packed_rare_ids)
    common_ids = common.take(ranks)
    rare_indices = np.flatnonzero(ranks == _RARE_WORD_RANK)
    if len(rare_indices) != len(packed_rare_ids):
        raise RuntimeError(
            "a word is not in the word table; did the texts change between passes?"
        )
    starts = _list_offsets(common_ids)
    insert_positions = np.repeat(starts[rare_indices], np.diff(rare_starts))
    ids = np.insert(to_numpy(common_ids.flatten()), insert_positions, rare_ids).view(
        np.int32
    )
    return to_list_array(
        ids, starts[offsets] + rare_starts[np.searchsorted(rare_indices, offsets)]
    )


def _concat_binaries(binaries: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values between each pair of consecutive ``offsets``."""
    data, starts = to_raw_bytes(binaries)
    return from_raw_bytes(data, starts[offsets], pa.binary())


def _encode_varints(values: np.ndarray) -> pa.Array:
    """Encode each value as an unsigned LEB128 varint.

    Each byte holds seven bits, least significant first. All but the last set the continuation bit.
    """
    groups = values[:, None] >> np.arange(0, 32, 7, dtype=np.uint32)
    is_used = groups > 0
    is_used[:, 0] = True
    used_groups = groups[is_used]
    data = np.where(used_groups < 0x80, used_groups, used_groups | 0x80).astype(
        np.uint8
    )
    return from_raw_bytes(
        data, np.flatnonzero(np.append(True, used_groups < 0x80)), pa.binary()
    )


def _decode_varints(binaries: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode varints into a flat array of values and the offsets that delimit each binary."""
    data, offsets = to_raw_bytes(binaries)
    end_indices = np.flatnonzero(data < 0x80)
    values = data[end_indices].astype(np.uint32)
    widths = np.diff(end_indices, prepend=-1)
    for lookback in range(1, widths.max(initial=0)):
        pending = np.flatnonzero(widths > lookback)
        values[pending] = (
            values[pending] << 7 | data[end_indices[pending] - lookback] & 0x7F
        )
    return values, np.searchsorted(end_indices, offsets)


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(to_numpy(pc.fill_null(lists.value_lengths(), 0)))


def _extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)]).toNullable()


def _read_tokenizer_definition(tokenizer_path: str) -> dict:
    """Load a tokenizer's JSON and validate that it can encode each word independently."""
    definition = json.loads(Path(tokenizer_path).read_bytes())
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    spans_words = any(
        token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
        for token in definition["added_tokens"]
    )
    splits_words = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    preserves_input = (
        splits_words
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
    )
    if not preserves_input or spans_words or definition["model"]["type"] != "BPE":
        raise ValueError(
            "the tokenizer must be byte-level BPE that leaves its input as it is"
        )
    return definition


def _build_word_encoder(definition: dict) -> Tokenizer:
    """Build a low-memory tokenizer with caching disabled, as distinct words never hit the cache."""
    os.environ.setdefault(
        "TOKENIZERS_PARALLELISM", "false"
    )  # Each Spark task has a single core
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    vocabulary = model["vocab"] | {
        token["content"]: token.pop("id") for token in added_tokens
    }
    merges = [
        tuple(pair.split(" ") if isinstance(pair, str) else pair)
        for pair in model["merges"]
    ]
    ignore_merges = model.get("ignore_merges", False)
    encoder = Tokenizer(
        models.BPE(vocabulary, merges, cache_capacity=0, ignore_merges=ignore_merges)
    )
    encoder.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    encoder.add_tokens([AddedToken(**token) for token in added_tokens])
    return encoder


def _get_token_bytes(definition: dict) -> list[bytes]:
    """Return the raw bytes of each token, indexed by token id."""
    remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
    byte_decoder = {0x100 + index: byte for index, byte in enumerate(remapped_bytes)}
    vocabulary = definition["model"]["vocab"]
    bytes_by_id = {
        i: token.translate(byte_decoder).encode("latin-1")
        for token, i in vocabulary.items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in definition["added_tokens"]
    }
    return [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 1)]
