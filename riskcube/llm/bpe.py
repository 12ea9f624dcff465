"""Byte-level BPE tokenization using a lookup table of distinct words.

Spark splits the texts into words and counts them, and each distinct word is encoded once. Token ids are mapped
back to their positions with a two-part join. The most frequent words, up to a fixed byte limit, are broadcast, and
each text stores only their table indices, one or two bytes per word. The remaining words use a shuffle join, which
is left with no hot keys. Decoding is a broadcast join of the token ids to the vocabulary's byte pieces.

Both broadcast joins operate on Arrow lists, since one Spark row per token is several times more expensive.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskcube.llm.frames import (
    CHUNK_BYTES,
    pack_passthrough,
    column,
    compute_columns,
    lengths_to_offsets,
    materialize,
    text_or_empty,
    unpack_passthrough,
)
from riskcube.llm.vocabularies import (
    json_tokenizer,
    read_vocabulary,
    broadcast_vocabulary,
)
from riskcube.schema import to_ddl
from riskcube.sources.scratch import create_scratch_folder, scratch_scope

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
MAX_COMMON_WORD_BYTES = 6 * 1024 * 1024
WORDS_PER_CALL = 2000

# Split only where the tokenizer's own regex must also split: after a run of letters and before whitespace.
# Don't split between a letter and a code point that is unassigned in the JVM (Cn), since it may be a letter too.
WORD_PATTERN = r"(?U) ?\p{L}++(?!\p{Cn})|\s*+\S++|\s++"


def build_word_table(
    docs: DataFrame, tokenizer: str = DEFAULT_TOKENIZER, text_col: str = "text"
) -> DataFrame:
    """Return ``(word, occurrences, ids)`` for each distinct word. Words include their leading whitespace."""
    tokenizer_json_bc = broadcast_vocabulary(docs.sparkSession, tokenizer)
    _require_plain_byte_level(json.loads(tokenizer_json_bc.value))

    def encode_words(words: pa.Array) -> list[list[list[int]]]:
        model = json_tokenizer(tokenizer_json_bc.value)
        ids = []
        for start in range(0, len(words), WORDS_PER_CALL):
            encodings = model.encode_batch_fast(
                words.slice(start, WORDS_PER_CALL).to_pylist(), add_special_tokens=False
            )
            ids += [encoding.ids for encoding in encodings]
        return [ids]

    counts_df = (
        docs.select(F.explode(_split_words(text_or_empty(text_col))).alias("word"))
        .groupBy("word")
        .count()
    )
    words_df = counts_df.selectExpr("word", "count AS occurrences", "word AS encoded")
    return compute_columns(words_df, ["encoded"], encode_words, "ids array<int>")


def encode(
    docs: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    text_col: str = "text",
    keep: Sequence[str] | None = None,
    round_trip: bool = False,
    common_word_bytes: int = MAX_COMMON_WORD_BYTES,
) -> DataFrame:
    """Add an ``ids`` column matching the ``tokenizers`` library's output for the full text, without adding special tokens.

    Special tokens that appear in a text are encoded as their ids. Null or empty text yields no ids, and texts are
    never truncated. Duplicate rows get identical ids, and empty input gives empty output. ``common_word_bytes``
    limits the size of the broadcast part of the word table and does not affect the result. ``round_trip`` also adds
    the output of :func:`decode`, computed in the same task.
    """
    spark = docs.sparkSession
    text_folder = create_scratch_folder(spark)
    rare_folder = create_scratch_folder(spark)
    with scratch_scope(spark):
        word_table = materialize(build_word_table(docs, tokenizer, text_col))
        is_common = _common_word_filter(word_table, common_word_bytes)
        common_table = (
            word_table.filter(is_common)
            .toArrow()
            .sort_by([("occurrences", "descending")])
        )
        common_words_bc, common_ids_bc = (
            spark.sparkContext.broadcast(common_table[c].combine_chunks())
            for c in ("word", "ids")
        )

        row_id = F.monotonically_increasing_id().alias("row")
        words_df = docs.select(
            row_id,
            pack_passthrough(docs, keep),
            _split_words(text_or_empty(text_col)).alias("words"),
        )
        packed_schema = "entries binary, rare array<string>"
        packed_df = compute_columns(
            words_df,
            ["words"],
            lambda words: _pack_word_indices(words, common_words_bc.value),
            packed_schema,
        )
        texts_df = materialize(packed_df, text_folder)
        rare_ids_df = materialize(
            _lookup_rare_word_ids(texts_df, word_table.filter(~is_common)), rare_folder
        )

    pieces_bc = (
        spark.sparkContext.broadcast(build_piece_table(tokenizer))
        if round_trip
        else None
    )

    def compute_outputs(*arrays: pa.Array) -> list:
        ids = _assemble_token_ids(*arrays, common_ids_bc.value)
        return [ids, _decode_token_ids(ids, pieces_bc.value)] if round_trip else [ids]

    output_types = {"ids": "array<int>"} | ({"decoded": "string"} if round_trip else {})
    joined_df = texts_df.drop("rare").join(rare_ids_df, "row", "left")
    encoded_df = compute_columns(
        joined_df,
        ["entries", "rare_ids", "sizes"],
        compute_outputs,
        to_ddl(output_types),
        CHUNK_BYTES // 4,
    )
    return unpack_passthrough(encoded_df, *output_types)


def build_piece_table(tokenizer: str = DEFAULT_TOKENIZER) -> pa.Table:
    """Return an ``(id, piece)`` table mapping each token id to its bytes, including special tokens."""
    tokenizer_json = read_vocabulary(tokenizer)
    _require_plain_byte_level(json.loads(tokenizer_json))
    # The vocabulary maps visible Latin-1 bytes to themselves and all other bytes to code points starting at U+0100.
    substitute_code_points = count(256)
    char_to_byte = {
        chr(b if chr(b).isprintable() and b != 32 else next(substitute_code_points)): b
        for b in range(256)
    }
    vocab = json_tokenizer(tokenizer_json).get_vocab(with_added_tokens=True)
    pieces = [
        (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
        for token in vocab
    ]
    return pa.table({"id": pa.array(list(vocab.values()), pa.int32()), "piece": pieces})


def decode(
    df: DataFrame,
    tokenizer: str = DEFAULT_TOKENIZER,
    ids_col: str = "ids",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Add a ``decoded`` column with the text of each id list, keeping special tokens and replacing invalid UTF-8 with U+FFFD.

    A null or empty list decodes to an empty string, and null or unknown ids are skipped. There is no length limit.
    """
    pieces_bc = df.sparkSession.sparkContext.broadcast(build_piece_table(tokenizer))
    ids_df = df.select(
        pack_passthrough(df, keep),
        F.coalesce(column(ids_col), F.array()).cast("array<int>").alias("ids"),
    )
    decoded_df = compute_columns(
        ids_df,
        ["ids"],
        lambda ids: [_decode_token_ids(ids, pieces_bc.value)],
        "decoded string",
    )
    return unpack_passthrough(decoded_df, "decoded")


def _split_words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _require_plain_byte_level(config: dict) -> None:
    """Raise ``ValueError`` if encoding word by word could give different ids than encoding the full text."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or config["normalizer"]
        or config["model"].get("dropout")
    ):
        raise ValueError(
            "Only byte-level BPE without a normalizer, prefix space or dropout is supported"
        )
    for token in config["added_tokens"]:
        text = token["content"]
        if (
            text[0].isalpha()
            or text.split() != [text]
            or token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
        ):
            raise ValueError(f"The added token {text!r} could reach across words")


def _common_word_filter(word_table: DataFrame, max_bytes: int) -> Column:
    """Return a predicate selecting the most frequent words that fit in ``max_bytes``."""
    frequency_bucket = F.floor(8 * F.log2("occurrences"))
    # Safe to collect: a 64-bit count yields fewer than 512 buckets.
    bucket_sizes = sorted(
        word_table.groupBy(frequency_bucket)
        .agg(F.sum(F.octet_length("word")))
        .collect(),
        reverse=True,
    )
    num_buckets = sum(
        total <= max_bytes for total in accumulate(size for _, size in bucket_sizes)
    )
    return (
        frequency_bucket >= bucket_sizes[num_buckets - 1][0]
        if num_buckets
        else F.lit(False)
    )


def _lookup_rare_word_ids(texts_df: DataFrame, word_table: DataFrame) -> DataFrame:
    """Return each row's rare-word token ids in position order, along with the token count of each rare word."""
    joined_df = texts_df.select(
        "row", F.posexplode("rare").alias("position", "word")
    ).join(word_table, "word")
    grouped_df = joined_df.groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("position", "ids"))).alias("words")
    )
    return grouped_df.selectExpr(
        "row",
        "flatten(words.ids) AS rare_ids",
        "transform(words.ids, x -> size(x)) AS sizes",
    )


def _list_offsets(lists: pa.ListArray) -> np.ndarray:
    return lengths_to_offsets(lists.value_lengths().to_numpy())


def _pack_word_indices(
    words: pa.ListArray, common_words: pa.Array
) -> tuple[list[bytes], pa.ListArray]:
    """Return each text's packed 1-based indices into ``common_words`` (0 marks a rare word) and its rare words.

    Indices are LEB128 varints: seven bits per byte, least significant first, with the high bit set on all but the last.
    """
    indices = (
        pc.index_in(words.flatten(), value_set=common_words).fill_null(-1).to_numpy()
        + 1
    ).astype(np.uint32)
    rare_words = pa.ListArray.from_arrays(
        lengths_to_offsets(indices == 0)[_list_offsets(words)],
        words.flatten().filter(indices == 0),
    )

    shifts = range(0, max(1, len(common_words).bit_length()), 7)
    offsets = lengths_to_offsets(
        sum(
            (indices >> shift > 0 for shift in shifts[1:]),
            np.ones(len(indices), np.uint8),
        )
    )
    packed = np.empty(offsets[-1], np.uint8)
    for byte_index, shift in enumerate(shifts):
        active = np.flatnonzero(indices >> shift) if shift else slice(len(indices))
        remaining_bits = indices[active] >> shift
        packed[offsets[active] + byte_index] = np.where(
            remaining_bits > 127, remaining_bits & 127 | 128, remaining_bits
        )
    return [
        part.tobytes() for part in np.split(packed, offsets[_list_offsets(words)][1:-1])
    ], rare_words


def _assemble_token_ids(
    packed: pa.Array,
    rare_ids: pa.ListArray,
    rare_sizes: pa.ListArray,
    common_ids: pa.ListArray,
) -> pa.ListArray:
    """Build each text's token ids from its packed word indices. Index 0 refers to the text's next rare word."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    varint_ends = np.flatnonzero(data < 128)
    indices = data[varint_ends].astype(np.int64)
    widths = np.diff(varint_ends, prepend=-1)
    for offset_from_end in range(1, widths.max(initial=0)):
        active = np.flatnonzero(widths > offset_from_end)
        indices[active] = (
            indices[active] << 7 | data[varint_ends[active] - offset_from_end] & 127
        )

    rare_word_ids = pa.ListArray.from_arrays(
        lengths_to_offsets(rare_sizes.flatten().to_numpy()),
        rare_ids.flatten(),
        common_ids.type,
    )
    indices[indices == 0] = 1 + len(common_ids) + np.arange(len(rare_word_ids))
    word_ids = pa.concat_arrays([common_ids, rare_word_ids]).take(indices - 1)
    first_word_indices = np.searchsorted(
        varint_ends, lengths_to_offsets(pc.binary_length(packed).to_numpy())
    )
    return pa.ListArray.from_arrays(
        _list_offsets(word_ids)[first_word_indices], word_ids.flatten()
    )


def _decode_token_ids(ids: pa.ListArray, piece_table: pa.Table) -> list[str]:
    pieces = (
        piece_table["piece"]
        .take(pc.index_in(ids.flatten(), value_set=piece_table["id"]))
        .fill_null(b"")
    )
    texts = pc.binary_join(
        pa.ListArray.from_arrays(_list_offsets(ids), pieces.combine_chunks()), b""
    )
    return [text.decode(errors="replace") for text in texts.to_pylist()]
