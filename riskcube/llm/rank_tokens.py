"""Tokenize batches of texts with a tiktoken rank file, encoding each distinct word only once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding

from riskcube.llm.frames import lengths_to_offsets

# The tokenizer's regex overflows its stack on a million whitespace characters.
MAX_SECTION_CHARS = 200_000
MAX_CACHE_BYTES = 24 * 1024 * 1024

# Lookup table of the bytes that can end a UTF-8 whitespace character. There is no whitespace above U+3000.
IS_WHITESPACE_END_BYTE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


@lru_cache(maxsize=2)
def _piece_lengths(encoding: Encoding) -> np.ndarray:
    return np.array(
        [len(piece) for piece in encoding.decode_tokens_bytes(range(encoding.n_vocab))]
    )


def _encode_in_sections(encoding: Encoding, text: str) -> np.ndarray:
    sections, start = [np.empty(0, np.uint32)], 0
    while start < len(text):
        end = start + MAX_SECTION_CHARS
        if end < len(text) and (last_space := text.rfind(" ", start + 1, end)) > 0:
            end = start + (len(text[start:last_space].rstrip()) or last_space - start)
        sections.append(
            encoding.encode_to_numpy(text[start:end], disallowed_special=())
        )
        start = end
    return np.concatenate(sections)


def encode_parts(encoding: Encoding, parts: pa.Array) -> pa.ListArray:
    """Encode the concatenated parts and return the token ids grouped by the part each token starts in."""
    ids = _encode_in_sections(encoding, "".join(parts.to_numpy(zero_copy_only=False)))
    token_starts = lengths_to_offsets(_piece_lengths(encoding)[ids])
    return pa.ListArray.from_arrays(
        np.searchsorted(
            token_starts, lengths_to_offsets(pc.binary_length(parts).to_numpy())
        ),
        ids,
    )


def _encode_words(encoding: Encoding, words: pa.Array) -> pa.ListArray:
    """Return the token ids of each word. Words with a leading space and no trailing whitespace are batched."""
    is_batchable = pc.and_(
        pc.starts_with(words, " "), pc.equal(pc.utf8_rtrim_whitespace(words), words)
    )
    is_unbatched = ~is_batchable.to_numpy(zero_copy_only=False)
    batched_ids = encode_parts(encoding, words.filter(is_batchable))
    unbatched_ids = [
        (
            encoding.encode_ordinary(word)
            if len(word) <= MAX_SECTION_CHARS
            else _encode_in_sections(encoding, word)
        )
        for word in words.filter(is_unbatched).to_numpy(zero_copy_only=False)
    ]
    indices = (
        np.where(
            is_unbatched,
            len(batched_ids) + np.cumsum(is_unbatched),
            np.cumsum(~is_unbatched),
        )
        - 1
    )
    return pa.concat_arrays(
        [batched_ids, pa.array(unbatched_ids, batched_ids.type)]
    ).take(indices)


class CachedWordEncoder:
    """Encodes distinct words, caching the first ``max_bytes`` of words and ids. Caching never affects the output."""

    def __init__(self, encoding: Encoding, max_bytes: int = MAX_CACHE_BYTES) -> None:
        self._encoding = encoding
        self._max_bytes = max_bytes
        self.remembered = pa.array([], pa.large_string()), pa.array(
            [], pa.list_(pa.uint32())
        )

    def encode(self, words: pa.LargeStringArray) -> pa.ListArray:
        cached_words, ids = self.remembered
        word_indices = (
            pc.index_in(cached_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_words) + np.arange(len(new_words))
        ids = pa.concat_arrays([ids, _encode_words(self._encoding, new_words)])
        if cached_words.nbytes + new_words.nbytes + ids.nbytes <= self._max_bytes:
            self.remembered = pa.concat_arrays([cached_words, new_words]), ids
        return ids.take(cache_indices)


@lru_cache(maxsize=2)
def _get_word_encoder(encoding: Encoding) -> CachedWordEncoder:
    """Return the Python worker's shared encoder, so common words are not re-encoded for every batch and task."""
    return CachedWordEncoder(encoding)


def encode_texts(encoding: Encoding, texts: pa.Array) -> list[np.ndarray]:
    """Return the token ids of each text.

    The pre-tokenizer splits at a space that follows a non-whitespace character, and at the end of a run of letters.
    Texts are split at those boundaries wherever two adjacent ASCII bytes identify them. Extra token boundaries are
    only introduced in a single word or whitespace run that exceeds ``MAX_SECTION_CHARS``.
    """
    data = np.frombuffer(b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8)
    text_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        (prev_bytes >= ord("a")) & (prev_bytes <= ord("z")) & (next_bytes < ord("A"))
    )
    remaining_spaces = np.flatnonzero((next_bytes == ord(" ")) & ~is_boundary[1:-1])
    is_boundary[remaining_spaces + 1] = ~IS_WHITESPACE_END_BYTE[
        prev_bytes[remaining_spaces]
    ]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
    )
    dict_encoded = words.dictionary_encode()

    word_ids = (
        _get_word_encoder(encoding)
        .encode(dict_encoded.dictionary)
        .take(dict_encoded.indices)
    )
    token_offsets = word_ids.offsets.to_numpy()[
        np.searchsorted(word_offsets, text_offsets)
    ]
    return np.split(word_ids.values.to_numpy(), token_offsets[1:-1])
