"""Word counts and tokenizer fertility for a batch of texts. Each distinct word is tokenized once per batch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskcube.llm.frames import lengths_to_offsets
from riskcube.llm.rank_tokens import encode_parts
from riskcube.llm.unicode_tables import class_table, code_points
from riskcube.llm.vocabularies import piece_model, rank_encoding

SYMBOL_PATTERN = r"[#*$%&|<>]"
ENTROPY_WINDOW = 256
WORDS_PER_CALL = 20_000

# Unicode script names. A mixed-script word is assigned to the last script in this list that it contains.
SCRIPTS = (
    "Latin Greek Cyrillic Armenian Hebrew Arabic Devanagari Bengali Gurmukhi Gujarati Tamil Telugu Kannada Malayalam "
    "Sinhala Thai Lao Tibetan Myanmar Georgian Ethiopic Khmer Han Hangul Katakana Hiragana"
).split()
SCRIPT_NAMES = np.array(["None", "Other", *SCRIPTS])


@dataclass(frozen=True)
class WordBatch:
    """The flattened, dictionary-encoded words of a batch of texts.

    For each word, ``entries`` holds its index into ``distinct`` and ``texts`` holds the index of its text.
    """

    distinct: pa.Array
    entries: np.ndarray
    texts: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        word_lists = pc.ascii_split_whitespace(texts)
        non_empty = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(non_empty).dictionary_encode()
        text_indices = pc.list_parent_indices(word_lists).filter(non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            text_indices.to_numpy(),
            len(texts),
        )

    def total(self, word_values: np.ndarray | pa.Array) -> np.ndarray:
        """Sum a value over the words of each text, given one value per distinct word."""
        return np.bincount(
            self.texts, np.asarray(word_values)[self.entries], self.n_texts
        ).astype(np.int64)

    def in_repeated_triples(self) -> np.ndarray:
        """Count the words in each text that are covered by a trigram repeated within that text."""
        n_distinct = len(self.distinct)
        word_ids = self.entries
        text_indices = self.texts
        starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
        trigram_ids = text_indices[starts]
        for offset in range(3):
            trigram_ids = _factorize(
                trigram_ids * n_distinct + word_ids[starts + offset]
            )
        repeated = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
        covered = np.zeros(len(word_ids), bool)
        covered[repeated] = covered[repeated + 1] = covered[repeated + 2] = True
        return np.bincount(text_indices[covered], minlength=self.n_texts)

    def main_scripts(self) -> np.ndarray:
        """Return the name of each text's dominant script, weighting words by their length in characters."""
        script_table = class_table(
            r"\p{L}", *[rf"\p{{Script={name}}}" for name in SCRIPTS]
        )
        lengths = pc.utf8_length(self.distinct).to_numpy()
        codepoints = code_points("".join(self.distinct.to_numpy(zero_copy_only=False)))
        script_ids = np.maximum.reduceat(
            script_table[codepoints], lengths_to_offsets(lengths)[:-1]
        )
        bins = self.texts * len(SCRIPT_NAMES) + script_ids[self.entries]
        weights = np.bincount(
            bins,
            (lengths * (script_ids > 0))[self.entries],
            self.n_texts * len(SCRIPT_NAMES),
        )
        return SCRIPT_NAMES[weights.reshape(self.n_texts, -1).argmax(axis=1)]


def _factorize(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def compute_base_counts(texts: pa.Array, words: WordBatch) -> list:
    """Count each text's words, code points in words, symbols, duplicate lines, and words in repeated trigrams."""
    lines_per_text = (
        list(filter(bytes.strip, text.split(b"\n")))
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return [
        np.bincount(words.texts, minlength=words.n_texts),
        words.total(pc.utf8_length(words.distinct)),
        words.total(pc.count_substring_regex(words.distinct, SYMBOL_PATTERN)),
        [len(lines) - len(set(lines)) for lines in lines_per_text],
        words.in_repeated_triples(),
    ]


def compute_fertility_metrics(
    words: WordBatch, file_name: str, file: bytes
) -> list[np.ndarray]:
    """Compute each text's characters per token, byte-fallback rate and normalized entropy (0 if it has no tokens)."""
    tokenize = (
        _tokenize_sentencepiece if file_name.endswith(".model") else _tokenize_tiktoken
    )
    token_ids, is_fallback = tokenize(words.distinct, file)
    fallback_counts = np.bincount(
        pc.list_parent_indices(token_ids).to_numpy(),
        is_fallback[token_ids.flatten().to_numpy()],
        len(token_ids),
    )
    n_tokens = words.total(token_ids.value_lengths())
    return [
        words.total(pc.utf8_length(words.distinct)) / np.maximum(n_tokens, 1),
        words.total(fallback_counts) / np.maximum(n_tokens, 1),
        _relative_entropy(token_ids.take(words.entries).flatten().to_numpy(), n_tokens),
    ]


def _tokenize_sentencepiece(
    words: pa.Array, file: bytes
) -> tuple[pa.ListArray, np.ndarray]:
    """Return each word's SentencePiece ids and a vocabulary mask of the byte-fallback and unknown tokens."""
    model = piece_model(file)
    list_type = pa.list_(pa.uint32())
    strings = words.to_numpy(zero_copy_only=False)
    batches = (
        strings[start : start + WORDS_PER_CALL].tolist()
        for start in range(0, len(words), WORDS_PER_CALL)
    )
    chunks = [
        pa.array(model.encode(batch, num_threads=1), list_type) for batch in batches
    ]
    return pa.chunked_array(chunks, list_type).combine_chunks(), _byte_fallback_mask(
        file
    )


@lru_cache(maxsize=2)
def _byte_fallback_mask(file: bytes) -> np.ndarray:
    model = piece_model(file)
    return np.array(
        [model.is_byte(i) or model.is_unknown(i) for i in range(len(model))]
    )


def _tokenize_tiktoken(words: pa.Array, file: bytes) -> tuple[pa.ListArray, np.ndarray]:
    """Return each space-prefixed word's byte-level ids and a vocabulary mask of the tokens that split a character."""
    space_prefixed = pc.binary_replace_slice(words, 0, 0, " ")
    return encode_parts(rank_encoding(file), space_prefixed), _partial_character_mask(
        file
    )


@lru_cache(maxsize=2)
def _partial_character_mask(file: bytes) -> np.ndarray:
    encoding = rank_encoding(file)
    tokens = encoding.decode_tokens_bytes(range(encoding.n_vocab))
    return np.array(
        [token.decode(errors="ignore").encode() != token for token in tokens]
    )


def _relative_entropy(token_ids: np.ndarray, n_tokens: np.ndarray) -> np.ndarray:
    """Compute each text's token entropy, normalized by the maximum possible for that many tokens.

    Entropy is summed over windows of ``ENTROPY_WINDOW`` tokens, so the result does not grow with text length.
    """
    counts = np.arange(ENTROPY_WINDOW + 1)
    n_log_n = counts * np.log2(np.maximum(counts, 1))
    entropies = np.zeros(len(n_tokens))
    for text_index, ids in enumerate(
        np.split(token_ids, lengths_to_offsets(n_tokens)[1:-1])
    ):
        if len(ids) > 1:
            n_windows, remainder = divmod(len(ids), ENTROPY_WINDOW)
            full_windows = ids[: len(ids) - remainder].reshape(
                n_windows, ENTROPY_WINDOW
            )
            tail = ids[len(ids) - remainder :]
            sorted_ids = np.concatenate([np.sort(full_windows).ravel(), np.sort(tail)])
            is_run_start = np.concatenate(
                [[True], sorted_ids[1:] != sorted_ids[:-1], [True]]
            )
            is_run_start[::ENTROPY_WINDOW] = True
            entropies[text_index] = 1 - n_log_n[
                np.diff(np.flatnonzero(is_run_start))
            ].sum() / (n_windows * n_log_n[-1] + n_log_n[remainder])
    return entropies
