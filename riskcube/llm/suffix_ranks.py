"""A sparse suffix array, ranked by distributed prefix doubling.

A *window* is a substring of ``min_length`` bytes. Each window samples one of its first ``spacing`` positions by
content (a minimizer), so equal windows sample the same relative position and only sampled suffixes need ranks. A
spacing of one samples every suffix, as in Manber and Myers' algorithm.

A suffix is initially ranked by a short prefix, its *phrase*. The phrase also determines the ``offset`` of the next
sampled suffix, so suffixes of equal rank have equal offsets. Each doubling round pairs a suffix's rank with the rank
at that offset, sorts and reranks the pairs, and adds the two offsets. Suffixes are discarded as soon as they are
unique (Dementiev et al., JEA 2008), and doubling stops when the next prefix would extend past the end of a window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import ClassVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_digest, xxh3_64_intdigest

from riskcube.llm.frames import split_batches, compute_columns, map_batches, materialize

NGRAM_BYTES = 4
NGRAM_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SAMPLING_BLOCK_SIZE = 32_768
WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

# The suffix of text `row` at byte `at` is sampled by `windows` consecutive windows, the first of which starts
# `lead` bytes earlier. `stretch` is a fingerprint of the segment that those windows cover.
SUFFIX_SCHEMA = "row long, at int, offset int, lead byte, windows byte, stretch long, rank long, next_rank long"
RANK_PAIR_COLUMNS = ["rank", "next_rank"]


@dataclass(frozen=True)
class SuffixSampler:
    """Selects the suffixes to rank and determines the number of doubling rounds."""

    min_length: int
    spacing: int
    symbol_bytes: ClassVar[int] = 1

    def __post_init__(self) -> None:
        if not 1 <= self.spacing <= min(64, self._room // 2):
            raise ValueError(
                "The spacing must be 1 to 64, and min_length at least three times the spacing plus three"
            )

    @property
    def _room(self) -> int:
        """The largest offset whose ranked prefix fits inside every window that samples the suffix."""
        return self.min_length - self.spacing + 1 - NGRAM_BYTES

    @property
    def doublings(self) -> int:
        return (self._room // self.spacing).bit_length() - 1

    def as_symbols(self, texts: DataFrame) -> DataFrame:
        """Return the rows with ``text`` encoded as fixed-width symbols of ``symbol_bytes`` bytes each."""
        return texts

    def elected(self, texts: DataFrame) -> DataFrame:
        eligible = texts.select("row", "text").filter(
            F.length("text") >= self.min_length
        )
        return map_batches(eligible, self.suffixes, SUFFIX_SCHEMA)

    def suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the sampled suffixes of ``(row, text)`` batches, ready for the first doubling round.

        The phrase fingerprint serves as the initial rank, so the first rank pairs are built without a shuffle.
        """
        for chunk in split_batches(batches):
            positions, *other_columns = zip(
                *map(self._elect, chunk["text"].to_pylist())
            )
            row_ids = np.repeat(chunk["row"].to_numpy(), list(map(len, positions)))
            names = [field.split()[0] for field in SUFFIX_SCHEMA.split(",")]
            yield pa.record_batch(
                [row_ids, *map(np.concatenate, [positions, *other_columns])],
                names=names,
            )

    def _elect(self, text: bytes) -> tuple[np.ndarray, ...]:
        max_offset = self._room >> self.doublings
        min_offset = max_offset - self.spacing + 1
        phrase_bytes = max_offset + NGRAM_BYTES

        leads = self._leads(text)
        run_bounds = np.flatnonzero(
            np.concatenate([[True], leads[1:] != leads[:-1] - 1, [True]])
        )
        run_starts = run_bounds[:-1]
        run_ends = run_bounds[1:]
        positions = run_starts + leads[run_starts]
        positions = positions[positions + phrase_bytes <= len(text)]
        ranks = _fingerprints(text, positions, positions + phrase_bytes)
        offsets = leads[positions + min_offset].astype(np.int32) + min_offset

        # Drop the last few suffixes: they have no second phrase, and no window samples them.
        next_indices = np.searchsorted(positions, positions + offsets)
        next_indices = next_indices[next_indices < len(positions)]
        paired = slice(len(next_indices))
        run_starts = run_starts[paired]
        run_ends = np.minimum(run_ends[paired], len(text) - self.min_length + 1)
        return (
            positions[paired].astype(np.int32),
            offsets[paired] + offsets[next_indices],
            leads[run_starts],
            np.maximum(run_ends - run_starts, 0).astype(np.int8),
            _fingerprints(text, run_starts, run_ends - 1 + self.min_length),
            ranks[paired],
            ranks[next_indices],
        )

    def _leads(self, text: bytes) -> np.ndarray:
        """Return each position's distance to its minimizer, the smallest of the next ``spacing`` n-gram hashes."""
        n_positions = len(text) - NGRAM_BYTES - self.spacing + 2
        leads = []
        for start in range(0, n_positions, SAMPLING_BLOCK_SIZE):
            count = min(SAMPLING_BLOCK_SIZE, n_positions - start)
            indices = np.arange(count + self.spacing - 1, dtype=np.uint32)
            ngrams = np.ndarray(len(indices), "<u4", text, start, (1,))
            minimizers = (ngrams * NGRAM_HASH_MULTIPLIER) & np.uint32(
                0xFFFF0000
            ) | indices
            width = 1
            while width < self.spacing:
                step = min(width, self.spacing - width)
                minimizers = np.minimum(minimizers[:-step], minimizers[step:])
                width = width + step
            leads.append((minimizers - indices[:count]).astype(np.int8))
        return np.concatenate(leads)


class WordSuffixSampler(SuffixSampler):
    """Word-level sampler that ignores whitespace differences. Lengths and positions are in words instead of bytes.

    A window has few words, so a single doubling round that pairs two fixed-length phrases is enough.
    """

    symbol_bytes = 8

    def __post_init__(self) -> None:
        if not 1 <= self.spacing <= 64 or self._room < 0:
            raise ValueError(
                "The spacing must be 1 to 64, and the number of words at least the spacing plus three"
            )

    @property
    def doublings(self) -> int:
        return 1

    def as_symbols(self, texts: DataFrame) -> DataFrame:
        return compute_columns(
            texts,
            ["text"],
            lambda values: [list(map(_hash_words, values.to_pylist()))],
            "text binary",
        )

    def elected(self, texts: DataFrame) -> DataFrame:
        # The sort reads its input twice, and splitting words costs more than materializing these few suffixes.
        return materialize(super().elected(texts))

    def _elect(self, text: bytes) -> tuple[np.ndarray, ...]:
        data = _normalize_whitespace(text)
        normalized = data.tobytes()
        separators = np.flatnonzero(data == ord(" "))
        n_windows = max(0, len(separators) - self.min_length)
        phrase_words = (self.min_length - self.spacing + 1) // 2

        # Sampling only has to agree on equal windows, so a one-byte hash of a word's first and last bytes is enough.
        word_hashes = (
            data[separators[:-1] + 1] * np.uint8(31) + data[separators[1:] - 1]
        )
        leads = (
            self._leads(word_hashes.tobytes())[:n_windows]
            if n_windows
            else np.empty(0, np.int8)
        )
        run_bounds = np.flatnonzero(
            np.concatenate([[True], leads[1:] != leads[:-1] - 1, [n_windows > 0]])
        )
        run_starts = run_bounds[:-1]
        run_ends = run_bounds[1:]
        positions = run_starts + leads[run_starts]
        return (
            positions.astype(np.int32),
            np.full(len(positions), 2 * phrase_words, np.int32),
            leads[run_starts],
            (run_ends - run_starts).astype(np.int8),
            _fingerprints(
                normalized,
                separators[run_starts],
                separators[run_ends - 1 + self.min_length],
            ),
            _fingerprints(
                normalized, separators[positions], separators[positions + phrase_words]
            ),
            _fingerprints(
                normalized,
                separators[positions + phrase_words],
                separators[positions + 2 * phrase_words],
            ),
        )


def _normalize_whitespace(text: bytes) -> np.ndarray:
    """Return the text with exactly one space before, between and after its words."""
    # A space is kept only if a word follows it. The period is a sentinel that preserves the trailing space.
    padded = np.frombuffer(b" %b ." % text.translate(WHITESPACE_TO_SPACE), np.uint8)
    in_word = padded != ord(" ")
    return padded[:-1][in_word[:-1] | in_word[1:]]


def _hash_words(text: bytes) -> bytes:
    """Return the concatenated 64-bit fingerprints of the words."""
    return b"".join(map(xxh3_64_digest, text.split()))


def _fingerprints(text: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes = [
        xxh3_64_intdigest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def find_tied_suffixes(texts: DataFrame, sampler: SuffixSampler) -> DataFrame:
    """Return the sampled suffixes of ``(row, text)`` that are still tied after prefix doubling, plus a few unique ones.

    All suffixes sampled by equal windows are included and share a rank. Equal ranks imply that the first ``offset``
    symbols match.
    """
    tied = rerank(sampler.elected(texts))
    for _ in range(sampler.doublings - 1):
        successors = tied.selectExpr(
            "row", "at AS next_at", "rank AS next_rank", "offset AS next_offset"
        )
        # A suffix whose second half was discarded as unique is also unique, so the inner join drops it.
        pairs = tied.withColumn("next_at", F.expr("at + offset")).join(
            successors, ["row", "next_at"]
        )
        doubled = pairs.withColumn("offset", F.expr("offset + next_offset")).drop(
            "next_at", "next_offset"
        )
        tied = rerank(doubled)
    return tied


def rerank(suffixes: DataFrame) -> DataFrame:
    """Sort by rank pair, replace each pair with a single order-preserving ``rank``, and drop suffixes found to be unique.

    Range partitioning breaks ties by position, so a hot key spreads over many partitions. Each partition ranks its
    rows locally and keeps its first and last row, which are used to merge the ranks of runs that cross a boundary.
    """
    ordered = suffixes.repartitionByRange(
        *RANK_PAIR_COLUMNS, "row", "at"
    ).sortWithinPartitions(*RANK_PAIR_COLUMNS)
    new_columns = {
        "rank": F.lit(None).cast("long"),
        "border": F.lit(None).cast("binary"),
    }
    schema = suffixes.drop(*RANK_PAIR_COLUMNS).withColumns(new_columns).schema
    ranked = materialize(map_batches(ordered, _rank_partition, schema))

    first_rank_by_key: dict[bytes, int] = {}
    boundary_rows = sorted(
        ranked.filter("border IS NOT NULL").select("rank", "border").collect()
    )
    canonical_ranks = {
        rank: first_rank_by_key.setdefault(bytes(key), rank)
        for rank, key in boundary_rows
    }
    rank_mapping = pa.table(
        [
            pa.array(list(ranks), pa.int64())
            for ranks in (canonical_ranks, canonical_ranks.values())
        ],
        ["rank", "united"],
    )
    # Safe to broadcast: at most two rows per partition.
    joined = ranked.drop("border").join(
        F.broadcast(suffixes.sparkSession.createDataFrame(rank_mapping)), "rank", "left"
    )
    return joined.withColumn("rank", F.coalesce("united", "rank")).drop("united")


def _rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rank one sorted partition, starting above the ranks of all earlier partitions.

    The first and last rows store their rank pair in ``border``.
    """

    def get_keys(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([batch[name].to_numpy() for name in RANK_PAIR_COLUMNS])

    last_rank, prev_key, batch = (
        TaskContext.get().partitionId() << 36,
        None,
        next(batches, None),
    )
    while batch is not None:
        keys = get_keys(batch)
        next_batch = next(batches, None)
        adjacent_equal = (keys[1:] == keys[:-1]).all(axis=1)
        equals_prev = np.r_[
            prev_key is not None and (prev_key == keys[0]).all(), adjacent_equal
        ]
        equals_next = np.r_[
            adjacent_equal,
            next_batch is not None
            and (get_keys(next_batch.slice(0, 1)) == keys[-1]).all(),
        ]
        ranks = last_rank + np.cumsum(~equals_prev)
        keep_mask = equals_prev | equals_next
        boundary_keys = np.full(len(keys), None)
        for index, neighbor in ((0, prev_key), (-1, next_batch)):
            if neighbor is None:
                keep_mask[index], boundary_keys[index] = True, keys[index].tobytes()
        tied = (
            batch.drop_columns(RANK_PAIR_COLUMNS)
            .filter(keep_mask)
            .append_column("rank", pa.array(ranks[keep_mask]))
        )
        yield tied.append_column(
            "border", pa.array(boundary_keys[keep_mask], pa.binary())
        )
        last_rank, prev_key, batch = ranks[-1], keys[-1], next_batch
