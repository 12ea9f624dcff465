"""MinHash signatures over word shingles, and posting-list merging within a single tile of documents."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cache, cached_property
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from riskcube.llm.frames import lengths_to_offsets

SHINGLES_PER_PASS = 512
BATCH_GROWTH = 8


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their shingle sets is at least ``similarity``.
    The false negative rate is at most ``miss_probability`` for a pair at exactly that similarity, and lower for
    more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 128
    miss_probability: float = 1e-9
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "Shingles need a word at least, and the similarity must lie in (0, 1]"
            )
        if self.match_threshold < 1:
            raise ValueError(
                "Too few coordinates for this similarity and miss probability"
            )

    @cached_property
    def match_threshold(self) -> int:
        """Minimum number of matching coordinates for a candidate pair, derived from the binomial CDF."""
        n, p = self.coordinates, self.similarity
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(probability <= self.miss_probability for probability in cdf)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One multiplier per coordinate. Each is odd, so multiplying by it permutes the 64-bit shingle hashes."""
        return np.array(
            [
                xxh3_64_intdigest(b"%d" % i, self.seed) | 1
                for i in range(self.coordinates)
            ],
            np.uint64,
        )

    @cached_property
    def _ratio(self) -> tuple[int, int]:
        return Fraction(str(self.similarity)).as_integer_ratio()

    def shingles(self, text: bytes) -> set[bytes]:
        """Return the distinct ASCII-lowercased n-grams of ``shingle_words`` words. A shorter text is one shingle."""
        words = text.lower().split()
        return set(
            map(
                b" ".join,
                zip(*[words[i:] for i in range(min(self.shingle_words, len(words)))]),
            )
        )

    def are_similar(
        self, query: np.ndarray, candidates: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return a mask of the ``candidates`` whose Jaccard similarity to ``query`` meets the threshold.

        The query and each candidate must be a non-empty array of distinct shingle ids.
        """
        sizes = np.fromiter(map(len, candidates), np.int64, len(candidates))
        in_query = np.isin(np.concatenate(candidates), query, kind="table")
        overlap = np.add.reduceat(
            in_query, lengths_to_offsets(sizes)[:-1], dtype=np.int64
        )
        numerator, denominator = self._ratio
        # Use Python integers, since a similarity with many digits would overflow int64.
        return (
            overlap.astype(object) * denominator
            >= (len(query) + sizes - overlap).astype(object) * numerator
        )

    def sign(self, texts: pa.Array) -> tuple[list[int], list[np.ndarray | None]]:
        """Return the shingle count and MinHash signature of each text. The signature is null without shingles."""
        shingle_counts, signatures = [], []
        for shingles in map(self.shingles, texts.to_pylist()):
            hashes = np.fromiter(
                map(xxh3_64_intdigest, shingles), np.uint64, len(shingles)
            )
            min_hashes = [
                np.multiply.outer(
                    self._multipliers, hashes[start : start + SHINGLES_PER_PASS]
                ).min(axis=1)
                for start in range(0, len(hashes), SHINGLES_PER_PASS)
            ]
            shingle_counts.append(len(shingles))
            signatures.append(
                np.min(min_hashes, axis=0).view(np.int64) if shingles else None
            )
        return shingle_counts, signatures

    def link_tile(self, tile: pa.Table) -> pa.Table:
        """Return edges ``(a, b)`` connecting the ``component`` ids of the near-duplicate texts in a tile.

        A document's candidates come from merging the posting lists in its prefix. Longer lists are never scanned;
        collisions are counted by comparing the candidates' signatures instead. Documents with the same ``side`` or
        component are skipped. Candidates are verified in descending order of collisions, with a batch size that
        grows from one, so a cluster of near duplicates costs one set comparison per member and false positives are
        rejected in bulk.
        """
        signatures = (
            pc.list_flatten(tile["signature"]).to_numpy().reshape(-1, self.coordinates)
        )
        initial_component = tile["component"].to_numpy()
        sides = tile["side"].to_numpy()
        component = initial_component.copy()
        shingle_to_id: dict[bytes, int] = defaultdict(count().__next__)

        @cache
        def get_shingle_ids(doc: int) -> np.ndarray:
            return np.fromiter(
                map(
                    shingle_to_id.__getitem__, self.shingles(tile["text"][doc].as_py())
                ),
                np.int32,
            )

        for doc, candidates in enumerate(
            _merge_prefix_lists(signatures, tile["prefix"].combine_chunks())
        ):
            candidates = candidates[
                (component[candidates] != component[doc])
                & (sides[candidates] != sides[doc])
            ]
            collisions = np.count_nonzero(
                signatures[candidates] == signatures[doc], axis=1
            )
            ranked_indices = np.argsort(-collisions)[
                : np.count_nonzero(collisions >= self.match_threshold)
            ]
            pending = candidates[ranked_indices]
            batch_size = 1
            while len(pending):
                batch = pending[:batch_size]
                pending = pending[batch_size:]
                batch_size = batch_size * BATCH_GROWTH
                matches = batch[
                    self.are_similar(
                        get_shingle_ids(doc), list(map(get_shingle_ids, batch.tolist()))
                    )
                ]
                if len(matches):
                    merged_components = component[np.append(matches, doc)]
                    component[np.isin(component, merged_components)] = (
                        merged_components.min()
                    )
                    pending = pending[component[pending] != component[doc]]

        changed = initial_component != component
        return pa.table({"a": initial_component[changed], "b": component[changed]})


def _merge_prefix_lists(
    signatures: np.ndarray, prefixes: pa.ListArray
) -> Iterator[np.ndarray]:
    """For each document, yield the earlier documents whose prefix shares a (coordinate, value) key with its own."""
    doc_indices = pc.list_parent_indices(prefixes).to_numpy()
    coordinates = prefixes.flatten().to_numpy()
    values = signatures[doc_indices, coordinates]

    order = np.lexsort((doc_indices, values, coordinates))
    postings = doc_indices[order]
    positions = np.argsort(order)
    is_list_start = np.r_[
        True, (np.diff(coordinates[order]) != 0) | (np.diff(values[order]) != 0)
    ]
    list_starts = np.maximum.accumulate(
        np.where(is_list_start, np.arange(len(order)), 0)
    )[positions]

    offsets = lengths_to_offsets(prefixes.value_lengths().to_numpy())
    for span in map(slice, offsets, offsets[1:]):
        merged = np.concatenate(
            [
                postings[start:end]
                for start, end in zip(list_starts[span], positions[span])
            ]
        )
        yield np.flatnonzero(np.bincount(merged))
