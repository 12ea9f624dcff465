"""A keyed pseudorandom permutation of any size that computes each position independently, with no lookup table."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from xxhash import xxh3_64_intdigest

FEISTEL_ROUNDS = 8

# Multipliers from the SplitMix64 finaliser.
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)`` using a Feistel network with cycle-walking (Black and Rogaway, CT-RSA 2002).

    The network permutes the integers below the next power of four. It is reapplied to out-of-range results until
    they are less than ``size``, which takes fewer than four passes on average.
    """

    size: int
    key: int

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, range(FEISTEL_ROUNDS))

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, range(FEISTEL_ROUNDS)[::-1])

    def _walk(self, inputs: np.ndarray, rounds: range) -> np.ndarray:
        values = np.asarray(inputs, np.int64).astype(np.uint64)
        if np.any(values >= self.size):
            raise ValueError(f"Only numbers in range({self.size}) have a place")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], rounds)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _network(self, values: np.ndarray, rounds: range) -> np.ndarray:
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = np.uint64((1 << half_bits) - 1)
        left, right = values >> half_bits, values & mask
        for round_index in rounds:
            mixed = right + np.uint64(
                xxh3_64_intdigest(b"%d:%d" % (self.key, round_index))
            )
            mixed = (mixed ^ (mixed >> 30)) * MIX_MULTIPLIERS[0]
            mixed = (mixed ^ (mixed >> 27)) * MIX_MULTIPLIERS[1]
            left, right = right, left ^ ((mixed ^ (mixed >> 31)) & mask)
        return (right << half_bits) | left
