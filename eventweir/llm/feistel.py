"""A keyed permutation of any integer range. It needs no lookup table, so its cost is independent of the range size."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from eventweir.llm.arrays import mix64

NUM_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A permutation of ``range(size)``, determined by ``key``.

    The Feistel network's domain is ``size`` rounded up to a power of 4. Out-of-range results are permuted again until
    they are in range, known as cycle-walking (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, range(NUM_ROUNDS))

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, reversed(range(NUM_ROUNDS)))

    def _walk(self, indices: np.ndarray, rounds: Iterable[int]) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} are permuted")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        round_keys = [
            np.frombuffer(hashlib.sha256(f"{i}:{self.key}".encode()).digest(), "<u8")[0]
            for i in rounds
        ]
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
