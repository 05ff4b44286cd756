"""A keyed permutation of the integers in [0, size), for any size, computed independently for each element.

A Feistel network permutes a domain of 4^n integers. Cycle-walking reapplies it to any result that is out of range
(Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002). This implementation is meant for shuffling and
is not cryptographically secure.
"""

import hashlib
from dataclasses import dataclass

import numpy as np

from tillstar.llm.words import mix64


@dataclass(frozen=True)
class Permutation:
    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys())

    def backward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._subkeys()[::-1])

    def _subkeys(self) -> np.ndarray:
        """Derive a subkey for each of the eight Feistel rounds."""
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, indices: np.ndarray, subkeys: np.ndarray) -> np.ndarray:
        values = np.asarray(indices, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for subkey in subkeys:
                left, right = right, left ^ (mix64(right + subkey) & mask)
            # The final swap lets the same rounds invert the network when the subkeys are reversed.
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
