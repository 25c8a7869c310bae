"""A keyed permutation of any integer range (Black and Rogaway, "Ciphers with arbitrary finite domains", 2002)."""

from collections.abc import Callable
from hashlib import blake2b

import numpy as np

from starloom.llm.hashing import mix64


class FeistelPermutation:
    """A permutation of ``[0, size)``. Each index is mapped independently, so tasks need no lookup table.

    A Feistel network permutes the smallest enclosing domain with an even bit width. Out-of-range results are
    re-encrypted until they fall in range (cycle walking), which takes fewer than four steps on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self._size = size
        self._half_bits = max(((size - 1).bit_length() + 1) // 2, 1)
        self._round_keys = np.frombuffer(blake2b(key.encode()).digest(), "<u8")

    def forward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the permutation to each index."""
        return self._walk(
            indices, lambda values: self._encipher(values, self._round_keys)
        )

    def backward(self, indices: np.ndarray) -> np.ndarray:
        """Apply the inverse permutation to each index."""
        return self._walk(
            indices, lambda values: self._encipher(values, self._round_keys[::-1])
        )

    def _walk(
        self, indices: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = indices.astype(np.uint64)
        if (values >= self._size).any():
            raise ValueError(f"only numbers from 0 to {self._size - 1} are permuted")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self._size]
        return values.astype(np.int64)

    def _encipher(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        mask = (1 << self._half_bits) - 1
        left = values >> self._half_bits
        right = values & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        return right << self._half_bits | left
