"""A token ID cache for short byte strings, with NumPy lookups vectorized over a whole text."""

from collections.abc import Callable
from itertools import chain

import numpy as np

from starloom.llm.batches import lengths_to_offsets, to_binary_array
from starloom.llm.hashing import GOLDEN_RATIO

ID_TYPE = np.dtype("<u4")

# A key is three 64-bit words holding the fragment's bytes, with its length in the last byte.
_KEY_BYTES = 24
_KEY_MASKS = (np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8) * 255).view("<u8")


class FragmentCache:
    """A direct-mapped cache in which a colliding fragment evicts the existing one. Keys are compared in full.

    Hashing touches the whole slot array, so slots store only an entry index. Entries and token IDs are appended
    contiguously and consume memory only as they are added. The cache resets when either buffer fills up.
    """

    def __init__(
        self, encode: Callable[[bytes], list[int]], slot_bits: int = 22
    ) -> None:
        self._encode = encode
        self._slot_bits = slot_bits
        self._slots = np.zeros(1 << slot_bits, np.uint32)
        # Each entry is a key followed by its token IDs' pool offset (high 32 bits) and count (low 32 bits).
        # Entry 0 is reserved as the sentinel for empty slots.
        self._entries = np.zeros((len(self._slots) // 4, 4), np.uint64)
        self._pool = np.empty(len(self._slots) * 5 // 4, ID_TYPE)
        self._entered, self._pooled = 1, 0

    def ids_of(
        self, data: np.ndarray, byte_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and token offsets of the fragments delimited by ``byte_offsets``."""
        if self._entered == len(self._entries) or self._pooled > len(self._slots):
            self._slots[:], self._entered, self._pooled = 0, 1, 0
        keys = _build_cache_keys(data, byte_offsets)
        word0, word1, word2 = keys.T
        hashes = (
            (word0 ^ word0 >> 32) * GOLDEN_RATIO ^ word1 ^ word1 >> 29 ^ word2
        ) * GOLDEN_RATIO
        slots = (hashes >> (64 - self._slot_bits)).view(np.int64)
        *cached_words, extents = self._entries.take(self._slots.take(slots), axis=0).T

        misses = np.flatnonzero(
            (cached_words[0] ^ word0)
            | (cached_words[1] ^ word1)
            | (cached_words[2] ^ word2)
        )
        uncached = to_binary_array(data, byte_offsets).take(misses).dictionary_encode()
        extents[misses] = self._add_to_pool(
            uncached.dictionary.to_numpy(zero_copy_only=False)
        )[uncached.indices.to_numpy()]
        cacheable = misses[word2[misses] >> 56 < _KEY_BYTES]
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._enter(
            slots[to_insert], np.column_stack([keys[to_insert], extents[to_insert]])
        )

        starts = (extents >> 32).view(np.int64)
        counts = (extents & 0xFFFFFFFF).view(np.int64)
        token_offsets = lengths_to_offsets(counts)
        return (
            self._pool.take(
                np.repeat(starts - token_offsets[:-1], counts)
                + np.arange(token_offsets[-1])
            ),
            token_offsets,
        )

    def _enter(self, slots: np.ndarray, entries: np.ndarray) -> None:
        free_indices = np.arange(
            self._entered, min(self._entered + len(entries), len(self._entries))
        )
        self._entries[free_indices], self._slots[slots[: len(free_indices)]] = (
            entries[: len(free_indices)],
            free_indices,
        )
        self._entered += len(free_indices)

    def _add_to_pool(self, fragments: np.ndarray) -> np.ndarray:
        encoded = list(map(self._encode, fragments))
        offsets = self._pooled + lengths_to_offsets(map(len, encoded))
        self._pooled = offsets[-1]
        if self._pooled > len(self._pool):
            self._pool = np.resize(self._pool, self._pooled)
        self._pool[offsets[0] : offsets[-1]] = np.fromiter(
            chain.from_iterable(encoded), ID_TYPE
        )
        return offsets[:-1] << 32 | np.diff(offsets)


def _build_cache_keys(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    padded = np.pad(data, (0, _KEY_BYTES))
    keys = (
        np.ndarray(len(data), f"V{_KEY_BYTES}", padded, strides=(1,))[byte_offsets[:-1]]
        .view("<u8")
        .reshape(-1, 3)
    )
    lengths = np.minimum(np.diff(byte_offsets), _KEY_BYTES)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys
