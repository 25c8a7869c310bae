"""Word and k-gram hashing, and winnowing (Schleimer, Wilkerson and Aiken, 2003)."""

from collections.abc import Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
from xxhash import xxh3_64_intdigest

from starloom.llm.batches import lengths_to_offsets

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


class Passages(NamedTuple):
    """Runs of consecutive windows sharing a fingerprint, each spanning words ``[start, stop)`` of text index ``owner``."""

    owner: np.ndarray
    fingerprint: np.ndarray
    start: np.ndarray
    stop: np.ndarray

    def where(self, mask: np.ndarray) -> "Passages":
        """Filter the passages with a boolean mask."""
        return Passages(*(field[mask] for field in self))


class HashedWords:
    """A batch of texts split into words, with the word hashes stored in one flat array."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        self.words = [text.split() for text in texts]
        self.bounds = lengths_to_offsets(map(len, self.words))
        self.counts = np.diff(self.bounds)
        self._hashes = np.fromiter(
            map(xxh3_64_intdigest, chain.from_iterable(self.words)),
            np.uint64,
            self.bounds[-1],
        )

    def winnow(self, gram_words: int, window_words: int) -> Passages:
        """Fingerprint each window by its minimum k-gram hash, and merge adjacent windows with the same fingerprint.

        Every window belongs to exactly one passage, and identical windows get the same fingerprint regardless of
        position. Identical windows that overlap, as in repetitive text, still produce separate passages.
        A passage is always shorter than twice the window length.
        """
        grams_per_window = window_words - gram_words + 1
        window_counts = np.maximum(self.counts - window_words + 1, 0)
        text_indices = np.repeat(np.arange(len(self.counts)), window_counts)
        if not len(text_indices):
            return Passages(text_indices, text_indices, text_indices, text_indices)
        window_indices = np.arange(len(text_indices))
        start = window_indices - lengths_to_offsets(window_counts)[text_indices]
        gram_hashes = self._gram_hashes(gram_words)
        position = self.bounds[text_indices] + start
        min_hashes = _sliding_minimum(gram_hashes, grams_per_window)[position]

        is_run_start = start == 0
        is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
        offset_in_run = window_indices - np.maximum.accumulate(
            window_indices * is_run_start
        )
        is_repeated_min = (offset_in_run < grams_per_window) & (
            gram_hashes[position + grams_per_window - 1] == min_hashes
        )
        first_windows = np.flatnonzero(
            (offset_in_run % grams_per_window == 0) | is_repeated_min
        )
        stop = (
            start[first_windows]
            + np.diff(first_windows, append=len(text_indices))
            + window_words
            - 1
        )
        return Passages(
            text_indices[first_windows],
            mix64(min_hashes[first_windows]).view(np.int64),
            start[first_windows],
            stop,
        )

    def checksums(self, passages: Passages) -> np.ndarray:
        """Return a checksum over all the words in each passage."""
        prefix_sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(self._gram_hashes(2))]
        )
        offset = self.bounds[passages.owner]
        return (
            prefix_sums[offset + passages.stop - 1]
            - prefix_sums[offset + passages.start]
        )

    def _gram_hashes(self, gram_words: int) -> np.ndarray:
        num_grams = max(len(self._hashes) - gram_words + 1, 0)
        gram_hashes = np.zeros(num_grams, np.uint64)
        for offset in range(gram_words):
            gram_hashes *= GOLDEN_RATIO
            gram_hashes += self._hashes[offset : offset + num_grams]
        return mix64(gram_hashes)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
