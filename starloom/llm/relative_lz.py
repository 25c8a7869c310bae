"""Relative Lempel-Ziv parsing of passages against a block of reference text (Kuruppu, Puglisi and Zobel, 2010)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import lengths_to_offsets


class ReferenceBlock:
    """A word-level suffix array over distinct passages whose words are separated by single spaces."""

    def __init__(self, passages: pa.Array, occurrence_counts: np.ndarray) -> None:
        """Build the index. ``occurrence_counts`` gives the number of times each passage appears in the source text."""
        words = pc.split_pattern(passages, " ")
        word_offsets = words.offsets.to_numpy().astype(np.int64)
        encoded = words.flatten().dictionary_encode()
        # Terminate each passage with a unique sentinel so matches cannot cross passage boundaries.
        sentinels = len(encoded.dictionary) + np.arange(len(passages))
        symbols = np.insert(encoded.indices.to_numpy(), word_offsets[1:], sentinels)

        self._firsts = word_offsets[:-1] + np.arange(len(passages))
        self._ends = self._firsts + np.diff(word_offsets)
        self._has_copy = occurrence_counts > 1
        self._ranks = _prefix_ranks(symbols)
        self._suffixes = np.empty(len(symbols), np.int64)
        self._suffixes[self._ranks[-1]] = np.arange(len(symbols))

    def repeated_spans(
        self, min_words: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the passage index, start and stop of spans covering all repeats of at least ``min_words`` words.

        Each passage is greedily factorized against the rest of the block, and long enough factors become spans.
        A repeat may also straddle two factors, so windows that cross a factor boundary are checked too.
        """
        passage_index, start, length = self._greedy_factors()
        boundary = start + length
        first_window_start = np.maximum(start, boundary - min_words) + 1
        counts = np.maximum(
            np.minimum(boundary, self._ends[passage_index] - min_words + 1)
            - first_window_start,
            0,
        )
        window_starts = np.repeat(
            first_window_start - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(counts.sum())
        window_passage_index = np.repeat(passage_index, counts)

        start = np.concatenate([start, window_starts])
        length = np.concatenate(
            [length, self._longest_match(window_passage_index, window_starts)]
        )
        is_long_enough = length >= min_words
        return self._united(start[is_long_enough], (start + length)[is_long_enough])

    def _greedy_factors(self) -> tuple[np.ndarray, ...]:
        """Return each factor's passage index, position and length. An unmatched word yields a zero-length factor."""
        passage_index = np.arange(len(self._firsts))
        position = self._firsts
        factors = []
        while len(passage_index):
            length = self._longest_match(passage_index, position)
            factors.append((passage_index, position, length))
            position = position + np.maximum(length, 1)
            unfinished = position < self._ends[passage_index]
            passage_index = passage_index[unfinished]
            position = position[unfinished]
        return tuple(map(np.concatenate, zip(*factors)))

    def _longest_match(
        self, passage_index: np.ndarray, position: np.ndarray
    ) -> np.ndarray:
        """Return each position's longest match length in words, against a duplicate passage or an adjacent suffix."""
        rank = self._ranks[-1][position]
        prev_suffix, next_suffix = (
            self._suffixes.take(rank + step, mode="wrap") for step in (-1, 1)
        )
        match_length = np.maximum(
            self._common_words(position, prev_suffix),
            self._common_words(position, next_suffix),
        )
        return np.where(
            self._has_copy[passage_index],
            self._ends[passage_index] - position,
            match_length,
        )

    def _common_words(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        length = np.zeros(len(left), np.int64)
        for level, ranks in reversed(list(enumerate(self._ranks[:-1]))):
            length += (ranks[left + length] == ranks[right + length]) * (1 << level)
        return length

    def _united(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        size = len(self._suffixes)
        covered = (
            np.cumsum(
                np.bincount(starts, minlength=size) - np.bincount(stops, minlength=size)
            )
            > 0
        )
        starts, stops = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).T
        passage_index = np.searchsorted(self._ends, starts)
        return (
            passage_index,
            starts - self._firsts[passage_index],
            stops - self._firsts[passage_index],
        )


def _prefix_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by their first 1, 2, 4, ... symbols (prefix doubling) until all ranks are unique."""
    levels = [symbols]
    while levels[-1].max() < len(symbols) - 1:
        ranks, step = levels[-1], 1 << (len(levels) - 1)
        pairs = ranks.astype(np.int64) << 32
        pairs[:-step] |= ranks[step:]
        levels.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))
    return levels
