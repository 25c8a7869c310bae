"""Plan sequence packing from a histogram of chunk lengths.

Implements the method of Krell, Kosec, Perez and Fitzgibbon, "Efficient sequence packing without
cross-contamination" (2021). Runtime and plan size depend on the capacity, not on the number of chunks.
"""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np

# The two shorter chunks of a fitted pattern are limited to this many of the most frequent lengths, which covers
# all lengths for capacities below this value. Any remaining chunks are packed by best-fit decreasing.
_PATTERN_LENGTHS = 1025
_FIT_STEPS = 300


class PackingPattern(NamedTuple):
    """A layout shared by ``repeats`` sequences. ``pieces`` maps each chunk length to its count per sequence."""

    pieces: dict[int, int]
    repeats: int


def plan_patterns(histogram: np.ndarray) -> list[PackingPattern]:
    """Return patterns that pack exactly ``histogram[length]`` chunks of each length. The last index is the capacity.

    Exact-fit patterns can consume short chunks that would have fit in the padding of leftover long ones. The fitted
    repeat counts are therefore rounded in increasingly conservative ways, keeping the plan with the fewest sequences.
    """
    candidates = _enumerate_exact_fit_patterns(histogram)
    repeats = fit_repeats(candidates, histogram)
    roundings = np.rint(repeats), np.floor(repeats), np.floor(0.9 * repeats)
    allocations = (
        _allocate_patterns(candidates, rounded.astype(np.int64), histogram)
        for rounded in roundings
    )
    return min(
        (fitted + best_fit_decreasing(residual) for fitted, residual in allocations),
        key=sequences_of,
    )


def sequences_of(patterns: list[PackingPattern]) -> int:
    """Return the number of sequences in a plan."""
    return sum(pattern.repeats for pattern in patterns)


def _enumerate_exact_fit_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return one column per combination of up to three observed lengths summing to capacity. 0 is an empty slot."""
    capacity = len(histogram) - 1
    is_usable = np.append(True, histogram[1:] > 0)
    frequent_lengths = np.union1d(
        0, np.argsort(-histogram, kind="stable")[:_PATTERN_LENGTHS]
    )
    middle, shortest = np.meshgrid(
        *[frequent_lengths[is_usable[frequent_lengths]]] * 2, indexing="ij"
    )
    longest = capacity - middle - shortest
    triples = np.stack([longest, middle, shortest])[
        :, (longest >= middle) & (middle >= shortest)
    ]
    return np.ascontiguousarray(triples[:, is_usable[triples[0]]])


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit pattern repeat counts to the histogram using non-negative least squares.

    Errors are weighted by length, since a long leftover chunk wastes more space than a short one.
    The solver is projected gradient descent with momentum, which avoids materializing the sparse matrix.
    """
    weights = np.arange(len(histogram))

    def count_chunks_by_length(repeats: np.ndarray) -> np.ndarray:
        return sum(
            np.bincount(lengths, repeats, len(histogram)) for lengths in patterns
        )

    # Each row sum of the normal matrix bounds the curvature along its pattern, so its inverse is a safe step size.
    step_size = 1 / (weights * count_chunks_by_length(np.ones(patterns.shape[1]))).take(
        patterns
    ).sum(axis=0)
    repeats = lookahead = np.zeros(patterns.shape[1])
    for iteration in range(_FIT_STEPS):
        gradient = (
            (weights * (count_chunks_by_length(lookahead) - histogram))
            .take(patterns)
            .sum(axis=0)
        )
        previous, repeats = repeats, np.maximum(lookahead - step_size * gradient, 0)
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def _allocate_patterns(
    patterns: np.ndarray, target_repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], list[int]]:
    """Allocate available chunks up to ``target_repeats``, highest first. Return the patterns and residual histogram."""
    remaining, allocated = histogram.tolist(), []
    for pattern_index in np.argsort(-target_repeats, kind="stable")[
        : np.count_nonzero(target_repeats)
    ]:
        chunk_counts = Counter(filter(None, patterns[:, pattern_index].tolist()))
        repeats = min(
            int(target_repeats[pattern_index]),
            *(remaining[length] // count for length, count in chunk_counts.items())
        )
        if repeats:
            allocated.append(PackingPattern(chunk_counts, repeats))
            for length, count in chunk_counts.items():
                remaining[length] -= count * repeats
    return allocated, remaining


def best_fit_decreasing(histogram: list[int]) -> list[PackingPattern]:
    """Assign each chunk, longest first, to the fullest sequence it fits. Identical sequences are filled in bulk."""
    capacity = len(histogram) - 1
    bins = [(capacity, PackingPattern({}, sum(histogram)))]
    for length in range(capacity, 0, -1):
        remaining = histogram[length]
        while remaining:
            free_space, pattern = bins.pop(
                bisect_left(bins, length, key=_remaining_capacity)
            )
            per_sequence = min(free_space // length, remaining)
            num_filled = min(pattern.repeats, remaining // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    PackingPattern(
                        {**pattern.pieces, length: per_sequence}, num_filled
                    ),
                ),
                key=_remaining_capacity,
            )
            if num_filled < pattern.repeats:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(pattern.pieces, pattern.repeats - num_filled),
                    ),
                    key=_remaining_capacity,
                )
            remaining -= per_sequence * num_filled
    return [pattern for _, pattern in bins if pattern.pieces]


def _remaining_capacity(entry: tuple[int, PackingPattern]) -> int:
    return entry[0]
