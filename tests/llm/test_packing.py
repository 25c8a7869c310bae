"""Tests for packing plan efficiency bounds and round-tripping of packed documents."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from starloom.llm.packing import (
    assemble_sequences,
    pack_sequences,
    tokenize_into_chunks,
)
from starloom.llm.packing_plan import best_fit_decreasing, plan_patterns, sequences_of
from tests.comparison import create_df, sort_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def assert_contiguous_sequences(rows, capacity: int) -> int:
    """Assert that sequences have contiguous IDs and offsets and fit the capacity. Return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@given(st.lists(st.integers(0, 40) | st.integers(0, 10**11), min_size=1, max_size=24))
@search(deadline=None, database=None, max_examples=50)
def test_plan_includes_each_chunk_exactly_once(counts):
    planned_counts = Counter()
    for pattern, repeats in plan_patterns(np.array([0, *counts])):
        assert repeats > 0 and sum(
            length * count for length, count in pattern.items()
        ) <= len(counts)
        planned_counts.update(
            {length: count * repeats for length, count in pattern.items()}
        )
    assert [planned_counts[length] for length in range(1, len(counts) + 1)] == counts


def test_plan_outperforms_best_fit_decreasing_on_adversarial_input():
    histogram = np.zeros(101, np.int64)
    histogram[[26, 33, 41]] = 6000
    assert (
        sequences_of(plan_patterns(histogram))
        == 6000
        < sequences_of(best_fit_decreasing(histogram.tolist()))
    )


def test_padding_overhead_is_negligible_for_large_corpus():
    lengths = (
        np.random.default_rng(8).lognormal(6.5, 1, 2_000_000).astype(int) % 1024 + 1
    )
    assert (
        sequences_of(plan_patterns(np.bincount(lengths))) < 1.001 * lengths.sum() / 1024
    )


def test_packed_sequences_round_trip_all_documents(spark, encoder, ids_of):
    boundary_rows = [(500 + count, " a" * count) for count in (1022, 1023, 1024, 2047)]
    rows = [
        *((seed, generate_text(seed, 5 + seed * 3)) for seed in range(120)),
        *boundary_rows,
        *make_edge_case_rows(5000),
    ]
    expected = []
    for doc_id, text in rows:
        ids = ids_of(text)
        stops = range((len(ids) - 1) % 1024 + 1, len(ids) + 1, 1024)
        expected += [
            (doc_id, chunk_index, max(stop - 1024, 0), ids[:stop][-1024:])
            for chunk_index, stop in enumerate(stops)
        ]

    packed_df = pack_sequences(
        tokenize_into_chunks(with_conflicting_columns(documents(spark, rows)), encoder)
    ).cache()
    chunks = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, pad_id=50256).collect()
    }
    actual = [
        (*row[:3], sequences[row.sequence_id][row.offset :][: row.length].tolist())
        for row in chunks
    ]
    num_tokens = sum(row.length for row in chunks)
    assert sort_rows(actual) == sort_rows(expected)
    assert assert_contiguous_sequences(chunks, 1024) <= num_tokens / 1024 + 3
    assert (np.stack(list(sequences.values())) == 50256).sum() == len(
        sequences
    ) * 1024 - num_tokens


@pytest.mark.parametrize("capacity", [10, 3001])
def test_duplicate_rows_are_all_packed_at_any_capacity(spark, capacity):
    lengths = [*[capacity // 3] * 300, capacity, capacity - 1, 1]
    packed_df = pack_sequences(
        with_conflicting_columns(
            create_df(spark, [(None, 0, length) for length in lengths], PIECES_SCHEMA)
        ),
        capacity,
    )
    rows = packed_df.collect()
    assert (
        len(rows) == len(lengths) and assert_contiguous_sequences(rows, capacity) <= 103
    )
    assert_columns_preserved(packed_df, ["piece", "length", "sequence_id", "offset"])


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_sequences(
            create_df(
                spark, [(1, 0, length) for length in (None, 0, 5, 11)], PIECES_SCHEMA
            ),
            capacity=10,
        )
