"""Tests for duplicate substring removal against a brute-force sliding window count."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as search
from hypothesis import strategies as st

from starloom.llm.hashing import HashedWords
from starloom.llm.relative_lz import ReferenceBlock
from starloom.llm.substrings import remove_duplicate_substrings
from tests.comparison import sort_rows, collect_sorted
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

small_vocabulary_texts = st.lists(
    st.text("ab", min_size=1, max_size=30).map(" ".join), min_size=1, max_size=6
)


def find_repeated_positions(texts: list[list], window_size: int) -> list[set[int]]:
    windows = [
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        for words in texts
    ]
    window_counts = Counter(window for doc_windows in windows for window in doc_windows)
    repeat_starts = [
        [start for start, window in enumerate(doc_windows) if window_counts[window] > 1]
        for doc_windows in windows
    ]
    return [
        {start + offset for start in starts for offset in range(window_size)}
        for starts in repeat_starts
    ]


def assert_removes_repeats(result_df, rows, window_size):
    texts = [(text or "").encode().split() for _, text in rows]
    expected = [
        (
            doc_id,
            len(words),
            len(repeated_positions),
            [word for pos, word in enumerate(words) if pos not in repeated_positions],
        )
        for (doc_id, _), words, repeated_positions in zip(
            rows, texts, find_repeated_positions(texts, window_size)
        )
    ]
    actual = result_df.select("doc_id", "n_words", "n_removed", "text").collect()
    assert sort_rows(
        (*row[:3], (row.text or "").encode().split()) for row in actual
    ) == sort_rows(expected)


@given(small_vocabulary_texts, st.integers(1, 8))
@search(deadline=None, database=None)
def test_lz_repeated_spans_match_brute_force(texts, window_size):
    text_counts = Counter(texts)
    covered = {text: set() for text in text_counts}
    block = ReferenceBlock(
        pa.array(text_counts, pa.binary()), np.array(list(text_counts.values()))
    )
    for passage_index, start, stop in zip(*block.repeated_spans(window_size)):
        covered[list(text_counts)[passage_index]].update(range(start, stop))
    assert [covered[text] for text in texts] == find_repeated_positions(
        [text.split() for text in texts], window_size
    )


@given(small_vocabulary_texts, st.integers(1, 4), st.integers(0, 5))
@search(deadline=None, database=None)
def test_winnowing_covers_each_window_once_with_consistent_fingerprint(
    texts, ngram_size, extra_words
):
    words = HashedWords([text.encode() for text in texts])
    window_size = ngram_size + extra_words
    starts, fingerprints = [], {}
    for doc_index, fingerprint, passage_start, passage_stop in zip(
        *words.winnow(ngram_size, window_size)
    ):
        assert passage_stop - passage_start < 2 * window_size
        for start in range(passage_start, passage_stop - window_size + 1):
            starts.append((doc_index, start))
            assert (
                fingerprints.setdefault(
                    tuple(words.words[doc_index][start : start + window_size]),
                    fingerprint,
                )
                == fingerprint
            )
    assert starts == [
        (doc_index, start)
        for doc_index, size in enumerate(words.counts)
        for start in range(size - window_size + 1)
    ]


def test_removes_injected_duplicates_and_handles_edge_case_rows(spark):
    passages = [generate_text(size, size) for size in (34, 35, 90)] * 2
    shared_passage_rows = [
        (seed, f"{generate_text(-seed, 30)} {passage} end{seed}")
        for seed, passage in enumerate(passages, 10)
    ]
    self_repeating_row = (
        1,
        f"{generate_text('own', 40)} between {generate_text('own', 40)}",
    )
    periodic_rows = [
        (2000 + size, f"w{size} " * size + f"x{size} y " * (size // 2))
        for size in range(34, 70)
    ]
    rows = [
        *shared_passage_rows,
        self_repeating_row,
        *periodic_rows,
        *make_edge_case_rows(),
    ]
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows))
    ).cache()
    assert_removes_repeats(result_df, rows, 35)
    assert_columns_preserved(result_df, ["n_words"])


@pytest.mark.parametrize("block_passages", [100, 10**6], ids=["spread", "whole"])
def test_removes_all_repeats_with_frequent_anchors_and_small_batches(
    spark, settings, block_passages
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abc", k=40)) for _ in range(500)]
    rows = list(enumerate(texts + texts[:1] * 200))
    assert_removes_repeats(
        remove_duplicate_substrings(documents(spark, rows), 11, block_passages),
        rows,
        11,
    )


def test_preserves_remaining_whitespace_and_reuses_shuffle(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    rows = [(1, " a\tb\nx y  z c\n"), (2, "d\nx\ny z\n"), (3, " x y \n"), (4, None)]
    result_df = remove_duplicate_substrings(documents(spark, rows), window_words=3)
    assert [(row[1], row[-1]) for row in collect_sorted(result_df)] == [
        (" a\tb\nc\n", [(2, 5)]),
        ("d", [(1, 4)]),
        (" x y \n", []),
        (None, []),
    ]
    assert "ReusedExchange" in get_physical_plan(result_df)
