"""Tests for benchmark decontamination, checked against brute-force n-gram matching in SQL."""

import hashlib
import random

import pytest

from starloom.llm.decontamination import drop_contaminated, find_contamination
from starloom.llm.queries_sql import BENCHMARK_OVERLAP
from tests.comparison import create_df, sort_rows, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def digested(row) -> tuple:
    matched_word_count = sum(stop - start for start, stop in row.hit_spans)
    digest = hashlib.sha256(
        ",".join(sorted(map(str, row.item_ids))).encode()
    ).hexdigest()
    return (
        row.doc_id,
        row.n_words,
        matched_word_count,
        len(row.item_ids),
        digest,
        matched_word_count > 0,
    )


@pytest.mark.parametrize("sieve_cells", [1, 1 << 12], ids=["full sieve", "sharp sieve"])
def test_ngram_overlap_matches_reference_sql(spark, sieve_cells):
    rng = random.Random(5)

    def make_random_text(num_words: int) -> str:
        return "".join(
            word + rng.choice(" -_\n")
            for word in rng.choices(["a", "B", "é1"], k=num_words)
        )

    items = [
        *((item_id, make_random_text(6 + item_id % 20)) for item_id in range(60)),
        (70, "ONE"),
        (71, "la la"),
        (72, "la " * 12),
    ]
    benchmark = create_df(
        spark,
        [
            *items,
            (5, make_random_text(11)),
            (None, "two words"),
            (80, None),
            (81, "?!"),
            items[9],
        ],
        ITEMS_SCHEMA,
    )
    docs = documents(
        spark,
        enumerate(
            [
                *(make_random_text(num_words) for num_words in range(150)),
                *EDGE_CASE_TEXTS,
            ]
        ),
    )
    actual = find_contamination(docs, benchmark, sieve_cells=sieve_cells).collect()
    expected = run_duckdb_query(BENCHMARK_OVERLAP, documents=docs, benchmark=benchmark)
    assert sort_rows(map(digested, actual)) == expected
    assert 20 < sum(row[-1] for row in expected) < 140


def test_drops_ten_word_overlap_but_keeps_nine_word_overlap(spark):
    item_words = generate_text("item", 30).split()
    ten_words = " ".join(item_words[4:14])
    nine_words = " ".join(item_words[4:13])
    clean_rows = [*make_edge_case_rows(), (1, f"before {nine_words} after")]
    contaminated_rows = [
        (2, f"{generate_text(2, 60_000)} {ten_words.upper()}"),
        (None, ten_words),
        (998, ten_words),
        (3, ten_words),
        (3, ten_words),
    ]
    benchmark = with_conflicting_columns(
        create_df(spark, [(1, " ".join(item_words))], ITEMS_SCHEMA)
    )
    result = drop_contaminated(
        with_conflicting_columns(documents(spark, clean_rows + contaminated_rows)),
        benchmark,
    )
    assert collect_sorted(result.select("doc_id", "text")) == sort_rows(clean_rows)
    assert_columns_preserved(result)


def test_empty_benchmark_produces_no_matches(spark):
    result = find_contamination(
        documents(spark, [(1, "some words")]), create_df(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted(result.drop("document_key")) == [(1, 2, [], [])]
