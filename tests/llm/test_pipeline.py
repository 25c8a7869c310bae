"""Tests for the pipeline on a corpus with injected defects, and for the report queries on full tables."""

from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from starloom.llm import queries, queries_sql
from starloom.llm.corpus import read_table
from starloom.storage.folders import materialize
from tests.comparison import create_df, sort_rows, collect_sorted
from tests.conftest import scale_dir
from tests.llm.corpora import (
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

REPORT_QUERIES = [
    queries.near_duplicates,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.repeated_passages,
    queries.benchmark_overlap,
    queries.training_order_index,
    queries.predicted_languages,
    queries.packed_pieces,
    queries.document_shards,
]


def write_corpus(spark, folder: Path, docs_df, benchmark_items: list[str]) -> str:
    docs_df.write.parquet(str(folder / "documents.parquet"))
    create_df(
        spark, list(enumerate(benchmark_items)), "item_id bigint, text string"
    ).write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark, tmp_path_factory.mktemp("empty_corpus"), documents(spark, []), []
    )


def test_each_stage_removes_only_its_target_defects(spark, ids_of, tmp_path):
    passage = generate_text("passage", 60)
    other_passage = generate_text("other passage", 55)
    benchmark_item = generate_text("item", 25)
    edge_cases = make_edge_case_rows()
    clean = [
        *((seed, generate_text(seed, 80)) for seed in range(40)),
        *edge_cases[8:10],
        *edge_cases[11:14],
    ]
    low_quality = [
        *edge_cases[:8],
        edge_cases[14],
        (100, " | ".join(generate_text(100, 80).split())),
    ]
    duplicates = [(200, clean[1][1]), (201, clean[2][1].upper()), edge_cases[10]]
    partly_repeated = [
        (300, f"{generate_text(300, 70)}\n{passage}"),
        (301, f"{other_passage} {generate_text(301, 70)}"),
    ]
    trimmed = [(300, generate_text(300, 70)), (301, generate_text(301, 70))]
    fully_repeated = [(302, f"{passage} {other_passage}")]
    contaminated = [(400, f"{generate_text(400, 70)} {benchmark_item}")]
    expected_by_stage = [
        clean + duplicates + partly_repeated + fully_repeated + contaminated,
        clean + partly_repeated + fully_repeated + contaminated,
        clean + trimmed + contaminated,
        clean + trimmed,
    ]
    folder = write_corpus(
        spark,
        tmp_path,
        with_conflicting_columns(documents(spark, low_quality + expected_by_stage[0])),
        [benchmark_item],
    )

    docs_df = original_df = read_table(spark, folder, "documents")
    for (name, stage), expected_rows in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs_df = materialize(stage(spark, docs_df, folder), name)
        assert docs_df.dtypes == original_df.dtypes
        assert collect_sorted(
            docs_df.select("doc_id", "text", "n_chars", "n_words")
        ) == sort_rows(
            (doc_id, text, len(text), "mine") for doc_id, text in expected_rows
        ), name

    chunks = corpus_pipeline.packing(spark, docs_df, folder).collect()
    tokens = sort_rows(
        (row.doc_id, token)
        for row in chunks
        for token in np.frombuffer(row.ids, "<u4").tolist()
    )
    assert tokens == sort_rows(
        (doc_id, token)
        for doc_id, text in expected_by_stage[-1]
        for token in ids_of(text)
    )


def test_cli_writes_empty_output_for_empty_corpus(spark, empty_corpus, tmp_path):
    corpus_pipeline.main([empty_corpus, str(tmp_path / "packed")])
    assert (
        spark.read.parquet(str(tmp_path / "packed"))
        .select("ids", "sequence_id", "offset")
        .isEmpty()
    )


@pytest.mark.parametrize("query", REPORT_QUERIES, ids=lambda query: query.__name__)
def test_report_returns_no_rows_for_empty_corpus(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.repeated_passages, queries_sql.WORDS_WITHOUT_REPEATS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.quality_verdicts, queries_sql.QUALITY_MEASURES),
    ],
    ids=["repeated_passages", "benchmark_overlap", "quality_verdicts"],
)
def test_report_matches_reference_sql(spark, query, sql):
    folder = scale_dir("sf0.001")
    tables = {
        name: read_table(spark, folder, name) for name in ("documents", "benchmark")
    }
    assert collect_sorted(
        query(spark, folder).drop("kept", "outlying")
    ) == run_duckdb_query(sql, **tables)
