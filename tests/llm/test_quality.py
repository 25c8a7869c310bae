"""Tests for quality metrics against reference SQL, quantile sketch accuracy, and per-group thresholds."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import quality, quantile_sketch
from starloom.llm.queries_sql import QUALITY_MEASURES
from tests.comparison import create_df, collect_sorted
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    run_duckdb_query,
    documents,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

COUNT_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def generate_tabular_text(seed: int) -> str:
    return "| ".join(generate_text(seed, 80).split())


def test_metrics_match_reference_sql(spark):
    rng = random.Random(2)
    repetitive_texts = [
        " ".join(rng.choices("abc", k=size)) for size in range(4, 80, 3)
    ]
    docs_df = documents(
        spark,
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *repetitive_texts,
                generate_text(1, 30_000),
                f"{generate_text(2, 7)}\n" * 3,
            ]
        ),
    )
    assert collect_sorted(
        quality.measure(docs_df).select(*COUNT_COLUMNS)
    ) == run_duckdb_query(QUALITY_MEASURES, documents=docs_df)


def test_allows_up_to_20_percent_repeated_words(spark):
    def make_text(num_unique_words: int) -> str:
        return " ".join(["a b c d e", *map(str, range(num_unique_words)), "a b c d e"])

    metrics_df = quality.measure(
        documents(spark, [(1, make_text(40)), (2, make_text(39))])
    )
    assert collect_sorted(
        metrics_df.select("n_words", "n_repeat_words", "base_failed")
    ) == [(49, 10, True), (50, 10, False)]


def test_merged_sketch_quantiles_are_within_error_bound(spark):
    values = np.append(np.random.default_rng(3).lognormal(size=3000), np.zeros(500))
    rows = [("all", i % 7, value) for i, value in enumerate(values)]
    df = create_df(spark, rows, "key string, part int, x double")
    merged_df = quantile_sketch.merge_sketches(
        quantile_sketch.sketch(df, ["key", "part"], {"x": F.col("x")}), ["key"]
    )
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    actual = (
        quantile_sketch.quantiles(merged_df, ["key"], probabilities)
        .select(*probabilities)
        .first()
    )
    assert list(actual) == pytest.approx(
        np.quantile(values, list(probabilities.values()), method="inverted_cdf"),
        rel=0.011,
    )


def test_outliers_are_detected_per_language_and_source(spark):
    typical_rows = [
        (seed, generate_text(seed, 80), "aa", source)
        for seed, source in enumerate(["web"] * 150 + [None] * 50)
    ]
    tabular_rows = [
        (seed, generate_tabular_text(seed), "aa", "tables") for seed in range(200, 260)
    ]
    long_word_rows = [
        (seed, generate_text(seed, 400).replace(" ", "").replace(",", " "), None, "web")
        for seed in range(300, 340)
    ]
    outlier_rows = [
        (900, tabular_rows[0][1], "aa", "web"),
        (901, tabular_rows[1][1], "aa", None),
        (902, long_word_rows[0][1], "aa", "web"),
    ]
    evaluated_df = quality.evaluate_quality(
        documents(spark, typical_rows + tabular_rows + long_word_rows + outlier_rows)
    )
    assert collect_sorted(
        evaluated_df.where("not kept").select("doc_id", "outlying")
    ) == [
        (900, ["symbols_per_word"]),
        (901, ["symbols_per_word"]),
        (902, ["word_length"]),
    ]


def test_filter_handles_edge_case_rows_and_preserves_columns(spark):
    rows = [
        *((seed, generate_text(seed, 60)) for seed in range(30)),
        *make_edge_case_rows(),
        (998, "too short"),
    ]
    filtered_df = quality.drop_low_quality(
        with_conflicting_columns(documents(spark, rows))
    )
    assert [doc_id for (doc_id,) in collect_sorted(filtered_df.select("doc_id"))] == [
        None,
        *range(30),
        998,
        998,
        999,
        999,
        1008,
    ]
    assert_columns_preserved(filtered_df)


def test_plan_has_no_python_udfs_or_nested_loop_joins(spark):
    metrics_df = quality.measure(documents(spark, [(1, "text")]))
    plan = get_physical_plan(
        quality.apply_thresholds(
            metrics_df, quality.thresholds(quality.sketch_signals(metrics_df))
        )
    )
    assert not any(
        operator in plan for operator in ("Python", "Arrow", "Pandas", "NestedLoop")
    )


def test_keeps_clean_documents_from_low_quality_source_without_shuffling_text(
    spark, settings, tmp_path
):
    text = F.when(F.col("id") % 100 == 0, generate_text("clean", 60)).otherwise(
        F.md5(F.col("id").cast("string"))
    )
    columns = {
        "doc_id": F.col("id"),
        "text": text,
        "lang": F.lit("aa"),
        "source": F.lit("web"),
    }
    spark.range(5000).withColumns(columns).write.parquet(f"{tmp_path}/documents")
    # This limit is large enough to broadcast the thresholds, but not a list of the rejected rows.
    settings({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    filtered_df = quality.drop_low_quality(spark.read.parquet(f"{tmp_path}/documents"))

    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(0, 5000, 100)
    )
    final_plan = get_physical_plan(filtered_df).partition("== Initial Plan ==")[0]
    assert "ShuffleQueryStage" not in final_plan and "Python" not in final_plan
    assert final_plan.count("array_remove(") == 1
