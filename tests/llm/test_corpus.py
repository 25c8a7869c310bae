"""Tests for reading tables from a corpus directory."""

from starloom.llm.corpus import read_table
from tests.llm.corpora import documents, generate_text


def test_repartitioned_table_order_is_deterministic_with_duplicate_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "starloom.llm.corpus.tasks_to_fill_cores", lambda spark, path: 3
    )
    rows = [
        (doc_id, generate_text((doc_id, index), 12))
        for doc_id in (None, 1, 2)
        for index in range(5)
    ]
    results = []
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        documents(spark, input_rows).coalesce(1).write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(read_table(spark, f"{tmp_path}/{name}", "documents").collect())
    assert len(results[0]) == len(rows)
    assert results[0] == results[1]
