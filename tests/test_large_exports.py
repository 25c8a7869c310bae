"""Test that reading an export in parallel splits matches reading the whole file sequentially."""

import io
import json
import random
from functools import partial

import pytest
from pyspark.sql import functions as F

from starloom.plans.documents import COLLECTION_FILES, COLLECTIONS, replace_collections
from starloom.sources import framing, pieces
from starloom.sources.files import parse_csv_records, list_files
from tests.comparison import sort_rows, collect_sorted


def test_single_export_is_split_across_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pieces, "RANGE_BYTES", 2000)
    (tmp_path / "all.csv").write_text(
        "id,text\n" + "".join(f'{i},"two\nlines"\n' for i in range(1000))
    )
    records_df = parse_csv_records(list_files(spark, str(tmp_path))).withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = [
        row["count"] for row in records_df.groupBy("task").count().collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 300


@pytest.mark.parametrize("quoting", [True, False])
def test_split_csv_read_matches_whole_file_read(spark, tmp_path, monkeypatch, quoting):
    monkeypatch.setattr(pieces, "RANGE_BYTES", 23)
    # Build the files from random tokens, intentionally including stray and unclosed quotes.
    rng = random.Random(5)
    tokens = ['"', '""', ',"', '",', ",", "\n", "\n", "\r\n", "é", "𠮷", "a"]
    expected = []
    for i in range(6):
        body = "\n" * 30 * (i == 0) + "".join(rng.choices(tokens, k=90))
        (tmp_path / f"{i}.csv").write_bytes(body.encode())
        records = list(framing.csv_records(io.StringIO(body, "\n"), quoting))
        expected += [(f"{i}.csv", *record) for record in records]

    actual_df = framing.frame_records(
        list_files(spark, str(tmp_path)),
        partial(framing.csv_records, quoting=quoting),
        "header string, position int, record string",
        framing.csv_syntax(quoting),
    )
    file_name = F.substring_index("file_path", "/", -1)
    assert collect_sorted(
        actual_df.select(file_name, "header", "position", "record")
    ) == sort_rows(expected)


def test_split_json_export_is_never_partially_loaded(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(pieces, "RANGE_BYTES", 37)
    # Synthetic files; all but the first are intentionally malformed.
    items = [
        {"a": '"},{' * 12},
        {},
        {"b": [{"c": 1}, {"c": "é𠮷"}] * 3},
        {"d": "\\" * 40},
        {},
        {"e": "],["},
        {"f": 1},
    ]
    documents = [json.dumps(item, ensure_ascii=False) for item in items]
    array_contents = ",".join(documents)
    bodies = {
        "sound": f"[{array_contents}]",
        "cut": f"[{array_contents}",
        "no_first": f"[{' ' * 40},{{}}]",
        "two_arrays": f"[{{}}{' ' * 40}][{{}},{{}}]",
        "bad_middle": f"[{array_contents.replace(',{},', ',{x},', 1)}]",
    }
    for name, body in bodies.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "all.json").write_bytes(body.encode())

    replace_collections(warehouse, list_files(spark, str(tmp_path)))
    file_status_df = warehouse.read(COLLECTION_FILES).select("collection", "usable")
    assert collect_sorted(file_status_df) == sort_rows(
        (name, name == "sound") for name in bodies
    )
    assert collect_sorted(warehouse.read(COLLECTIONS)) == sort_rows(
        (document, "sound") for document in documents
    )
