"""Compare the queries that parse raw files with Python's JSON and CSV parsers on the same input."""

import csv
import io
import json
from collections import Counter
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.plans import dimensions, file_inspection
from starloom.schemas import ORDER_FIELDS, Field
from starloom.streaming import bronze
from tests.comparison import objects_by_python
from tests.conftest import scale_dir

INTEGER_BITS = {"tinyint": 8, "smallint": 16, "bigint": 64}
JSON_KINDS = {
    type(None): "null",
    bool: "boolean",
    str: "string",
    list: "array",
    dict: "object",
}


@pytest.fixture(scope="module", params=["sf0.1", "rough"])
def data_dir(request, rough_dir) -> str:
    return rough_dir if request.param == "rough" else scale_dir(request.param)


@pytest.fixture(scope="module")
def records(data_dir) -> list[tuple[str, int, dict]]:
    return [
        (file["file_path"], record_no, record)
        for file in pq.read_table(Path(data_dir, "order_files.parquet")).to_pylist()
        for record_no, record in enumerate(
            objects_by_python(file["body"]) or [], start=1
        )
    ]


def count_row_occurrences(df) -> Counter:
    return Counter(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def cast_field_value(record: dict, field: Field):
    value = record.get(field.json_name)
    match field.base_type, value:
        case ("string", str()) | ("boolean", bool()):
            return value
        case _, bool():
            return None
        case "tinyint" | "smallint" | "bigint", int():
            limit = 2 ** (INTEGER_BITS[field.base_type] - 1)
            return value if -limit <= value < limit else None
        case "double", int() | Decimal():
            return float(value)
        case "decimal", int() | Decimal():
            return Decimal(value)
        case "timestamp_ntz", str():
            try:
                return datetime.fromisoformat(value)
            except ValueError:
                return None
    return None


def test_bronze_contains_every_record_with_its_valid_values(spark, data_dir, records):
    expected = Counter(
        (*(cast_field_value(record, field) for field in ORDER_FIELDS), path)
        for path, _, record in records
    )
    assert (
        count_row_occurrences(
            bronze.orders_bronze_stream(spark, data_dir).drop("receipt_time")
        )
        == expected
    )


def test_every_invalid_value_is_rescued(spark, data_dir, records):
    expected = Counter(
        (
            path,
            record_no,
            field.json_name,
            json.dumps(value) if isinstance(value, bool) else str(value),
        )
        for path, record_no, record in records
        for field in ORDER_FIELDS
        if (value := record.get(field.json_name)) is not None
        and cast_field_value(record, field) is None
    )
    assert (
        count_row_occurrences(bronze.bronze_rescued_values(spark, data_dir))
        == expected
        != Counter()
    )


def test_schema_drift_counts_every_field(spark, data_dir, records):
    type_counts = Counter(
        (name, JSON_KINDS.get(type(value), "number"))
        for *_, record in records
        for name, value in record.items()
    )
    drift_df = file_inspection.order_schema_drift(spark, data_dir).select(
        "field_name", "json_kind", "records"
    )
    assert count_row_occurrences(drift_df) == Counter(
        (*key, count) for key, count in type_counts.items()
    )


def test_address_load_preserves_raw_text(spark, data_dir):
    expected = Counter()
    for file in pq.read_table(Path(data_dir, "batch_files.parquet")).to_pylist():
        if file["folder"] == "addresses" and file["file_path"].endswith(".csv"):
            rows = [
                row for row in csv.reader(io.StringIO(file["body"], newline="")) if row
            ]
            expected.update(
                tuple(field or None for field in row)
                for row in rows[1:]
                if len(row) == 6
            )
    assert (
        count_row_occurrences(
            dimensions.address_dimension_load(spark, data_dir).drop("address_key")
        )
        == expected
    )
