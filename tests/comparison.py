"""Helpers for building small test inputs and comparing Spark and DuckDB results on the same extracts."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from decimal import Decimal
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from starloom.functions.sql import to_ddl
from starloom.schemas import EXTRACTS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each extract in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.sql(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match DuckDB's result, ignoring row order and floating-point noise."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema, True).simpleString()
    )
    actual_rows = _sorted_rows(result.toArrow())
    expected_rows = _sorted_rows(expected)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def create_df(spark: SparkSession, rows: Sequence[tuple], schema_ddl: str) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_files_df(
    spark: SparkSession, bodies_by_path: Mapping[str, str]
) -> DataFrame:
    """Create a DataFrame with one row per raw file from a mapping of paths to contents."""
    rows = [
        (path, path.split("/")[0], datetime(2024, 1, 1), body)
        for path, body in bodies_by_path.items()
    ]
    return create_df(spark, rows, to_ddl(EXTRACTS["batch_files"]))


def objects_by_python(body: str) -> list[dict] | None:
    """Parse an order file's records with Python's JSON parser. Return None if the file is invalid."""

    def try_parse_json(text: str) -> Any:
        try:
            return json.loads(text, parse_float=Decimal)
        except ValueError:
            return None

    parsed_body = try_parse_json(body)
    parsed_lines = (
        [try_parse_json(line) for line in body.split("\n") if line.strip()]
        if parsed_body is None
        else None
    )
    for candidates in (parsed_body, [parsed_body], parsed_lines or None):
        if isinstance(candidates, list) and all(
            isinstance(item, dict) for item in candidates
        ):
            return candidates
    return None


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows sorted with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as plain tuples, sorted with nulls first."""
    return sort_rows(map(tuple, df.collect()))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by their non-float columns first, so that floating-point noise can't reorder them."""
    float_mask = [pa.types.is_floating(field.type) for field in table.schema]

    def sort_key(row: tuple) -> tuple[str, list[str]]:
        exact_key = repr(
            [value for value, is_float in zip(row, float_mask) if not is_float]
        )
        return exact_key, [
            "" if value is None else f"{value + 0:.7g}"
            for value, is_float in zip(row, float_mask)
            if is_float
        ]

    return sorted(zip(*(column.to_pylist() for column in table.columns)), key=sort_key)


def _values_match(found: Any, wanted: Any) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
