"""Bronze schema evolution: add a column for every undeclared field in the order files, with no limit.

Added columns use the variant type, so a later type change needs no further schema change and loses
no data. The table schema is the only persisted state: each added column's comment holds its JSON
field name.
"""

import re
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import string_literal
from starloom.schemas import ORDER_FIELDS, Field
from starloom.sources.files import explode_parsed, with_json_records
from starloom.storage.table import Table

_ADDED_COLUMN_PREFIX = "added_"


def added_fields(table: Table) -> list[Field]:
    """Return the fields added to the table by schema evolution."""
    columns = (
        column
        for column in table.read().schema
        if column.name.startswith(_ADDED_COLUMN_PREFIX)
    )
    return [
        Field(column.metadata.get("comment", ""), column.name, "variant")
        for column in columns
    ]


def evolve_schema(table: Table, files_df: DataFrame) -> None:
    """Add a variant column for each JSON field in ``files_df`` that isn't in the table schema yet."""
    fields = added_fields(table)
    names_in_file = F.array_distinct(F.flatten(F.transform("records", F.map_keys)))
    names_df = explode_parsed(
        with_json_records(files_df, "map<string,string>"), names_in_file, "name"
    ).select("name")
    new_names = {row.name for row in names_df.distinct().collect()} - {
        field.json_name for field in (*ORDER_FIELDS, *fields)
    }
    used_names = {field.column for field in fields}
    column_defs = []
    for name in sorted(new_names):
        used_names.add(column := _make_unique_column_name(name, used_names))
        column_defs.append(f"{column} variant COMMENT {string_literal(name)}")
    if column_defs:
        table.alter(f"ADD COLUMNS ({', '.join(column_defs)})")


def _make_unique_column_name(json_name: str, used_names: set[str]) -> str:
    """Build a column name such as ``added_gift_wrap`` for GiftWrap, adding a numeric suffix on collision."""
    base_name = (
        _ADDED_COLUMN_PREFIX
        + re.sub(r"(?<=[a-z0-9])(?=[A-Z])|[^A-Za-z0-9]+", "_", json_name).lower()
    )
    candidates = (
        base_name if suffix == 1 else f"{base_name}_{suffix}" for suffix in count(1)
    )
    return next(column for column in candidates if column not in used_names)
