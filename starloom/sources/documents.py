"""Query documents with MongoDB-style filters, projections and sorts.

Filters compile to ordinary Spark predicates, so predicate pushdown applies as usual. Paths use dot
notation, where a numeric segment is an array index. Null fields count as missing, and values of
incompatible types never match. Fields may be typed columns, or variants whose types vary by document.
"""

import json
import operator
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import reduce
from typing import Any, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    NullType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from starloom.functions import variants
from starloom.functions.sql import quote
from starloom.functions.values import all_of, any_of, timestamp_ntz_literal, holds
from starloom.operators.ordering import add_row_numbers
from starloom.operators.skew import prepare_for_skew_join

ASCENDING, DESCENDING = 1, -1
# Schemaless documents are stored in a single variant column with this name.
DOCUMENT_COLUMN = "_document"

Projection = Sequence[str] | Mapping[str, int]

_COMPARISONS = {
    "$gt": operator.gt,
    "$gte": operator.ge,
    "$lt": operator.lt,
    "$lte": operator.le,
}
_NEGATIONS = {"$ne": "$eq", "$nin": "$in"}
# The Spark types that each Python type can be compared with. bool subclasses int, so it must come first.
_COMPARABLE_TYPES = {
    bool: BooleanType,
    int | float | Decimal: NumericType,
    str: StringType,
    date: DateType | TimestampType | TimestampNTZType,
}


def find(
    documents: DataFrame,
    conditions: Mapping[str, Any] | None = None,
    projection: Projection | None = None,
    sort: Sequence[tuple[str, int]] | None = None,
    position: str | None = None,
    ties_share: bool = False,
) -> DataFrame:
    """Return the documents that match ``conditions``. Filter, projection and sort are optional and independent.

    ``projection`` lists the paths to return, or maps paths to 1 (include) or 0 (exclude). Each output
    column is named after its last path segment, or the full path if names collide. ``sort`` pairs paths
    with ``ASCENDING`` or ``DESCENDING``; missing values sort lowest, then numbers, then strings.
    ``position`` names a 1-based row number column and requires ``sort``. With ``ties_share``, tied
    documents get the same number, as with SQL ``RANK``.
    """
    if position and not sort:
        raise ValueError("documents can be numbered only in a sort order")
    root = _ResolvedField.root_of(documents)
    filtered_df = (
        documents.where(_compile_filter(root, conditions)) if conditions else documents
    )
    columns = _compile_projection(root, projection)
    if not sort:
        return filtered_df.select(*columns)
    sort_keys = F.struct(
        *(
            root.at(path).sort_key().alias(str(index))
            for index, (path, _) in enumerate(sort)
        )
    )
    keyed_df = filtered_df.select(*columns, sort_keys.alias("_sort"))
    sort_order = [
        (F.desc if direction == DESCENDING else F.asc)(f"_sort.{index}")
        for index, (_, direction) in enumerate(sort)
    ]
    if not position:
        return keyed_df.orderBy(*sort_order).drop("_sort")
    numbered_df = add_row_numbers(keyed_df, sort_order, position)
    if ties_share:
        ranks_df = numbered_df.groupBy("_sort").agg(F.min(position).alias(position))
        numbered_df = numbered_df.drop(position).join(
            prepare_for_skew_join(ranks_df, "_sort"), "_sort"
        )
    return numbered_df.drop("_sort").orderBy(position)


class _ResolvedField(NamedTuple):
    """The field that a path resolves to. An in-bounds array index is ``present`` even if its element is null."""

    value: Column
    data_type: DataType
    present: Column

    @classmethod
    def of(cls, value: Column, data_type: DataType) -> Self:
        is_variant = isinstance(data_type, VariantType)
        return cls(
            value,
            data_type,
            (
                value.isNotNull() & ~F.is_variant_null(value)
                if is_variant
                else value.isNotNull()
            ),
        )

    @classmethod
    def root_of(cls, documents: DataFrame) -> Self:
        if documents.columns == [DOCUMENT_COLUMN]:
            return cls.of(F.col(DOCUMENT_COLUMN), VariantType())
        return cls.of(F.struct(*map(quote, documents.columns)), documents.schema)

    @property
    def is_variant(self) -> bool:
        return isinstance(self.data_type, VariantType)

    def at(self, path: str) -> Self:
        """Resolve a dotted ``path``. An unknown path is treated as missing in every document."""
        return reduce(_ResolvedField.step, path.split("."), self)

    def step(self, segment: str) -> Self:
        """Resolve one path segment: an object field, an array index, or a field of each object in an array."""
        member, items = self.member(segment), self.items()
        if items is None:
            return member
        element_type = items.data_type.elementType
        if segment.isdigit():
            array_result = _ResolvedField(
                F.get(items.value, int(segment)),
                element_type,
                F.array_size(items.value) > int(segment),
            )
        elif self.is_variant:
            member_values = F.transform(
                items.value, lambda item: variants.members(item)[segment]
            )
            array_result = self.of(F.to_variant_object(member_values), element_type)
        elif segment in getattr(element_type, "names", ()):
            array_result = self.of(
                items.value[segment], ArrayType(element_type[segment].dataType)
            )
        else:
            return member
        if self.is_variant:
            return _ResolvedField(
                F.coalesce(member.value, array_result.value),
                element_type,
                member.present | array_result.present,
            )
        return array_result

    def member(self, name: str) -> Self:
        if self.is_variant:
            return self.of(variants.members(self.value)[name], self.data_type)
        if name in getattr(self.data_type, "names", ()):
            return self.of(self.value[name], self.data_type[name].dataType)
        return _ResolvedField(F.lit(None), NullType(), F.lit(False))

    def items(self) -> Self | None:
        """Return the field as an array (null for non-array values), or None if its type cannot hold an array."""
        if self.is_variant:
            return self.of(variants.items(self.value), ArrayType(self.data_type))
        return self if isinstance(self.data_type, ArrayType) else None

    def member_count(self) -> Column:
        """Count an object's members, or return null for non-objects. Null struct fields are not counted."""
        if self.is_variant:
            return F.array_size(F.map_keys(variants.members(self.value)))
        if not isinstance(self.data_type, StructType):
            return F.lit(None)
        return F.when(
            self.present,
            sum(self.member(name).present.cast("int") for name in self.data_type.names),
        )

    def sort_key(self) -> Column:
        if isinstance(self.data_type, NullType):
            return self.present
        return variants.sort_key(self.value) if self.is_variant else self.value


def _compile_projection(
    root: _ResolvedField, projection: Projection | None
) -> list[Column]:
    flags = (
        projection
        if isinstance(projection, Mapping)
        else dict.fromkeys(projection or (), 1)
    )
    if leaf_names := {
        path: path.rpartition(".")[2] for path, include in flags.items() if include
    }:
        name_counts = Counter(name.lower() for name in leaf_names.values())
        return [
            root.at(path).value.alias(name if name_counts[name.lower()] == 1 else path)
            for path, name in leaf_names.items()
        ]
    if root.is_variant:
        return [
            reduce(
                variants.without, (path.split(".") for path in flags), root.value
            ).alias(DOCUMENT_COLUMN)
        ]
    columns = {
        name: F.col(quote(name)) for name in root.data_type.names if name not in flags
    }
    for path in flags:
        top_level, *nested_path = path.split(".")
        if nested_path and top_level in columns:
            columns[top_level] = (
                columns[top_level]
                .dropFields(".".join(map(quote, nested_path)))
                .alias(top_level)
            )
    return list(columns.values())


def _compile_filter(root: _ResolvedField, conditions: Mapping[str, Any]) -> Column:
    """Compile a filter mapping into a predicate that combines its entries with AND."""
    return all_of(
        _compile_filter_entry(root, key, condition)
        for key, condition in conditions.items()
    )


def _compile_filter_entry(root: _ResolvedField, key: str, condition: Any) -> Column:
    if not key.startswith("$"):
        return _compile_field_filter(root.at(key), condition)
    match key:
        case "$and":
            return all_of(_compile_filter(root, clause) for clause in condition)
        case "$or":
            return any_of(_compile_filter(root, clause) for clause in condition)
        case "$nor":
            return _null_safe_not(_compile_filter_entry(root, "$or", condition))
    raise ValueError(f"unknown filter operator {key}")


def _compile_field_filter(field: _ResolvedField, condition: Any) -> Column:
    has_operators = isinstance(condition, Mapping) and any(
        name.startswith("$") for name in condition
    )
    operators = condition if has_operators else {"$eq": condition}
    return all_of(
        _compile_operator(field, name, operand) for name, operand in operators.items()
    )


def _compile_operator(field: _ResolvedField, name: str, operand: Any) -> Column:
    """Compile one operator on one field. An array matches a scalar predicate if any of its elements does."""
    items = field.items()

    def match_value_or_element(predicate: Callable[[_ResolvedField], Column]) -> Column:
        if items is None:
            return predicate(field)
        return predicate(field) | F.exists(
            items.value,
            lambda item: predicate(
                _ResolvedField.of(item, items.data_type.elementType)
            ),
        )

    match name:
        case "$eq":
            return match_value_or_element(lambda candidate: _equals(candidate, operand))
        case "$in":
            return match_value_or_element(
                lambda candidate: _equals_any(candidate, list(operand))
            )
        case "$ne" | "$nin":
            return _null_safe_not(_compile_operator(field, _NEGATIONS[name], operand))
        case "$gt" | "$gte" | "$lt" | "$lte":
            return match_value_or_element(
                lambda candidate: _compile_comparison(
                    candidate, _COMPARISONS[name], operand
                )
            )
        case "$exists":
            return field.present if operand else _null_safe_not(field.present)
        case "$regex":
            return match_value_or_element(
                lambda candidate: _text(candidate).rlike(operand)
            )
        case "$size":
            return (
                F.lit(False) if items is None else F.array_size(items.value) == operand
            )
        case "$all":
            return (
                all_of(_compile_operator(field, "$eq", value) for value in operand)
                if operand
                else F.lit(False)
            )
        case "$not":
            return _null_safe_not(_compile_field_filter(field, operand))
    raise ValueError(f"unknown filter operator {name}")


def _equals(field: _ResolvedField, operand: Any) -> Column:
    """Build an exact equality predicate. Objects must have exactly the same members, in any order."""
    if operand is None:
        return _null_safe_not(_ResolvedField.of(field.value, field.data_type).present)
    if isinstance(operand, Mapping):
        member_predicates = (
            _equals(field.member(name), value) for name, value in operand.items()
        )
        return all_of([field.member_count() == len(operand), *member_predicates])
    if isinstance(operand, list):
        element_predicates = (
            _equals(field.step(str(index)), value)
            for index, value in enumerate(operand)
        )
        return all_of(
            [_compile_operator(field, "$size", len(operand)), *element_predicates]
        )
    return _compile_comparison(field, operator.eq, operand)


def _equals_any(field: _ResolvedField, values: list) -> Column:
    literals = [
        literal
        for value in values
        if (literal := _to_comparable_literal(field, value)) is not None
    ]
    null_or_nested_values = (
        value for value in values if value is None or isinstance(value, Mapping | list)
    )
    return any_of(
        [
            field.sort_key().isin(literals),
            *(_equals(field, value) for value in null_or_nested_values),
        ]
    )


def _compile_comparison(
    field: _ResolvedField, compare: Callable[[Column, Column], Column], operand: Any
) -> Column:
    if (literal := _to_comparable_literal(field, operand)) is None:
        return F.lit(False)
    if field.is_variant:
        return (field.sort_key()["kind"] == literal["kind"]) & compare(
            field.sort_key(), literal
        )
    return compare(field.value, literal)


def _to_comparable_literal(field: _ResolvedField, value: Any) -> Column | None:
    """Convert a scalar to a literal comparable with the field's sort key, or return None for incompatible types."""
    column_types = next(
        (
            spark_types
            for python_type, spark_types in _COMPARABLE_TYPES.items()
            if isinstance(value, python_type)
        ),
        (),
    )
    if field.is_variant and column_types:
        json_value = value.isoformat() if isinstance(value, date) else value
        return variants.sort_key(
            F.parse_json(F.lit(json.dumps(json_value, default=float)))
        )
    if not isinstance(field.data_type, column_types):
        return None
    is_timestamp_ntz = isinstance(value, datetime) and isinstance(
        field.data_type, TimestampNTZType
    )
    return timestamp_ntz_literal(value) if is_timestamp_ntz else F.lit(value)


def _text(field: _ResolvedField) -> Column:
    if field.is_variant:
        return variants.cast_variant(field.value, "string")
    return (
        field.value
        if isinstance(field.data_type, StringType)
        else F.lit(None).cast("string")
    )


def _null_safe_not(predicate: Column) -> Column:
    """Negate a predicate, treating null as false. For a missing field, SQL's NOT would return null instead of true."""
    return ~holds(predicate)
