"""Helpers for variant columns whose JSON type varies by row. They never coerce between JSON types or fail."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_JSON_TYPE_BY_VARIANT_TYPE = {
    "VOID": "null",
    "BOOLEAN": "boolean",
    "STRING": "string",
    "ARRAY": "array",
    "OBJECT": "object",
}
# The order in which document stores sort values of different types.
_SORT_ORDER = ["null", "number", "string", "object", "array", "boolean"]


def kind(variant: Column) -> Column:
    """Return the JSON type of a variant: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    outer_type = F.substring_index(
        F.coalesce(F.schema_of_variant(variant), F.lit("VOID")), "<", 1
    )
    json_types = F.map_from_arrays(
        F.lit(list(_JSON_TYPE_BY_VARIANT_TYPE)),
        F.lit(list(_JSON_TYPE_BY_VARIANT_TYPE.values())),
    )
    return F.coalesce(json_types[outer_type], F.lit("number"))


def is_integer(variant: Column) -> Column:
    """Check whether a variant is a JSON number with no fraction or exponent."""
    sql_type = F.schema_of_variant(variant)
    overflows_bigint = sql_type.endswith(",0)") & F.isnull(variant.try_cast("bigint"))
    return (sql_type == "BIGINT") | overflows_bigint


def cast_variant(variant: Column, sql_type: str) -> Column:
    """Cast a variant to string, boolean, bigint, double or an array of one of those. Return null on a type mismatch."""
    return F.when(_matches_type(variant, sql_type), variant.try_cast(sql_type))


def _matches_type(variant: Column, sql_type: str) -> Column:
    if sql_type.startswith("array<"):
        item_type = sql_type.removeprefix("array<").removesuffix(">")
        return F.forall(
            items(variant),
            lambda item: (kind(item) == "null") | _matches_type(item, item_type),
        )
    if sql_type == "bigint":
        return is_integer(variant)
    return kind(variant) == ("number" if sql_type == "double" else sql_type)


def members(variant: Column) -> Column:
    """Return an object's members as a map, or null if the variant is not an object."""
    return variant.try_cast("map<string,variant>")


def items(variant: Column) -> Column:
    """Return an array's elements, or null if the variant is not an array."""
    return variant.try_cast("array<variant>")


def without(variant: Column, path: Sequence[str]) -> Column:
    """Drop the field at ``path``, a sequence of keys into nested objects."""
    key, *remaining_path = path
    if remaining_path:
        updated = F.transform_values(
            members(variant),
            lambda name, value: F.when(
                name == key, without(value, remaining_path)
            ).otherwise(value),
        )
    else:
        updated = F.map_filter(members(variant), lambda name, _: name != key)
    return F.coalesce(F.to_variant_object(updated), variant)


def sort_key(variant: Column) -> Column:
    """Build a sort key that orders by JSON type, then numerically for numbers and by text for other values."""
    number = F.when(kind(variant) == "number", variant)
    return F.struct(
        F.array_position(F.lit(_SORT_ORDER), kind(variant)).alias("kind"),
        number.try_cast("double").alias("number"),
        # Break ties between large integers that lose precision as doubles.
        number.try_cast("decimal(38,0)").alias("digits"),
        F.when(kind(variant) != "number", variant.try_cast("string")).alias("text"),
    )
