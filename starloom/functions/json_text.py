"""All-or-nothing parsing of raw JSON text, with strictly typed fields.

Spark's JSON parser is permissive: it stops after the first value, returns partial results for a
malformed file and overflows 200 to -56 in a tinyint. These expressions guard against those cases.
The ``element_type`` parameter is always the SQL type that each object is parsed as.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.sql import quote
from starloom.functions.values import any_of, holds, iso_time, or_zero, bind_once
from starloom.schemas import Field

# Element types for keeping an object's raw text, and for only validating that a value is an object.
RAW_JSON_TYPE = "string"
PLACEHOLDER_STRUCT_TYPE = "struct<_unread:string>"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_skipped",
}
# The parser is too lenient with these types, so they are parsed as a wider type and then cast.
_PARSE_TYPE_OVERRIDES = {
    "tinyint": "bigint",
    "smallint": "bigint",
    "timestamp_ntz": "string",
    "decimal": "variant",
}
_JSON_TYPE_BY_FIRST_CHAR = {
    "n": "null",
    "t": "boolean",
    "f": "boolean",
    '"': "string",
    "[": "array",
    "{": "object",
}
_JSON_WHITESPACE = " \t\r\n"
_STRING = r'"(?:[^"\\]++|\\.)*+"'
_UP_TO_DELIMITER = rf'(?:[^"\[\]{{}},]++|{_STRING})*+[\[\]{{}},]'


def first_non_whitespace_char(text: Column) -> Column:
    """Return the first character that isn't JSON whitespace, or an empty string for blank text."""
    return F.left(F.ltrim(text, F.lit(_JSON_WHITESPACE)), F.lit(1))


def parse_object(text: Column, sql_type: str) -> Column:
    """Parse standard JSON as ``sql_type``. Values that don't match their field's type become null."""
    return F.from_json(text, sql_type, _STRICT_JSON_OPTIONS)


def parse_object_array(text: Column, element_type: str) -> Column:
    """Parse ``text`` as exactly one complete array of objects, or return null if it is anything else.

    The text is wrapped in an envelope whose second and final member, a sentinel, is reached only if the
    array has no trailing content. The sentinel key is a hash of the text, so the input cannot forge it.
    The parser flags both syntax errors and type mismatches as corrupt records, so flagged input is
    parsed again with a placeholder schema to distinguish the two.
    """
    if element_type == RAW_JSON_TYPE:
        return F.when(
            F.isnotnull(parse_object_array(text, PLACEHOLDER_STRUCT_TYPE)), parts(text)
        )
    sentinel_key = F.hex(F.xxhash64(text))
    wrapped_json = F.concat(
        F.lit('{"_sealed":{"":['), text, F.lit('],"'), sentinel_key, F.lit('":[]}}')
    )

    def parse_envelope(sql_type: str) -> Column:
        return parse_object(
            wrapped_json,
            f"_sealed map<string,array<array<{sql_type}>>>, _skipped string",
        )

    def unwrap_if_valid(envelope: Column) -> Column:
        arrays = envelope["_sealed"][""]
        objects = F.get(arrays, 0)
        is_single_array = (
            F.map_keys(envelope["_sealed"]) == F.array(F.lit(""), sentinel_key)
        ) & (F.size(arrays) == 1)
        is_well_formed = F.isnull(envelope["_skipped"]) | F.isnull(
            parse_envelope(PLACEHOLDER_STRUCT_TYPE)["_skipped"]
        )
        return F.when(
            is_single_array & F.forall(objects, F.isnotnull) & is_well_formed, objects
        )

    return bind_once(parse_envelope(element_type), unwrap_if_valid)


def parse_single_object(text: Column, element_type: str) -> Column:
    """Return a one-element array if ``text`` is exactly one JSON object, otherwise null."""
    objects = parse_object_array(F.concat(F.lit("["), text, F.lit("]")), element_type)
    return bind_once(objects, lambda parsed: F.when(F.size(parsed) == 1, parsed))


def parse_json_lines(text: Column, element_type: str) -> Column:
    """Parse ``text`` as JSON Lines. Return null unless every non-blank line is exactly one object."""
    lines = F.filter(
        F.split(text, "\n"), lambda line: first_non_whitespace_char(line) != ""
    )
    return F.flatten(
        F.transform(lines, lambda line: parse_single_object(line, element_type))
    )


def parse_json_records(text: Column, element_type: str) -> Column:
    """Parse ``text`` as an array of objects, a single object or JSON Lines. Return null for anything else."""
    first_char = first_non_whitespace_char(text)
    object_or_lines = F.coalesce(
        parse_single_object(text, element_type), parse_json_lines(text, element_type)
    )
    return F.when(first_char == "[", parse_object_array(text, element_type)).when(
        first_char == "{", object_or_lines
    )


def build_parse_schema(fields: Iterable[Field]) -> str:
    """Build the struct type used to parse objects before ``extract_typed_columns`` casts their values."""
    field_ddls = (
        f"{quote(field.json_name)}:{_PARSE_TYPE_OVERRIDES.get(field.base_type, field.sql_type)}"
        for field in fields
    )
    return f"struct<{','.join(field_ddls)}>"


def extract_typed_columns(record: Column, fields: Iterable[Field]) -> list[Column]:
    """Extract typed columns from a record parsed with ``build_parse_schema``. Missing or invalid values are null."""
    return [
        _cast_to_field_type(record[field.json_name], field).alias(field.column)
        for field in fields
    ]


def _cast_to_field_type(value: Column, field: Field) -> Column:
    match field.base_type:
        case "timestamp_ntz":
            return iso_time(value)
        case "tinyint" | "smallint":
            return value.try_cast(field.sql_type)
        case "decimal":
            return F.when(
                ~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
                value.try_cast(field.sql_type),
            )
    return value


def parts(text: Column) -> Column:
    """Split a valid JSON array or object into the raw text of its top-level elements or members.

    The text is split into tokens after each bracket and comma outside a string. A comma counts as closing one
    value and opening the next, and is at the top level if the open and close counts balance at that point.
    """

    def split_top_level(tokens: Column) -> Column:
        def indices_excluding(*suffixes: str) -> Column:
            indices = F.sequence(F.lit(0), F.array_size(tokens) - 1)
            return F.filter(
                indices,
                lambda i: ~any_of(
                    F.get(tokens, i).endswith(suffix) for suffix in suffixes
                ),
            )

        def find_boundaries(open_indices: Column) -> Column:
            return F.filter(
                indices_excluding("[", "{"),
                lambda i, n_closed: ~holds(i != F.get(open_indices, n_closed + 1)),
            )

        def join_tokens(prev_end: Column, end: Column) -> Column:
            joined = F.array_join(
                F.transform(F.sequence(prev_end + 1, end), lambda i: F.get(tokens, i)),
                "",
            )
            return bind_once(
                joined,
                lambda part: F.btrim(
                    F.left(part, F.length(part) - 1), F.lit(_JSON_WHITESPACE)
                ),
            )

        def extract_parts(boundaries: Column) -> Column:
            return F.transform(
                boundaries,
                lambda end, i: join_tokens(or_zero(F.get(boundaries, i - 1)), end),
            )

        return F.array_remove(
            bind_once(
                bind_once(indices_excluding("]", "}"), find_boundaries), extract_parts
            ),
            "",
        )

    return bind_once(
        F.regexp_extract_all(text, F.lit(_UP_TO_DELIMITER), 0), split_top_level
    )


def members(text: Column) -> Column:
    """Return the ``name`` and raw ``value`` of each member of a valid JSON object. Duplicate keys keep the last value."""

    def parse_member(member: Column) -> Column:
        name = F.regexp_extract(member, _STRING, 0)
        value = F.ltrim(
            F.substring(member, F.length(name) + 1, F.length(member)),
            F.lit(f"{_JSON_WHITESPACE}:"),
        )
        return F.struct(bind_once(name, content).alias("name"), value.alias("value"))

    def deduplicate_by_name(entries: Column) -> Column:
        names = entries["name"]
        deduped = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(names), entry["name"]) + i
            == F.size(names),
        )
        return F.when(
            F.size(F.array_distinct(names)) == F.size(names), entries
        ).otherwise(deduped)

    return bind_once(F.transform(parts(text), parse_member), deduplicate_by_name)


def content(value: Column) -> Column:
    """Unquote and unescape a raw JSON string. Other values are returned unchanged."""
    unquoted = F.when(
        value.contains("\\"), F.parse_json(value).cast("string")
    ).otherwise(F.btrim(value, F.lit('"')))
    return F.when(value.startswith('"'), unquoted).otherwise(value)


def kind(value: Column) -> Column:
    """Return the type of a raw JSON value: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    json_types = F.map_from_arrays(
        F.lit(list(_JSON_TYPE_BY_FIRST_CHAR)),
        F.lit(list(_JSON_TYPE_BY_FIRST_CHAR.values())),
    )
    return F.coalesce(json_types[F.left(value, F.lit(1))], F.lit("number"))
