"""Test row-level expressions against hand-written cases and Python's CSV and JSON parsers."""

import csv
import io
import json
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starloom.functions import csv_text, json_text, values, variants
from starloom.functions.sql import string_literal, quote
from starloom.schemas import ORDER_FIELDS
from starloom.sources import framing
from tests.comparison import create_df, objects_by_python


def applied(spark, expression, texts) -> list:
    df = create_df(spark, [(text,) for text in texts], "text string")
    return [row[0] for row in df.select(expression(F.col("text"))).collect()]


@pytest.mark.parametrize(
    "expression, expected",
    [
        (
            values.digits_as_key,
            {" 007 ": 7, "9223372036854775807": 2**63 - 1, "9223372036854775808": None},
        ),
        (
            values.digits_as_key,
            {
                "+7": None,
                "-7": None,
                "7.0": None,
                "\t7": None,
                "7\n": None,
                "٧": None,
                "": None,
            },
        ),
        (
            values.digits_as_grade,
            {
                " 10": 10,
                "999999999": 999999999,
                "0000000001": None,
                "?": None,
                None: None,
            },
        ),
        (
            lambda text: values.cast_text(text, "int"),
            {"-3": -3, " +4 ": 4, "4.0": None, "2147483648": None},
        ),
        (
            lambda text: values.cast_text(text, "double"),
            {".5": 0.5, "1e2": 100.0, "NaN": None, "1d": None},
        ),
        (
            lambda text: values.cast_text(text, "string"),
            {"": None, " ": " ", "NULL": "NULL"},
        ),
        (values.squeezed, {" A \t\r\n É ": "a é", None: ""}),
        (
            values.iso_time,
            {"2023-03-12T02:30:00.000001": datetime(2023, 3, 12, 2, 30, 0, 1)},
        ),
        (
            values.iso_time,
            {
                "2023-02-30T00:00:00": None,
                "31/02/2023": None,
                "2023": None,
                "now": None,
            },
        ),
    ],
)
def test_invalid_values_become_null(spark, expression, expected):
    assert applied(spark, expression, expected) == list(expected.values())


def test_sql_quoting_preserves_special_characters(spark):
    text = "it's `a`.b \\ ${spark.app.name} \n"
    row = spark.sql(f"SELECT {string_literal(text)} AS {quote('a `b`.c')}").first()
    assert row.asDict() == {"a `b`.c": text}


def test_csv_fields_round_trip(spark):
    rng = random.Random(1)
    tables, bodies = [], []
    for _ in range(300):
        table = [
            [
                "".join(
                    rng.choices(
                        ["a", " ", ",", '"', "\n", "\r\n", "é"], k=rng.randrange(4)
                    )
                )
                for _ in range(3)
            ]
            for _ in range(rng.randrange(5))
        ]
        body = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            body, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerows(table)
        tables.append(table)
        bodies.append(body.getvalue())

    def parse_csv(body):
        return F.transform(
            csv_text.records(body), lambda record: csv_text.fields(record)
        )

    assert applied(spark, parse_csv, bodies) == tables
    records = applied(spark, csv_text.records, bodies)
    assert [
        [row[-1] for row in framing.csv_records(io.StringIO(body, "\n"), True)]
        for body in bodies
    ] == records
    assert applied(spark, csv_text.first_record, bodies) == [
        file_records[0] if file_records else None for file_records in records
    ]


def test_long_quoted_field_is_not_truncated(spark):
    field = 'a "long",\n' * 50_000
    record = '1,"' + field.replace('"', '""') + '",2'
    assert applied(
        spark, lambda body: csv_text.fields(csv_text.records(body)[0]), [record]
    ) == [["1", field, "2"]]


@pytest.mark.parametrize(
    "element",
    [
        json_text.RAW_JSON_TYPE,
        json_text.PLACEHOLDER_STRUCT_TYPE,
        json_text.build_parse_schema(ORDER_FIELDS),
    ],
    ids=len,
)
def test_malformed_json_is_never_partially_parsed(spark, element):
    # Synthetic files, intentionally corrupted with random mutations.
    records = [
        {"Status": 5, "OrderQty": "two", "LineTotal": 1.5},
        {"ShipMethod": 'a}"]', "x": {"y": [1, None]}},
        {},
    ]
    valid_bodies = [
        json.dumps(records),
        json.dumps(records, indent=1),
        json.dumps(records[1], indent=1),
    ]
    valid_bodies += [
        "\r\n".join(map(json.dumps, records)),
        '[{"Status": "twice", "Status": 1}]',
    ]
    rng = random.Random(2)
    injection_bodies = [
        '[{"a":6}]],"x":[[1]',
        '[{}]]},"y":{"z":[[{}]',
        '[{}]],"":[[{}]',
        "[{}]]}} and more",
    ]
    bodies = [*valid_bodies, *injection_bodies, '[{"a": {"b": 1, "b": 2}}, {}]']
    for _ in range(3000):
        body = rng.choice(valid_bodies)
        offset = rng.randrange(len(body) + 1)
        inserted = rng.choice(["", *'[]{},:"\n 1x', "{}", "[]", "null"])
        bodies.append(
            body[:offset] + inserted + body[offset + rng.choice([0, 1, 2, len(body)]) :]
        )
    counts = applied(
        spark,
        lambda body: F.array_size(json_text.parse_json_records(body, element)),
        bodies,
    )
    expected = [
        None if objects is None else len(objects)
        for objects in map(objects_by_python, bodies)
    ]
    assert [
        body
        for body, count, expected_count in zip(bodies, counts, expected)
        if count != expected_count
    ] == []


def test_fields_are_typed_strictly(spark):
    text = """{"Status": 200, "RevisionNumber": -128, "OrderQty": "3", "OnlineOrderFlag": "true", "CustomerID": 1.0,
               "Freight": "1.5", "TaxAmt": 2, "LineTotal": 123456789012345.6789, "OrderDate": 1700000000}"""
    record = json_text.parse_object(
        F.lit(text), json_text.build_parse_schema(ORDER_FIELDS)
    )
    typed = (
        spark.range(1)
        .select(*json_text.extract_typed_columns(record, ORDER_FIELDS))
        .first()
        .asDict()
    )
    assert {name: value for name, value in typed.items() if value is not None} == {
        "revision_number": -128,
        "tax_amt": 2.0,
        "line_total": Decimal("123456789012345.6789"),
    }


def test_detects_json_value_types(spark):
    json_types = {
        "null": "null",
        "true": "boolean",
        '"1"': "string",
        "[]": "array",
        '{"a": 1}': "object",
        "1": "number",
    }
    assert applied(
        spark, lambda text: variants.kind(F.parse_json(text)), json_types
    ) == list(json_types.values())
    assert applied(spark, json_text.kind, json_types) == list(json_types.values())
    integer_cases = {
        "-1": True,
        "1" * 30: True,
        "1.0": False,
        "1e2": False,
        "0.5": False,
    }
    assert applied(
        spark, lambda text: variants.is_integer(F.parse_json(text)), integer_cases
    ) == list(integer_cases.values())


def test_json_elements_and_members_preserve_raw_text_at_any_depth(spark):
    items = [
        "12.50",
        '"a,]\\""',
        "[1, 2.50]",
        '{ "a" : [{}, []], "b":1e30 }',
        "[" * 200 + "]" * 200,
        "null",
    ]
    assert applied(
        spark, json_text.parts, ["[ ]", "{}", f"[{' ,\n'.join(items)}]"]
    ) == [[], [], items]
    assert applied(
        spark, json_text.members, ['{"a": 1, "" : {"c": 1, "c": 2}, "\\u0061": ": x"}']
    ) == [[("", '{"c": 1, "c": 2}'), ("a", '": x"')]]


@pytest.mark.parametrize("block", [1, 7, 10**6])
def test_json_array_framing_is_independent_of_block_size(monkeypatch, block):
    monkeypatch.setattr(framing, "BLOCK_CHARACTERS", block)
    # Synthetic file, intentionally corrupted with random mutations.
    valid_body = json.dumps(
        [{"a": [True, None, -1.5e-3], "b": 'é𠮷"}]'}, {}, {"c": {"d": "long " * 9}}],
        indent=1,
    )
    rng = random.Random(3)
    for _ in range(2000):
        offset = rng.randrange(len(valid_body) + 1)
        body = (
            valid_body[:offset]
            + rng.choice(["", *'[]{},:" 1', "{}"])
            + valid_body[offset + rng.choice([0, 1, len(valid_body)]) :]
        )
        *documents, (_, is_valid) = framing.json_documents(io.StringIO(body))
        actual = (
            [json.loads(text, parse_float=Decimal) for text, _ in documents]
            if is_valid
            else None
        )
        assert actual == (
            objects_by_python(body) if body.lstrip().startswith("[") else None
        ), body
