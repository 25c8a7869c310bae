"""Tests for JDBC sources, document queries and collections, and raw file sources."""

import json
import os
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.plans import csv_loads, dimensions, documents
from starloom.plans.exports import load_exports
from starloom.plans.file_inspection import (
    FILE_LOG,
    infer_document_schema,
    file_manifest,
    detect_schema_drift,
    triage_files,
)
from starloom.plans.shared_sql import DOCUMENTS
from starloom.sources.documents import ASCENDING, DESCENDING, DOCUMENT_COLUMN, find
from starloom.sources.files import list_files, read_files
from starloom.storage.table import TableSpec
from tests.comparison import connect, create_files_df, create_df, collect_sorted


@pytest.fixture(scope="module")
def database_url(tmp_path_factory) -> str:
    """Return the JDBC URL of an embedded Derby database, which runs in-process and opens no port."""
    return f"jdbc:derby:{tmp_path_factory.mktemp('derby')}/source;create=true"


@pytest.fixture(scope="module")
def people(spark):
    rows = [
        (
            1,
            "Ann",
            ["a", "b"],
            {"city": "X", "zip": 1},
            [{"kind": "cat"}],
            datetime(2020, 1, 1),
        ),
        (2, "bob", [], {"city": None, "zip": 2}, [], datetime(2019, 12, 31, 23)),
        (3, None, None, None, None, None),
        (
            4,
            "Ann",
            ["b", None],
            {"city": "Y", "zip": 2},
            [{"kind": "dog"}, {"kind": "cat"}],
            datetime(2021, 1, 1),
        ),
    ]
    base_schema = (
        "id int, name string, tags array<string>, home struct<city:string,zip:int>"
    )
    return create_df(
        spark,
        rows,
        f"{base_schema}, pets array<struct<kind:string>>, seen timestamp_ntz",
    )


@pytest.mark.parametrize(
    "conditions, ids",
    [
        ({}, [1, 2, 3, 4]),
        ({"name": "Ann", "home.zip": 2}, [4]),
        ({"name": None}, [3]),
        ({"home.city": {"$ne": "X"}}, [2, 3, 4]),
        ({"home.city": {"$in": ["Y", None]}}, [2, 3, 4]),
        ({"name": {"$nin": ["Ann"]}}, [2, 3]),
        ({"id": {"$gt": 1, "$lte": 3}}, [2, 3]),
        ({"seen": {"$gte": datetime(2020, 1, 1)}}, [1, 4]),
        ({"name": {"$not": {"$regex": "^[A-Z]"}}}, [2, 3]),
        ({"tags": "b"}, [1, 4]),
        ({"tags": ["a", "b"]}, [1]),
        ({"tags": {"$all": ["b", "a"]}}, [1]),
        ({"tags": {"$size": 0}}, [2]),
        ({"tags.1": {"$exists": True}}, [1, 4]),
        ({"pets.kind": "dog"}, [4]),
        ({"home": {"zip": 1, "city": "X"}}, [1]),
        ({"home": {"city": "X"}}, []),
        ({"pets": {"kind": "cat"}}, [1, 4]),
        ({"name": {"$gt": 3}}, []),
        ({"id": {"$in": ["1", 2.0, True]}}, [2]),
        ({"unheard.of": {"$exists": False}}, [1, 2, 3, 4]),
        ({"$nor": [{"id": 1}, {"$and": [{"name": "Ann"}, {"tags.0": "b"}]}]}, [2, 3]),
    ],
    ids=str,
)
def test_document_filters(people, conditions, ids):
    assert [row[0] for row in collect_sorted(find(people, conditions, ["id"]))] == ids
    schemaless_df = people.select(
        F.parse_json(F.to_json(F.struct("*"))).alias(DOCUMENT_COLUMN)
    )
    assert [
        row[0]
        for row in collect_sorted(
            find(schemaless_df, conditions, ["id"]).selectExpr("int(id)")
        )
    ] == ids


def test_projection_and_sort_apply_independently(people):
    assert find(people, projection={"home.city": 1}).columns == ["city"]
    assert (
        dict(find(people, projection={"tags": 0, "home.zip": 0}).dtypes)["home"]
        == "struct<city:string>"
    )
    sorted_df = find(
        people,
        projection=["id"],
        sort=[("name", ASCENDING), ("seen", DESCENDING)],
        position="no",
    )
    assert list(map(tuple, sorted_df.collect())) == [(3, 1), (4, 2), (1, 3), (2, 4)]
    with pytest.raises(ValueError, match="unknown filter operator"):
        find(people, {"id": {"$near": 1}})


def test_replacing_a_collection_leaves_others_unchanged(spark, warehouse):
    initial_files = {
        "a/1.json": '[{"x": 1}, {"x": 1}]',
        "b c/1.json": '[{"y": {"z": [1]}}]',
        "d/1.json": "[{}]",
    }
    documents.replace_collections(warehouse, create_files_df(spark, initial_files))
    documents.replace_collections(
        warehouse, create_files_df(spark, {"a/2.json": '[{"x": 2}]', "d/2.json": "[{"})
    )
    assert collect_sorted(documents.get_collection_sizes(warehouse)) == [
        ("a", 1, 0, 1),
        ("b c", 1, 0, 1),
        ("d", 1, 1, 0),
    ]
    assert collect_sorted(documents.read_collection(warehouse, "a")) == [(2,)]
    assert documents.read_collection(warehouse, "b c").dtypes == [
        ("y", "struct<z:array<bigint>>")
    ]
    assert documents.read_collection(warehouse, "d").isEmpty()


def test_collection_with_inferred_schema_contains_every_document(spark, rough_dir):
    expected = connect(rough_dir).sql(f"""
        SELECT item ->> '$.name', item ->> '$.address.city', item ->> '$.address.zone.code'
        FROM {DOCUMENTS} WHERE folder = 'prospects' ORDER BY ALL NULLS FIRST""")
    flattened_df = documents.collection_inferred_read(spark, rough_dir)
    actual_df = flattened_df.select(
        "name", "address_city", F.col("address_zone_code").cast("string")
    )
    assert collect_sorted(actual_df) == expected.fetchall() != []


def test_csv_schema_is_inferred_and_malformed_rows_are_quarantined(spark, warehouse):
    header = "id,1.1,,ID"
    bodies = {
        "x/a.csv": f'{header}\n1,?,"a,\nb",\n2,3\n',
        "x/b.csv": f"{header}\r\n2,0.5,7,",
        "x/c.csv": "other",
    }
    files_df = create_files_df(spark, bodies)
    target = TableSpec("inferred")
    loaded_df = csv_loads.load_csv_by_header(warehouse, target, files_df)
    assert dict(loaded_df.dtypes[1:]) == {
        "id_1": "bigint",
        "1.1": "double",
        "_3": "string",
        "ID_4": "string",
    }
    assert collect_sorted(loaded_df) == [
        ("x/a.csv", 1, None, "a,\nb", None),
        ("x/b.csv", 2, 0.5, "7", None),
    ]
    assert collect_sorted(warehouse.read(target.quarantine)) == [("x/a.csv", 2, "2,3")]


def test_addresses_match_under_inferred_and_explicit_schemas(spark, rough_dir):
    loaded_df = csv_loads.csv_inferred_load(spark, rough_dir).drop("source_file")
    # One of the dirty files names all its columns 'h', so each position gets a second column name.
    inferred_df = loaded_df.select(
        *map(F.coalesce, loaded_df.columns[::2], loaded_df.columns[1::2])
    )
    assert loaded_df.columns[:2] == ["AddressID", "h_1"]
    assert collect_sorted(inferred_df) == collect_sorted(
        dimensions.address_dimension_load(spark, rough_dir).drop("address_key")
    )


def test_malformed_files_are_quarantined_with_their_contents(spark, warehouse):
    bodies = {"in/a": "{}\n{}", "in/b": "{}\n{}", "in/c": "[{", "in/d": " "}
    assert collect_sorted(triage_files(warehouse, create_files_df(spark, bodies))) == [
        ("in/a", "lines", 2, None),
        ("in/b", "lines", 2, "in/a"),
        ("in/c", "broken", 0, None),
        ("in/d", "blank", 0, None),
    ]
    assert collect_sorted(warehouse.read(FILE_LOG.quarantine).drop("arrived_at")) == [
        ("in/c", "[{")
    ]


def test_files_on_disk_are_read_whole_and_listed(spark, tmp_path):
    file = tmp_path / "a+b c" / "one.csv"
    file.parent.mkdir()
    file.write_bytes("é\r\n2\n".encode())
    os.utime(file, (86400, 86400))
    assert collect_sorted(read_files(spark, str(tmp_path)).drop("file_path")) == [
        ("a+b c", datetime(1970, 1, 2), "é\r\n2\n")
    ]
    for files_df in (
        read_files(spark, str(tmp_path)),
        list_files(spark, str(tmp_path)),
    ):
        assert collect_sorted(file_manifest(files_df).drop("file_path")) == [
            ("a+b c", "one.csv", 6, datetime(1970, 1, 2))
        ]


def test_listing_includes_empty_and_hidden_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("starloom.sources.files.FILES_PER_PAGE", 3)
    bodies = {".c.json": "[]", "_b.json": "[]", "a.json": "[{}]", "empty": ""}
    for name, body in bodies.items():
        (tmp_path / name).write_text(body)
    manifest_df = file_manifest(list_files(spark, str(tmp_path))).select(
        "file_name", "size_bytes"
    )
    assert collect_sorted(manifest_df) == [
        (name, len(body)) for name, body in bodies.items()
    ]
    assert list_files(spark, str(tmp_path), hidden=False).count() == 2


def test_load_exports_updates_only_mapped_targets(spark, warehouse, tmp_path):
    folder = tmp_path / "odd name é%20"
    folder.mkdir()
    for name, body in {
        "a.json": '[{"x": 1}]',
        "b.json": "[{}, {}]",
        "c.csv": 'Zip,Note\r\n007,"a\r\nb"\r\n1',
    }.items():
        (folder / name).write_bytes(body.encode())
    load_exports(warehouse, str(folder), {"one": "b.json", "two": "a.json"})
    with pytest.raises(ValueError, match="for: two"):
        load_exports(warehouse, str(folder), {"one": "a.json", "two": "gone.json"})
    manifest_df = load_exports(
        warehouse, str(folder), {"two": "b.json", "notes": "c.csv"}
    )
    assert collect_sorted(manifest_df.select("file_name", "target")) == [
        ("a.json", None),
        ("b.json", "two"),
        ("c.csv", "notes"),
    ]
    assert collect_sorted(documents.get_collection_sizes(warehouse)) == [
        ("one", 1, 0, 2),
        ("two", 1, 0, 2),
    ]
    assert collect_sorted(warehouse.read(TableSpec("notes")).select("Zip", "Note")) == [
        ("007", "a\r\nb")
    ]
    assert collect_sorted(
        warehouse.read(TableSpec("notes").quarantine).drop("source_file")
    ) == [(2, "1")]


def test_each_csv_file_is_parsed_with_its_own_header(spark, warehouse):
    bodies = [
        "id,city,zip\n1,A,7\n2,B,8",
        "City,id,zip\nC,3,9",
        "id,city,zip,floor\n4,D,,top",
    ]
    files_df = create_files_df(
        spark, {f"x/{index}.csv": body for index, body in enumerate(bodies)}
    )
    loaded_df = csv_loads.load_csv_by_header(
        warehouse, TableSpec("mixed"), files_df
    ).select("id", "city", "zip", "floor")
    assert collect_sorted(loaded_df) == [
        (1, "A", 7, None),
        (2, "B", 8, None),
        (3, "C", 9, None),
        (4, "D", None, "top"),
    ]


def test_documents_are_stored_as_written_and_duplicate_keys_use_last_value(
    spark, warehouse
):
    raw_document = '{"CustomerID": 5.0, "Budget": 12.50, "Note": "a\\nb"}'
    body = f'[{{"CustomerID": 9, "Address": {{"City": "a", "City": "b"}}, "n": [1.50]}},\n{raw_document}, {{\r\n "x": 1\n}}]'
    exports_df = create_files_df(spark, {"customers/all.json": body})
    customers_df = dimensions.load_customers(warehouse, exports_df).select(
        "customer_id", "city"
    )
    assert collect_sorted(customers_df) == [(None, None), (None, None), (9, "b")]
    stored_documents = [
        row.value for row in warehouse.read(documents.COLLECTIONS).collect()
    ]
    assert raw_document in stored_documents
    assert [
        json.loads(line, parse_float=str) for line in stored_documents
    ] == json.loads(body, parse_float=str)
    assert ("customers", "Address.City", "string", 1, 0) in collect_sorted(
        infer_document_schema(exports_df)
    )
    assert ("Address", "object", 1) in collect_sorted(
        detect_schema_drift(exports_df).select("field_name", "json_kind", "records")
    )


def test_stored_collection_supports_queries_on_mixed_types(spark, warehouse):
    ratings = [4, "5", 3.5, None, 2**62 + 1, 2**62, 4.0]
    docs = [
        {"id": i, "rating": rating, "home": {"city": i}, "work": {"city": "W"}}
        for i, rating in enumerate(ratings)
    ]
    documents.replace_collections(
        warehouse,
        create_files_df(spark, {"people/all.json": json.dumps([*docs, {"id": 7}])}),
    )
    schemaless_df = documents.read_schemaless_collection(warehouse, "people")

    ranked_df = find(
        schemaless_df, None, ["id"], [("rating", DESCENDING)], "rank", ties_share=True
    ).selectExpr("int(id)", "rank")
    assert [rank for _, rank in collect_sorted(ranked_df)] == [4, 1, 6, 7, 2, 3, 4, 7]
    cities_df = find(
        schemaless_df,
        {"rating": {"$gt": 3.5, "$lte": 2**62}},
        ["home.city", "work.city"],
    )
    assert collect_sorted(
        cities_df.selectExpr("int(`home.city`)", "string(`work.city`)")
    ) == [(0, "W"), (5, "W"), (6, "W")]
    projected_df = find(
        schemaless_df, {"home": {"city": 1}}, {"work": 0, "home.city": 0}
    ).select(F.to_json(DOCUMENT_COLUMN))
    assert collect_sorted(projected_df) == [('{"home":{},"id":1,"rating":"5"}',)]


def test_late_arriving_customer_updates_inferred_member(spark, warehouse):
    customer_table = warehouse.table(dimensions.DIM_CUSTOMER)
    customer_table.replace(
        create_df(spark, [(1, "Ann")], "customer_id bigint, first_name string")
    )
    lines_df = spark.range(1, 4).selectExpr(
        "id AS customer_id", "'x' AS account_number", "current_date AS arrived_at"
    )
    dimensions.add_inferred_customers(customer_table, lines_df)
    update_rows = [(1, 1, "Al"), (2, 2, "Bo"), (3, 4, "Di")]
    updates_df = create_df(
        spark, update_rows, "update_id int, customer_id bigint, first_name string"
    )
    assert [
        dimensions.add_late_customers(customer_table, updates_df).count()
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted(customer_table.read()) == [
        (1, "Ann", None),
        (2, "Bo", None),
        (3, None, True),
        (4, "Di", None),
    ]
