"""Load document collections from JSON exports, read them back, and query them.

A collection is stored as a folder of JSON Lines files, so any number of tasks can read and write
it in parallel.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import json_text, variants
from starloom.operators.columns import flatten_columns
from starloom.schemas import Field
from starloom.session import run_concurrently
from starloom.sources import framing
from starloom.sources.documents import ASCENDING, DESCENDING, DOCUMENT_COLUMN, find
from starloom.sources.extracts import Extracts
from starloom.sources.files import select_files
from starloom.storage.folders import materialize
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

COLLECTIONS = TableSpec(
    "collections", "One folder of JSON documents per collection", "collection", "text"
)
COLLECTION_FILES = TableSpec(
    "collection_files", "The exports that each collection was loaded from", "collection"
)

_PROSPECT_COLUMNS = (
    Field("id", "id", "bigint"),
    Field("name", "name", "string"),
    Field("active", "active", "boolean"),
    Field("budget", "budget", "double"),
    Field("interests", "interests", "array<string>"),
    Field("city", "city", "string"),
    Field("code", "zone_code", "bigint"),
    Field("rating", "rating_number", "double"),
    Field("rating", "rating_text", "string"),
)


def replace_collections(warehouse: Warehouse, exports: DataFrame) -> None:
    """Overwrite the collections named in the ``folder`` column of ``exports``, leaving the others unchanged.

    Each file is loaded or rejected in full, and ``COLLECTION_FILES`` records its status. Documents and status
    come from a single read. Documents are stored verbatim, except that a duplicate key keeps only its last value.
    Exports without a body are read from their paths and may be of any size; large files are split across tasks.
    """
    parsed = framing.frame_records(
        exports,
        framing.json_documents,
        "value string, usable boolean",
        framing.JSON_SYNTAX,
    )
    records = materialize(parsed.withColumnRenamed("folder", "collection"), "documents")
    file_statuses = records.dropna(subset="usable")
    if "body" not in exports.columns:
        file_statuses = file_statuses.groupBy("file_path", "collection").agg(
            F.every("usable").alias("usable")
        )
    files = materialize(
        file_statuses.select("file_path", "usable", "collection"), "verdicts"
    )

    def write_documents() -> None:
        table = warehouse.table(COLLECTIONS)
        invalid_files = files.where(~F.col("usable"))
        # An existing collection must be cleared even if its new files yield no documents.
        existing = files.where(
            F.col("collection").isin(list(table.partitions() if table.exists() else ()))
        )
        partitions_to_clear = [
            row.collection for row in existing.select("collection").distinct().collect()
        ]
        documents = records.dropna(subset="value").join(
            invalid_files, "file_path", "left_anti"
        )
        table.rewrite(
            documents.select("value", "collection"), clear=partitions_to_clear
        )

    run_concurrently(
        warehouse.spark,
        write_documents,
        lambda: warehouse.table(COLLECTION_FILES).rewrite(files),
    )


def get_collection_sizes(warehouse: Warehouse) -> DataFrame:
    """Count each collection's stored ``documents``, and the ``files`` and ``unusable_files`` in its last load."""
    files = warehouse.read(COLLECTION_FILES).groupBy("collection")
    documents = warehouse.read(COLLECTIONS).groupBy("collection")
    return (
        files.agg(
            F.count("*").alias("files"),
            F.count_if(~F.col("usable")).alias("unusable_files"),
        )
        .join(documents.agg(F.count("*").alias("documents")), "collection", "left")
        .fillna({"documents": 0})
    )


def read_collection(
    warehouse: Warehouse, name: str, fields: Sequence[Field] | None = None
) -> DataFrame:
    """Read a collection using ``fields`` as its schema, or infer the schema from all documents if omitted.

    Inferring the schema of an empty collection returns a DataFrame with no columns.
    """
    table = warehouse.table(COLLECTIONS)
    lines = table.read().where(F.col("collection") == name)
    if not fields:
        return (
            lines.select()
            if lines.isEmpty()
            else warehouse.spark.read.json(table.location(name))
        )
    parsed = lines.select(
        json_text.parse_object(
            F.col("value"), json_text.build_parse_schema(fields)
        ).alias("document")
    )
    return parsed.select(*json_text.extract_typed_columns(F.col("document"), fields))


def read_schemaless_collection(warehouse: Warehouse, name: str) -> DataFrame:
    """Read a collection as a VARIANT column, so ``find`` sees each value with its original JSON type."""
    lines = warehouse.read(COLLECTIONS).where(F.col("collection") == name)
    # The explode stops Spark from inlining parse_json into every filter predicate.
    return lines.select(
        F.explode(F.array(F.parse_json("value"))).alias(DOCUMENT_COLUMN)
    )


def collections_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite every document collection from its JSON exports and return file and document counts.

    The load runs twice, so the counts also show that reloading is idempotent.
    """
    exports = select_files(Extracts(spark, data_dir).read_files("batch_files"), ".json")
    warehouse = Warehouse.scratch(spark, "collections")
    for _ in range(2):
        replace_collections(warehouse, exports)
    return get_collection_sizes(warehouse)


def collection_inferred_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the semi-structured prospect documents and flatten them using an inferred schema.

    Every field found in any document becomes a column. Fields with mixed types become strings.
    """
    warehouse = Warehouse.scratch(spark, "collections")
    exports = Extracts(spark, data_dir).read_files("batch_files")
    replace_collections(warehouse, select_files(exports, ".json", "prospects"))
    return flatten_columns(read_collection(warehouse, "prospects"))


def stored_collection_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the prospect documents and query them on mixed-type fields and an exact subdocument match.

    Returns prospects that are rated above 3, active, or in zone 4, ranked by rating descending, then by id.
    Values that don't match their column's type are null. Ratings are split into a numeric and a string column.
    """
    warehouse = Warehouse.scratch(spark, "collections")
    exports = Extracts(spark, data_dir).read_files("batch_files")
    replace_collections(warehouse, select_files(exports, ".json", "prospects"))
    prospects = find(
        read_schemaless_collection(warehouse, "prospects"),
        conditions={
            "$or": [
                {"rating": {"$gt": 3}},
                {"active": True},
                {"address.zone": {"code": 4}},
            ]
        },
        projection=[
            "id",
            "name",
            "active",
            "budget",
            "interests",
            "address.city",
            "address.zone.code",
            "rating",
        ],
        sort=[("rating", DESCENDING), ("id", ASCENDING)],
        position="position",
        ties_share=True,
    )
    typed_columns = (
        variants.cast_variant(F.col(name), sql_type).alias(column)
        for name, column, sql_type in _PROSPECT_COLUMNS
    )
    return prospects.select(*typed_columns, "position")


def documents_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the customer documents with a filter, a projection and a sort, including nested fields.

    Returns customers in two states modified since 2020, numbered by last name, then most recently modified first.
    """
    return find(
        Extracts(spark, data_dir).read("customer_docs"),
        conditions={
            "address.state_province": {"$in": ["Velmark", "Orvessa"]},
            "modified_date": {"$gte": datetime(2020, 1, 1)},
        },
        projection=["doc_id", "customer_id", "first_name", "last_name", "address.city"],
        sort=[
            ("last_name", ASCENDING),
            ("modified_date", DESCENDING),
            ("doc_id", ASCENDING),
        ],
        position="position",
    )


def documents_filter_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch full customer documents, filtering on array elements, missing fields and inequality.

    Returns customers with a second phone or no email address whose state is missing or is not Velmark.
    """
    return find(
        Extracts(spark, data_dir).read("customer_docs"),
        conditions={
            "$or": [
                {"phones.1": {"$exists": True}},
                {"email_address": {"$exists": False}},
            ],
            "address.state_province": {"$ne": "Velmark"},
        },
    )
