"""Profile raw files before loading: manifests, layouts, schema drift and type inference."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import json_text
from starloom.functions.values import DECIMAL_NUMBER, matches
from starloom.operators.skew import prepare_for_skew_join
from starloom.schemas import ORDER_FIELDS
from starloom.sources.extracts import Extracts
from starloom.sources.files import (
    parse_json_arrays,
    parse_csv_records,
    explode_parsed,
    select_files,
    with_json_records,
)
from starloom.storage.folders import materialize
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

FILE_LOG = TableSpec(
    "order_file_log", "The layout, record count and digest of every landed order file"
)

# Placeholder for missing values in the laboratory exports.
MISSING_MARKER = "?"
# CSV types in widening order. A column takes the widest type among its values.
_CSV_TYPES = ["bigint", "double", "string"]


def file_manifest(files: DataFrame) -> DataFrame:
    """Return each file's name, size and arrival time, given a listing or files with a ``body`` column."""
    size = (
        F.col("size_bytes")
        if "size_bytes" in files.columns
        else F.octet_length("body").cast("bigint")
    )
    name = F.substring_index("file_path", "/", -1)
    return files.select(
        "file_path",
        "folder",
        name.alias("file_name"),
        size.alias("size_bytes"),
        "arrived_at",
    )


def triage_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Return each order file's ``layout``, ``records`` count and, for duplicates, the first upload in ``copy_of``.

    File contents are read once and compared by SHA-256 to avoid shuffling them. Malformed files are quarantined.
    """
    is_malformed = F.col("layout") == "broken"
    record_count = F.coalesce(F.array_size("records"), F.lit(0))
    inspected = with_json_records(files, json_text.PLACEHOLDER_STRUCT_TYPE).select(
        "file_path",
        "arrived_at",
        "layout",
        record_count.cast("bigint").alias("records"),
        F.when(record_count > 0, F.sha2("body", 256)).alias("digest"),
        F.when(is_malformed, F.col("body")).alias("body"),
    )
    file_log = warehouse.replace(FILE_LOG, inspected)
    warehouse.replace(
        FILE_LOG.quarantine,
        file_log.where(is_malformed).select("file_path", "arrived_at", "body"),
    )

    first_upload = F.min_by("file_path", F.struct("arrived_at", "file_path"))
    uploads_by_digest = file_log.groupBy("digest").agg(
        first_upload.alias("original"), F.count("*").alias("uploads")
    )
    duplicates = prepare_for_skew_join(
        uploads_by_digest.where(F.col("uploads") > 1), "digest"
    )
    return file_log.join(duplicates, "digest", "left").select(
        "file_path",
        "layout",
        "records",
        F.nullif("original", "file_path").alias("copy_of"),
    )


def detect_schema_drift(files: DataFrame) -> DataFrame:
    """Report counts, first and last arrival, and whether it is declared, per top-level order field and JSON type."""
    parsed = with_json_records(files, json_text.RAW_JSON_TYPE)
    return (
        explode_parsed(parsed, "records", "record", "file_path", "arrived_at")
        .select(
            "file_path",
            "arrived_at",
            F.inline(json_text.members(F.col("record"))).alias("field_name", "value"),
        )
        .groupBy("field_name", json_text.kind(F.col("value")).alias("json_kind"))
        .agg(
            F.col("field_name")
            .isin([field.json_name for field in ORDER_FIELDS])
            .alias("declared"),
            F.count("*").alias("records"),
            F.count_distinct("file_path").alias("files"),
            F.min("arrived_at").alias("first_seen"),
            F.max("arrived_at").alias("last_seen"),
        )
    )


def infer_document_schema(exports: DataFrame) -> DataFrame:
    """Infer the type and count occurrences and nulls for each collection (``folder``) and dotted field path.

    Each iteration flattens one level and carries forward only the nested objects, so any depth is supported.
    """
    documents = parse_json_arrays(exports, json_text.RAW_JSON_TYPE, "folder")
    objects = documents.toDF("collection", "nested").withColumn(
        "parent", F.lit(None).cast("string")
    )
    levels: list[DataFrame] = []
    while not levels or not objects.isEmpty():
        level = materialize(_explode_object_fields(objects), "fields")
        levels.append(level.drop("nested"))
        objects = level.dropna(subset="nested").select(
            "collection", "nested", F.col("field_path").alias("parent")
        )
    return (
        reduce(DataFrame.union, levels)
        .groupBy("collection", "field_path")
        .agg(
            _narrowest_common_type().alias("inferred_type"),
            F.count("*").alias("present"),
            F.count_if(F.col("kind") == "null").alias("null_values"),
        )
    )


def _explode_object_fields(objects: DataFrame) -> DataFrame:
    """Explode objects into one row per field, with its JSON type in ``kind`` and any object value in ``nested``."""
    value, json_type = F.col("value"), F.col("kind")
    return (
        objects.select(
            "collection", "parent", F.inline(json_text.members(F.col("nested")))
        )
        .withColumn("kind", json_text.kind(value))
        .select(
            "collection",
            F.concat_ws(".", "parent", "name").alias("field_path"),
            F.when(matches(value, "-?[0-9]++"), "integer")
            .otherwise(json_type)
            .alias("kind"),
            F.when(json_type == "object", value).alias("nested"),
        )
    )


def _narrowest_common_type() -> Column:
    """Return an aggregate expression for the narrowest type that fits all of a field's JSON types."""

    def all_types_in(*json_types: str) -> Column:
        return F.every(F.nullif("kind", F.lit("null")).isin(*json_types))

    return (
        F.when(all_types_in("boolean"), "boolean")
        .when(all_types_in("array"), "array")
        .when(all_types_in("object"), "struct")
        .when(all_types_in("integer"), "bigint")
        .when(all_types_in("integer", "number"), "double")
        .otherwise("string")
    )


def type_widening_rank(field: Column) -> Column:
    """Return the rank of a CSV field's type in widening order, or null for an empty field."""
    return (
        F.when(field == "", None)
        .when(matches(field, "[+-]?[0-9]{1,18}"), _CSV_TYPES.index("bigint"))
        .when(matches(field, DECIMAL_NUMBER), _CSV_TYPES.index("double"))
        .otherwise(_CSV_TYPES.index("string"))
    )


def widest_type(type_ranks: Column) -> Column:
    """Return an aggregate expression for the name of the widest type in ``type_ranks``."""
    return F.coalesce(F.get(F.lit(_CSV_TYPES), F.max(type_ranks)), F.lit("string"))


def infer_csv_column_types(
    files: DataFrame, null_marker: str = MISSING_MARKER
) -> DataFrame:
    """Infer the type for each folder and column position, with and without the missing-value marker."""
    field = F.col("field")
    valid_fields = F.when(F.size("fields") == F.size("header"), F.col("fields"))
    return (
        explode_parsed(parse_csv_records(files), valid_fields, "field", "folder")
        .withColumns(
            {"position": F.col("position") + 1, "width": type_widening_rank(field)}
        )
        .groupBy("folder", "position")
        .agg(
            F.count("*").alias("field_count"),
            F.count_if(field == "").alias("empty_fields"),
            F.count_if(field == null_marker).alias("marker_fields"),
            widest_type(F.col("width")).alias("inferred_type"),
            widest_type(F.when(field != null_marker, F.col("width"))).alias(
                "type_without_marker"
            ),
        )
    )


def batch_folder_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file in the batch folder before a load, with its name, size in bytes and arrival time.

    Empty, malformed and unexpected files are included.
    """
    return file_manifest(Extracts(spark, data_dir).read("batch_files"))


def order_files_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each landed order file's layout, record count, and whether it is a duplicate upload.

    The layout is 'array', 'object', 'lines', 'blank' or 'broken'. Malformed files are written to a
    quarantine table along with their contents.
    """
    return triage_files(
        Warehouse.scratch(spark, "triage"),
        Extracts(spark, data_dir).read_files("order_files"),
    )


def order_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in the order files, and when each first appeared.

    A field that isn't ``declared``, or a declared field with a new type, indicates an upstream schema change.
    """
    return detect_schema_drift(Extracts(spark, data_dir).read_files("order_files"))


def collection_schema_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each document collection's schema from all of its exported documents, without sampling.

    Nested objects are traversed to any depth. Arrays are not traversed.
    """
    return infer_document_schema(
        select_files(Extracts(spark, data_dir).read_files("batch_files"), ".json")
    )


def csv_type_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV source from all of its files.

    If a column's two inferred types differ, it is numeric and only the '?' marker widens it to string.
    """
    return infer_csv_column_types(
        select_files(Extracts(spark, data_dir).read_files("batch_files"), ".csv")
    )
