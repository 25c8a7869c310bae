"""Load CSV exports, either by position when headers are unreliable or with an inferred schema."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.values import cast_text, bind_once
from starloom.plans.file_inspection import (
    MISSING_MARKER,
    type_widening_rank,
    widest_type,
)
from starloom.schemas import MEASURE_COLUMNS, SCORE_COLUMNS, Columns
from starloom.session import persisted, run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.files import parse_csv_headers, parse_csv_records, select_files
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

SCORE_SAMPLES = TableSpec("score_samples", "Graded cell samples from the CSV exports")
MEASURE_SAMPLES = TableSpec(
    "measure_samples", "Measured cell samples from the CSV exports"
)
EXPORTED_ADDRESSES = TableSpec(
    "exported_addresses", "The address exports, with inferred names and types"
)


def load_csv(
    warehouse: Warehouse,
    target: TableSpec,
    files: DataFrame,
    columns: Columns,
    shape: Callable[[DataFrame], DataFrame] | None = None,
    quoting: bool = True,
) -> DataFrame:
    """Overwrite ``target`` with the records in ``files`` and return the stored rows.

    Each record is parsed into ``source_file`` and ``columns``, then optionally transformed by ``shape``
    before the write. Fields that cannot be cast become null; records with the wrong field count are
    quarantined.
    """
    with persisted(
        parse_csv_records(files, quoting).drop("header", "folder")
    ) as records:
        is_valid = F.size("fields") == len(columns)
        rows = records.where(is_valid).select(
            F.col("file_path").alias("source_file"), *_cast_fields(columns)
        )
        return _write_with_quarantine(
            warehouse, target, shape(rows) if shape else rows, records.where(~is_valid)
        )


def load_csv_by_header(
    warehouse: Warehouse,
    target: TableSpec,
    files: DataFrame,
    infer_types: bool = True,
    marker: str = MISSING_MARKER,
) -> DataFrame:
    """Overwrite ``target`` with the records in ``files``, mapping fields to columns by each file's header.

    The table has ``source_file`` plus the case-insensitive union of the records' header names. Empty or
    duplicate names get a position suffix. With ``infer_types``, each column gets the narrowest type that fits
    all values except ``marker``; otherwise it is a string. Records with the wrong field count are quarantined.
    """
    with persisted(
        parse_csv_records(files).withColumn(
            "header", bind_once(F.col("header"), _deduplicate_column_names)
        )
    ) as records:
        is_valid = F.size("fields") == F.size("header")
        columns = _infer_schema(records.where(is_valid), marker)
        target_names, source_names = (
            F.transform(names, F.lower)
            for names in (F.lit(list(columns)).cast("array<string>"), "header")
        )
        positions = bind_once(
            source_names,
            lambda header: F.transform(
                target_names, lambda name: F.array_position(header, name)
            ),
        )
        aligned_fields = F.transform(
            positions, lambda position: F.get("fields", position.cast("int") - 1)
        )
        typed_columns = _cast_fields(
            columns if infer_types else dict.fromkeys(columns, "string")
        )
        rows = (
            records.where(is_valid)
            .withColumn("fields", aligned_fields)
            .select(F.col("file_path").alias("source_file"), *typed_columns)
        )
        return _write_with_quarantine(warehouse, target, rows, records.where(~is_valid))


def _deduplicate_column_names(header: Column) -> Column:
    def disambiguate(name: Column, index: Column) -> Column:
        occurrences = F.size(
            F.filter(header, lambda other: F.lower(other) == F.lower(name))
        )
        is_available = (occurrences == 1) & ~F.lower(name).isin("", "source_file")
        return F.when(is_available, name).otherwise(
            F.format_string("%s_%d", name, index + 1)
        )

    distinct_names = F.array_distinct(
        F.concat(F.transform(header, F.lower), F.lit(["", "source_file"]))
    )
    return F.when(F.size(distinct_names) == F.size(header) + 2, header).otherwise(
        F.transform(header, disambiguate)
    )


def _infer_schema(records: DataFrame, marker: str) -> Columns:
    """Infer column names and types from the records, ordering columns by average header position."""
    cells = records.select(F.posexplode(F.arrays_zip("header", "fields"))).select(
        "pos", "col.header", "col.fields"
    )
    type_rank = F.when(F.col("fields") != marker, type_widening_rank(F.col("fields")))
    return dict(
        cells.groupBy(F.lower("header"))
        .agg(
            F.min("header").alias("name"),
            widest_type(type_rank).alias("type"),
            F.avg("pos").alias("place"),
        )
        .orderBy("place", "name")
        .select("name", "type")
        .collect()
    )


def _write_with_quarantine(
    warehouse: Warehouse, target: TableSpec, rows: DataFrame, malformed: DataFrame
) -> DataFrame:
    quarantined = malformed.select("file_path", "position", "record").toDF(
        "source_file", "record_no", "record"
    )
    stored, _ = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(target, rows),
        lambda: warehouse.replace(target.quarantine, quarantined),
    )
    return stored


def recover_header_records(files: DataFrame, columns: Columns) -> DataFrame:
    """Recover the data record that was exported as each file's header.

    These headers start with 'index', and duplicate values have a suffix of '.1', '.2' and so on.
    Measurements are always exported with a decimal point, so in those columns only a second dot marks
    a duplicate.
    """
    suffixes = [
        r"(\.[0-9]*+)\.[0-9]++\z" if sql_type == "double" else r"()\.[0-9]++\z"
        for sql_type in columns.values()
    ]
    values = F.zip_with(
        "fields",
        F.lit(suffixes),
        lambda name, suffix: F.regexp_replace(name, suffix, "$1"),
    )
    return (
        parse_csv_headers(files, quoting=False)
        .where((F.get("fields", 0) == "index") & (F.size("fields") == len(columns)))
        .withColumn("fields", values)
        .select(F.col("file_path").alias("source_file"), *_cast_fields(columns)[1:])
    )


def _cast_fields(columns: Columns) -> list[Column]:
    return [
        cast_text(F.get("fields", index), sql_type).alias(name)
        for index, (name, sql_type) in enumerate(columns.items())
    ]


def _read_csv_exports(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return select_files(
        Extracts(spark, data_dir).read_files("batch_files"), ".csv", folder
    )


def score_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cell score exports into a typed table by position, since headers differ between files.

    Grades that are '?' or non-numeric become null. Lines without exactly 12 fields are quarantined.
    """
    files = _read_csv_exports(spark, data_dir, "scores")
    return load_csv(
        Warehouse.scratch(spark, "scores"),
        SCORE_SAMPLES,
        files,
        SCORE_COLUMNS,
        quoting=False,
    )


def measure_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the cell measure exports into a typed table by position, since headers differ between files.

    Non-numeric measurements become null. Lines without exactly 33 fields are quarantined.
    """
    files = _read_csv_exports(spark, data_dir, "measures")
    return load_csv(
        Warehouse.scratch(spark, "measures"),
        MEASURE_SAMPLES,
        files,
        MEASURE_COLUMNS,
        quoting=False,
    )


def csv_inferred_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the address exports without a declared schema, as when onboarding a new source.

    Column names come from each file's header, and types are inferred from all values in all files.
    """
    files = _read_csv_exports(spark, data_dir, "addresses")
    return load_csv_by_header(
        Warehouse.scratch(spark, "addresses"), EXPORTED_ADDRESSES, files
    )


def score_header_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the patient record that was written as the header of each score export."""
    return recover_header_records(
        _read_csv_exports(spark, data_dir, "scores"), SCORE_COLUMNS
    )


def measure_header_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the sample record that was written as the header of each measure export."""
    return recover_header_records(
        _read_csv_exports(spark, data_dir, "measures"), MEASURE_COLUMNS
    )
