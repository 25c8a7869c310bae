"""Read raw files as rows of ``file_path``, ``folder``, ``arrived_at`` and ``body``, and parse their records.

A file's validity depends on its full text, so a file with a body is the unit of parallelism.
The record parsers for such files work on both batch and streaming DataFrames, and never shuffle.
"""

from datetime import datetime
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starloom.functions import csv_text, json_text
from starloom.functions.values import ColumnOrName, timestamp_ntz_literal
from starloom.sources import framing
from starloom.storage import folders

# Streams process a backlog in micro-batches of at most this size, each committed separately.
BYTES_PER_BATCH = 256 * 1024**3
MAX_FILE_AGE = "36500d"
FILES_PER_PAGE = 50_000

_WHOLE_FILE_OPTIONS = {"wholetext": "true", "recursiveFileLookup": "true"}


def file_stream_reader(
    spark: SparkSession, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataStreamReader:
    """Return a stream reader for files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=bytes_per_batch, maxFileAge=MAX_FILE_AGE
    )


def read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as one row. Spark skips zero-byte files."""
    text_df = spark.read.format("text").options(**_WHOLE_FILE_OPTIONS).load(folder)
    return text_df.select(*_file_metadata_columns(), F.col("value").alias("body"))


def stream_files(
    spark: SparkSession, folder: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream the files under ``folder`` as they arrive. Producers must move them into place atomically."""
    reader = (
        file_stream_reader(spark, bytes_per_batch)
        .format("text")
        .options(**_WHOLE_FILE_OPTIONS)
    )
    return reader.load(folder).select(
        *_file_metadata_columns(), F.col("value").alias("body")
    )


def list_files(spark: SparkSession, folder: str, hidden: bool = True) -> DataFrame:
    """List every file under ``folder``, including empty ones, with ``size_bytes`` instead of ``body``.

    No listed file is opened. If ``hidden`` is False, names starting with '_' or '.' are skipped. The listing
    is staged page by page and repartitioned across the cluster, so the record parsers can read files by path.
    """
    staging_dir = folders.new_scratch_folder(spark, "listing")
    folders.create_folder(spark, staging_dir)
    for page in batched(
        folders.list_files_recursive(spark, folder, hidden), FILES_PER_PAGE
    ):
        arrow_table = pa.table(
            list(map(list, zip(*page))), ["file_path", "size_bytes", "millis"]
        )
        spark.createDataFrame(arrow_table).coalesce(1).write.parquet(
            staging_dir, "append"
        )
    listing_df = spark.read.schema(
        "file_path string, size_bytes bigint, millis bigint"
    ).parquet(staging_dir)
    return listing_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    ).select(
        "file_path",
        _parent(F.col("file_path")).alias("folder"),
        _micros_to_utc_timestamp(F.col("millis") * 1000).alias("arrived_at"),
        "size_bytes",
    )


def _file_metadata_columns() -> list[Column]:
    path = F.col("_metadata.file_path")
    parent = F.url_decode(F.replace(_parent(path), F.lit("+"), F.lit("%2B")))
    arrived_at = _micros_to_utc_timestamp(
        F.unix_micros("_metadata.file_modification_time")
    )
    return [
        path.alias("file_path"),
        parent.alias("folder"),
        arrived_at.alias("arrived_at"),
    ]


def _parent(path: Column) -> Column:
    return F.split_part(path, F.lit("/"), F.lit(-2))


def _micros_to_utc_timestamp(micros_since_epoch: Column) -> Column:
    return F.timestamp_add(
        "MICROSECOND", micros_since_epoch, timestamp_ntz_literal(datetime(1970, 1, 1))
    )


def select_files(files: DataFrame, suffix: str, folder: str | None = None) -> DataFrame:
    """Return the files whose path ends with ``suffix``, optionally restricted to one ``folder``."""
    filtered_df = files.where(F.col("file_path").endswith(suffix))
    return (
        filtered_df if folder is None else filtered_df.where(F.col("folder") == folder)
    )


def with_json_records(files: DataFrame, element_type: str) -> DataFrame:
    """Add each file's parsed ``records``, as an array of ``element_type``, and its detected ``layout``.

    The layout is 'array', 'object', 'lines', 'blank' or 'broken'. For the last two, ``records`` is null.
    """
    first_char = json_text.first_non_whitespace_char(F.col("body"))
    layout = (
        F.when(first_char == "", "blank")
        .when(F.isnull("records"), "broken")
        .when(first_char == "[", "array")
        .when(F.size("records") == 1, "object")
        .otherwise("lines")
    )
    parsed_df = files.withColumn(
        "records", json_text.parse_json_records(F.col("body"), element_type)
    )
    return parsed_df.withColumn("layout", layout)


def explode_parsed(
    df: DataFrame, array_column: ColumnOrName, element_alias: str, *keep_columns: str
) -> DataFrame:
    """Explode ``array_column`` into ``element_alias`` and a 0-based ``position``, retaining ``keep_columns``.

    Spark adds an empty-array filter before a plain ``explode``, which re-evaluates the whole parse
    expression that produced the array. ``posexplode_outer`` avoids this.
    """
    return df.select(
        *keep_columns, F.posexplode_outer(array_column).alias("position", element_alias)
    ).where(F.isnotnull("position"))


def parse_json_arrays(
    files: DataFrame, element_type: str, *keep_columns: str
) -> DataFrame:
    """Parse files whose entire body is a JSON array of objects into one ``document`` of ``element_type`` per row."""
    parsed_df = files.withColumn(
        "documents", json_text.parse_object_array(F.col("body"), element_type)
    )
    return explode_parsed(parsed_df, "documents", "document", *keep_columns).drop(
        "position"
    )


def parse_csv_records(files: DataFrame, quoting: bool = True) -> DataFrame:
    """Return the records after each file's header, as raw text (``record``) and as an array (``fields``).

    ``position`` is the 1-based record number and ``header`` holds the header fields. Without a ``body``
    column, files are read record by record and large ones are split across tasks, so they can be any size.
    """
    if "body" in files.columns:
        split_df = files.select(
            "file_path",
            "folder",
            csv_text.records(F.col("body"), quoting).alias("records"),
        )
        with_header_df = split_df.withColumn(
            "header", csv_text.fields(F.get("records", 0), quoting)
        )
        records_df = explode_parsed(
            with_header_df, "records", "record", "file_path", "folder", "header"
        )
    else:
        split_records = partial(framing.csv_records, quoting=quoting)
        framed_df = framing.frame_records(
            files,
            split_records,
            "header string, position int, record string",
            framing.csv_syntax(quoting),
        )
        records_df = framed_df.withColumn(
            "header", csv_text.fields(F.col("header"), quoting)
        )
    return records_df.where(F.col("position") > 0).withColumn(
        "fields", csv_text.fields(F.col("record"), quoting)
    )


def parse_csv_headers(files: DataFrame, quoting: bool = True) -> DataFrame:
    """Parse each file's header (the first non-empty record of its body) into ``fields``, null for an empty file."""
    with_header_df = files.withColumn(
        "header", csv_text.first_record(F.col("body"), quoting)
    )
    return with_header_df.select(
        "file_path", "folder", csv_text.fields(F.col("header"), quoting).alias("fields")
    )
