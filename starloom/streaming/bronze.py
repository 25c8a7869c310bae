"""Bronze layer: parse JSON order files into typed rows with lineage metadata.

Each micro-batch of files is written as one load of the ``order_intake`` table. Three views expose the
records (``orders_bronze``), the unusable files (``unusable_order_files``) and the values that failed
type conversion (``rescued_values``). Sharing one table keeps the views consistent.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import json_text
from starloom.functions.values import bind_once
from starloom.schemas import ORDER_COLUMNS, ORDER_FIELDS, Field
from starloom.sources.extracts import Extracts
from starloom.sources.files import MAX_FILE_AGE, with_json_records
from starloom.storage import folders
from starloom.storage.loads import LOAD_ID, Load, append_once, recover_table
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse
from starloom.streaming.added_fields import added_fields, evolve_schema
from starloom.streaming.runner import ChangeFeed, await_queries, start_foreach_batch

INTAKE = TableSpec(
    "order_intake",
    "Every order record taken in, and one row per unusable file",
    "load_group",
)
BRONZE = TableSpec("orders_bronze")
UNUSABLE_FILES = TableSpec("unusable_order_files")
RESCUED_VALUES = TableSpec("rescued_values")

BRONZE_COLUMNS = (*ORDER_COLUMNS, "receipt_time", "source_file", "record_no")

_VIEWS = {
    BRONZE: f"SELECT {', '.join(BRONZE_COLUMNS)} FROM {{intake}} WHERE problem IS NULL",
    UNUSABLE_FILES: "SELECT source_file, problem, receipt_time FROM {intake} WHERE problem IS NOT NULL",
    RESCUED_VALUES: "SELECT source_file, record_no, explode(rescued) AS (field_name, raw_value) FROM {intake}",
}

# String fields accept any value, so only non-string fields can have rescued values.
_RESCUABLE_FIELDS = [field for field in ORDER_FIELDS if field.sql_type != "string"]
# Number of consecutive loads per partition. Compaction rewrites each partition as a unit.
_LOADS_PER_GROUP = 256


def build_intake_rows(
    files: DataFrame, rescue: bool = False, extra_fields: Sequence[Field] = ()
) -> DataFrame:
    """Parse ``files`` into one row per record, plus one row with ``problem`` set for each unusable file.

    With ``rescue``, which requires a second parse, ``rescued`` maps each field that failed type conversion
    to its raw text. ``extra_fields`` are read in addition to the declared fields.
    """
    fields = [*ORDER_FIELDS, *extra_fields]
    parsed_df = with_json_records(files, json_text.build_parse_schema(fields))
    # JSON keys are case-sensitive but column names aren't, so the cast renames fields by position.
    fields = [field._replace(json_name=field.column) for field in fields]
    record_arrays = [
        F.col("records")
        .cast(f"array<{json_text.build_parse_schema(fields)}>")
        .alias("record")
    ]
    if rescue:
        record_arrays.append(
            json_text.parse_json_records(F.col("body"), json_text.RAW_JSON_TYPE).alias(
                "written"
            )
        )

    # Prune file-level columns first, since the explode copies every column still needed to each record.
    per_file_df = parsed_df.select(
        F.col("file_path").alias("source_file"),
        F.when(F.isnull("records"), F.col("layout")).alias("problem"),
        F.arrays_zip(*record_arrays).alias("items"),
    )
    records_df = per_file_df.select(
        "source_file", "problem", F.posexplode_outer("items").alias("position", "item")
    )
    typed_df = records_df.where(
        F.isnotnull("position") | F.isnotnull("problem")
    ).select(
        *json_text.extract_typed_columns(F.col("item.record"), fields),
        F.current_timestamp().alias("receipt_time"),
        (F.col("position") + 1).alias("record_no"),
        *("source_file", "problem", "item"),
    )
    rescued = (
        _extract_rescued_values(F.col("item.written"))
        if rescue
        else F.lit(None).cast("map<string,string>")
    )
    return typed_df.select(
        *BRONZE_COLUMNS,
        "problem",
        rescued.alias("rescued"),
        *(field.column for field in extra_fields),
    )


def _extract_rescued_values(raw_record: Column) -> Column:
    """Map JSON field names to the raw values that failed type conversion, or return null if there are none."""
    null_fields = F.array_compact(
        F.array(
            *(
                F.when(F.isnull(field.column), field.json_name)
                for field in _RESCUABLE_FIELDS
            )
        )
    )

    def build_rescued_map(field_names: Column) -> Column:
        raw_values = F.map_from_entries(json_text.members(raw_record))
        invalid_values = F.map_filter(
            raw_values,
            lambda name, value: F.array_contains(field_names, name) & (value != "null"),
        )
        return F.when(
            F.size(field_names) > 0,
            F.transform_values(
                invalid_values, lambda _, value: json_text.content(value)
            ),
        )

    return bind_once(
        bind_once(null_fields, build_rescued_map),
        lambda rescued: F.when(F.size(rescued) > 0, rescued),
    )


def start_bronze(
    warehouse: Warehouse,
    files: DataFrame,
    rescue: bool = False,
    evolve: bool = True,
    every: str | None = None,
) -> StreamingQuery:
    """Start ingesting a stream of order files into bronze. After a restart, only new files are read.

    With ``evolve``, which requires a second parse, a column is added for each undeclared field before writing.
    """
    table = warehouse.table(INTAKE)
    if not table.exists():
        table.create(
            build_intake_rows(files)
            .schema.add(LOAD_ID, "string")
            .add(INTAKE.partition, "integer")
        )
    for view, query in _VIEWS.items():
        warehouse.create_view(view.name, query.format(intake=table.name))

    def ingest_batch(batch_df: DataFrame, load: Load) -> None:
        # Set this on the micro-batch's own session. Duplicate keys inside a variant keep their last value.
        batch_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
        recover_table(table)
        if evolve:
            evolve_schema(table, batch_df)
        intake_df = build_intake_rows(batch_df, rescue, added_fields(table))
        append_once(
            table,
            intake_df.withColumn(
                INTAKE.partition, F.lit(load.number // _LOADS_PER_GROUP)
            ),
            load,
        )
        _write_load_marker(warehouse, load.number)

    return start_foreach_batch(warehouse, INTAKE.name, files, ingest_batch, every)


def recover_bronze(warehouse: Warehouse) -> int:
    """Recover bronze to complete loads with markers; return the last load number, or -1. The stream must be stopped."""
    last_load = recover_table(warehouse.table(INTAKE)).get(INTAKE.name, -1)
    if last_load >= 0:
        _write_load_marker(warehouse, last_load)
    return last_load


def stream_bronze(warehouse: Warehouse, loads_per_batch: int = 16) -> ChangeFeed:
    """Return a change feed of the bronze records from completed loads.

    Progress is tracked by load rather than by data file, so compacting or rewriting bronze doesn't replay records.
    """
    marker_folder = _get_load_marker_folder(warehouse)
    folders.create_folder(warehouse.spark, marker_folder)
    reader = warehouse.spark.readStream.options(
        maxFilesPerTrigger=loads_per_batch, maxFileAge=MAX_FILE_AGE
    )

    def read_load_records(markers_df: DataFrame) -> DataFrame:
        loads = [Load(INTAKE.name, int(row.value)) for row in markers_df.collect()]
        partition_filter = F.col(INTAKE.partition).isin(
            [load.number // _LOADS_PER_GROUP for load in loads]
        )
        load_filter = F.col(LOAD_ID).isin([load.id for load in loads])
        return (
            warehouse.read(INTAKE)
            .where(partition_filter & load_filter & F.isnull("problem"))
            .select(*BRONZE_COLUMNS)
        )

    return ChangeFeed(reader.text(marker_folder), read_load_records)


def _write_load_marker(warehouse: Warehouse, load_number: int) -> None:
    folders.write_marker(
        warehouse.spark, _get_load_marker_folder(warehouse), str(load_number)
    )


def _get_load_marker_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.folder}/loads/{INTAKE.name}"


def orders_bronze_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed JSON order files into bronze: 26 typed fields, with receipt time and source file.

    A file may contain an array of objects, a single object or JSON Lines; any other file yields no records
    and is reported as unusable. Values that fail type conversion become null, and the record is kept.
    """
    warehouse = Warehouse.scratch(spark, "bronze")
    await_queries(
        start_bronze(
            warehouse,
            Extracts(spark, data_dir).stream_files("order_files"),
            evolve=False,
        )
    )
    return warehouse.read(BRONZE).drop("record_no")


def bronze_rescued_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw values that are null in bronze because they don't match their declared type.

    Each is listed with its file, record and field so the upstream producer can be asked to correct it.
    """
    warehouse = Warehouse.scratch(spark, "bronze")
    await_queries(
        start_bronze(
            warehouse,
            Extracts(spark, data_dir).stream_files("order_files"),
            rescue=True,
            evolve=False,
        )
    )
    return warehouse.read(RESCUED_VALUES)
