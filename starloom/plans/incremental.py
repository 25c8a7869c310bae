"""Incrementally extract a growing relational table, avoiding a full extract on every load."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import quote, quoted
from starloom.functions.values import timestamp_ntz_literal
from starloom.sources.relational import Database, source_database
from starloom.storage.loads import (
    LOAD_ID,
    Load,
    append_once,
    load_number,
    recover_table,
)
from starloom.storage.table import Table, TableSpec
from starloom.storage.warehouse import Warehouse

EXTRACTED_UPDATES = TableSpec(
    "customer_updates", "The customer updates that have been extracted so far"
)

_EXTRACTS = "extracts"


def extract_new_rows(
    table: Table,
    database: Database,
    source: str,
    cursor_column: str,
    upper_bound: Column | None = None,
) -> None:
    """Append the rows added to ``source`` since the last run, exactly once.

    ``cursor_column`` must be non-null and non-decreasing. Its maximum stored value, the high-water mark,
    is the only state. Rows at that value are fetched again and appended if not already stored.
    The exclusive ``upper_bound`` defers the newest rows, which the source may still be writing.
    """
    load = Load(_EXTRACTS, recover_table(table).get(_EXTRACTS, 0) + 1)
    df = database.read(source)
    cursor = F.col(quote(cursor_column))
    # Cast to string so timestamps round-trip through Python without time zone conversion.
    high_water_mark = (
        table.read().agg(F.max(cursor).cast("string")).first()[0]
        if table.exists()
        else None
    )
    if upper_bound is not None:
        df = df.where(cursor < upper_bound)
    if high_water_mark is not None:
        lower_bound = F.lit(high_water_mark).cast(df.schema[cursor_column].dataType)
        stored_boundary_rows = (
            table.read().where(cursor == lower_bound).select(*quoted(df.columns))
        )
        df = df.where(cursor > lower_bound).union(
            df.where(cursor == lower_bound).exceptAll(stored_boundary_rows)
        )
    append_once(table, df, load)


def sql_source_incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally extract the customer updates from their relational source.

    Runs once per arrival year. Returns the stored rows with the ``load_no`` of the load that wrote each.
    """
    database = source_database(spark, data_dir)
    table = Warehouse.scratch(spark, "extracts").table(EXTRACTED_UPDATES)
    for upper_bound in (
        timestamp_ntz_literal(datetime(2023, 1, 1)),
        timestamp_ntz_literal(datetime(2024, 1, 1)),
        None,
    ):
        extract_new_rows(table, database, "customer_updates", "arrived_at", upper_bound)
    return table.read().withColumn("load_no", load_number()).drop(LOAD_ID)
