"""Report catalog metadata for a warehouse."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

_INVENTORY_SCHEMA = (
    "table_name string, column_name string, position int, data_type string, "
    "row_count bigint, comment string, location string"
)


def inventory(warehouse: Warehouse) -> DataFrame:
    """Return one row per table and column, with the table's row count, comment and location."""
    table_dfs = [_describe_table(warehouse, name) for name in warehouse.table_names()]
    return (
        reduce(DataFrame.union, table_dfs)
        if table_dfs
        else warehouse.spark.createDataFrame([], _INVENTORY_SCHEMA)
    )


def find_orphaned_folders(warehouse: Warehouse) -> list[str]:
    """Return folders that no table references, for an operator to delete while no job is running."""
    tables = (
        warehouse.table(_read_table_spec(warehouse, name))
        for name in warehouse.table_names()
    )
    return [
        folder
        for table in tables
        if "Location" in table.details()
        for folder in table.unused_folders()
    ]


def _read_table_spec(warehouse: Warehouse, name: str) -> TableSpec:
    columns = warehouse.spark.catalog.listColumns(warehouse.qualify(name))
    return TableSpec(
        name,
        partition=next((column.name for column in columns if column.isPartition), None),
    )


def _describe_table(warehouse: Warehouse, name: str) -> DataFrame:
    table = warehouse.table(TableSpec(name))
    df, details = table.read(), table.details()
    comment = details.get("Comment")
    location = details.get("Location")
    logger.info("%s (%s) is at %s", table.name, comment, location)
    data_types = F.lit([data_type.lower() for _, data_type in df.dtypes])
    row_count_df = df.agg(F.count("*").alias("row_count"))
    return row_count_df.select(
        "row_count", F.posexplode(F.lit(df.columns)).alias("index", "column_name")
    ).select(
        F.lit(name).alias("table_name"),
        "column_name",
        (F.col("index") + 1).alias("position"),
        F.get(data_types, "index").alias("data_type"),
        "row_count",
        F.lit(comment).cast("string").alias("comment"),
        F.lit(location).cast("string").alias("location"),
    )
