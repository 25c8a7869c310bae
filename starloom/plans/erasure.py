"""Erase customer PII from a warehouse while retaining order lines and amounts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import quote
from starloom.operators.skew import get_broadcast_threshold
from starloom.plans.dimensions import DIM_CUSTOMER, Dimensions
from starloom.plans.silver import SILVER, to_bronze, load_silver
from starloom.schemas import ADDRESS_TEXTS
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.files import parse_json_arrays, select_files
from starloom.storage.folders import materialize, scratch_scope
from starloom.storage.loads import Load, recover_table
from starloom.storage.table import Table, TableSpec
from starloom.storage.warehouse import Warehouse

DECODED_BRONZE = TableSpec(
    "order_lines_bronze", "Order records that came already decoded"
)

# Order line columns that identify the customer. The last two can contain copies of those values.
_PII_COLUMNS = (
    "customer_id",
    "first_name",
    "last_name",
    "account_number",
    "purchase_order_number",
    "rescued",
    "failures",
)
_ADDRESS_ROLES = ("ship_to_", "bill_to_")
_ID_BYTES = 8

REPORTED_COLUMNS = (
    *("source_file", "sales_order_id", "sales_order_detail_id", "revision_number"),
    *(
        "customer_id",
        "first_name",
        "last_name",
        "account_number",
        "purchase_order_number",
    ),
    *(
        role + name
        for role in _ADDRESS_ROLES
        for name in ("address_id", *ADDRESS_TEXTS)
    ),
    *("product_id", "order_qty", "line_total"),
)


def erase_customers(
    warehouse: Warehouse, customers: DataFrame, line_tables: Sequence[TableSpec]
) -> None:
    """Delete ``customers`` from the dimension by ``customer_id`` and null out their PII in the line tables.

    Only affected partitions are rewritten. Each table commits atomically and the dimension is updated
    last, so an interrupted erasure is safe to rerun. Superseded files written by this run are deleted
    immediately. Those from earlier runs are listed by ``find_orphaned_folders``, and erasure is not
    complete until they have been deleted.
    """
    with scratch_scope():
        erased = materialize(
            customers.select(F.col("customer_id").alias("_erased")).dropna().distinct(),
            "erased",
        )
        tables = [
            table for table in map(warehouse.table, line_tables) if table.exists()
        ]
        run_concurrently(
            warehouse.spark,
            *(
                partial(_erase_from_table, table, erased, keep_rows=True)
                for table in tables
            )
        )
        _erase_from_table(warehouse.table(DIM_CUSTOMER), erased, keep_rows=False)


def _erase_from_table(table: Table, erased: DataFrame, keep_rows: bool) -> None:
    """Null out PII for the ``erased`` customer IDs, or delete their rows if ``keep_rows`` is false.

    Each partition is joined only to its own erased IDs, avoiding a shuffle or sort when they can be broadcast.
    """
    recover_table(table)
    existing = table.read()
    is_retained = F.isnull("_erased")
    partition = (
        F.col(quote(table.partition)).cast("string") if table.partition else F.lit("")
    )
    existing_ids = existing.select(
        partition.alias("_partition"), F.col("customer_id").alias("_erased")
    ).distinct()
    matched_ids = materialize(
        existing_ids.join(erased, "_erased", "left_semi"), "found"
    )
    pii_columns = [
        name
        for name in existing.columns
        if name in _PII_COLUMNS or name.startswith(_ADDRESS_ROLES)
    ]
    redacted_columns = {name: F.when(is_retained, F.col(name)) for name in pii_columns}

    def apply_erasure(value: str | None, id_count: int) -> DataFrame:
        ids = matched_ids.where(F.col("_partition").eqNullSafe(value)).select("_erased")
        if id_count * _ID_BYTES <= get_broadcast_threshold(table.spark):
            ids = F.broadcast(ids)
        joined = existing.where(partition.eqNullSafe(value)).join(
            ids, F.col("customer_id") == F.col("_erased"), "left"
        )
        return (
            joined.withColumns(redacted_columns)
            if keep_rows
            else joined.where(is_retained)
        ).drop("_erased")

    updated_partitions = {
        value: apply_erasure(value, id_count)
        for value, id_count in matched_ids.groupBy("_partition").count().collect()
    }
    if updated_partitions and table.partition:
        table.rewrite_partitions(updated_partitions)
    elif updated_partitions:
        table.rewrite(updated_partitions[""])
    table.purge_own_versions()


def find_deleted_customers(customers: DataFrame, exports: DataFrame) -> DataFrame:
    """Return each ``customer_id`` in ``customers`` that is missing from the valid files of a newer full export."""
    exported_ids = (
        parse_json_arrays(exports, "struct<CustomerID:bigint>")
        .select("document.CustomerID")
        .toDF("customer_id")
    )
    return (
        customers.select("customer_id")
        .dropna()
        .join(exported_ids.distinct(), "customer_id", "left_anti")
    )


def customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers missing from the latest export from the dimension, bronze and silver tables.

    Returns the updated silver table. All their order lines remain, with name, account and addresses set to null.
    """
    extracts = Extracts(spark, data_dir)
    bronze = to_bronze(extracts.read("order_lines"))
    dimensions = Dimensions.from_extracts(extracts)
    warehouse = Warehouse.scratch(spark, "erasure")
    run_concurrently(
        spark,
        lambda: warehouse.replace(DIM_CUSTOMER, dimensions.customers),
        lambda: warehouse.replace(DECODED_BRONZE, bronze),
        lambda: load_silver(warehouse, bronze, dimensions, Load("bronze")),
    )
    exports = select_files(extracts.read_files("batch_files"), ".json", "customers")
    erase_customers(
        warehouse,
        find_deleted_customers(warehouse.read(DIM_CUSTOMER), exports),
        [DECODED_BRONZE, SILVER],
    )
    return warehouse.read(SILVER).select(*REPORTED_COLUMNS)
