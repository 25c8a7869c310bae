"""Customer dimension maintenance: appends, upserts, SCD Type 2 history, surrogate keys and snapshot diffs.

Customer data arrives first as documents and later as updates. Each record is a *version*, which
contains all of the customer's attributes as of its ``modified_date``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import json_text
from starloom.operators.latest import latest
from starloom.operators.ordering import OrderedGroups, add_row_numbers
from starloom.plans.facts import get_current_orders
from starloom.schemas import CUSTOMER_DETAILS, CUSTOMER_FIELDS
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts, split_by_arrival
from starloom.sources.files import parse_json_arrays, select_files
from starloom.storage.buckets import BUCKET, IdRangeBuckets
from starloom.storage.loads import LOAD_ID, Load, append_once, is_applied, merge_once
from starloom.storage.table import Table, TableSpec
from starloom.storage.warehouse import Warehouse

CUSTOMER_ROWS = TableSpec("customer_rows", "Every customer row as it was sent")
CURRENT_CUSTOMERS = TableSpec(
    "dim_customer_current", "The latest state of each customer", BUCKET
)
CUSTOMER_HISTORY = TableSpec(
    "dim_customer_history", "Every state of each customer, with its validity"
)
CUSTOMER_KEYS = TableSpec("customer_keys", "The warehouse key of each customer id")

CUSTOMER_COLUMNS = ("customer_id", *CUSTOMER_DETAILS, "modified_date")
# Tie-breakers for versions with the same timestamp; the highest value wins. Documents have no update id, so
# updates take precedence.
_LINEAGE_COLUMNS = {"update_id": "bigint", "doc_id": "string"}


def to_customer_versions(rows: DataFrame) -> DataFrame:
    """Conform customer documents or updates to a common version schema."""
    missing_columns = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in _LINEAGE_COLUMNS.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing_columns).select(
        *CUSTOMER_COLUMNS, *_LINEAGE_COLUMNS
    )


def upsert_customers(warehouse: Warehouse, rows: DataFrame, load: Load) -> None:
    """Upsert documents or updates into ``CURRENT_CUSTOMERS``. Loads may arrive out of order.

    The latest version of a customer replaces the entire row. Rows without a customer id are quarantined.
    """

    def get_latest_versions(versions: DataFrame) -> DataFrame:
        return latest(versions, ["customer_id"], ["modified_date", *_LINEAGE_COLUMNS])

    versions = to_customer_versions(rows)
    valid = versions.where(F.isnotnull("customer_id"))
    invalid = versions.where(F.isnull("customer_id"))
    run_concurrently(
        warehouse.spark,
        lambda: merge_once(
            warehouse.table(CURRENT_CUSTOMERS),
            valid,
            load,
            IdRangeBuckets("customer_id"),
            get_latest_versions,
        ),
        lambda: append_once(
            warehouse.table(CURRENT_CUSTOMERS.quarantine), invalid, load
        ),
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep one version per ``customer_id`` and ``modified_date``, dropping rows where either is null."""
    dedup_keys = ["customer_id", "modified_date"]
    return latest(
        versions.dropna(subset=dedup_keys), dedup_keys, list(_LINEAGE_COLUMNS)
    )


def build_validity_periods(versions: DataFrame) -> DataFrame:
    """Build each customer's numbered versions with contiguous, non-overlapping validity periods."""
    details = F.struct(*CUSTOMER_DETAILS)
    history = (
        OrderedGroups.of(
            _deduplicate_versions(versions),
            ["customer_id"],
            ["modified_date"],
            sized_by=versions,
        )
        .with_previous("details_before", details)
        .where(~details.eqNullSafe(F.col("details_before")))
        .with_sum_before("earlier_states", F.lit(1))
        .with_following("valid_to", F.col("modified_date"))
    )
    return history.rows().select(
        "customer_id",
        (F.col("earlier_states") + 1).cast("int").alias("version_no"),
        *CUSTOMER_DETAILS,
        F.col("modified_date").alias("valid_from"),
        "valid_to",
    )


def orders_with_customer_as_of(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Join each current order to its customer's attributes as of the order date.

    Orders and versions are unioned into one timeline per customer, and each order takes the preceding
    version. This avoids the fan-out of joining an order to all of its customer's versions.
    """
    orders = get_current_orders(lines, "customer_id", "order_date")
    version = F.struct(
        "first_name",
        "last_name",
        "company_name",
        F.col("modified_date").alias("version_date"),
    )
    changes = _deduplicate_versions(versions).select(
        "customer_id", "modified_date", version.alias("version")
    )
    # Nulls sort first: an undated order precedes every version, and a version precedes orders with the same timestamp.
    timeline = OrderedGroups.of(
        orders.unionByName(
            changes.withColumnRenamed("modified_date", "order_date"),
            allowMissingColumns=True,
        ),
        keys=["customer_id"],
        order=["order_date", "sales_order_id"],
        sized_by=lines.select("customer_id").union(versions.select("customer_id")),
    )
    enriched_orders = timeline.with_previous("known", F.col("version")).where(
        F.isnotnull("sales_order_id")
    )
    return enriched_orders.rows().select(*orders.columns, "known.*")


def assign_customer_keys(key_map: Table, customers: DataFrame, load_no: int) -> None:
    """Assign sequential surrogate keys to customer ids missing from ``key_map``, in ascending id order."""
    load = Load("customers", load_no)
    if is_applied(key_map, load):
        return
    new_ids = customers.select("customer_id").dropna().distinct()
    max_key = 0
    if key_map.exists():
        existing_keys = key_map.read()
        new_ids = new_ids.join(existing_keys, "customer_id", "left_anti")
        max_key = existing_keys.agg(F.max("customer_key")).first()[0] or 0
    new_keys = add_row_numbers(
        new_ids, ["customer_id"], "customer_key", start=max_key + 1
    )
    append_once(key_map, new_keys.withColumn("load_no", F.lit(load_no)), load)


def diff_customer_snapshot(documents: DataFrame, exports: DataFrame) -> DataFrame:
    """Compare a full JSON export with ``documents`` and return the added, removed and changed customers."""
    compare_columns = ["customer_id", *CUSTOMER_DETAILS]
    fields = [field for field in CUSTOMER_FIELDS if field.column in compare_columns]
    parsed = parse_json_arrays(exports, json_text.build_parse_schema(fields))
    exported = parsed.select(
        *json_text.extract_typed_columns(F.col("document"), fields),
        F.lit(True).alias("is_new"),
    )
    variant_counts = (
        exported.unionByName(
            documents.select(*compare_columns, F.lit(False).alias("is_new"))
        )
        .dropna(subset="customer_id")
        .groupBy(*compare_columns)
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    customers = variant_counts.groupBy("customer_id").agg(
        F.when(F.sum("old") == 0, "added")
        .when(F.sum("new") == 0, "removed")
        .otherwise("changed")
        .alias("change"),
        F.sum("old").alias("old_documents"),
        F.sum("new").alias("new_documents"),
        F.some(F.least("old", "new") == 0).alias("differs"),
    )
    return customers.where("differs").drop("differs")


def _read_all_versions(extracts: Extracts) -> DataFrame:
    return to_customer_versions(extracts.read("customer_docs")).union(
        to_customer_versions(extracts.read("customer_updates"))
    )


def customer_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a customer table using both loader modes: 'insert' overwrites and 'update' appends.

    The documents are loaded twice, then the updates are appended by column name. There is no key
    matching, so every row from both sources appears exactly once.
    """
    extracts = Extracts(spark, data_dir)
    table = Warehouse.scratch(spark, "customers").table(CUSTOMER_ROWS)
    for _ in range(2):
        table.write(extracts.read("customer_docs").select(*CUSTOMER_COLUMNS), "insert")
    table.write(
        extracts.read("customer_updates").drop("update_id", "arrived_at"), "update"
    )
    return table.read()


def customer_dimension_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge customer updates into the dimension: insert new customers, update existing ones, skip stale rows.

    The dimension is seeded from the documents, and the updates arrive in two loads, split in mid-2023.
    ``update_id`` identifies the update that produced the current row; it is null for a document.
    """
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "customers")
    upsert_customers(warehouse, extracts.read("customer_docs"), Load("documents"))
    for load_no, updates in enumerate(
        split_by_arrival(extracts.read("customer_updates"), datetime(2023, 7, 1))
    ):
        upsert_customers(warehouse, updates, Load("updates", load_no))
    return warehouse.read(CURRENT_CUSTOMERS).select(*CUSTOMER_COLUMNS, "update_id")


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 customer history, so that past orders keep their original customer names.

    Versions with no attribute changes are skipped. ``valid_to`` is exclusive, and null for the
    current version.
    """
    history = build_validity_periods(_read_all_versions(Extracts(spark, data_dir)))
    return Warehouse.scratch(spark, "customers").replace(CUSTOMER_HISTORY, history)


def orders_customer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its customer's name and company as of the order date.

    These are null if no version of the customer existed at that time.
    """
    extracts = Extracts(spark, data_dir)
    return orders_with_customer_as_of(
        extracts.read("order_lines"), _read_all_versions(extracts)
    )


def customer_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign gapless customer surrogate keys that are stable across loads.

    Load 1 assigns keys to the customers in the documents. Load 2 extends the stored key map with
    customers that appear only in the updates.
    """
    extracts = Extracts(spark, data_dir)
    key_map = Warehouse.scratch(spark, "customers").table(CUSTOMER_KEYS)
    assign_customer_keys(key_map, extracts.read("customer_docs"), load_no=1)
    assign_customer_keys(key_map, extracts.read("customer_updates"), load_no=2)
    return key_map.read().drop(LOAD_ID)


def customer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which customers a new full export would add, remove or change, before it overwrites the collection."""
    extracts = Extracts(spark, data_dir)
    exports = select_files(extracts.read_files("batch_files"), ".json", "customers")
    return diff_customer_snapshot(extracts.read("customer_docs"), exports)
