"""The four dimensions of the order warehouse, loaded from different source types.

Customers come from JSON exports via a document collection, addresses from CSV exports, and
products and dates from a relational database.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.values import digits_as_key, holds, squeezed
from starloom.operators.latest import earliest
from starloom.operators.skew import prepare_for_skew_join
from starloom.plans.csv_loads import load_csv
from starloom.plans.documents import read_collection, replace_collections
from starloom.schemas import (
    ADDRESS_TEXTS,
    CUSTOMER_DETAILS,
    CUSTOMER_FIELDS,
    DATE_KEYS,
    EXTRACTS,
)
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.sources.files import select_files
from starloom.sources.relational import Database, source_database
from starloom.storage.folders import materialize, make_unique_name
from starloom.storage.table import Table, TableSpec
from starloom.storage.warehouse import Warehouse

DIM_CUSTOMER = TableSpec("dim_customer", "Customer dimension")
DIM_ADDRESS = TableSpec(
    "dim_address", "Address dimension, in the ship-to and bill-to roles"
)
DIM_PRODUCT = TableSpec("dim_product", "Product dimension")
DIM_DATE = TableSpec("dim_date", "Date dimension, in the order, due and ship roles")
DIMENSION_TABLES = (DIM_CUSTOMER, DIM_ADDRESS, DIM_PRODUCT, DIM_DATE)

# Flags an inferred member: a placeholder row for a late-arriving customer.
PLACEHOLDER_COLUMN = "is_placeholder"


class Dimensions(NamedTuple):
    """The dimensions joined to order lines. Product ids and calendar dates are unique; other keys may repeat."""

    customers: DataFrame
    addresses: DataFrame
    products: DataFrame
    calendar: DataFrame

    @classmethod
    def from_extracts(cls, extracts: Extracts) -> Self:
        """Read the dimensions directly from their extracts."""
        return cls(
            extracts.read("customer_docs"),
            with_address_key(extracts.read("addresses")),
            extracts.read("products"),
            extracts.read("calendar_days"),
        )

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Self:
        """Read the current dimension tables from the warehouse."""
        return cls(*map(warehouse.read, DIMENSION_TABLES))


def with_address_key(addresses: DataFrame) -> DataFrame:
    """Prepend the numeric join key used by orders to the address columns. It is null for non-numeric ids."""
    return addresses.select(
        digits_as_key("address_id").alias("address_key"), *EXTRACTS["addresses"]
    )


def load_dimensions(
    warehouse: Warehouse,
    exports: DataFrame,
    database: Database,
    product_source: str = "products",
    calendar_source: str = "calendar_days",
) -> None:
    """Load all four dimensions concurrently, then verify that they exist in the catalog."""
    run_concurrently(
        warehouse.spark,
        lambda: load_customers(warehouse, exports),
        lambda: load_addresses(warehouse, exports),
        lambda: copy_dimension(warehouse.table(DIM_PRODUCT), database, product_source),
        lambda: copy_dimension(warehouse.table(DIM_DATE), database, calendar_source),
    )
    warehouse.require(*DIMENSION_TABLES)


def load_customers(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Overwrite the customer collection from its JSON exports, then rebuild the dimension from it."""
    replace_collections(warehouse, select_files(exports, ".json", "customers"))
    customers = read_collection(warehouse, "customers", CUSTOMER_FIELDS).select(
        "customer_id",
        *CUSTOMER_DETAILS,
        "phones",
        F.col("address.City").alias("city"),
        F.col("address.StateProvince").alias("state_province"),
        F.col("address.PostalCode").alias("postal_code"),
        "modified_date",
    )
    return warehouse.replace(DIM_CUSTOMER, customers)


def load_addresses(warehouse: Warehouse, exports: DataFrame) -> DataFrame:
    """Overwrite the address dimension from its CSV exports. The join key is cast once here, not in each join."""
    files = select_files(exports, ".csv", "addresses")
    return load_csv(
        warehouse, DIM_ADDRESS, files, EXTRACTS["addresses"], shape=with_address_key
    )


def copy_dimension(table: Table, database: Database, source: str) -> None:
    """Create ``table`` from a view over a relational ``source``, unless it already exists."""
    view = make_unique_name("source")
    database.create_view(view, source)
    try:
        table.create_from_view(view)
    finally:
        table.spark.catalog.dropTempView(view)


def extend_calendar(calendar: Table, lines: DataFrame) -> DataFrame:
    """Append and return the missing calendar days for every year referenced by ``lines``."""
    years = lines.select(
        F.explode(F.array(*map(F.year, DATE_KEYS))).alias("year")
    ).distinct()
    year_dates = F.sequence(
        F.make_date("year", F.lit(1), F.lit(1)),
        F.make_date("year", F.lit(12), F.lit(31)),
    )
    days = years.select(F.explode(year_dates).alias("calendar_date"))
    missing_days = days.join(calendar.read(), "calendar_date", "left_anti").select(
        "calendar_date",
        F.date_format("calendar_date", "MMMM").alias("month_name"),
        F.date_format("calendar_date", "EEEE").alias("week_day_name"),
        F.day("calendar_date").alias("day_of_month"),
        F.year("calendar_date").alias("calendar_year"),
    )
    added_days = materialize(missing_days, "added_days")
    calendar.append(added_days)
    return added_days


def add_late_customers(customers: Table, updates: DataFrame) -> DataFrame:
    """Insert and return late-arriving customers found only in ``updates``, using each one's first update.

    Matching placeholder rows are replaced. The dimension's other columns are left null.
    """
    stored = customers.read()
    is_placeholder = (
        holds(F.col(PLACEHOLDER_COLUMN))
        if PLACEHOLDER_COLUMN in stored.columns
        else F.lit(False)
    )
    first_updates = earliest(
        updates.dropna(subset="customer_id"), ["customer_id"], ["update_id"]
    )
    existing = stored.where(~is_placeholder)
    placeholders = stored.where(is_placeholder)
    new_customers = _find_new_customers(existing, first_updates)
    if placeholders.join(new_customers, "customer_id", "left_semi").isEmpty():
        customers.append(new_customers.to(stored.schema))
    else:
        unresolved_placeholders = placeholders.join(
            new_customers, "customer_id", "left_anti"
        )
        customers.rewrite(
            existing.unionByName(unresolved_placeholders).unionByName(
                new_customers.to(stored.schema)
            )
        )
    return new_customers


def add_inferred_customers(customers: Table, lines: DataFrame) -> DataFrame:
    """Append a placeholder (inferred member) for each customer found only in order ``lines``.

    Returns these customers with their account number, first arrival time and record count.
    """
    order_customers = (
        lines.dropna(subset="customer_id")
        .groupBy("customer_id")
        .agg(
            F.min("account_number").alias("account_number"),
            F.min("arrived_at").alias("first_seen"),
            F.count("*").alias("record_count"),
        )
    )
    if PLACEHOLDER_COLUMN not in customers.read().columns:
        customers.alter(f"ADD COLUMNS ({PLACEHOLDER_COLUMN} boolean)")
    stored = customers.read()
    new_customers = _find_new_customers(stored, order_customers)
    customers.append(
        new_customers.withColumn(PLACEHOLDER_COLUMN, F.lit(True)).to(stored.schema)
    )
    return new_customers


def _find_new_customers(existing: DataFrame, candidates: DataFrame) -> DataFrame:
    return materialize(
        candidates.join(
            existing.select("customer_id").distinct(), "customer_id", "left_anti"
        ),
        "admitted",
    )


def canonical_address_keys(addresses: DataFrame) -> DataFrame:
    """Map each ``address_key`` to the minimum key with the same address after normalising case and whitespace."""
    # Normalised values contain no newlines, so a newline is a safe delimiter.
    normalised_address = F.concat_ws("\n", *map(squeezed, ADDRESS_TEXTS))
    keyed_addresses = materialize(
        addresses.dropna(subset="address_key").select(
            "address_key", normalised_address.alias("place")
        ),
        "places",
    )
    duplicates = (
        keyed_addresses.where(~F.col("place").startswith("\n"))
        .groupBy("place")
        .agg(
            F.min("address_key").alias("least_key"),
            F.max("address_key").alias("greatest_key"),
        )
        .where(F.col("least_key") < F.col("greatest_key"))
    )
    return (
        keyed_addresses.join(
            prepare_for_skew_join(duplicates, "place"), "place", "left"
        )
        .groupBy("address_key")
        .agg(F.min(F.least("address_key", "least_key")).alias("canonical_key"))
    )


def customer_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON customer exports into their collection, then build the customer dimension from it.

    Each document becomes one row, with its address flattened and missing or invalid values set to null.
    A file that isn't one complete array of objects yields no documents and is recorded as unusable.
    """
    return load_customers(
        Warehouse.scratch(spark, "customers"),
        Extracts(spark, data_dir).read_files("batch_files"),
    )


def address_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the quoted CSV address exports into the address dimension, adding the join key used by orders.

    Text is stored as exported. Records without exactly six fields are quarantined with their file path.
    """
    return load_addresses(
        Warehouse.scratch(spark, "addresses"),
        Extracts(spark, data_dir).read_files("batch_files"),
    )


def product_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the product dimension from a view over its relational source.

    Returns the table after two loads. The second is a no-op because the table already exists.
    """
    return _load_and_reload(source_database(spark, data_dir), "products", DIM_PRODUCT)


def date_dimension_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the role-playing date dimension (order, due and ship dates) from its relational source.

    Returns the table after two loads. The second is a no-op because the table already exists.
    """
    return _load_and_reload(source_database(spark, data_dir), "calendar_days", DIM_DATE)


def _load_and_reload(database: Database, source: str, target: TableSpec) -> DataFrame:
    table = Warehouse.scratch(database.spark, source).table(target)
    for _ in range(2):
        copy_dimension(table, database, source)
    return table.read()


def date_dimension_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to every year referenced by orders, so that silver retains those lines.

    Returns the added days. Intervening years that no order references are not backfilled.
    """
    calendar = Warehouse.scratch(spark, "calendar").table(DIM_DATE)
    copy_dimension(calendar, source_database(spark, data_dir), "calendar_days")
    return extend_calendar(calendar, Extracts(spark, data_dir).read("order_lines"))


def customer_inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add an inferred member for each unknown customer referenced by orders, so that silver retains their lines.

    Returns one row per placeholder, with its account number and the number of records that reference it.
    """
    extracts = Extracts(spark, data_dir)
    customers = Warehouse.scratch(spark, "customers").table(DIM_CUSTOMER)
    customers.replace(extracts.read("customer_docs"))
    return add_inferred_customers(customers, extracts.read("order_lines"))


def address_canonical_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map duplicate addresses to their minimum id, matching after normalising case and whitespace.

    An address without a first line is excluded from matching and maps to itself.
    """
    return canonical_address_keys(
        with_address_key(Extracts(spark, data_dir).read("addresses"))
    )
