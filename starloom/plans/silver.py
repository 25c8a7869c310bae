"""The silver fact table: order lines joined to seven dimension roles and denormalized into 50 columns.

All joins are inner joins. Lines with an unmatched customer, product, address or date are dropped,
including all unshipped lines, which have no ship date. Duplicate dimension keys cause fan-out.
``silver_repair`` reconciles both cases and recovers the dropped lines.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.values import year_month
from starloom.operators.star import (
    DimensionRole,
    count_wide_matches,
    denormalize,
    fan_out_factor,
)
from starloom.plans.dimensions import Dimensions
from starloom.schemas import ADDRESS_TEXTS
from starloom.session import run_concurrently
from starloom.storage.loads import Load, append_once, is_applied
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

SILVER = TableSpec(
    "fact_orders_silver",
    "Order lines with their dimensions, by order month",
    "order_period",
)
REJECTS = TableSpec(
    "silver_rejects", "Whole order lines that found no match in some dimension"
)


def _date_attributes(role: str) -> dict[str, str]:
    return {
        f"{role}_month": "month_name",
        f"{role}_day_name": "week_day_name",
        f"{role}_day": "day_of_month",
        f"{role}_year": "calendar_year",
    }


def _address_attributes(role: str) -> dict[str, str]:
    return {f"{role}_{column}": column for column in ADDRESS_TEXTS}


SILVER_COLUMNS = (
    *("sales_order_id", "revision_number"),
    *_date_attributes("order"),
    *_date_attributes("due"),
    *_date_attributes("ship"),
    *(
        "status",
        "online_order_flag",
        "sales_order_number",
        "purchase_order_number",
        "account_number",
    ),
    *("customer_id", "first_name", "last_name"),
    *("ship_to_address_id", *_address_attributes("ship_to")),
    *("bill_to_address_id", *_address_attributes("bill_to")),
    *("ship_method", "sub_total", "tax_amt", "freight", "total_due"),
    *("sales_order_detail_id", "order_qty", "product_id", "product_number"),
    *("unit_price", "unit_price_discount", "line_total", "rowguid", "modified_date"),
    *("receipt_time", "source_file"),
)


class OrderRoles(NamedTuple):
    """Dimension roles in join order. Joins that may shuffle come first, while rows are still narrow."""

    customer: DimensionRole
    ship_to: DimensionRole
    bill_to: DimensionRole
    product: DimensionRole
    order_date: DimensionRole
    due_date: DimensionRole
    ship_date: DimensionRole


def order_roles(dimensions: Dimensions) -> OrderRoles:
    """Build the roles that join an order line to the four dimensions."""

    def make_address_role(role: str) -> DimensionRole:
        return DimensionRole(
            role,
            F.col(f"{role}_address_id"),
            dimensions.addresses,
            "address_key",
            _address_attributes(role),
        )

    customer_attributes = {"first_name": "first_name", "last_name": "last_name"}
    product_attributes = {"product_number": "product_number"}
    return OrderRoles(
        DimensionRole(
            "customer",
            F.col("customer_id"),
            dimensions.customers,
            "customer_id",
            customer_attributes,
        ),
        make_address_role("ship_to"),
        make_address_role("bill_to"),
        DimensionRole(
            "product",
            F.col("product_id"),
            dimensions.products,
            "product_id",
            product_attributes,
            unique=True,
        ),
        *date_roles(dimensions.calendar),
    )


def date_roles(calendar: DataFrame) -> list[DimensionRole]:
    """Build the order, due and ship roles of the date dimension."""
    return [
        DimensionRole(
            f"{role}_date",
            F.to_date(f"{role}_date"),
            calendar,
            "calendar_date",
            _date_attributes(role),
            unique=True,
        )
        for role in ("order", "due", "ship")
    ]


def to_bronze(lines: DataFrame) -> DataFrame:
    """Convert parsed order lines to bronze rows by adding an ingestion timestamp."""
    return lines.withColumn("receipt_time", F.current_timestamp())


def to_silver(
    bronze: DataFrame, dimensions: Dimensions, by_month: bool = False
) -> DataFrame:
    """Denormalize bronze rows into ``SILVER_COLUMNS``, plus the source record number and the partition column.

    ``by_month`` repartitions for writing, producing few files per month while splitting large months across tasks.
    """
    bronze_with_period = bronze.withColumn(SILVER.partition, year_month("order_date"))
    joined = denormalize(
        bronze_with_period,
        order_roles(dimensions),
        gather_by=SILVER.partition if by_month else None,
    )
    return joined.select(*SILVER_COLUMNS, "record_no", SILVER.partition)


def rejected_lines(bronze: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the full bronze rows dropped by the silver joins, with their unmatched roles in ``failures``."""
    roles = order_roles(dimensions)
    return (
        count_wide_matches(bronze, roles)
        .where(fan_out_factor(roles) == 0)
        .select(*bronze.columns, failures(roles))
    )


def failures(roles: Sequence[DimensionRole]) -> Column:
    """List the ``dimension_role``, ``reason`` and ``key_value`` of each unmatched role. Use after ``count_matches``."""

    def describe_failure(role: DimensionRole) -> Column:
        details = F.struct(
            F.lit(role.name).alias("dimension_role"),
            F.when(role.fact_key.isNull(), "null_key")
            .otherwise("no_match")
            .alias("reason"),
            role.fact_key.cast("string").alias("key_value"),
        )
        return F.when(F.isnull(role.matches), details)

    return F.filter(F.array(*map(describe_failure, roles)), F.isnotnull).alias(
        "failures"
    )


def load_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    dimensions: Dimensions,
    load: Load,
    keep_rejects: bool = False,
) -> None:
    """Idempotently append a bronze load to silver, optionally writing unmatched lines to the rejects table."""

    def append_load(
        spec: TableSpec, transform: Callable[[DataFrame, Dimensions], DataFrame]
    ) -> None:
        # Building the DataFrame triggers eager key lookups, so skip it if the load was already applied.
        if not is_applied(table := warehouse.table(spec), load):
            append_once(table, transform(bronze, dimensions), load)

    jobs = [partial(append_load, SILVER, partial(to_silver, by_month=True))]
    if keep_rejects:
        jobs.append(partial(append_load, REJECTS, rejected_lines))
    run_concurrently(warehouse.spark, *jobs)


def silver_control_totals(silver: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Compute silver control totals: the row count and the sum of ``line_total`` per group."""
    return silver.groupBy(*group_keys).agg(
        F.count("*").alias("silver_rows"), F.sum("line_total").alias("line_total")
    )
