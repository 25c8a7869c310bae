"""Build the gold aggregate of products ordered per customer and month.

Counts are based on silver rows, so they include every revision and duplicate of a line. A customer
with two name variants in the dimension gets two rows.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.star import count_matches, denormalize, fan_out_factor
from starloom.plans.dimensions import Dimensions
from starloom.plans.silver import order_roles
from starloom.sources.extracts import Extracts, split_by_arrival
from starloom.storage.buckets import BUCKET, IdRangeBuckets, make_period_id
from starloom.storage.loads import Load, is_applied, merge
from starloom.storage.table import Table, TableSpec
from starloom.storage.warehouse import Warehouse

GOLD_BY_MONTH = TableSpec(
    "gold_product_count", "Products ordered per customer and month name", BUCKET
)
GOLD_BY_YEAR_AND_MONTH = TableSpec(
    "gold_monthly_product_count", "Products ordered per customer and month", BUCKET
)

CUSTOMER_GROUP_COLUMNS = ("customer_id", "last_name", "first_name")
BY_MONTH = ("order_month",)
BY_YEAR_AND_MONTH = ("order_year", "order_month")


def count_products_from_silver(
    silver: DataFrame, period: Sequence[str] = BY_MONTH
) -> DataFrame:
    """Aggregate silver rows into a ``product_count`` per customer and ``period``."""
    return silver.groupBy(*CUSTOMER_GROUP_COLUMNS, *period).agg(
        F.count("product_id").alias("product_count")
    )


def count_products_from_lines(
    lines: DataFrame, dimensions: Dimensions, period: Sequence[str] = BY_MONTH
) -> DataFrame:
    """Compute the same counts as ``count_products_from_silver`` from ``lines``, without building silver rows.

    Lines are pre-aggregated before joining the growing dimensions, which reduces a skewed customer key
    to a few rows. Duplicate dimension keys multiply the counts instead of fanning out rows.
    """
    roles = order_roles(dimensions)
    address_roles = (roles.ship_to, roles.bill_to)
    enriched = denormalize(
        lines, [roles.order_date, roles.due_date, roles.ship_date, roles.product]
    )
    address_pair_counts = enriched.groupBy(
        "customer_id", *period, *(role.fact_key for role in address_roles)
    ).count()
    customer_counts = (
        count_matches(address_pair_counts, address_roles, "inner")
        .groupBy("customer_id", *period)
        .agg(F.sum(F.col("count") * fan_out_factor(address_roles)).alias("lines"))
    )
    name_variants = dimensions.customers.groupBy(*CUSTOMER_GROUP_COLUMNS).agg(
        F.count("*").alias("documents")
    )
    product_count = F.col("lines") * F.col("documents")
    return customer_counts.join(name_variants, "customer_id").select(
        *CUSTOMER_GROUP_COLUMNS, *period, product_count.alias("product_count")
    )


def sort_by_count_desc(counts: DataFrame) -> DataFrame:
    """Sort by count descending. Most counts are tied, so ``customer_id`` is added to avoid skewed sort partitions."""
    return counts.orderBy(F.desc("product_count"), "customer_id")


def refresh_counts(
    gold: Table,
    lines: DataFrame,
    dimensions: Dimensions,
    load: Load,
    period: Sequence[str],
) -> None:
    """Merge a load of new lines into gold exactly once, rewriting only the affected period and customer ranges."""

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*CUSTOMER_GROUP_COLUMNS, *period).agg(
            F.sum("product_count").alias("product_count")
        )

    if not is_applied(gold, load):
        buckets = IdRangeBuckets(make_period_id(period, "customer_id"))
        merge(
            gold,
            count_products_from_lines(lines, dimensions, period),
            buckets,
            sum_counts,
            load.as_note(),
        )


def gold_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the products ordered per customer and month name, highest count first.

    This is the order warehouse's final report. Counts for the same month are combined across years.
    """
    extracts = Extracts(spark, data_dir)
    return sort_by_count_desc(
        count_products_from_lines(
            extracts.read("order_lines"), Dimensions.from_extracts(extracts)
        )
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the product counts per customer, year and month using only new lines.

    The feed is split into one load per arrival year, and the last load is replayed. Late-arriving lines
    increase the counts for earlier months. The replayed load is detected and skipped.
    """
    extracts = Extracts(spark, data_dir)
    dimensions = Dimensions.from_extracts(extracts)
    gold = Warehouse.scratch(spark, "gold").table(GOLD_BY_YEAR_AND_MONTH)
    batches = split_by_arrival(
        extracts.read("order_lines"), datetime(2023, 1, 1), datetime(2024, 1, 1)
    )
    for batch_id in (0, 1, 2, 2):
        refresh_counts(
            gold,
            batches[batch_id],
            dimensions,
            Load("order_lines", batch_id),
            BY_YEAR_AND_MONTH,
        )
    return gold.read().drop(BUCKET)
