"""Build the order and order line fact tables from the latest records.

The feed contains every revision and redelivery of a line, and repeats the order header on each.
Reports therefore start by deduplicating to one row per line or per order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.values import MONEY, amounts_match, date_key, or_zero
from starloom.operators.latest import latest
from starloom.operators.star import DimensionRole, count_matches
from starloom.plans.dimensions import Dimensions
from starloom.plans.silver import order_roles
from starloom.schemas import FOREIGN_KEYS
from starloom.sources.extracts import Extracts
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

FACT_ORDER_LINES = TableSpec(
    "fact_order_lines", "One row per order line, with dimension keys"
)
FACT_ORDERS = TableSpec("fact_orders", "One row per order, checked against its lines")

# The current record for a line or an order is the one that sorts highest on these columns.
RECENCY_ORDER = ("revision_number", "modified_date", "source_file", "record_no")
UNKNOWN_MEMBER = -1


def get_current_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per ``sales_order_detail_id``, with ``columns`` from its current row."""
    return _get_latest_records(lines, "sales_order_detail_id", columns)


def get_current_orders(lines: DataFrame, *columns: str) -> DataFrame:
    """Return one row per ``sales_order_id``, with ``columns`` from its latest record."""
    return _get_latest_records(lines, "sales_order_id", columns)


def _get_latest_records(
    lines: DataFrame, key: str, columns: tuple[str, ...]
) -> DataFrame:
    projected = lines.where(F.isnotnull(key)).select(
        *dict.fromkeys([key, *RECENCY_ORDER, *columns])
    )
    return latest(projected, [key], RECENCY_ORDER).select(key, *columns)


def line_facts(lines: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build exactly one fact row per current line, setting unmatched dimension keys to ``UNKNOWN_MEMBER``."""
    roles = order_roles(dimensions)
    id_roles = (roles.customer, roles.product, roles.ship_to, roles.bill_to)
    date_roles = (roles.order_date, roles.due_date, roles.ship_date)
    measures = ("order_qty", "line_total")

    def resolve_dimension_key(role: DimensionRole, value: Column) -> Column:
        return (
            F.when(F.isnull(role.matches), UNKNOWN_MEMBER)
            .otherwise(value)
            .alias(f"{role.name}_key")
        )

    current_lines = get_current_lines(lines, "sales_order_id", *FOREIGN_KEYS, *measures)
    return count_matches(current_lines, roles).select(
        "sales_order_detail_id",
        "sales_order_id",
        *(resolve_dimension_key(role, role.fact_key) for role in id_roles),
        *(resolve_dimension_key(role, date_key(role.fact_key)) for role in date_roles),
        *measures,
    )


def order_facts(lines: DataFrame) -> DataFrame:
    """Build one fact row per current order, with its header amounts and the total of its current lines."""
    header_columns = (
        "revision_number",
        "customer_id",
        "order_date",
        "status",
        "sub_total",
        "tax_amt",
        "freight",
        "total_due",
    )
    totals = (
        get_current_lines(lines, "sales_order_id", "line_total")
        .groupBy("sales_order_id")
        .agg(F.count("*").alias("line_count"), F.sum("line_total").alias("lines_total"))
    )
    return (
        get_current_orders(lines, *header_columns)
        .join(totals, "sales_order_id", "left")
        .withColumns(
            {
                "line_count": or_zero("line_count"),
                "lines_total": or_zero("lines_total").cast(MONEY),
            }
        )
        .withColumn("balanced", amounts_match("lines_total", "sub_total"))
    )


def order_facts_lossless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a line-level star schema fact table that, unlike silver, never drops or duplicates a line.

    It contains each line's latest revision with seven dimension keys. Null or unmatched keys are set to -1.
    """
    extracts = Extracts(spark, data_dir)
    facts = line_facts(extracts.read("order_lines"), Dimensions.from_extracts(extracts))
    return Warehouse.scratch(spark, "line_facts").replace(FACT_ORDER_LINES, facts)


def order_header_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an order-level fact table, so header amounts repeated on every line are not double counted.

    An order is ``balanced`` if its current lines add up to its ``sub_total``, to the cent.
    """
    facts = order_facts(Extracts(spark, data_dir).read("order_lines"))
    return Warehouse.scratch(spark, "order_facts").replace(FACT_ORDERS, facts)
