"""Data quality checks: key audits before a load, order validation during it, and catalog checks after it."""

import logging
from collections.abc import Mapping
from functools import partial, reduce
from typing import Literal, NamedTuple, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import quote, quoted
from starloom.functions.values import AMOUNT_TOLERANCE, all_of, any_of, holds, is_finite
from starloom.operators.keys import find_key_violations, unfit_keys
from starloom.plans.dimensions import (
    DIM_ADDRESS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    Dimensions,
    with_address_key,
)
from starloom.schemas import RECORD_KEY
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.storage.folders import materialize
from starloom.storage.inventory import inventory
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

VALID_LINES = TableSpec("valid_order_lines", "Order records that break no rule")

OnFindings = Literal["warn", "stop"]

# Maps each source to its unique key column and the column shown in its preview.
_PREVIEW_COLUMNS = {
    "products": ("product_id", "product_number"),
    "calendar_days": ("calendar_date", "week_day_name"),
    "customer_docs": ("doc_id", "last_name"),
    "cell_scores": ("row_index", "s6"),
    "cell_measures": ("row_index", "diag"),
}


class KeyedSource(NamedTuple):
    """A source expected to be unique on ``key``. All other columns are compared when classifying duplicates."""

    rows: DataFrame
    key: str


class KeyAuditError(ValueError):
    """Raised when a dimension has null or duplicate keys and ``on_findings`` is 'stop'."""


def audit_keys(
    sources: Mapping[str, KeyedSource], on_findings: OnFindings = "warn"
) -> DataFrame:
    """Return null and duplicate keys in ``sources`` by ``table_name``, warning or raising per ``on_findings``."""
    if on_findings not in get_args(OnFindings):
        raise ValueError(f"on_findings must be 'warn' or 'stop', not {on_findings!r}")

    def audit_source(name: str, df: DataFrame, key: str) -> DataFrame:
        invalid_keys = materialize(unfit_keys(df, key), "unfit_keys")
        if count := invalid_keys.count():
            message = f"{name} has {count} missing or repeated values of {key}"
            if on_findings == "stop":
                raise KeyAuditError(message)
            logger.warning(message)
        return find_key_violations(df, key, invalid_keys).select(
            F.lit(name).alias("table_name"), "*"
        )

    spark = next(iter(sources.values())).rows.sparkSession
    audits = run_concurrently(
        spark,
        *(partial(audit_source, name, *source) for name, source in sources.items()),
    )
    return reduce(DataFrame.union, audits)


def audit_dimensions(dimensions: Dimensions, on_findings: OnFindings) -> DataFrame:
    """Run ``audit_keys`` on the dimension join keys used by the silver layer."""
    sources = {
        DIM_CUSTOMER.name: KeyedSource(dimensions.customers, "customer_id"),
        DIM_ADDRESS.name: KeyedSource(
            dimensions.addresses.drop("address_id"), "address_key"
        ),
        DIM_PRODUCT.name: KeyedSource(dimensions.products, "product_id"),
    }
    return audit_keys(sources, on_findings)


def order_rules() -> dict[str, Column]:
    """Return each rule's violation condition. Comparisons with null or non-finite inputs are not violations."""

    def exceeds_tolerance(
        amount_col: str, expected: Column, *double_cols: str
    ) -> Column:
        return (F.abs(F.col(amount_col) - expected) > AMOUNT_TOLERANCE) & all_of(
            map(is_finite, double_cols)
        )

    expected_line_total = (
        F.col("order_qty") * F.col("unit_price") * (1 - F.col("unit_price_discount"))
    )
    expected_total_due = F.col("sub_total") + F.col("tax_amt") + F.col("freight")
    return {
        "missing_key": F.isnull("sales_order_id") | F.isnull("sales_order_detail_id"),
        "quantity": F.col("order_qty") <= 0,
        "line_total": exceeds_tolerance(
            "line_total", expected_line_total, "unit_price", "unit_price_discount"
        ),
        "total_due": exceeds_tolerance(
            "total_due",
            expected_total_due,
            "total_due",
            "sub_total",
            "tax_amt",
            "freight",
        ),
        "ship_before_order": F.col("ship_date") < F.col("order_date"),
    }


def validate_lines(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Write valid order records to ``VALID_LINES`` and quarantine the rest with their ``broken_rules``.

    Returns the quarantined records.
    """
    rules = order_rules()
    is_invalid = holds(any_of(rules.values()))
    broken_rules = F.array_compact(
        F.array(*(F.when(is_violated, rule) for rule, is_violated in rules.items()))
    )
    _, quarantined = run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace(VALID_LINES, lines.where(~is_invalid)),
        lambda: warehouse.replace(
            VALID_LINES.quarantine,
            lines.where(is_invalid).withColumn("broken_rules", broken_rules),
        ),
    )
    return quarantined


def preview(df: DataFrame, key: str, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows ordered by ``key``, with their ``position``, as a deterministic ``LIMIT``."""
    first_rows = df.orderBy(quote(key)).limit(num_rows)
    keyed_row = F.struct(
        F.col(quote(key)).alias("key"), F.struct(*quoted(df.columns)).alias("row")
    )
    collected = first_rows.agg(F.sort_array(F.collect_list(keyed_row)).alias("shown"))
    return collected.select(F.posexplode("shown.row")).select(
        (F.col("pos") + 1).alias("position"), "col.*"
    )


def dimension_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit every source with an ID for null and duplicate keys that would drop facts or cause join fan-out.

    A duplicate key is reported as 'copies' if its rows are identical and as a 'conflict' otherwise.
    """
    read = Extracts(spark, data_dir).read
    sources = {
        "customer_docs": KeyedSource(
            read("customer_docs").drop("doc_id"), "customer_id"
        ),
        "addresses": KeyedSource(
            with_address_key(read("addresses")).drop("address_id"), "address_key"
        ),
        "products": KeyedSource(read("products"), "product_id"),
        "cell_scores": KeyedSource(read("cell_scores").drop("row_index"), "sample_id"),
        "cell_measures": KeyedSource(
            read("cell_measures").drop("row_index"), "sample_id"
        ),
    }
    return audit_keys(sources, on_findings="warn")


def order_lines_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check order records for null keys, invalid values and amounts that don't reconcile.

    Valid and invalid records are written to separate tables. Returns one row per record and violated rule.
    """
    quarantined = validate_lines(
        Warehouse.scratch(spark, "validation"),
        Extracts(spark, data_dir).read("order_lines"),
    )
    return quarantined.select(
        *RECORD_KEY, F.explode("broken_rules").alias("rule"), "sales_order_detail_id"
    ).distinct()


def dimension_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows by key from each keyed source, as a deterministic post-load spot check."""
    extracts = Extracts(spark, data_dir)
    previews = (
        preview(extracts.read(name).select(key, display_col), key).select(
            F.lit(name).alias("table_name"),
            "position",
            F.col(key).cast("string").alias("row_key"),
            F.col(display_col).alias("shown_value"),
        )
        for name, (key, display_col) in _PREVIEW_COLUMNS.items()
    )
    return reduce(DataFrame.union, previews)


def catalog_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order extracts into a fresh warehouse and verify the load using the catalog.

    Returns each table's row count and its columns with their positions and data types.
    """
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "inventory")
    source_by_table = {
        DIM_CUSTOMER: "customer_docs",
        DIM_ADDRESS: "addresses",
        DIM_PRODUCT: "products",
        DIM_DATE: "calendar_days",
        TableSpec(
            "orders_bronze", "Order records as they were delivered"
        ): "order_lines",
    }
    run_concurrently(
        spark,
        *(
            partial(warehouse.replace, table, extracts.read(name))
            for table, name in source_by_table.items()
        ),
    )
    return inventory(warehouse).drop("comment", "location")
