"""Approximate aggregations using fixed-size sketches, for queries whose exact result needs a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.values import is_finite
from starloom.plans.facts import get_current_orders
from starloom.plans.lookups import with_category
from starloom.schemas import ID_KEYS
from starloom.sources.extracts import Extracts
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

CUSTOMER_SKETCHES = TableSpec(
    "customer_sketches", "A HyperLogLog of the customers per category and month"
)

# 2^14 registers give a standard error of about 0.8%.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def monthly_customer_sketches(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the record count and a mergeable HyperLogLog sketch of customers per category and order month."""
    return (
        with_category(lines.dropna(subset=["customer_id", "order_date"]), products)
        .groupBy(
            "category",
            F.year("order_date").alias("order_year"),
            F.month("order_date").alias("order_month"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.hll_sketch_agg("customer_id", HLL_BITS).alias("sketch"),
        )
    )


def distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct ``customers`` per category for each month, each year and all time."""
    month = F.format_string("%04d-%02d", "order_year", "order_month")
    year = F.format_string("%04d", "order_year")
    return (
        sketches.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy("category", "period")
        .agg(
            F.sum("record_count").alias("record_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("customers"),
        )
    )


def order_value_quantiles(
    lines: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the current orders' ``total_due`` per order year and sales channel."""
    quantiles = F.percentile_approx(
        "total_due", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return (
        get_current_orders(lines, "order_date", "online_order_flag", "total_due")
        .where(F.isnotnull("order_date") & is_finite("total_due"))
        .groupBy(F.year("order_date").alias("order_year"), "online_order_flag")
        .agg(
            F.count("*").alias("order_count"),
            F.map_from_arrays(F.lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("percent", "total_due"))
        .select(
            "order_year", "online_order_flag", "percent", "order_count", "total_due"
        )
    )


def find_hot_keys(
    df: DataFrame, columns: Sequence[str], min_fraction: float = 0.01
) -> DataFrame:
    """Return the values of ``columns`` that appear in at least ``min_fraction`` of all rows, with their counts.

    A frequent-items pass produces a bounded list of candidates with no false negatives. A second
    pass counts the candidates and groups all other values under null, so neither pass shuffles more
    than a few rows per task.
    """
    candidates = df.freqItems(list(columns), min_fraction / 2).first()
    candidate_columns = (
        F.when(F.col(name).isin(values), F.col(name)).alias(name)
        for name, values in zip(columns, candidates)
    )
    return (
        df.select(*candidate_columns)
        .unpivot([], list(columns), "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(F.count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy("key_column"))
        )
        .where(
            F.isnotnull("key_value")
            & (F.col("estimated_rows") / F.col("total_rows") >= min_fraction)
        )
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct ordering customers per category for months, years and all time.

    One small sketch is stored per category and month. Longer periods are computed by merging those
    sketches, without rescanning the orders.
    """
    extracts = Extracts(spark, data_dir)
    sketches = monthly_customer_sketches(
        extracts.read("order_lines"), extracts.read("products")
    )
    return distinct_customers(
        Warehouse.scratch(spark, "sketches").replace(CUSTOMER_SKETCHES, sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per year and sales channel."""
    return order_value_quantiles(Extracts(spark, data_dir).read("order_lines"))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the customer, product and address keys that appear in at least 1% of order lines and would skew joins."""
    return find_hot_keys(Extracts(spark, data_dir).read("order_lines"), ID_KEYS)
