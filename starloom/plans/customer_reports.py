"""Gold customer reports: customer value, cohort retention and linked customer groups."""

from math import ceil

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.values import money_sum
from starloom.operators.components import connected_components
from starloom.operators.ordering import add_row_numbers
from starloom.operators.skew import prepare_for_skew_join
from starloom.plans.facts import get_current_lines, get_current_orders
from starloom.schemas import SHIPPED
from starloom.sources.extracts import Extracts
from starloom.storage.folders import materialize


def customer_value(lines: DataFrame, num_bands: int = 5) -> DataFrame:
    """Aggregate shipped orders and revenue per customer and assign a ``value_band`` from 1 to ``num_bands``.

    Bands are equal in size, except that revenue ties share a band. Thresholds are looked up by
    row number in revenue order, which avoids an unpartitioned window.
    """
    customers = (
        get_current_lines(
            lines, "status", "customer_id", "sales_order_id", "order_date", "line_total"
        )
        .where((F.col("status") == SHIPPED) & F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count_distinct("sales_order_id").alias("order_count"),
            F.to_date(F.min("order_date")).alias("first_order"),
            F.to_date(F.max("order_date")).alias("last_order"),
            money_sum("line_total").alias("revenue"),
        )
    )
    ranked = add_row_numbers(customers, ["revenue", "customer_id"], "place")
    customer_count = ranked.count()
    cutoff_ranks = [
        ceil(band * customer_count / num_bands) for band in range(1, num_bands)
    ]
    thresholds = dict(
        ranked.where(F.col("place").isin(cutoff_ranks))
        .select("place", "revenue")
        .collect()
    )
    exceeded_flags = (
        (F.col("revenue") > thresholds[rank]).cast("int")
        for rank in cutoff_ranks
        if rank in thresholds
    )
    return ranked.select(
        *customers.columns, sum(exceeded_flags, F.lit(1)).alias("value_band")
    )


def customer_cohorts(lines: DataFrame) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by first order month.

    Orders are pre-aggregated by customer and month, so each window partition has at most one row per month.
    """
    months_since = (
        12 * (F.year("month") - F.year("cohort_month"))
        + F.month("month")
        - F.month("cohort_month")
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        get_current_orders(lines, "customer_id", "order_date")
        .dropna()
        .groupBy(
            "customer_id", F.trunc(F.to_date("order_date"), "month").alias("month")
        )
        .count()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(
            F.count("*").alias("active_customers"), F.sum("count").alias("order_count")
        )
        .withColumn("retention", F.col("active_customers") / cohort_size)
    )


def customer_groups(lines: DataFrame) -> DataFrame:
    """Group customers into connected components based on shared ship-to and bill-to addresses.

    All customers at an address are linked to a single anchor customer, so the edge count grows
    linearly rather than quadratically for widely shared addresses.
    """
    address = F.explode(F.array("ship_to_address_id", "bill_to_address_id")).alias(
        "address_id"
    )
    customer_addresses = materialize(
        lines.where(F.isnotnull("customer_id"))
        .select("customer_id", address)
        .distinct(),
        "uses",
    )
    shared_addresses = (
        customer_addresses.groupBy("address_id")
        .agg(F.min("customer_id").alias("anchor"), F.count("*").alias("users"))
        .where(F.col("users") > 1)
    )
    edges = (
        customer_addresses.join(
            prepare_for_skew_join(shared_addresses, "address_id"), "address_id"
        )
        .select("customer_id", "anchor")
        .toDF("a", "b")
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("least"), F.count("*").alias("size")
    )
    linked_customers = members.join(
        prepare_for_skew_join(groups, "component"), "component"
    )
    return (
        customer_addresses.select("customer_id")
        .distinct()
        .join(linked_customers, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("least", "customer_id").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def gold_customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each customer's shipped orders and revenue, and assign customers to five value bands.

    Band 5 is the top revenue quintile.
    """
    return customer_value(Extracts(spark, data_dir).read("order_lines"))


def gold_customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly active customers for each cohort, defined by first order month.

    ``retention`` is the active fraction of the cohort, so it is always 1 in the first month.
    """
    return customer_cohorts(Extracts(spark, data_dir).read("order_lines"))


def linked_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into households and account networks by shared address.

    Links are transitive. The group id is the minimum customer id in the group, and a customer with
    no shared address forms a group of one.
    """
    return customer_groups(Extracts(spark, data_dir).read("order_lines"))
