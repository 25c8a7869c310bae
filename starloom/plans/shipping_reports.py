"""Gold shipping reports on role-playing dimensions: bill-to and ship-to addresses, and order, due and ship dates."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.values import holds, normalize_code, or_zero
from starloom.operators.star import denormalize
from starloom.plans.dimensions import with_address_key
from starloom.plans.facts import get_current_orders
from starloom.plans.lookups import with_calendar_span, with_state
from starloom.plans.silver import date_roles
from starloom.schemas import CANCELLED, DATE_KEYS, REJECTED, SHIPPED
from starloom.sources.extracts import Extracts


def shipped_late() -> Column:
    """Return whether an order shipped after its due date, ignoring time of day; null if either date is null."""
    return F.to_date("ship_date") > F.to_date("due_date")


def bill_to_ship_flows(lines: DataFrame, addresses: DataFrame) -> DataFrame:
    """Aggregate shipped order counts, value and freight by billing state and shipping state."""
    orders = get_current_orders(
        lines,
        "status",
        "bill_to_address_id",
        "ship_to_address_id",
        "total_due",
        "freight",
    )
    shipped_orders = with_state(
        orders.where(F.col("status") == SHIPPED),
        addresses,
        "bill_to_address_id",
        "bill_state",
    )
    return (
        with_state(shipped_orders, addresses, "ship_to_address_id", "ship_state")
        .groupBy("bill_state", "ship_state")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(
                F.col("bill_to_address_id") != F.col("ship_to_address_id")
            ).alias("other_address_orders"),
            or_zero(F.sum("total_due")).alias("total_due"),
            or_zero(F.sum("freight")).alias("freight"),
        )
    )


def shipping_timeliness(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute days to ship and late order counts by shipping method, order year and weekday.

    The exact 90th percentile is derived from a histogram of days to ship, which has low cardinality.
    """
    group_keys = ("ship_method", "order_year", "order_day_name")
    group_window = Window.partitionBy(*group_keys)
    cumulative_orders, total_orders = (
        F.sum("orders").over(window)
        for window in (group_window.orderBy("days"), group_window)
    )
    return (
        denormalize(
            get_current_orders(lines, "ship_method", *DATE_KEYS), date_roles(calendar)
        )
        .withColumn("ship_method", normalize_code("ship_method"))
        .groupBy(
            *group_keys,
            F.datediff(F.to_date("ship_date"), F.to_date("order_date")).alias("days"),
        )
        .agg(F.count("*").alias("orders"), F.count_if(shipped_late()).alias("late"))
        .withColumn("covers_nine_tenths", 10 * cumulative_orders >= 9 * total_orders)
        .groupBy(*group_keys)
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("late").alias("late_orders"),
            (F.sum(F.col("days") * F.col("orders")) / F.sum("orders")).alias(
                "mean_days"
            ),
            F.min(F.when(F.col("covers_nine_tenths"), F.col("days"))).alias("p90_days"),
        )
    )


def open_order_backlog(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count open (not yet shipped) and overdue orders for each calendar day.

    Daily deltas are carried forward to 1 January of each later year as an opening balance, so the
    running totals can be partitioned by year.
    """
    affected_years = F.sequence(
        F.year(F.greatest("day", "span.first")), F.year("span.last")
    )
    deltas = (
        with_calendar_span(_backlog_changes(lines), calendar)
        .where(F.col("day") <= F.col("span.last"))
        .withColumn("year", F.explode(affected_years))
        .select(
            F.greatest("day", F.make_date("year", F.lit(1), F.lit(1))).alias(
                "calendar_date"
            ),
            "open",
            "overdue",
        )
    )
    ytd_window = Window.partitionBy(F.year("calendar_date")).orderBy("calendar_date")
    return (
        deltas.unionByName(
            calendar.select("calendar_date", F.lit(True).alias("listed")),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                f"{metric}_orders": or_zero(F.sum(metric).over(ytd_window))
                for metric in ("open", "overdue")
            }
        )
        .where("listed")
        .select("calendar_date", "open_orders", "overdue_orders")
    )


def _backlog_changes(lines: DataFrame) -> DataFrame:
    """Compute the net change in the ``open`` and ``overdue`` order counts for each ``day``.

    An order emits at most three deltas, however long it stays open: when it opens, becomes overdue and ships.
    """
    order_date, due_date, ship_date = map(F.to_date, DATE_KEYS)
    overdue_date = F.greatest(order_date, F.date_add(due_date, 1))
    ever_overdue = (due_date.isNotNull() & ~holds(ship_date <= overdue_date)).cast(
        "int"
    )

    def make_delta(day: Column, open_delta: int, overdue_delta: int) -> Column:
        return F.struct(
            day.alias("day"),
            F.lit(open_delta).alias("open"),
            (ever_overdue * overdue_delta).alias("overdue"),
        )

    return (
        get_current_orders(lines, "status", *DATE_KEYS)
        .where(
            order_date.isNotNull()
            & ~holds(F.col("status").isin(REJECTED, CANCELLED))
            & ~holds(ship_date <= order_date)
        )
        .select(
            F.inline(
                F.array(
                    make_delta(order_date, 1, 0),
                    make_delta(overdue_date, 0, 1),
                    make_delta(ship_date, -1, -1),
                )
            )
        )
        .groupBy("day")
        .agg(F.sum("open").alias("open"), F.sum("overdue").alias("overdue"))
    )


def gold_bill_to_ship_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipped order counts, value and freight for each pair of billing and shipping states."""
    extracts = Extracts(spark, data_dir)
    return bill_to_ship_flows(
        extracts.read("order_lines"), with_address_key(extracts.read("addresses"))
    )


def gold_shipping_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days to ship and late order counts by shipping method, order year and weekday.

    Days to ship are reported as a mean and an exact 90th percentile.
    """
    extracts = Extracts(spark, data_dir)
    return shipping_timeliness(
        extracts.read("order_lines"), extracts.read("calendar_days")
    )


def gold_open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of open and overdue orders for each calendar day.

    This cannot be derived from silver, whose inner join on ship date drops unshipped lines. Rejected
    and cancelled orders are excluded.
    """
    extracts = Extracts(spark, data_dir)
    return open_order_backlog(
        extracts.read("order_lines"), extracts.read("calendar_days")
    )
