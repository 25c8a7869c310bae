"""Gold sales reports: category rollups, top products by state, daily trends and product pairs."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.values import MONEY, money_sum, or_zero
from starloom.operators.pairs import find_frequent_pairs
from starloom.plans.dimensions import with_address_key
from starloom.plans.facts import get_current_lines
from starloom.plans.lookups import with_calendar_span, with_category, with_state
from starloom.schemas import SHIPPED
from starloom.sources.extracts import Extracts


def get_shipped_lines(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the current shipped order lines with their product, order date, total and ``extra_columns``."""
    current_lines = get_current_lines(
        lines, "status", "order_date", "product_id", "line_total", *extra_columns
    )
    return current_lines.where((F.col("status") == SHIPPED) & F.isnotnull("order_date"))


def sales_rollup(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Roll up shipped sales from category, year and month (level 3) to the grand total (level 0).

    An order can span categories, so distinct order counts are not additive. Order IDs are instead
    stored in bitmaps, one per bucket of 64 consecutive IDs. Bitmaps merge exactly, so the order lines
    are aggregated once rather than once per level.
    """
    levels = ("category", "order_year", "order_month")
    bitmap_bucket = F.shiftright("sales_order_id", 6)
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.pmod("sales_order_id", F.lit(64)).cast("int"),
    )
    sum_exprs = (
        F.sum("line_count").alias("line_count"),
        or_zero(F.sum("units")).alias("units"),
        money_sum("revenue").alias("revenue"),
    )
    sales = with_category(
        get_shipped_lines(lines, "sales_order_id", "order_qty"), products
    )
    monthly_sales = (
        sales.withColumns(
            {"order_year": F.year("order_date"), "order_month": F.month("order_date")}
        )
        .groupBy(*levels, bitmap_bucket.alias("word"))
        .agg(
            F.count("*").alias("line_count"),
            F.sum("order_qty").alias("units"),
            F.sum("line_total").alias("revenue"),
            F.bit_or(bit_mask).alias("orders"),
        )
    )
    detail_level = len(levels) - F.bit_count(F.grouping_id())
    return (
        monthly_sales.groupingSets(
            [[*levels[:depth], "word"] for depth in range(len(levels) + 1)],
            *levels,
            "word"
        )
        .agg(
            detail_level.alias("detail_level"),
            *sum_exprs,
            F.bit_or("orders").alias("orders")
        )
        .groupBy("detail_level", *levels)
        .agg(*sum_exprs, or_zero(F.sum(F.bit_count("orders"))).alias("order_count"))
        .select(
            "detail_level", *levels, "line_count", "order_count", "units", "revenue"
        )
    )


def top_products_by_state(
    lines: DataFrame, addresses: DataFrame, products: DataFrame, top: int = 5
) -> DataFrame:
    """Return the ``top`` products by shipped revenue for each ship-to state and order year."""
    sales = with_state(
        get_shipped_lines(lines, "ship_to_address_id"),
        addresses,
        "ship_to_address_id",
        "ship_state",
    )
    rank_window = Window.partitionBy("ship_state", "order_year").orderBy(
        F.desc("revenue"), "product_id"
    )
    return (
        sales.groupBy(
            "ship_state", F.year("order_date").alias("order_year"), "product_id"
        )
        .agg(money_sum("line_total").alias("revenue"))
        .join(products, "product_id")
        .withColumn("position", F.row_number().over(rank_window))
        .where(F.col("position") <= top)
        .select(
            "ship_state",
            "order_year",
            "position",
            "product_id",
            "product_number",
            "revenue",
        )
    )


def daily_sales_trend(
    lines: DataFrame, products: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute shipped revenue per category and calendar day, with rolling 28-day and year-to-date totals.

    Sales are pre-aggregated by day, so window partition size is bounded by the calendar's date range.
    """
    calendar_dates = calendar.select(F.col("calendar_date").alias("listed"))
    daily_sales = (
        with_category(get_shipped_lines(lines), products)
        .groupBy("category", F.to_date("order_date").alias("sales_date"))
        .agg(money_sum("line_total").alias("sold"))
        .join(calendar_dates, F.col("sales_date") == F.col("listed"), "left_semi")
    )
    rolling_28_day_window = (
        Window.partitionBy("category")
        .orderBy(F.unix_date("calendar_date"))
        .rangeBetween(-27, 0)
    )
    ytd_window = Window.partitionBy("category", F.year("calendar_date")).orderBy(
        "calendar_date"
    )
    return (
        _fill_missing_dates(daily_sales, calendar)
        .withColumn(
            "revenue_28_days", F.sum("revenue").over(rolling_28_day_window).cast(MONEY)
        )
        .withColumn(
            "revenue_year_to_date", F.sum("revenue").over(ytd_window).cast(MONEY)
        )
        .join(calendar_dates, F.col("calendar_date") == F.col("listed"), "left_semi")
    )


def _fill_missing_dates(daily_sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return ``revenue`` per category for every date in the calendar's range, filling gaps with zero.

    Each sales date is exploded to cover the missing dates after it, and the first also covers those
    before it. This avoids a cross join between the categories and the calendar.
    """
    date_window = Window.partitionBy("category").orderBy("sales_date")
    start_date = F.when(
        F.row_number().over(date_window) == 1, F.col("span.first")
    ).otherwise(F.col("sales_date"))
    end_date = F.coalesce(
        F.date_sub(F.lead("sales_date").over(date_window), 1), "span.last"
    )
    revenue = F.when(
        F.col("calendar_date") == F.col("sales_date"), F.col("sold")
    ).otherwise(0)
    return (
        with_calendar_span(daily_sales, calendar)
        .withColumns({"start": start_date, "end": end_date})
        .withColumn("calendar_date", F.explode(F.sequence("start", "end")))
        .select("category", "calendar_date", revenue.cast(MONEY).alias("revenue"))
    )


def product_pairs(lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    order_products = lines.select("sales_order_id", "product_id").dropna()
    pairs = find_frequent_pairs(
        order_products, "sales_order_id", "product_id", min_orders
    )
    return pairs.toDF("product_a", "product_b", "order_count", "lift")


def gold_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipped sales by category, year and month, with subtotals and a grand total.

    ``detail_level`` is the number of columns a row is grouped by; the rolled-up columns are null.
    """
    extracts = Extracts(spark, data_dir)
    return sales_rollup(extracts.read("order_lines"), extracts.read("products"))


def gold_top_products_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five products with the highest shipped revenue in each ship-to state and year."""
    extracts = Extracts(spark, data_dir)
    addresses = with_address_key(extracts.read("addresses"))
    return top_products_by_state(
        extracts.read("order_lines"), addresses, extracts.read("products")
    )


def gold_daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report gap-filled daily revenue per category, with rolling 28-day and year-to-date totals."""
    extracts = Extracts(spark, data_dir)
    return daily_sales_trend(
        extracts.read("order_lines"),
        extracts.read("products"),
        extracts.read("calendar_days"),
    )


def gold_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that were ordered together at least three times.

    ``lift`` is the ratio of observed co-occurrence to that expected if the products were independent.
    """
    return product_pairs(Extracts(spark, data_dir).read("order_lines"))
