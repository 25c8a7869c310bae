"""Reconcile the rows that silver's inner joins drop or duplicate, and repair the table by replay or backfill."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.values import timestamp_ntz_literal, holds, money_sum
from starloom.operators.skew import prepare_for_skew_join
from starloom.operators.star import count_matches, count_wide_matches, fan_out_factor
from starloom.plans.dimensions import DIM_CUSTOMER, Dimensions, add_late_customers
from starloom.plans.silver import (
    REJECTS,
    SILVER,
    to_bronze,
    failures,
    load_silver,
    order_roles,
    rejected_lines,
    to_silver,
)
from starloom.schemas import RECORD_KEY
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.storage.loads import LOAD_ID, Load, append_once, rows_of, recover_table
from starloom.storage.warehouse import Warehouse


def reconcile(bronze: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Compare bronze and silver row counts and amounts per source file, without building silver."""
    roles = order_roles(dimensions)
    fan_out = F.col("copies")
    return (
        count_matches(bronze, roles)
        .select("source_file", "line_total", fan_out_factor(roles).alias("copies"))
        .groupBy("source_file")
        .agg(
            F.count("*").alias("bronze_rows"),
            F.count_if(fan_out == 0).alias("rejected_rows"),
            F.sum(F.greatest(fan_out - 1, F.lit(0))).alias("extra_rows"),
            F.sum(fan_out).alias("silver_rows"),
            money_sum("line_total").alias("bronze_total"),
            money_sum(F.col("line_total") * fan_out).alias("silver_total"),
        )
    )


def replay_rejects(warehouse: Warehouse, dimensions: Dimensions) -> DataFrame:
    """Move rejected lines that now match every dimension role into silver, and return the added rows.

    A line is removed from the rejects only once it is found in silver, and the replay is marked complete
    only once those lines are removed. A replay interrupted at any point is therefore safe to rerun.
    """
    warehouse.require(SILVER, REJECTS)
    silver = warehouse.table(SILVER)
    rejects = warehouse.table(REJECTS)
    replay_load = Load("replay", recover_table(rejects).get("replay", 0) + 1)
    pending_df = rejects.read().drop("failures")
    append_once(silver, to_silver(pending_df, dimensions, by_month=True), replay_load)

    recovered_df = rows_of(silver, replay_load)
    recovered_keys = prepare_for_skew_join(
        recovered_df.select(*RECORD_KEY).distinct(), "source_file"
    )
    roles = order_roles(dimensions)
    remaining_df = count_wide_matches(pending_df, roles).join(
        recovered_keys, list(RECORD_KEY), "left_anti"
    )
    columns = (*pending_df.drop(LOAD_ID).columns, failures(roles), LOAD_ID)
    rejects.rewrite(remaining_df.select(*columns), notes=replay_load.as_note())
    return recovered_df


def backfill_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    dimensions: Dimensions,
    start_date: date,
    end_date: date,
) -> None:
    """Rebuild only the order months from ``start_date`` through ``end_date``, including both months in full.

    Stored rejects for those months are rebuilt too, so that a later replay does not add duplicate lines.
    """
    *months, end_exclusive = _month_starts(start_date, end_date)
    in_range = (F.col("order_date") >= timestamp_ntz_literal(months[0])) & (
        F.col("order_date") < timestamp_ntz_literal(end_exclusive)
    )
    lines = bronze.where(in_range)
    backfill_load = Load("backfill")
    silver = warehouse.table(SILVER)
    rejects = warehouse.table(REJECTS)
    if rejects.exists():
        recover_table(rejects)
        other_months_df = rejects.read().where(~holds(in_range))
        rejects.rewrite(
            other_months_df.unionByName(
                backfill_load.mark(rejected_lines(lines, dimensions))
            )
        )
    recover_table(silver)
    periods = [month.year * 100 + month.month for month in months]
    silver.rewrite(
        backfill_load.mark(to_silver(lines, dimensions, by_month=True)), clear=periods
    )


def _month_starts(start_date: date, end_date: date) -> list[datetime]:
    """Return the start of each month, from the month of ``start_date`` through the month after ``end_date``."""
    start_index = start_date.year * 12 + start_date.month - 1
    end_index = end_date.year * 12 + end_date.month
    if start_index >= end_index:
        raise ValueError(f"the range from {start_date} to {end_date} holds no month")
    return [
        datetime(index // 12, index % 12 + 1, 1)
        for index in range(start_index, end_index + 1)
    ]


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order records that silver drops, with one row per failed dimension role.

    ``reason`` distinguishes a missing key ('null_key') from an unmatched one ('no_match'). Full records
    are stored so that they can be replayed once the missing dimension rows arrive.
    """
    extracts = Extracts(spark, data_dir)
    rejected_df = rejected_lines(
        to_bronze(extracts.read("order_lines")), Dimensions.from_extracts(extracts)
    )
    stored_df = Warehouse.scratch(spark, "rejects").replace(REJECTS, rejected_df)
    return stored_df.select(*RECORD_KEY, F.inline("failures")).distinct()


def silver_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bronze with silver for each source file.

    The silver row count always equals the bronze row count, minus rows rejected for a missing dimension,
    plus extra rows from duplicate dimension keys. The two totals show the effect on the amounts.
    """
    extracts = Extracts(spark, data_dir)
    return reconcile(extracts.read("order_lines"), Dimensions.from_extracts(extracts))


def silver_late_customer_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the order lines that silver dropped because of late-arriving customers.

    Writes silver and its rejects, adds the customers found only in the updates to the dimension,
    then replays the rejects. Returns the rows that the replay adds to silver.
    """
    extracts = Extracts(spark, data_dir)
    bronze = to_bronze(extracts.read("order_lines"))
    dimensions = Dimensions.from_extracts(extracts)
    warehouse = Warehouse.scratch(spark, "replay")
    customer_table = warehouse.table(DIM_CUSTOMER)
    run_concurrently(
        spark,
        lambda: customer_table.replace(dimensions.customers),
        lambda: load_silver(
            warehouse, bronze, dimensions, Load("bronze"), keep_rejects=True
        ),
    )
    add_late_customers(customer_table, extracts.read("customer_updates"))
    return replay_rejects(
        warehouse, dimensions._replace(customers=customer_table.read())
    ).select(
        *RECORD_KEY,
        "sales_order_detail_id",
        "customer_id",
        "first_name",
        "last_name",
        "product_number",
        "line_total",
    )
