"""Order milestones and revision history, which the current-state tables do not retain."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.operators.latest import latest
from starloom.plans.facts import RECENCY_ORDER
from starloom.schemas import CANCELLED, FOREIGN_KEYS, OPEN_STATUSES, REJECTED, SHIPPED
from starloom.sources.extracts import Extracts
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

FACT_MILESTONES = TableSpec(
    "fact_order_milestones",
    "When each order was first seen, opened, shipped or called off",
)

# Fields that affect a fact's dimension keys or measures.
TRACKED_FIELDS = (*FOREIGN_KEYS, "status", "order_qty", "line_total", "total_due")


def order_milestones(lines: DataFrame) -> DataFrame:
    """Return one row per order with the earliest event time of each milestone, or null if never reached."""

    def earliest_status_time(*statuses: int) -> Column:
        return F.min(F.when(F.col("status").isin(*statuses), F.col("modified_date")))

    return (
        lines.dropna(subset="sales_order_id")
        .groupBy("sales_order_id")
        .agg(
            F.min("arrived_at").alias("first_seen"),
            earliest_status_time(*OPEN_STATUSES).alias("opened_at"),
            earliest_status_time(SHIPPED).alias("shipped_at"),
            earliest_status_time(REJECTED, CANCELLED).alias("called_off_at"),
            F.max("revision_number").alias("last_revision"),
        )
        .withColumn(
            "hours_open",
            F.timestamp_diff(
                "HOUR", "opened_at", F.least("shipped_at", "called_off_at")
            ),
        )
    )


def revision_changes(lines: DataFrame) -> DataFrame:
    """Return one row per order line, revision and tracked field that changed since the previous revision.

    ``change`` is 'filled', 'cleared' or 'altered'. Revision numbers are one byte, so each window
    partition has at most 256 rows after deduplication, regardless of how many records a line has.
    """
    revision_key = ["sales_order_detail_id", "revision_number"]
    keyed_lines = lines.dropna(subset=revision_key).select(
        "sales_order_detail_id", *RECENCY_ORDER, *TRACKED_FIELDS
    )
    revision_window = Window.partitionBy("sales_order_detail_id").orderBy(
        "revision_number"
    )
    previous_values = F.lag(F.struct(*TRACKED_FIELDS)).over(revision_window)
    revisions = latest(keyed_lines, revision_key, RECENCY_ORDER[1:]).withColumn(
        "before", previous_values
    )

    def classify_change(field: str) -> Column:
        old, new = F.col(f"before.{field}"), F.col(field)
        change_type = (
            F.when(old.isNull(), "filled")
            .when(new.isNull(), "cleared")
            .otherwise("altered")
        )
        return F.when(~old.eqNullSafe(new), change_type).alias(field)

    changes = revisions.dropna(subset="before").select(
        *revision_key, *map(classify_change, TRACKED_FIELDS)
    )
    return changes.unpivot(
        revision_key, list(TRACKED_FIELDS), "field_name", "change"
    ).dropna(subset="change")


def order_milestone_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an accumulating snapshot of when each order was opened, shipped, or rejected or cancelled.

    ``hours_open`` is the number of whole hours from opening to the earliest shipment, rejection or cancellation.
    """
    milestones = order_milestones(Extracts(spark, data_dir).read("order_lines"))
    return Warehouse.scratch(spark, "milestones").replace(FACT_MILESTONES, milestones)


def order_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields changed by each order line revision to identify which loaded facts are stale."""
    return revision_changes(Extracts(spark, data_dir).read("order_lines"))
