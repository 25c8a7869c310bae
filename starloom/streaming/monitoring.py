"""Streaming monitors for the order feed: hourly volume, incomplete orders and overdue lines.

Records can arrive weeks late and must still be counted, so these streams don't use watermarks.
A watermark would drop late records and make results depend on micro-batch boundaries.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.values import amounts_match, money_sum
from starloom.operators.latest import earliest, latest
from starloom.operators.ordering import OrderedGroups
from starloom.schemas import OPEN_STATUSES, RECORD_KEY, SHIPPED
from starloom.sources.extracts import Extracts
from starloom.storage.buckets import BUCKET, IdRangeBuckets
from starloom.storage.loads import (
    CombineFn,
    Load,
    merge,
    merge_once,
    rewrite_buckets,
    recover_table,
)
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse
from starloom.streaming.runner import (
    await_queries,
    start_append_stream,
    start_foreach_batch,
    with_state_partitions,
)

HOURLY_ACTIVITY = TableSpec(
    "hourly_activity", "Order records per hour of event time", BUCKET
)
LATE_LINES = TableSpec(
    "late_order_lines", "Order records that arrived over a day after their event time"
)
REVISION_LINES = TableSpec(
    "gathered_lines", "The first delivery of each line of each order revision", BUCKET
)
ORDER_REVISIONS = TableSpec(
    "order_revisions", "How complete each order revision is", BUCKET
)
LINE_EVENTS = TableSpec(
    "line_events", "The distinct openings and shipping notices of each line", BUCKET
)
SHIPMENT_MATCHES = TableSpec(
    "shipment_matches", "Each opening of a line with the notice that answers it", BUCKET
)

ALLOWED_LATENESS = timedelta(hours=24)
SHIPPING_DEADLINE = timedelta(days=14)

_REVISION_KEY = ("sales_order_id", "revision_number")


def is_late() -> Column:
    """Flag records that arrived over ``ALLOWED_LATENESS`` after their event time; null if that is missing."""
    return F.col("arrived_at") > F.col("modified_date") + ALLOWED_LATENESS


def start_hourly_activity(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> tuple[StreamingQuery, StreamingQuery]:
    """Count records per hour of ``modified_date``, and copy late records to a side table.

    Spark's state store holds one small row per hour, and each batch emits only the updated windows.
    """
    hourly_totals = (
        lines.groupBy(F.window("modified_date", "1 hour"))
        .agg(
            F.col("window.start").alias("window_start"),
            F.count_if(~is_late()).alias("on_time_records"),
            F.count_if(is_late()).alias("late_records"),
            money_sum(F.when(~is_late(), F.col("line_total"))).alias("on_time_total"),
        )
        .drop("window")
    )
    keep_latest_totals = partial(
        latest, keys=["window_start"], order=["on_time_records", "late_records"]
    )

    def upsert_batch(updated_windows: DataFrame, _: Load) -> None:
        # Spark commits state only if the batch is consumed, so retried batches aren't skipped. The rows
        # are running totals, so the merge is idempotent.
        table = warehouse.table(HOURLY_ACTIVITY)
        recover_table(table)
        merge(
            table,
            updated_windows,
            IdRangeBuckets(F.unix_date(F.to_date("window_start"))),
            keep_latest_totals,
        )

    hourly_query = start_foreach_batch(
        warehouse,
        HOURLY_ACTIVITY.name,
        with_state_partitions(hourly_totals, 4),
        upsert_batch,
        every,
    )
    return hourly_query, start_append_stream(
        warehouse, LATE_LINES, lines.where(is_late()), every
    )


@dataclass(frozen=True)
class _StatefulStream:
    """A stream that merges its rows into a ``state`` table and derives a ``result`` table from it.

    Both tables are bucketed by the same id, and each batch recomputes only the ids it contains.
    """

    buckets: IdRangeBuckets
    state: TableSpec
    combine: CombineFn
    result: TableSpec
    derive: Callable[[DataFrame], DataFrame]

    def start(
        self, warehouse: Warehouse, stream: DataFrame, every: str | None
    ) -> StreamingQuery:
        """Start the stream. A retried batch skips the merge but recomputes the result, in case it failed in between."""
        state_table = warehouse.table(self.state)
        result_table = warehouse.table(self.result)

        def process_batch(batch: DataFrame, load: Load) -> None:
            merge_once(state_table, batch, load, self.buckets, self.combine)
            recover_table(result_table)
            result_df = self.derive(self.buckets.stored_with(state_table, batch))
            rewrite_buckets(result_table, batch, self.buckets, lambda _: result_df)

        return start_foreach_batch(
            warehouse, self.result.name, stream, process_batch, every
        )


def start_order_assembly(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Accumulate the lines of each order revision and check whether they sum to its ``sub_total``."""
    line_key = [*_REVISION_KEY, "sales_order_detail_id"]
    arrival_order = ["arrived_at", *RECORD_KEY]
    keyed_lines = lines.select(
        *line_key, *arrival_order, "line_total", "sub_total"
    ).dropna(subset=line_key)
    deduplicate = partial(earliest, keys=line_key, order=arrival_order)
    stateful_stream = _StatefulStream(
        IdRangeBuckets("sales_order_id"),
        REVISION_LINES,
        deduplicate,
        ORDER_REVISIONS,
        _compute_revision_completeness,
    )
    return stateful_stream.start(warehouse, keyed_lines, every)


def _compute_revision_completeness(gathered: DataFrame) -> DataFrame:
    return gathered.groupBy(*_REVISION_KEY).agg(
        F.count("*").alias("line_count"),
        money_sum("line_total").alias("lines_total"),
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        amounts_match(money_sum("line_total"), F.max("sub_total")).alias("complete"),
    )


def start_shipment_match(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Match each open event of a line to its first shipping notice, regardless of arrival order."""
    events = (
        lines.where(F.col("status").isin(*OPEN_STATUSES, SHIPPED))
        .select(
            "sales_order_detail_id",
            "modified_date",
            (F.col("status") == SHIPPED).alias("is_notice"),
        )
        .dropna()
    )
    stateful_stream = _StatefulStream(
        IdRangeBuckets("sales_order_detail_id"),
        LINE_EVENTS,
        DataFrame.distinct,
        SHIPMENT_MATCHES,
        _matches,
    )
    return stateful_stream.start(warehouse, events, every)


def _matches(events: DataFrame) -> DataFrame:
    """Match each open event to its line's next shipping notice by event time, avoiding a pairwise join."""
    event_time = F.col("modified_date")
    is_notice = F.col("is_notice")
    next_notice = F.col("next_notice")
    ordered_events = OrderedGroups.of(
        events, ["sales_order_detail_id"], ["modified_date", "is_notice"]
    )
    open_events = (
        ordered_events.with_following("next_notice", F.when(is_notice, event_time))
        .where(~is_notice)
        .rows()
    )
    shipped_at = F.when(next_notice <= event_time + SHIPPING_DEADLINE, next_notice)
    return open_events.select(
        "sales_order_detail_id",
        event_time.alias("opened_at"),
        shipped_at.alias("shipped_at"),
        shipped_at.isNull().alias("overdue"),
    )


def stream_hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order feed by event-time hour, counting records over a day late separately.

    Late records are also stored in full in a side table.
    """
    warehouse = Warehouse.scratch(spark, "activity")
    await_queries(
        *start_hourly_activity(
            warehouse, Extracts(spark, data_dir).stream("order_lines")
        )
    )
    return warehouse.read(HOURLY_ACTIVITY).drop(BUCKET)


def stream_order_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate each order revision's lines across files, and flag the complete revisions.

    A revision is ``complete`` once its lines sum to its ``sub_total``. Resent lines are deduplicated.
    """
    warehouse = Warehouse.scratch(spark, "assembly")
    await_queries(
        start_order_assembly(warehouse, Extracts(spark, data_dir).stream("order_lines"))
    )
    return warehouse.read(ORDER_REVISIONS).drop(BUCKET)


def stream_shipment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match open order lines with their shipping notices, and flag those not shipped within fourteen days.

    Notices are matched by event time, even if they arrive late or before the open event.
    """
    warehouse = Warehouse.scratch(spark, "shipments")
    await_queries(
        start_shipment_match(warehouse, Extracts(spark, data_dir).stream("order_lines"))
    )
    return warehouse.read(SHIPMENT_MATCHES).drop(BUCKET)
