"""Streaming merges: record deduplication, order line upserts and the incremental gold product count.

These jobs accept arbitrarily late data, so a watermark could never evict state, and a state store
would duplicate the whole table. The target table is therefore the only state. Each micro-batch
is reduced independently and then merged with only the buckets it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.values import all_of
from starloom.operators.latest import latest
from starloom.plans.dimensions import Dimensions
from starloom.plans.facts import RECENCY_ORDER
from starloom.plans.gold import BY_MONTH, GOLD_BY_MONTH, refresh_counts
from starloom.schemas import FOREIGN_KEYS, ORDER_COLUMNS, RECORD_KEY
from starloom.session import run_concurrently
from starloom.sources.extracts import Extracts
from starloom.storage.buckets import BUCKET, IdRangeBuckets
from starloom.storage.loads import LOAD_ID, Load, append_once, is_applied, merge_once
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse
from starloom.streaming.runner import await_queries, start_foreach_batch

DISTINCT_RECORDS = TableSpec(
    "order_records", "Each distinct order record, once", BUCKET
)
CURRENT_LINES = TableSpec(
    "current_order_lines", "The latest state of each order line", BUCKET
)

_LINE_ID_COLUMN = "sales_order_detail_id"
_LINE_ID_BUCKETS = IdRangeBuckets(_LINE_ID_COLUMN)


def start_deduplication(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append new records, deduplicating on the order fields regardless of how late duplicates arrive."""
    table = warehouse.table(DISTINCT_RECORDS)

    def append_new_records(batch_df: DataFrame, load: Load) -> None:
        if is_applied(table, load):
            return
        layout = _LINE_ID_BUCKETS.layout(table, batch_df)
        new_df = batch_df.dropDuplicates(ORDER_COLUMNS)
        if layout.stored is not None:
            existing_df, _ = _LINE_ID_BUCKETS.divide(layout.stored, batch_df)
            join_condition = all_of(
                F.equal_null(f"sent.{name}", f"stored.{name}") for name in ORDER_COLUMNS
            )
            new_df = new_df.alias("sent").join(
                existing_df.alias("stored"), join_condition, "left_anti"
            )
        if layout.stored is not None and layout.splits:
            table.rewrite(
                layout.assign(layout.stored.unionByName(load.mark(new_df))),
                layout.touches,
                load.as_note(),
            )
        else:
            append_once(table, layout.assign(new_df), load)

    records_df = lines.select(*ORDER_COLUMNS, "source_file")
    return start_foreach_batch(
        warehouse, DISTINCT_RECORDS.name, records_df, append_new_records, every
    )


def start_line_upserts(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest row for each order line, regardless of arrival order. Rows with a null ID are quarantined."""

    def get_latest_lines(df: DataFrame) -> DataFrame:
        return latest(df, [_LINE_ID_COLUMN], RECENCY_ORDER)

    def upsert_batch(batch_df: DataFrame, load: Load) -> None:
        valid_df = batch_df.where(F.isnotnull(_LINE_ID_COLUMN))
        null_key_df = batch_df.where(F.isnull(_LINE_ID_COLUMN))
        run_concurrently(
            warehouse.spark,
            lambda: merge_once(
                warehouse.table(CURRENT_LINES),
                valid_df,
                load,
                _LINE_ID_BUCKETS,
                get_latest_lines,
            ),
            lambda: append_once(
                warehouse.table(CURRENT_LINES.quarantine), null_key_df, load
            ),
        )

    return start_foreach_batch(
        warehouse,
        CURRENT_LINES.name,
        lines.select(*ORDER_COLUMNS, *RECORD_KEY),
        upsert_batch,
        every,
    )


def start_product_count(
    warehouse: Warehouse,
    lines: DataFrame,
    dimensions: Dimensions,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally update the gold product count from each micro-batch of silver rows."""

    def update_counts(batch_df: DataFrame, load: Load) -> None:
        refresh_counts(
            warehouse.table(GOLD_BY_MONTH), batch_df, dimensions, load, BY_MONTH
        )

    return start_foreach_batch(
        warehouse, GOLD_BY_MONTH.name, lines.select(*FOREIGN_KEYS), update_counts, every
    )


def stream_dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each order record exactly once, even if records are resent or files are delivered twice.

    Records are duplicates if all 26 order fields match; two revisions of a line are distinct records.
    """
    warehouse = Warehouse.scratch(spark, "records")
    await_queries(
        start_deduplication(warehouse, Extracts(spark, data_dir).stream("order_lines"))
    )
    return warehouse.read(DISTINCT_RECORDS).drop(BUCKET, LOAD_ID)


def stream_upsert_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the stream of order revisions into a table that holds only the latest state of each line.

    A late-arriving older revision never overwrites a newer one.
    """
    warehouse = Warehouse.scratch(spark, "lines")
    await_queries(
        start_line_upserts(warehouse, Extracts(spark, data_dir).stream("order_lines"))
    )
    return warehouse.read(CURRENT_LINES).drop(BUCKET)


def stream_product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the gold product count incrementally as orders stream in, instead of recomputing it from silver."""
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "gold")
    await_queries(
        start_product_count(
            warehouse,
            extracts.stream("order_lines"),
            Dimensions.from_extracts(extracts),
        )
    )
    return warehouse.read(GOLD_BY_MONTH).drop(BUCKET)
