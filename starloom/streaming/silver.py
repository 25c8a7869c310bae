"""Streaming load from bronze into the silver fact table.

Batches are appended to a regular partitioned table rather than through Spark's file sink, so
backfill, replay and compaction can run on it while the stream is stopped.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.customers import CURRENT_CUSTOMERS, upsert_customers
from starloom.plans.dimensions import Dimensions
from starloom.plans.silver import (
    REJECTS,
    SILVER,
    SILVER_COLUMNS,
    to_bronze,
    load_silver,
    rejected_lines,
    silver_control_totals,
    to_silver,
)
from starloom.sources.extracts import Extracts
from starloom.storage.loads import LOAD_ID, Load, run_number, recover_table
from starloom.storage.warehouse import Warehouse
from starloom.streaming.runner import ChangeFeed, await_queries, start_foreach_batch


def start_silver(
    warehouse: Warehouse,
    bronze: DataFrame | ChangeFeed,
    dimensions: Callable[[], Dimensions],
    keep_rejects: bool = False,
    after_batch: Callable[[Load], None] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Join each ``bronze`` batch to the current result of ``dimensions()``, and append it exactly once.

    ``after_batch`` is called after a batch is written but before its progress is committed. Use it
    to notify downstream consumers of silver.
    """
    feed = ChangeFeed.of(bronze)

    def append_batch(batch: DataFrame, load: Load) -> None:
        load_silver(warehouse, feed.rows_of(batch), dimensions(), load, keep_rejects)
        if after_batch:
            after_batch(load)

    return start_foreach_batch(warehouse, SILVER.name, feed.stream, append_batch, every)


def catch_up_silver(
    warehouse: Warehouse,
    bronze: DataFrame | ChangeFeed,
    dimensions: Dimensions,
    keep_rejects: bool = False,
    after_batch: Callable[[Load], None] | None = None,
) -> int:
    """Resume the silver stream from its checkpoint, process all available ``bronze`` data, then stop.

    Output tables are created even if there is no input. Return the last batch id, or -1 if there is none.
    """
    await_queries(
        start_silver(warehouse, bronze, lambda: dimensions, keep_rejects, after_batch)
    )
    silver = warehouse.table(SILVER)
    rejects = warehouse.table(REJECTS)
    if not silver.exists():
        silver.create(
            to_silver(ChangeFeed.of(bronze).no_rows(), dimensions).schema.add(
                LOAD_ID, "string"
            )
        )
    if keep_rejects and not rejects.exists():
        rejects.create(
            rejected_lines(ChangeFeed.of(bronze).no_rows(), dimensions).schema.add(
                LOAD_ID, "string"
            )
        )
    return recover_table(silver).get(SILVER.name, -1)


def read_silver(warehouse: Warehouse) -> DataFrame:
    """Read the silver table's fifty columns, excluding load metadata."""
    return warehouse.read(SILVER).select(*SILVER_COLUMNS)


def compute_totals_per_run(
    warehouse: Warehouse, last_batch_ids: Sequence[int]
) -> DataFrame:
    """Compute silver control totals per source file and run (numbered from 1), given each run's last batch id."""
    return silver_control_totals(
        warehouse.read(SILVER),
        "source_file",
        run_number(last_batch_ids).alias("run_no"),
    )


def start_live_silver(
    warehouse: Warehouse,
    bronze: DataFrame,
    updates: DataFrame,
    dimensions: Dimensions,
    every: str = "1 minute",
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start two long-running streams: customer ``updates`` into the dimension, and ``bronze`` into silver.

    The customer dimension is seeded from ``dimensions.customers``. Each silver batch joins against a
    single snapshot of it, and lines with unknown customers are stored as rejects for later replay.
    """
    upsert_customers(warehouse, dimensions.customers, Load("documents"))

    def get_current_dimensions() -> Dimensions:
        return dimensions._replace(
            customers=warehouse.table(CURRENT_CUSTOMERS).snapshot()
        )

    return (
        start_foreach_batch(
            warehouse,
            "customer_updates",
            updates,
            partial(upsert_customers, warehouse),
            every,
        ),
        start_silver(
            warehouse, bronze, get_current_dimensions, keep_rejects=True, every=every
        ),
    )


def orders_silver_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order lines into silver, joined to customer, product, two addresses and three dates.

    Return the silver table's fifty columns once the stream has caught up.
    """
    extracts = Extracts(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "silver")
    catch_up_silver(
        warehouse,
        to_bronze(extracts.stream("order_lines")),
        Dimensions.from_extracts(extracts),
    )
    return read_silver(warehouse)
