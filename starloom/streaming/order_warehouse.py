"""End-to-end order warehouse pipeline, from exports and landing files to the gold product count."""

from datetime import date
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.audits import OnFindings, audit_dimensions
from starloom.plans.dimensions import Dimensions, load_dimensions
from starloom.plans.gold import count_products_from_silver, sort_by_count_desc
from starloom.plans.silver import REJECTS, silver_control_totals
from starloom.plans.silver_repair import backfill_silver
from starloom.sources.extracts import Extracts
from starloom.sources.files import list_files, stream_files
from starloom.sources.relational import Database, source_database
from starloom.storage.warehouse import Warehouse, allocate_scratch_warehouse
from starloom.streaming.bronze import (
    BRONZE,
    recover_bronze,
    start_bronze,
    stream_bronze,
)
from starloom.streaming.runner import await_queries, running
from starloom.streaming.silver import catch_up_silver, read_silver, start_silver

_WAREHOUSE_PROPERTIES = {"contains_pii": "true", "purpose": "Sales order reporting"}


class OrderSources(NamedTuple):
    """Input sources for the order warehouse.

    ``landing`` is the stream of order files, and ``exports`` holds the 'customers' and 'addresses'
    folders. Products and dates are read from tables or queries in ``database``.
    """

    landing: DataFrame
    exports: DataFrame
    database: Database
    product_source: str = "products"
    calendar_source: str = "calendar_days"

    @classmethod
    def from_folders(
        cls,
        landing_folder: str,
        export_folder: str,
        database: Database,
        **table_names: str,
    ) -> Self:
        """Build sources from two folders of raw files. Exports are read record by record, so they can be any size."""
        spark = database.spark
        exports = list_files(spark, export_folder, hidden=False)
        return cls(
            stream_files(spark, landing_folder), exports, database, **table_names
        )

    @classmethod
    def from_extracts(cls, spark: SparkSession, data_dir: str) -> Self:
        """Build sources from Parquet extracts with one row per raw file."""
        extracts = Extracts(spark, data_dir)
        landing = extracts.stream_files("order_files")
        exports = extracts.read_files("batch_files")
        return cls(landing, exports, source_database(spark, data_dir))


def run_order_warehouse(
    sources: OrderSources,
    name: str,
    location: str,
    *,
    fresh: bool = False,
    keep_losses: bool = False,
    on_key_findings: OnFindings | None = None,
) -> DataFrame:
    """Update the warehouse ``name`` and return the gold product count computed from its silver table.

    The first run, or a ``fresh`` run, starts from an empty database. Incremental runs reload customers
    and addresses and ingest only new order files. Bronze preserves any new fields in those files.

    ``keep_losses`` also stores values that bronze can't cast and lines that silver can't match, and
    stays enabled for later runs. If ``on_key_findings`` is set, dimension keys are audited before
    any order lines are joined.
    """
    spark = sources.database.spark
    if fresh or not Warehouse.exists(spark, name):
        warehouse = Warehouse.create(
            spark, name, location, "Order warehouse", _WAREHOUSE_PROPERTIES
        )
    else:
        warehouse = Warehouse.open(spark, name)
        keep_losses = keep_losses or _has_rejects_table(warehouse)

    # Bronze doesn't depend on the dimensions, so load them concurrently.
    bronze_query = start_bronze(warehouse, sources.landing, rescue=keep_losses)
    with running(bronze_query):
        load_dimensions(
            warehouse,
            sources.exports,
            sources.database,
            sources.product_source,
            sources.calendar_source,
        )
        await_queries(bronze_query)

    dimensions = Dimensions.from_warehouse(warehouse)
    if on_key_findings:
        audit_dimensions(dimensions, on_key_findings)
    catch_up_silver(
        warehouse, stream_bronze(warehouse), dimensions, keep_rejects=keep_losses
    )
    return sort_by_count_desc(count_products_from_silver(read_silver(warehouse)))


def catch_up_orders(
    warehouse: Warehouse, landing: DataFrame, dimensions: Dimensions
) -> int:
    """Load new order files into bronze and silver using ``dimensions``. Return the last bronze load number."""
    keep_losses = _has_rejects_table(warehouse)
    await_queries(start_bronze(warehouse, landing, rescue=keep_losses))
    catch_up_silver(
        warehouse, stream_bronze(warehouse), dimensions, keep_rejects=keep_losses
    )
    return recover_bronze(warehouse)


def start_order_streams(
    warehouse: Warehouse, landing: DataFrame, every: str
) -> tuple[StreamingQuery, StreamingQuery]:
    """Resume a loaded warehouse's bronze and silver streams from their checkpoints and run them indefinitely.

    Each silver batch joins against the current contents of the dimension tables.
    """
    keep_losses = _has_rejects_table(warehouse)
    get_dimensions = partial(Dimensions.from_warehouse, warehouse)
    return (
        start_bronze(warehouse, landing, rescue=keep_losses, every=every),
        start_silver(
            warehouse,
            stream_bronze(warehouse),
            get_dimensions,
            keep_rejects=keep_losses,
            every=every,
        ),
    )


def backfill_order_warehouse(
    warehouse: Warehouse, start_date: date, end_date: date
) -> DataFrame:
    """Rebuild a range of months in silver from bronze and the current dimensions. Return silver's monthly totals.

    The silver stream catches up first; otherwise it would later append duplicates of backfilled lines.
    """
    dimensions = Dimensions.from_warehouse(warehouse)
    recover_bronze(warehouse)
    catch_up_silver(
        warehouse,
        stream_bronze(warehouse),
        dimensions,
        keep_rejects=_has_rejects_table(warehouse),
    )
    backfill_silver(warehouse, warehouse.read(BRONZE), dimensions, start_date, end_date)
    return silver_control_totals(read_silver(warehouse), "order_year", "order_month")


def _has_rejects_table(warehouse: Warehouse) -> bool:
    return warehouse.table(REJECTS).exists()


def order_warehouse_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the order warehouse from raw exports and landing files: dimensions, bronze, silver and gold.

    Return the gold report of products ordered per customer and month name, sorted by count descending.
    """
    sources = OrderSources.from_extracts(spark, data_dir)
    return run_order_warehouse(
        sources, *allocate_scratch_warehouse(spark, "orders"), fresh=True
    )
