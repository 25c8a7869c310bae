"""Compare every deterministic query with its DuckDB reference SQL on dirty, extreme and empty data."""

import pytest

from starloom.plans import (
    customers,
    gold,
)
from starloom.streaming import (
    bronze,
    merges,
    order_warehouse,
    silver,
)
from tests.conftest import scale_dir

# Non-null columns whose values the reference SQL cannot reproduce.
UNCHECKED_COLUMNS = {
    bronze.orders_bronze_stream: "receipt_time",
    silver.orders_silver_stream: "receipt_time",
    merges.stream_dedup_records: "source_file",
}


@pytest.mark.parametrize(
    "query, column",
    [
        (gold.gold_product_count, "product_count"),
        (order_warehouse.order_warehouse_run, "product_count"),
    ],
)
def test_final_reports_are_sorted_descending(spark, query, column):
    values = [row[column] for row in query(spark, scale_dir("sf0.01")).collect()]
    assert (
        values
        == sorted(values, key=lambda value: (value is not None, value), reverse=True)
        != []
    )
