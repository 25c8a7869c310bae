"""Tests that each stream matches a single batch run across micro-batches, a restart and a batch replay."""

import shutil
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from starloom.plans import gold, gold_sql
from starloom.plans.customers_sql import current_customers_sql
from starloom.plans.dimensions import Dimensions
from starloom.plans.silver import SILVER, to_bronze, to_silver
from starloom.plans.silver_sql import STABLE_SILVER_COLUMNS
from starloom.plans.silver_sql import silver_sql as joined_sql
from starloom.sources.extracts import Extracts
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse
from starloom.streaming import (
    added_fields,
    bronze,
    bronze_sql,
    merges,
    merges_sql,
    monitoring,
    monitoring_sql,
    silver,
    silver_sql,
)
from starloom.streaming.runner import (
    await_queries,
    running,
    start_append_stream,
    with_state_partitions,
)
from tests.comparison import (
    assert_matches_sql,
    connect,
    create_files_df,
    collect_sorted,
)

LATE_RECORDS_SQL = (
    "FROM order_lines WHERE arrived_at > modified_date + INTERVAL 24 HOURS"
)
NULL_KEY_RECORDS_SQL = (
    "SELECT source_file, record_no FROM order_lines WHERE sales_order_detail_id IS NULL"
)


def delete_last_commits(warehouse: Warehouse) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(urlparse(warehouse.checkpoint("")).path).glob("*/commits"):
        last_batch_id = max(
            int(commit.name)
            for commit in commits_dir.iterdir()
            if commit.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


@pytest.fixture
def run_in_stages(spark, warehouse, rough_dir, tmp_path):
    """Run a stream on two of an extract's three files, delete its last commit, then restart it with all three."""

    def run(extract: str, start_stream) -> None:
        landing_dir = tmp_path / f"{extract}.parquet"
        landing_dir.mkdir()
        for part_numbers in ((2, 0), (1,)):
            delete_last_commits(warehouse)
            for part_number in part_numbers:
                shutil.copy(
                    Path(rough_dir, landing_dir.name, f"part-{part_number}.parquet"),
                    landing_dir,
                )
            stream_df = Extracts(spark, str(tmp_path)).stream(
                extract, bytes_per_batch=1
            )
            queries = start_stream(Warehouse.open(spark, warehouse.name), stream_df)
            await_queries(*(queries if isinstance(queries, tuple) else [queries]))

    return run


@pytest.fixture
def assert_stored(warehouse, rough_dir):
    def check(spec, sql: str) -> None:
        assert_matches_sql(
            warehouse.read(spec).select(*connect(rough_dir).sql(sql).columns),
            sql,
            rough_dir,
        )

    return check


@pytest.fixture
def dimensions(spark, rough_dir) -> Dimensions:
    return Dimensions.from_extracts(Extracts(spark, rough_dir))


def test_bronze(run_in_stages, assert_stored):
    run_in_stages("order_files", partial(bronze.start_bronze, rescue=True))
    assert_stored(bronze.BRONZE, bronze_sql.BRONZE_RECORDS)
    assert_stored(bronze.RESCUED_VALUES, bronze_sql.RESCUED_VALUES)
    assert_stored(bronze.UNUSABLE_FILES, bronze_sql.UNUSABLE_FILES)


def test_silver(run_in_stages, assert_stored, dimensions):
    def start_stream(warehouse, lines_df):
        return silver.start_silver(warehouse, to_bronze(lines_df), lambda: dimensions)

    run_in_stages("order_lines", start_stream)
    assert_stored(SILVER, silver_sql.SILVER_ROWS)


def test_silver_stream_static_join(run_in_stages, assert_stored, dimensions):
    target = TableSpec("streamed_silver")

    def start_stream(warehouse, lines_df):
        return start_append_stream(
            warehouse, target, to_silver(to_bronze(lines_df), dimensions), every=None
        )

    run_in_stages("order_lines", start_stream)
    assert_stored(target, silver_sql.SILVER_ROWS)


def test_deduplication(run_in_stages, assert_stored):
    run_in_stages("order_lines", merges.start_deduplication)
    assert_stored(merges.DISTINCT_RECORDS, merges_sql.DISTINCT_RECORDS)


def test_line_upserts(run_in_stages, assert_stored):
    run_in_stages("order_lines", merges.start_line_upserts)
    assert_stored(merges.CURRENT_LINES, merges_sql.LATEST_LINES)
    assert_stored(merges.CURRENT_LINES.quarantine, NULL_KEY_RECORDS_SQL)


def test_product_count(run_in_stages, assert_stored, dimensions):
    run_in_stages(
        "order_lines", partial(merges.start_product_count, dimensions=dimensions)
    )
    assert_stored(gold.GOLD_BY_MONTH, gold_sql.PRODUCT_COUNT)


def test_hourly_activity(run_in_stages, assert_stored):
    run_in_stages("order_lines", monitoring.start_hourly_activity)
    assert_stored(monitoring.HOURLY_ACTIVITY, monitoring_sql.HOURLY_ACTIVITY)
    assert_stored(monitoring.LATE_LINES, LATE_RECORDS_SQL)


def test_order_assembly(run_in_stages, assert_stored):
    run_in_stages("order_lines", monitoring.start_order_assembly)
    assert_stored(monitoring.ORDER_REVISIONS, monitoring_sql.ORDER_REVISIONS)


def test_shipment_match(run_in_stages, assert_stored):
    run_in_stages("order_lines", monitoring.start_shipment_match)
    assert_stored(monitoring.SHIPMENT_MATCHES, monitoring_sql.SHIPMENT_MATCHES)


def test_schema_evolves_across_restarts(spark, warehouse, tmp_path):
    bodies = [
        '{"Status": 1}',
        '{"Status": 2, "GiftWrap": true}',
        '{"Status": 3, "GiftWrap": "red", "gift_wrap": 7}',
    ]
    for body in bodies:
        delete_last_commits(warehouse)
        create_files_df(spark, {"in/orders.json": body}).write.parquet(
            str(tmp_path / "order_files.parquet"), "append"
        )
        files_df = Extracts(spark, str(tmp_path)).stream("order_files")
        await_queries(
            bronze.start_bronze(Warehouse.open(spark, warehouse.name), files_df)
        )

    table = warehouse.table(bronze.INTAKE)
    added_columns = {
        field.json_name: field.column for field in added_fields.added_fields(table)
    }
    assert added_columns == {
        "GiftWrap": "added_gift_wrap",
        "gift_wrap": "added_gift_wrap_2",
    }
    stored_df = table.read().select(
        "status", *(F.col(column).cast("string") for column in added_columns.values())
    )
    assert collect_sorted(stored_df) == [
        (1, None, None),
        (2, "true", None),
        (3, "red", "7"),
    ]


def ingest_order_file(spark, warehouse, folder: Path, body: str, **options) -> None:
    create_files_df(spark, {"in/orders.json": body}).write.parquet(
        str(folder / "order_files.parquet"), "append"
    )
    await_queries(
        bronze.start_bronze(
            warehouse, Extracts(spark, str(folder)).stream("order_files"), **options
        )
    )


def test_stream_handles_thousands_of_new_fields(spark, warehouse, tmp_path):
    fields = ", ".join(f'"f{i}": {i}' for i in range(2001))
    ingest_order_file(
        spark,
        warehouse,
        tmp_path,
        f'{{"Status": 1, "Promotion": {{"Code": "a", "Code": "b"}}, {fields}}}',
    )
    stored_df = warehouse.read(bronze.INTAKE).selectExpr(
        "status", "string(added_promotion)", "int(added_f2000)"
    )
    assert collect_sorted(stored_df) == [(1, '{"Code":"b"}', 2000)]


def test_rescued_values_preserve_raw_text(spark, warehouse, tmp_path):
    invalid_values = {
        "LineTotal": "12345678901234567.50",
        "OrderQty": '[1, 2.50, "a"]',
        "Status": "1e30",
        "Freight": '{ "a":1}',
    }
    body = ", ".join(f'"{name}": {value}' for name, value in invalid_values.items())
    ingest_order_file(
        spark,
        warehouse,
        tmp_path,
        f'{{{body}, "DueDate": "a\\"b", "ShipDate": null}}',
        rescue=True,
    )
    rescued_df = warehouse.read(bronze.RESCUED_VALUES).select("field_name", "raw_value")
    assert dict(rescued_df.collect()) == {**invalid_values, "DueDate": 'a"b'}


def test_silver_recovers_from_failure_between_write_and_checkpoint_commit(
    spark, warehouse, rough_dir, dimensions
):
    lines_df = to_bronze(Extracts(spark, rough_dir).stream("order_lines"))
    notified_loads = []
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        silver.catch_up_silver(
            warehouse, lines_df, dimensions, after_batch=lambda load: 1 / 0
        )
    silver.catch_up_silver(
        warehouse, lines_df, dimensions, after_batch=notified_loads.append
    )
    assert [load.number for load in notified_loads] == [0]
    assert_matches_sql(
        silver.read_silver(warehouse).drop("receipt_time"),
        silver_sql.SILVER_ROWS,
        rough_dir,
    )


def test_live_silver_joins_customers_as_of_processing_time(
    spark, warehouse, rough_dir, dimensions, tmp_path
):
    (landing_dir := tmp_path / "order_lines.parquet").mkdir()
    extracts = Extracts(spark, rough_dir)
    lines_df = to_bronze(Extracts(spark, str(tmp_path)).stream("order_lines"))
    queries = silver.start_live_silver(
        warehouse, lines_df, extracts.stream("customer_updates"), dimensions, "1 second"
    )
    with running(*queries):
        queries[0].processAllAvailable()
        extracts.read("order_lines").coalesce(1).write.parquet(
            str(landing_dir), "append"
        )
        queries[1].processAllAvailable()
    updated_silver_sql = joined_sql(customers=f"({current_customers_sql()})")
    expected_sql = f"SELECT {STABLE_SILVER_COLUMNS} FROM ({updated_silver_sql})"
    assert_matches_sql(
        silver.read_silver(warehouse).drop("receipt_time"), expected_sql, rough_dir
    )


def test_with_state_partitions_does_not_modify_shared_session(spark, rough_dir):
    stream_session = with_state_partitions(
        Extracts(spark, rough_dir).stream("order_lines"), 3
    ).sparkSession
    assert [
        session.conf.get("spark.sql.shuffle.partitions")
        for session in (stream_session, spark)
    ] == ["3", "8"]


def test_with_state_partitions_skips_startup_only_configs(spark, rough_dir):
    shared_session = spark.newSession()
    # Mimic how the session builder stores its configs when a session is already running.
    shared_session._jsparkSession.sessionState().conf().setConfString(
        "spark.driver.extraJavaOptions", "-Dlater=true"
    )
    shared_session.conf.set("spark.starloom.example", "kept")
    stream_session = with_state_partitions(
        Extracts(shared_session, rough_dir).stream("order_lines"), 3
    ).sparkSession
    assert stream_session.conf.get("spark.starloom.example") == "kept"
