"""Tests of shuffle counts for wide order lines when customers and addresses are too large to broadcast."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators import gathering, sieve, skew
from starloom.operators.star import (
    DimensionRole,
    count_matches,
    count_wide_matches,
    denormalize,
)
from starloom.plans.dimensions import DIM_CUSTOMER, Dimensions, with_address_key
from starloom.plans.erasure import erase_customers
from starloom.plans.silver import REJECTS, SILVER, to_bronze, load_silver, to_silver
from starloom.plans.silver_repair import backfill_silver
from starloom.schemas import EXTRACTS
from starloom.storage.loads import Load
from starloom.storage.table import Table
from starloom.streaming.runner import running
from starloom.streaming.silver import catch_up_silver, start_live_silver
from tests.comparison import collect_sorted


def generate_extract_df(
    spark, extract: str, count: int, **column_exprs: str
) -> DataFrame:
    """Generate synthetic extract rows from SQL expressions over ``id``; unspecified columns are null."""
    columns = (
        F.expr(column_exprs.get(name, "NULL")).cast(dtype).alias(name)
        for name, dtype in EXTRACTS[extract].items()
    )
    return spark.range(count, numPartitions=2).select(*columns)


def count_column_shuffles(column: str, plan: str) -> int:
    return sum(
        f"{column}#" in exchange
        for exchange in re.findall(r"\) Exchange\nInput .*", plan)
    )


def count_shuffled_rows(column: str, df: DataFrame, capsys) -> int:
    df.collect()
    df.explain("formatted")
    plan = capsys.readouterr().out
    stages = re.findall(rf"\((\d+)\) ShuffleQueryStage\nOutput .*{column}#", plan)
    row_counts = dict(
        re.findall(r"ShuffleQueryStage \((\d+)\).*rowCount=([\d.E+]+)", plan)
    )
    return sum(int(float(row_counts[stage])) for stage in stages)


@pytest.fixture
def dimensions(spark, settings) -> Dimensions:
    settings({"spark.sql.autoBroadcastJoinThreshold": 500})
    return Dimensions(
        generate_extract_df(
            spark, "customer_docs", 90, doc_id="id", customer_id="id", first_name="id"
        ),
        with_address_key(
            generate_extract_df(spark, "addresses", 100, address_id="id", city="id")
        ),
        generate_extract_df(spark, "products", 1, product_id="id"),
        generate_extract_df(
            spark, "calendar_days", 2, calendar_date="make_date(2024, id + 1, 1)"
        ),
    )


@pytest.fixture
def lines(spark, tmp_path) -> DataFrame:
    """Return 200 order lines spanning two months, 20 of which have an unknown customer."""
    date_exprs = dict.fromkeys(
        ("order_date", "due_date", "ship_date"), "make_date(2024, id % 2 + 1, 1)"
    )
    key_exprs = dict.fromkeys(
        ("customer_id", "ship_to_address_id", "bill_to_address_id"), "id % 100"
    )
    df = generate_extract_df(
        spark,
        "order_lines",
        200,
        **date_exprs,
        **key_exprs,
        product_id="0",
        rowguid="id",
        record_no="id",
    )
    df.write.parquet(folder := str(tmp_path / "lines"))
    return spark.read.parquet(folder)


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Provide a function that returns the query plans of all table writes since it was last called."""

    def patch_write_method(method: str) -> None:
        original_write = getattr(Table, method)

        def explain_and_write(table, rows, *args, **kwargs) -> None:
            for df in rows.values() if isinstance(rows, dict) else [rows]:
                df.explain("formatted")
            original_write(table, rows, *args, **kwargs)

        monkeypatch.setattr(Table, method, explain_and_write)

    for method in ("append", "rewrite", "rewrite_partitions"):
        patch_write_method(method)
    return lambda: capsys.readouterr().out


@pytest.fixture
def odd_star(spark, settings) -> tuple[DataFrame, list[DimensionRole]]:
    """Build facts with duplicate rows and null, unmatched and hot keys, and a dimension with null and duplicate keys."""
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    key_exprs = (
        "if(id < 600, 1, nullif(id % 13, 5)) AS a",
        "if(id < 600, 7, nullif(id % 11, 4)) AS b",
    )
    facts_df = spark.range(900, numPartitions=2).selectExpr(
        *key_exprs, "nullif(id DIV 700, 1) AS month", "id DIV 2 AS payload"
    )
    dimension_df = spark.range(13, numPartitions=1).selectExpr(
        "nullif(id % 10, 9) AS key", "id"
    )
    return facts_df, [
        DimensionRole(name, F.col(name), dimension_df, "key", {f"{name}_member": "id"})
        for name in "ab"
    ]


def test_gather_by_preserves_rows_and_spreads_hot_keys(odd_star, monkeypatch):
    expected = collect_sorted(denormalize(*odd_star))
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 50)
    monkeypatch.setattr(gathering, "ROWS_PER_TASK", 150)
    clustered_df = denormalize(*odd_star, gather_by="month")
    assert collect_sorted(clustered_df) == expected
    partition_counts = (
        clustered_df.groupBy(F.spark_partition_id(), "month").count().collect()
    )
    assert max(row["count"] for row in partition_counts) < len(expected) / 4
    assert len(partition_counts) <= len({row[0] for row in partition_counts}) + 1


def test_backfill_shuffles_lines_once(warehouse, lines, dimensions, written_plans):
    backfill_silver(
        warehouse, to_bronze(lines), dimensions, date(2024, 1, 1), date(2024, 1, 31)
    )
    assert count_column_shuffles("rowguid", written_plans()) == 1
    assert warehouse.read(SILVER).count() == 90


def test_erasure_does_not_shuffle_lines(
    spark, warehouse, lines, dimensions, written_plans
):
    warehouse.replace(DIM_CUSTOMER, dimensions.customers)
    warehouse.replace(SILVER, to_silver(to_bronze(lines), dimensions))
    erase_customers(warehouse, spark.range(10).toDF("customer_id"), [SILVER])
    plans = written_plans()
    assert "rowguid" in plans and count_column_shuffles("rowguid", plans) == 0
    assert collect_sorted(
        warehouse.read(SILVER).agg(F.count("*"), F.count("customer_id"))
    ) == [(180, 160)]


def test_count_wide_matches_equals_count_matches_with_one_shuffle(odd_star, capsys):
    match_counts_df = count_wide_matches(*odd_star)
    match_counts_df.explain("formatted")
    assert count_column_shuffles("payload", capsys.readouterr().out) == 1
    assert collect_sorted(match_counts_df) == collect_sorted(count_matches(*odd_star))


def test_only_unmatched_facts_are_shuffled_when_keys_exceed_broadcast_threshold(
    spark, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    facts_df = spark.range(900, numPartitions=2).selectExpr(
        "id AS a", "id * 2 AS payload"
    )
    match_counts_df = count_wide_matches(
        facts_df,
        [DimensionRole("a", F.col("a"), spark.range(880).toDF("key"), "key", {})],
    )
    assert count_shuffled_rows("payload", match_counts_df, capsys) == 20


def test_bloom_filter_false_positives_do_not_change_match_counts(odd_star, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 1)
    assert collect_sorted(count_wide_matches(*odd_star)) == collect_sorted(
        count_matches(*odd_star)
    )


def test_live_silver_shuffles_lines_at_most_once_per_table(
    spark, warehouse, lines, dimensions, written_plans, tmp_path
):
    (tmp_path / "updates").mkdir()
    updates_df = spark.readStream.schema(
        generate_extract_df(spark, "customer_updates", 0).schema
    ).parquet(str(tmp_path / "updates"))
    bronze_df = to_bronze(
        spark.readStream.schema(lines.schema).parquet(str(tmp_path / "lines"))
    )
    queries = start_live_silver(
        warehouse, bronze_df, updates_df, dimensions, every="1 second"
    )
    with running(*queries):
        queries[1].processAllAvailable()
    assert 1 <= count_column_shuffles("rowguid", written_plans()) <= 2
    assert [warehouse.read(table).count() for table in (SILVER, REJECTS)] == [180, 20]


def test_replayed_load_does_not_read_its_input(warehouse, lines, dimensions):
    load_silver(warehouse, to_bronze(lines), dimensions, Load("lines"))
    fail_on_read_df = lines.where(F.isnull(F.assert_true(F.col("record_no") < 0)))
    load_silver(warehouse, to_bronze(fail_on_read_df), dimensions, Load("lines"))
    assert warehouse.read(SILVER).count() == 180


def test_silver_stream_shuffles_lines_once(
    spark, warehouse, lines, dimensions, written_plans, tmp_path
):
    bronze_df = to_bronze(
        spark.readStream.schema(lines.schema).parquet(str(tmp_path / "lines"))
    )
    catch_up_silver(warehouse, bronze_df, dimensions)
    assert count_column_shuffles("rowguid", written_plans()) == 1
    assert warehouse.read(SILVER).count() == 180
