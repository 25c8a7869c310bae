"""Tests of physical plan properties that determine whether a job that is correct on small data also scales."""

import re

import pytest
from pyspark.sql import functions as F

from starloom.operators import skew
from starloom.operators.merge import merge_right
from starloom.operators.ordering import OrderedGroups
from starloom.operators.star import DimensionRole, count_matches, denormalize
from starloom.plans import customer_reports, sales_reports, shipping_reports, silver
from starloom.plans.dimensions import Dimensions
from starloom.plans.facts import get_current_orders
from starloom.sources.extracts import Extracts
from starloom.streaming.bronze import build_intake_rows
from tests.conftest import scale_dir


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def extracts(spark, rough_dir) -> Extracts:
    return Extracts(spark, rough_dir)


@pytest.fixture
def as_if_large(settings) -> None:
    """Simulate large data by disabling automatic broadcasts and lowering AQE size thresholds to a few kilobytes."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )


def largest_task_share(df) -> float:
    row_counts = (
        df.select(F.spark_partition_id().alias("task"), "*")
        .toArrow()["task"]
        .to_pandas()
        .value_counts()
    )
    return row_counts.max() / row_counts.sum()


def test_bronze_parses_in_the_jvm_without_a_shuffle(extracts, plan_of):
    plan = plan_of(build_intake_rows(extracts.read("order_files"), rescue=True))
    assert "Exchange" not in plan and "Python" not in plan


def test_raw_files_are_repartitioned_only_if_cores_would_be_idle(
    spark, plan_of, monkeypatch
):
    extracts = Extracts(spark, scale_dir("sf0.1"))
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    monkeypatch.setattr("starloom.sources.extracts._LEAST_BYTES_PER_TASK", 1024)
    assert largest_task_share(extracts.read_files("order_files")) < 0.3
    monkeypatch.setattr("starloom.sources.extracts._USUAL_BYTES_PER_TASK", 1024)
    assert "Exchange" not in plan_of(extracts.read_files("order_files"))


def test_file_body_is_not_copied_to_exploded_records(extracts, plan_of):
    plan = plan_of(build_intake_rows(extracts.read("order_files"), rescue=True))
    passthrough_columns = re.search(
        r"Arguments: posexplode\(.*\), \[(.*?)\], true", plan
    )[1]
    assert re.findall(r"(\w+)#", passthrough_columns) == ["source_file", "problem"]


def test_current_orders_are_partially_aggregated_before_a_single_shuffle(
    extracts, plan_of
):
    plan = plan_of(get_current_orders(extracts.read("order_lines"), "status"))
    assert "partial_max" in plan and plan.count("hashpartitioning") == 1


def test_dimensions_are_broadcast_only_below_size_threshold(
    extracts, plan_of, settings
):
    def get_silver_plan() -> str:
        bronze_df = silver.to_bronze(extracts.read("order_lines"))
        return plan_of(silver.to_silver(bronze_df, Dimensions.from_extracts(extracts)))

    assert "hashpartitioning" not in get_silver_plan()
    settings({"spark.sql.autoBroadcastJoinThreshold": 1})
    assert "Broadcast" not in get_silver_plan()


@pytest.mark.parametrize(
    "query",
    [
        sales_reports.gold_daily_sales_trend,
        sales_reports.gold_product_pairs,
        shipping_reports.gold_open_order_backlog,
        customer_reports.gold_customer_value,
        customer_reports.gold_customer_cohorts,
    ],
)
def test_reports_avoid_cross_joins_and_unpartitioned_windows(
    spark, rough_dir, plan_of, query
):
    plan = plan_of(query(spark, rough_dir))
    assert "Cartesian" not in plan and "NestedLoop" not in plan
    assert not re.search(
        r"windowspecdefinition\((\S+ (ASC|DESC)|specifiedwindowframe)", plan
    )


@pytest.mark.parametrize("join", [denormalize, count_matches])
def test_hot_fact_key_is_split_across_tasks(spark, as_if_large, join):
    fact_df = spark.range(90_000, numPartitions=16).selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS payload"
    )
    dimension_df = spark.range(90_000).selectExpr("id + 0 AS member", "id AS name")
    role = DimensionRole("role", F.col("key"), dimension_df, "member", {"name": "name"})
    assert largest_task_share(join(fact_df, [role])) < 0.1


def test_many_to_many_join_key_is_split_across_tasks(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    skewed_df = spark.range(400).selectExpr("7 AS key", "id")
    assert largest_task_share(merge_right(skewed_df, skewed_df, "key")) < 0.1


def test_window_over_hot_key_is_split_across_tasks(spark, as_if_large, tiny_tasks):
    skewed_df = spark.range(30_000).selectExpr("7 AS key", "id")
    running_totals = OrderedGroups.of(skewed_df, ["key"], ["id"]).with_sum_before(
        "total", F.col("id")
    )
    assert largest_task_share(running_totals.rows()) < 0.2


def test_hot_key_in_fact_and_dimension_is_split_without_aqe(
    spark, as_if_large, settings, monkeypatch
):
    settings({"spark.sql.adaptive.enabled": False})
    monkeypatch.setattr(skew, "HOT_KEY_ROWS", 1000)
    skewed_df = spark.range(400).selectExpr("if(id < 0, id, 7) AS key", "id")
    joined_df = denormalize(
        skewed_df,
        [DimensionRole("role", F.col("key"), skewed_df, "key", {"name": "id"})],
    )
    assert (
        largest_task_share(joined_df) < 0.1
        and joined_df.distinct().count() == joined_df.count() == 400 * 400
    )


def test_salting_grid_is_sized_for_each_hot_key(spark, tiny_tasks):
    keys_df = spark.range(30_000).select(
        F.least(F.floor(F.col("id") / 10), F.lit(1500))
    )
    grids_df = skew.SaltingGrids.of(keys_df, keys_df).parts
    assert (
        grids_df.where("_left_parts > 1").count() == 1501
        and grids_df.agg(F.max("_left_parts")).first()[0] == 3750
    )
