"""Product recommendations based on each customer's category affinity and on product popularity.

A product's score for a customer is its share of its category's buyers, times the number of products
of that category the customer has ordered; plus its share of all buyers, times a constant. Within each
ranking group (``shelf``: a category, or the whole catalogue) scores therefore follow popularity, so the
best products a customer hasn't ordered are always near the top of a group. This gives the exact top
ten without a cross join of customers and products.
"""

from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.values import timestamp_ntz_literal, or_zero
from starloom.operators.ordering import OrderedGroups
from starloom.operators.skew import is_broadcastable
from starloom.plans.lookups import UNKNOWN
from starloom.sources.extracts import Extracts
from starloom.storage.folders import materialize

# Overall popularity has the same weight as this many products in the customer's order history.
POPULARITY_WEIGHT = 3.0
# Approximate maximum number of candidates ranked per task.
CANDIDATES_PER_TASK = 1_000_000


def _ranking_groups() -> Column:
    """Explode each product into two ranking groups: its category, and null for the whole catalogue."""
    return F.explode(F.array("category", F.lit(None))).alias("shelf")


def recommend(lines: DataFrame, products: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` products that each customer in ``lines`` hasn't ordered, ranked by ``position``."""
    catalogue = products.select("product_id", "category").fillna({"category": UNKNOWN})
    purchases = lines.select("customer_id", "product_id").dropna().distinct()
    history = materialize(purchases.join(catalogue, "product_id"), "history")
    # A customer has at most three rows per catalogue product, regardless of order volume, so one shuffle by
    # customer before exploding the candidates serves all later steps. Set the partition count explicitly: Spark
    # would base it on the history, but each history row can add ``count + 1`` candidates per ranking group.
    max_candidates = history.count() * (2 * count + 3)
    num_tasks = max(
        ceil(max_candidates / CANDIDATES_PER_TASK),
        lines.sparkSession.sparkContext.defaultParallelism,
    )
    by_customer = history.repartition(num_tasks, "customer_id")
    rankings = _rank_by_popularity(history, catalogue)

    # Search deep enough in each group to leave ``count`` products after excluding the customer's purchases.
    search_depth = F.col("owned") + count
    affinity = F.when(F.isnull("slot.shelf"), 0).otherwise(F.col("owned"))
    candidates = (
        by_customer.select("customer_id", _ranking_groups())
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("owned"))
        .withColumn("rank", F.explode(F.sequence(F.lit(0), search_depth - 1)))
        .select("customer_id", "owned", F.struct("shelf", "rank").alias("slot"))
        .join(rankings, "slot")
        .withColumn(
            "score",
            affinity * F.col("shelf_share")
            + POPULARITY_WEIGHT * F.col("overall_share"),
        )
    )
    if not is_broadcastable(rankings):
        candidates = candidates.repartition(num_tasks, "customer_id")
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        candidates.select("customer_id", "product_id", "score")
        .unionByName(by_customer.drop("category"), allowMissingColumns=True)
        .groupBy("customer_id", "product_id")
        .agg(
            F.max("score").alias("score"), F.every(F.isnotnull("score")).alias("is_new")
        )
        .where("is_new")
        .select(
            "customer_id",
            F.row_number().over(rank_window).alias("position"),
            "product_id",
        )
        .where(F.col("position") <= count)
    )


def _rank_by_popularity(history: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each product's ``slot`` (group and popularity rank) and buyer shares in both of its ranking groups."""
    counts = catalogue.join(history.groupBy("product_id").count(), "product_id", "left")
    buyers = materialize(
        counts.select(
            "product_id", or_zero("count").alias("buyers"), _ranking_groups()
        ),
        "buyers",
    )
    totals = buyers.groupBy(F.col("shelf").alias("total_of")).agg(
        F.sum("buyers").alias("shelf_buyers")
    )
    all_buyers = buyers.where(F.isnull("shelf")).agg(F.sum("buyers")).scalar()
    groups = OrderedGroups.of(
        buyers.withColumn("rarity", -F.col("buyers")),
        ["shelf"],
        ["rarity", "product_id"],
    )
    rankings = (
        groups.with_sum_before("rank", F.lit(1))
        .rows()
        .join(totals, F.equal_null("shelf", "total_of"))
        .select(
            F.struct("shelf", "rank").alias("slot"),
            "product_id",
            or_zero(F.try_divide("buyers", "shelf_buyers")).alias("shelf_share"),
            or_zero(F.try_divide("buyers", all_buyers)).alias("overall_share"),
        )
    )
    return materialize(rankings, "shelves")


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend to each customer ten products that they haven't ordered yet, best first.

    Only orders before July 2024 are used for training, so later orders can be used for evaluation.
    """
    extracts = Extracts(spark, data_dir)
    history = extracts.read("order_lines").where(
        F.col("order_date") < timestamp_ntz_literal(datetime(2024, 7, 1))
    )
    return recommend(history, extracts.read("products"))
