"""Exact co-occurrence counts for item pairs in baskets of any size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.skew import prepare_for_skew_join
from starloom.storage.folders import materialize

# Baskets are split into blocks of about this many items. No row ever holds more than two blocks.
BLOCK_ITEMS = 256


def find_frequent_pairs(
    rows: DataFrame, basket_col: str, item_col: str, min_support: int
) -> DataFrame:
    """Return pairs ``item_a < item_b`` that co-occur in at least ``min_support`` ``baskets``, with their ``lift``.

    Both input columns must hold non-null integers. Three optimizations limit the work without affecting
    the counts. Items below the minimum support are pruned first. The ``min_support - 1`` largest
    multi-block baskets are excluded from pair generation: a frequent pair must also occur in another
    basket, so they are only checked for candidate pairs afterwards. The remaining large baskets are
    tiled across tasks.
    """
    basket_items = materialize(
        rows.select(basket_col, item_col).toDF("basket", "item").distinct(), "baskets"
    )
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = basket_sizes.where(F.col("size") > BLOCK_ITEMS)
    largest_ids = [
        row.basket
        for row in large_baskets.orderBy(F.desc("size")).limit(min_support).collect()
    ]
    excluded_ids = largest_ids[: min_support - 1]
    is_excluded = F.col("basket").isin(excluded_ids)

    item_support = basket_items.groupBy("item").agg(
        F.count("*").alias("support"),
        F.collect_list(F.when(is_excluded, F.col("basket"))).alias("giants"),
    )
    frequent_items = prepare_for_skew_join(
        item_support.where(F.col("support") >= min_support), "item"
    )
    candidate_items = basket_items.where(~is_excluded).join(
        frequent_items, "item", "left_semi"
    )
    pair_counts = _count_pairs(
        _build_tiles(candidate_items, large_baskets)
        if len(largest_ids) > len(excluded_ids)
        else _build_single_block_tiles(candidate_items)
    )

    basket_count = basket_sizes.agg(F.count("*")).scalar()
    expected_count = (
        F.col("support_a").cast("double") * F.col("support_b") / basket_count
    )
    return (
        pair_counts.where(F.col("count") >= min_support - len(excluded_ids))
        .join(frequent_items.toDF("item_a", "support_a", "giants_a"), "item_a")
        .join(frequent_items.toDF("item_b", "support_b", "giants_b"), "item_b")
        .withColumn(
            "baskets",
            F.col("count") + F.size(F.array_intersect("giants_a", "giants_b")),
        )
        .where(F.col("baskets") >= min_support)
        .select(
            "item_a",
            "item_b",
            "baskets",
            (F.col("baskets") / expected_count).alias("lift"),
        )
    )


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count the tiles containing each unordered pair of distinct items from ``items`` and ``others``."""
    return (
        tiles.select(F.explode("items").alias("item"), "others", "is_diagonal")
        .select("item", F.explode("others").alias("other"), "is_diagonal")
        .where(~F.col("is_diagonal") | (F.col("item") < F.col("other")))
        .groupBy(
            F.least("item", "other").alias("item_a"),
            F.greatest("item", "other").alias("item_b"),
        )
        .count()
    )


def _build_single_block_tiles(basket_items: DataFrame) -> DataFrame:
    """Build one tile per basket, assuming each basket fits in a single block."""
    baskets = basket_items.groupBy("basket").agg(F.collect_list("item").alias("items"))
    return baskets.withColumns({"others": F.col("items"), "is_diagonal": F.lit(True)})


def _build_tiles(basket_items: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Build one tile row per pair of blocks in a basket. A small basket has one block and one tile."""
    blocks = (
        basket_items.join(
            prepare_for_skew_join(large_baskets, "basket"), "basket", "left"
        )
        .withColumn("blocks", F.coalesce(F.ceil(F.col("size") / BLOCK_ITEMS), F.lit(1)))
        .groupBy("basket", "blocks", F.pmod(F.hash("item"), "blocks").alias("block"))
        .agg(F.collect_list("item").alias("items"))
    )
    other_block = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicated = blocks.select("basket", "block", other_block.alias("partner"), "items")
    tiles = replicated.join(
        replicated.toDF("basket", "partner", "block", "others"),
        ["basket", "block", "partner"],
    )
    return tiles.where(F.col("block") <= F.col("partner")).withColumn(
        "is_diagonal", F.col("block") == F.col("partner")
    )
