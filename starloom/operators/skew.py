"""Shared data skew utilities for distributing hot keys across tasks."""

from dataclasses import dataclass
from math import sqrt
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import quote, quoted
from starloom.storage.folders import materialize

# A key with more rows than this is split over several tasks.
HOT_KEY_ROWS = 50_000


def hot_keys(key_stats: DataFrame, rows: Column) -> DataFrame | None:
    """Filter a per-key summary to keys whose ``rows`` exceeds ``HOT_KEY_ROWS``, or return None if there are none.

    The result is materialized so that Spark knows its size and broadcasts it exactly when it is small enough.
    """
    hot_key_stats = materialize(key_stats.where(rows > HOT_KEY_ROWS), "hot_keys")
    return None if hot_key_stats.isEmpty() else hot_key_stats


@dataclass(frozen=True)
class SaltingGrids:
    """Two-sided salting for join keys with many rows or high fan-out, independent of the session config.

    Each hot key gets a grid, with left-side salt buckets as rows and right-side salt buckets as columns.
    Adding ``_left_cell`` and ``_right_cell`` to the join condition then distributes the cells across tasks.
    """

    parts: DataFrame

    @classmethod
    def of(cls, left_keys: DataFrame, right_keys: DataFrame) -> Self | None:
        """Build grids from two single-column DataFrames of join keys, or return None if no key needs salting."""
        tagged_keys = (
            left_keys.select("*", F.lit(True))
            .union(right_keys.select("*", F.lit(False)))
            .toDF("key", "is_left")
        )
        key_counts = tagged_keys.groupBy("key").agg(
            F.count_if("is_left").alias("lefts"),
            F.count_if(~F.col("is_left")).alias("rights"),
        )
        return cls.for_sizes(key_counts)

    @classmethod
    def for_sizes(cls, key_counts: DataFrame) -> Self | None:
        """Like ``of``, but from precomputed row counts: one row per ``key``, with ``lefts`` and ``rights``."""
        hot_key_counts = hot_keys(
            key_counts, (F.col("lefts") + 1.0) * (F.col("rights") + 1.0)
        )
        if hot_key_counts is None:
            return None
        bucket_counts = hot_key_counts.select(
            "key", _parts("lefts", "rights"), _parts("rights", "lefts")
        )
        return cls(bucket_counts.toDF("_hot_key", "_left_parts", "_right_parts"))

    def scatter(self, rows: DataFrame, key: Column, side: str) -> DataFrame:
        """Salt the rows of one join ``side``, either 'left' or 'right'.

        Each row is assigned one salt bucket on its own side and replicated to every bucket of the
        other side. ``_<side>_copies`` holds the replication factor.
        """
        other_side = "right" if side == "left" else "left"
        num_buckets, num_other_buckets = (
            F.coalesce(f"_{name}_parts", F.lit(1)) for name in (side, other_side)
        )
        hashable_cols = [
            name
            for name, dtype in rows.dtypes
            if "map<" not in dtype and "variant" not in dtype
        ]
        # The partition ID also spreads identical rows and, unlike a random salt, is stable across task retries.
        salted = rows.withColumn(
            "_salt", F.xxhash64(*quoted(hashable_cols), F.spark_partition_id())
        )
        cell_id = F.shiftleft("_left_part", 32) + F.col("_right_part")
        return (
            salted.join(self.parts, key.eqNullSafe(F.col("_hot_key")), "left")
            .withColumn(f"_{side}_part", F.pmod("_salt", num_buckets))
            .withColumn(
                f"_{other_side}_part",
                F.explode(F.sequence(F.lit(0), num_other_buckets - 1)),
            )
            .select(
                *quoted(rows.columns),
                num_other_buckets.alias(f"_{side}_copies"),
                cell_id.alias(f"_{side}_cell"),
            )
        )


def _parts(count_col: str, other_count_col: str) -> Column:
    """Return one side's salt bucket count, keeping cells as square as possible to minimize replication."""
    other_rows_per_cell = F.least(
        F.greatest(other_count_col, F.lit(1)), F.lit(sqrt(HOT_KEY_ROWS))
    )
    return F.greatest(
        F.ceil(F.col(count_col) * other_rows_per_cell / HOT_KEY_ROWS), F.lit(1)
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(rows.sparkSession)
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def prepare_for_skew_join(aggregated: DataFrame, key: str) -> DataFrame:
    """Prepare a per-key aggregate to be joined back to rows that may be skewed on that key.

    Adaptive query execution (AQE) splits a hot key only if both join inputs come directly from a shuffle.
    An aggregate is already partitioned by its key and would not be shuffled again, so the key is wrapped
    in a no-op expression that hides this from the optimizer. That costs an extra shuffle of one row per key.
    """
    return aggregated.withColumn(key, F.element_at(F.array(quote(key)), 1))
