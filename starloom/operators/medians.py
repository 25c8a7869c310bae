"""Exact medians for groups of any size.

Spark's built-in median collects a group's values in one task. Here, a first pass builds a fine-grained
histogram to locate the bin containing the median, and a second pass ranks only the values in that bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.sql import quote, quoted
from starloom.functions.values import is_finite, or_zero
from starloom.operators.ordering import OrderedGroups
from starloom.storage.folders import materialize

# Each bin is about 1% wide, so fewer than 300,000 bins cover the full range of doubles.
_BINS_PER_DOUBLING = 64
_MIN_EXPONENT = -1075


def exact_medians(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``median`` of the finite values in ``column`` for each group that has any.

    For an even number of values, this is the mean of the middle two. ``keys`` must not be null.
    """
    group_cols = quoted(keys)
    values = df.select(*group_cols, F.col(quote(column)).alias("_value")).where(
        is_finite("_value")
    )
    median_ranges = materialize(_median_bin_ranges(values, group_cols), "middle_ranges")
    value_counts = (
        values.join(median_ranges, list(keys))
        .where(F.col("_value").between(F.col("_low"), F.col("_high")))
        .groupBy(*group_cols, "_middle", "_value")
        .agg(F.count("*").alias("_count"))
    )
    ranked = OrderedGroups.of(
        materialize(value_counts, "middle_values"), keys, ["_value"]
    )

    def get_value_at_rank(rank: Column) -> Column:
        return F.max(F.when(F.col("_below") <= rank, F.col("_value")))

    median = (
        get_value_at_rank(F.floor("_middle")) + get_value_at_rank(F.ceil("_middle"))
    ) / 2
    return (
        ranked.with_sum_before("_below", F.col("_count"))
        .rows()
        .groupBy(*group_cols)
        .agg(median.alias("median"))
    )


def _median_bin_ranges(values: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the value range of each group's one or two median bins, and the median's rank within it."""
    magnitude = (F.log2(F.abs("_value")) - _MIN_EXPONENT) * _BINS_PER_DOUBLING
    bins = values.groupBy(
        *group_cols, or_zero(F.floor(F.signum("_value") * magnitude)).alias("_bin")
    ).agg(
        F.count("*").alias("_count"),
        F.min("_value").alias("_low"),
        F.max("_value").alias("_high"),
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_count = F.sum("_count").over(group_window.orderBy("_bin")) - F.col(
        "_count"
    )
    # Ranks are zero-based. For an even number of values, the median falls halfway between two ranks.
    median_rank = (F.sum("_count").over(group_window) - 1) / 2
    return (
        bins.withColumn("_middle", median_rank - preceding_count)
        .where((F.col("_middle") > -1) & (F.col("_middle") < F.col("_count")))
        .groupBy(*group_cols)
        .agg(
            F.min("_low").alias("_low"),
            F.max("_high").alias("_high"),
            F.max("_middle").alias("_middle"),
        )
    )
