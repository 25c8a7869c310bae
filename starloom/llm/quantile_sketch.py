"""Quantile sketches stored as rows of logarithmic bucket counts (Masson, Rim and Lee, "DDSketch", 2019).

Sketches merge by summing counts, so they are independent of partitioning, and sketches from different
crawls can be stored and combined later. A group has at most a few thousand buckets per signal.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Buckets are evenly spaced below this value, so zero also maps to a bucket.
_RESOLUTION = 1e-3
_BUCKET_WIDTH = 2 * math.log1p(RELATIVE_ERROR)


def bucket_index(value: Column) -> Column:
    """Return the bucket index of a non-negative value."""
    return F.round(F.log1p(value / _RESOLUTION) / _BUCKET_WIDTH).cast("int")


def sketch(
    df: DataFrame, keys: Sequence[str], signals: Mapping[str, Column]
) -> DataFrame:
    """Sketch non-negative signals as a ``count`` per ``keys``, ``signal`` and ``bucket``. Null values are ignored."""
    buckets = [bucket_index(value).alias(name) for name, value in signals.items()]
    unpivoted_df = df.select(*keys, *buckets).unpivot(
        list(keys), list(signals), "signal", "bucket"
    )
    return (
        unpivoted_df.where(F.col("bucket").isNotNull())
        .groupBy(*keys, "signal", "bucket")
        .count()
    )


def merge_sketches(sketches_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge finer-grained or repeated sketches into one sketch per value of ``keys``."""
    return sketches_df.groupBy(*keys, "signal", "bucket").agg(
        F.sum("count").alias("count")
    )


def quantiles(
    sketches_df: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` and one quantile column per entry in ``probabilities``, by group and ``signal``."""
    window = Window.partitionBy(*keys, "signal")
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = F.expm1(F.col("bucket") * _BUCKET_WIDTH) * _RESOLUTION
    quantile_cols = [
        F.min(F.when(F.col("reached") >= prob, bucket_value)).alias(name)
        for name, prob in probabilities.items()
    ]
    return (
        sketches_df.withColumn("reached", cdf)
        .groupBy(*keys, "signal")
        .agg(F.sum("count").alias("count"), *quantile_cols)
    )
