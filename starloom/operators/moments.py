"""Single-pass means, variances and covariances for all column pairs, using pairwise-complete rows.

Hundreds of separate ``corr`` aggregates are too wide for Spark to compile. Instead, each task reduces
its partition with a few matrix products, and Spark merges the partial results for each pair using the
update formulas of Chan, Golub and LeVeque (1983).
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.sql import quoted
from starloom.session import pickle_module_by_value

pickle_module_by_value(__name__)

_MOMENTS_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, squares_a double, squares_b double, products double"


def pairwise_moments(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return moments for each index pair ``a <= b`` of ``columns`` that are both finite in ``n > 0`` rows.

    ``squares_a``, ``squares_b`` and ``products`` are the sums of squares and cross products over those
    rows, centred on ``mean_a`` and ``mean_b``. The sum of squares is exactly 0 for a constant column.
    """
    values = df.select(*(F.col(column).cast("double") for column in quoted(columns)))
    partition_moments = values.mapInArrow(_summarize_partition, _MOMENTS_SCHEMA)
    n = F.col("n")
    delta_a = F.col("mean_a") - F.col("centre_a")
    delta_b = F.col("mean_b") - F.col("centre_b")
    return (
        partition_moments.withColumns(
            {"centre_a": _pooled("mean_a"), "centre_b": _pooled("mean_b")}
        )
        .groupBy("a", "b")
        .agg(
            F.sum(n).alias("n"),
            F.max("centre_a").alias("mean_a"),
            F.max("centre_b").alias("mean_b"),
            F.sum(F.col("squares_a") + n * delta_a * delta_a).alias("squares_a"),
            F.sum(F.col("squares_b") + n * delta_b * delta_b).alias("squares_b"),
            F.sum(F.col("products") + n * delta_a * delta_b).alias("products"),
        )
    )


def _pooled(mean_col: str) -> Column:
    """Return a column pair's pooled mean across partitions, exact if all partition means are equal."""
    pair_window = Window.partitionBy("a", "b")
    weighted_mean = F.sum(F.col("n") * F.col(mean_col)).over(pair_window) / F.sum(
        "n"
    ).over(pair_window)
    return F.when(
        F.min(mean_col).over(pair_window) == F.max(mean_col).over(pair_window),
        F.col(mean_col),
    ).otherwise(weighted_mean)


class _Moments(NamedTuple):
    """Square matrices whose entry ``[a, b]`` describes column ``a`` over the rows where ``b`` is also finite."""

    counts: np.ndarray
    means: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _summarize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one ``_MOMENTS_SCHEMA`` row per pair, holding one batch in memory at a time."""
    batch_moments = (
        _compute_moments(np.asarray(batch.to_tensor(null_to_nan=True)))
        for batch in batches
        if batch.num_rows
    )
    if (first := next(batch_moments, None)) is None:
        return
    total = reduce(_merge_moments, batch_moments, first)
    a, b = np.nonzero(np.triu(total.counts))
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": total.counts[a, b].astype(np.int64),
            "mean_a": total.means[a, b],
            "mean_b": total.means[b, a],
            "squares_a": total.squares[a, b],
            "squares_b": total.squares[b, a],
            "products": total.products[a, b],
        }
    )


def _compute_moments(values: np.ndarray) -> _Moments:
    finite_mask = np.isfinite(values)
    weights = finite_mask.astype(float)
    counts = weights.T @ weights
    column_means = np.where(finite_mask, values, 0).sum(axis=0) / np.maximum(
        counts.diagonal(), 1
    )
    centred = np.where(finite_mask, values - column_means, 0)
    offsets = centred.T @ weights / np.maximum(counts, 1)
    raw_squares = (centred**2).T @ weights
    means = column_means[:, None] + offsets
    squares = raw_squares - counts * offsets**2
    products = centred.T @ centred - counts * offsets * offsets.T
    # Recompute from the raw values after catastrophic cancellation, e.g. for a constant column.
    for a, b in np.argwhere((counts > 0) & (squares <= 1e-4 * raw_squares)):
        pair = values[finite_mask[:, a] & finite_mask[:, b]][:, [a, b]]
        pair_means = pair[0] + (pair - pair[0]).mean(axis=0)
        (squares[a, b], products[a, b]), (products[b, a], squares[b, a]) = (
            pair - pair_means
        ).T @ (pair - pair_means)
        means[a, b], means[b, a] = pair_means
    return _Moments(counts, means, squares, products)


def _merge_moments(one: _Moments, other: _Moments) -> _Moments:
    counts = one.counts + other.counts
    other_weight = other.counts / np.maximum(counts, 1)
    deltas = np.where(one.counts > 0, other.means - one.means, 0)
    return _Moments(
        counts,
        np.where(one.counts > 0, one.means + deltas * other_weight, other.means),
        one.squares + other.squares + deltas**2 * one.counts * other_weight,
        one.products + other.products + deltas * deltas.T * one.counts * other_weight,
    )
