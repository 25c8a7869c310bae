"""A top-down forecast of daily order lines per category.

Daily counts for a single category are too noisy to estimate seasonality. Trend, seasonality and
weekday effects are therefore fitted to the daily total, which is then allocated by category share.
Both steps use every day that has orders, with a weight that decays with age but never reaches zero.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.values import or_zero
from starloom.plans.facts import get_current_lines
from starloom.plans.lookups import with_category
from starloom.sources.extracts import Extracts
from starloom.storage.folders import materialize

DAYS_PER_YEAR = 365.25
# L2 penalty, in equivalent days of data. Shrinks trend and seasonality towards zero when the history is short.
RIDGE_PENALTY = 2.0
# A day with this many lines gets half the weight of a high-volume day, since the log of a small count is noisy.
_LOW_VOLUME_DAY_LINES = 10


def forecast_demand(
    lines: DataFrame, products: DataFrame, start: date, horizon: int = 28
) -> DataFrame:
    """Forecast ``horizon`` days from ``start`` using only earlier lines, and include actuals for comparison."""
    day = F.col("day")
    enriched = with_category(
        get_current_lines(lines, "order_date", "product_id"), products
    )
    counts = enriched.groupBy(
        "category", F.datediff(F.to_date("order_date"), F.lit(start)).alias("day")
    ).count()
    daily = materialize(counts, "demand")

    history = daily.where(day < 0).withColumn(
        "weight", F.pow(1 - day / (4 * DAYS_PER_YEAR), -4)
    )
    totals = (
        history.groupBy(day, "weight")
        .agg(F.sum("count").alias("lines"))
        .toPandas()
        .sort_values("day")
    )
    offsets, weights, lines_per_day = (
        totals[name].to_numpy(float) for name in ("day", "weight", "lines")
    )
    scale_factors = np.zeros(horizon)
    if len(totals):
        scale_factors = _extrapolate(offsets, lines_per_day, weights, horizon) / (
            weights @ lines_per_day
        )

    return (
        history.groupBy("category")
        .agg(F.sum(F.col("count") * F.col("weight")).alias("weighted_lines"))
        .select("*", F.posexplode(F.lit(scale_factors)).alias("day", "per_line"))
        .join(daily, ["category", "day"], "left")
        .select(
            "category",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            or_zero("count").alias("actual_lines"),
            F.round(F.col("weighted_lines") * F.col("per_line"), 9).alias(
                "forecast_lines"
            ),
        )
    )


def _extrapolate(
    offsets: np.ndarray, totals: np.ndarray, recency_weights: np.ndarray, horizon: int
) -> np.ndarray:
    """Forecast daily totals from offset 0 with weighted ridge regression, on a log scale to dampen outliers."""
    weights = recency_weights * totals / (totals + _LOW_VOLUME_DAY_LINES)
    x = _build_design_matrix(offsets)
    y = np.log1p(totals)
    x_mean = np.average(x, axis=0, weights=weights)
    y_mean = np.average(y, weights=weights)
    weighted = (x - x_mean).T * weights
    coefs = np.linalg.solve(
        weighted @ (x - x_mean) + RIDGE_PENALTY * np.eye(len(x_mean)),
        weighted @ (y - y_mean),
    )
    return np.expm1(
        ((_build_design_matrix(np.arange(horizon)) - x_mean) @ coefs + y_mean).clip(
            0, np.log1p(2 * totals.max())
        )
    )


def _build_design_matrix(offsets: np.ndarray) -> np.ndarray:
    """Build each day's features: one-hot weekday, linear trend in years and two yearly Fourier harmonics."""
    years = offsets / DAYS_PER_YEAR
    fourier_terms = (
        func(2 * np.pi * harmonic * years)
        for harmonic in (1, 2)
        for func in (np.sin, np.cos)
    )
    return np.column_stack(
        [*(offsets % 7 == weekday for weekday in range(7)), years, *fourier_terms]
    )


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily order lines for the last four weeks of 2024, alongside the actuals.

    The model is trained only on earlier orders, so comparing the two columns backtests the forecast.
    """
    extracts = Extracts(spark, data_dir)
    return forecast_demand(
        extracts.read("order_lines"), extracts.read("products"), date(2024, 12, 4)
    )
