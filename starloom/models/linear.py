"""Linear and logistic models, fitted with MLlib on all training rows and scored as a single column expression."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from math import log

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.models.store import Storable

# Numeric expressions keyed by feature name. Values must be finite or null.
Features = Mapping[str, Column]

# A small ridge penalty keeps weights bounded when features are correlated or classes are separable.
_RIDGE_PENALTY = 0.003


def weighted_sum(
    values: Iterable[Column], weights: Iterable[float], intercept: float = 0.0
) -> Column:
    """Return the dot product of ``values`` and ``weights``, plus ``intercept``."""
    return sum(
        (value * float(weight) for value, weight in zip(values, weights)),
        F.lit(float(intercept)),
    )


@dataclass(frozen=True)
class LinearModel(Storable):
    """A linear model over named features. Null features are imputed with their training mean."""

    means: dict[str, float]
    weights: list[float]
    intercept: float

    def score(self, features: Features) -> Column:
        """Return the weighted sum of the features plus the intercept."""
        return weighted_sum(
            _impute_means(features, self.means), self.weights, self.intercept
        )

    def probability(self, features: Features) -> Column:
        """Convert the score from log odds to a probability."""
        return 1 / (1 + F.exp(-self.score(features)))


def fit_logistic(df: DataFrame, features: Features, target: Column) -> LinearModel:
    """Fit a logistic regression to the boolean ``target``, or use the smoothed base rate if under two classes."""
    label = target.cast("double")
    count, positive_rate, means = _count_and_means(df, label, features)
    if positive_rate in (0, 1):
        positives = count * positive_rate
        return LinearModel({}, [], log((positives + 1) / (count - positives + 1)))
    return _fit(
        LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-3),
        df,
        label,
        features,
        means,
    )


def fit_least_squares(df: DataFrame, features: Features, target: Column) -> LinearModel:
    """Fit a linear regression to ``target`` with the normal equations, or use its mean if under two rows."""
    label = target.cast("double")
    count, label_mean, means = _count_and_means(df, label, features)
    if count < 2:
        return LinearModel({}, [], label_mean)
    return _fit(
        LinearRegression(regParam=_RIDGE_PENALTY, solver="normal"),
        df,
        label,
        features,
        means,
    )


def _count_and_means(
    df: DataFrame, label: Column, features: Features
) -> tuple[int, float, dict[str, float]]:
    count, *averages = df.agg(
        F.count("*"), F.avg(label), *map(F.avg, features.values())
    ).first()
    label_mean, *means = (average or 0.0 for average in averages)
    return count, label_mean, dict(zip(features, means))


def _impute_means(features: Features, means: Mapping[str, float]) -> list[Column]:
    return [F.coalesce(features[name], F.lit(mean)) for name, mean in means.items()]


def _fit(
    estimator: Estimator,
    df: DataFrame,
    label: Column,
    features: Features,
    means: dict[str, float],
) -> LinearModel:
    vector = array_to_vector(F.array(*_impute_means(features, means)))
    fitted = estimator.fit(df.select(vector.alias("features"), label.alias("label")))
    return LinearModel(means, fitted.coefficients.toArray().tolist(), fitted.intercept)
