"""Models for the cell measurements: a diagnosis classifier, k-means clustering and PCA."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.values import all_of, finite_or_null, is_finite
from starloom.models.folds import is_held_out
from starloom.models.linear import Features, LinearModel, fit_logistic, weighted_sum
from starloom.models.store import Storable
from starloom.operators.moments import pairwise_moments
from starloom.plans.samples import diagnosis_label
from starloom.schemas import READINGS
from starloom.sources.extracts import Extracts
from starloom.storage.table import TableSpec
from starloom.storage.warehouse import Warehouse

DIAGNOSIS_MODEL = TableSpec(
    "diagnosis_model", "Log odds of a malignant diagnosis, from the thirty readings"
)
CLUSTER_MODEL = TableSpec(
    "cluster_model", "The scaling and the centres of the sample clusters"
)


def _diagnosis_features() -> Features:
    """Take the cube root of each reading, to reduce skew and dampen occasional 10x outliers at any scale."""
    return {f"cbrt({reading})": F.cbrt(finite_or_null(reading)) for reading in READINGS}


def train_diagnosis(measures: DataFrame) -> LinearModel:
    """Train the diagnosis classifier on the readings of labelled samples that aren't held out."""
    training = measures.where(diagnosis_label().isNotNull() & ~is_held_out())
    return fit_logistic(training, _diagnosis_features(), diagnosis_label() == "M")


def diagnose(measures: DataFrame, model: LinearModel) -> DataFrame:
    """Return each sample's probability of malignancy and predicted class, with its label if it has one."""
    scored = measures.select(
        "row_index",
        diagnosis_label().alias("label"),
        is_held_out().alias("held_out"),
        model.probability(_diagnosis_features()).alias("p_malignant"),
    )
    return scored.withColumn(
        "predicted", F.when(F.col("p_malignant") >= 0.5, "M").otherwise("B")
    )


def complete_samples(measures: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the samples whose ``columns`` are all finite."""
    return measures.where(all_of(map(is_finite, columns)))


def _standardize(
    columns: Sequence[str], means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    """Scale each column to zero mean and unit variance. Constant columns become 0."""
    return [
        (F.col(column) - float(mean)) * (1 / float(stddev)) if stddev else F.lit(0.0)
        for column, mean, stddev in zip(columns, means, stddevs)
    ]


@dataclass(frozen=True)
class ClusterModel(Storable):
    """Cluster ``centres`` in the space of the standardized ``columns``."""

    columns: list[str]
    means: list[float]
    deviations: list[float]
    centres: list[list[float]]

    def nearest(self) -> Column:
        """Return the zero-based index of the centre closest to each row."""
        scaled = _standardize(self.columns, self.means, self.deviations)
        # Half the squared distance, omitting the term that is the same for every centre.
        distances = (
            weighted_sum(scaled, -centre, centre @ centre / 2)
            for centre in np.array(self.centres)
        )
        candidates = (
            F.struct(dist.alias("distance"), F.lit(i).alias("no"))
            for i, dist in enumerate(distances)
        )
        return F.array_min(F.array(*candidates))["no"]


def fit_clusters(
    samples: DataFrame, columns: Sequence[str], count: int, seed: int = 1
) -> ClusterModel:
    """Fit ``count`` k-means clusters to complete ``samples``, standardizing the columns to weight them equally."""
    stddev_exprs = (
        F.when(F.min(column) < F.max(column), F.stddev_pop(column)).otherwise(0.0)
        for column in columns
    )
    means, stddevs = samples.agg(
        F.array(*map(F.avg, columns)), F.array(*stddev_exprs)
    ).first()
    centres = [[0.0] * len(columns)]
    if any(stddevs):
        vector = array_to_vector(F.array(*_standardize(columns, means, stddevs)))
        fitted = KMeans(k=count, seed=seed, tol=0.02).fit(
            samples.select(vector.alias("features"))
        )
        centres = [centre.tolist() for centre in fitted.clusterCenters()]
    return ClusterModel(list(columns), means, stddevs, centres)


def with_principal_components(
    samples: DataFrame, columns: Sequence[str], count: int
) -> DataFrame:
    """Add ``pc1`` to ``pc<count>`` to complete ``samples``. Return no rows if there are fewer than two.

    The correlation matrix of ``columns`` is computed in one pass, and its size is independent of the row count.
    Each component's sign is chosen so that its first non-zero loading is positive.
    """
    means = np.zeros(len(columns))
    comoments = np.zeros((len(columns), len(columns)))
    row_count = 0
    for pair in pairwise_moments(samples, columns).collect():
        row_count, means[pair.a] = pair.n, pair.mean_a
        comoments[pair.a, pair.b] = comoments[pair.b, pair.a] = pair.products
    stddevs = np.sqrt(comoments.diagonal() / max(row_count - 1, 1))
    scales = np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)
    components = np.linalg.eigh(comoments * np.outer(scales, scales)).eigenvectors.T[
        ::-1
    ][:count]

    scaled = _standardize(columns, means, stddevs)
    scores = {
        f"pc{number}": weighted_sum(
            scaled, component * np.sign(component[np.abs(component) > 1e-12][0])
        )
        for number, component in enumerate(components, start=1)
    }
    return samples.where(F.lit(row_count >= 2)).withColumns(scores)


def diagnosis_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a diagnosis classifier on the thirty readings and score every sample, including unlabelled ones.

    A fifth of the patients are ``held_out`` as a test set. The model is saved, so that new
    samples can be scored without retraining.
    """
    measures = Extracts(spark, data_dir).read("cell_measures")
    model = train_diagnosis(measures)
    model.save(Warehouse.scratch(spark, "models").table(DIAGNOSIS_MODEL))
    return diagnose(measures, model)


def measure_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the samples into four clusters by their ten basic readings, ignoring the diagnosis.

    The scaling parameters and centres are saved, so that new samples can be assigned to a cluster.
    """
    columns = READINGS[:10]
    samples = complete_samples(Extracts(spark, data_dir).read("cell_measures"), columns)
    model = fit_clusters(samples, columns, count=4)
    model.save(Warehouse.scratch(spark, "models").table(CLUSTER_MODEL))
    return samples.select(
        "row_index",
        F.col("sample_id").alias("patient_id"),
        model.nearest().alias("cluster"),
    )


def measure_principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce the thirty correlated readings to three principal components, avoiding manual feature selection."""
    samples = complete_samples(
        Extracts(spark, data_dir).read("cell_measures"), READINGS
    )
    scored = with_principal_components(samples, READINGS, count=3)
    return scored.select(
        "row_index", F.col("sample_id").alias("patient_id"), "pc1", "pc2", "pc3"
    )
