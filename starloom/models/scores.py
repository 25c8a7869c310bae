"""Models for the graded samples: classifier cross-validation and missing grade imputation."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.values import digits_as_key, or_zero
from starloom.models.folds import NUM_FOLDS, fold, is_held_out
from starloom.models.linear import fit_least_squares
from starloom.plans.samples import typed_scores
from starloom.schemas import BENIGN, GRADES, MALIGNANT
from starloom.sources.extracts import Extracts

# The last score column is the class label; the others are grades in the range below.
*CELL_GRADES, CLASS = GRADES
LOWEST_GRADE, HIGHEST_GRADE = 1, 10


def _valid_grade_or_null(grade: Column) -> Column:
    return F.when(grade.between(LOWEST_GRADE, HIGHEST_GRADE), grade.cast("int"))


def cross_validate_classifier(scores: DataFrame) -> DataFrame:
    """Return out-of-fold naive Bayes predictions for labelled samples, with folds grouped by patient.

    The model needs only counts, so one pass covers all folds: each fold's training counts are the totals
    minus its own. Fewer than a thousand counts are collected, regardless of the number of samples.
    """
    samples = (
        typed_scores(scores)
        .where(F.isnotnull("sample_id") & F.col(CLASS).isin(BENIGN, MALIGNANT))
        .withColumns(
            {name: or_zero(_valid_grade_or_null(F.col(name))) for name in CELL_GRADES}
        )
        .withColumns({"label": F.col(CLASS), "fold": fold()})
    )
    counts = np.zeros((2, NUM_FOLDS, len(CELL_GRADES), HIGHEST_GRADE + 1))
    exploded = samples.select("label", "fold", F.posexplode(F.array(*CELL_GRADES)))
    for label, *indices, count in exploded.groupBy(*exploded.columns).count().collect():
        counts[int(label == MALIGNANT), *indices] = count
    prior, log_ratios = _log_odds(counts.sum(axis=1, keepdims=True) - counts)

    log_odds = F.get(F.lit(prior), "fold")
    for index, name in enumerate(CELL_GRADES):
        log_odds += F.get(
            F.lit(log_ratios[:, index].ravel()),
            F.col("fold") * (HIGHEST_GRADE + 1) + F.col(name),
        )
    scored = samples.select(
        "row_index", "label", "fold", (1 / (1 + F.exp(-log_odds))).alias("p_malignant")
    )
    return scored.withColumn(
        "predicted", F.when(F.col("p_malignant") >= 0.5, MALIGNANT).otherwise(BENIGN)
    )


def _log_odds(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fold's prior log odds and the log-likelihood ratio of each grade.

    ``counts`` is indexed by class, fold, column and grade. A missing grade is encoded as 0 and contributes nothing.
    """
    class_sizes = counts[:, :, 0].sum(axis=-1) + 1
    smoothed = counts[..., 1:] + 1
    likelihoods = smoothed / smoothed.sum(axis=-1, keepdims=True)
    log_ratios = np.pad(
        np.log(likelihoods[1] / likelihoods[0]), [(0, 0), (0, 0), (1, 0)]
    )
    return np.log(class_sizes[1] / class_sizes[0]), log_ratios


def impute_cell_size(scores: DataFrame) -> DataFrame:
    """Impute each missing cell size grade (``s6``) with a regression on the sample's other grades."""
    predictors = [name for name in CELL_GRADES if name != "s6"]
    # A sample's grades are correlated, so their mean is the best substitute for a missing predictor.
    row_mean = F.try_divide(
        sum(map(or_zero, predictors)),
        sum(F.isnotnull(name).cast("int") for name in predictors),
    )
    samples = (
        scores.withColumn("observed", digits_as_key("s6"))
        .withColumns(
            {
                name: _valid_grade_or_null(F.col(name))
                for name in ("observed", *predictors)
            }
        )
        .withColumns(
            {
                "level": row_mean,
                "held_out": is_held_out(),
                "imputed": F.isnull("observed"),
            }
        )
    )
    features = {name: F.coalesce(name, "level") for name in predictors}
    features |= {
        f"level above {knot}": F.greatest("level", F.lit(knot)) for knot in (2, 4, 7)
    }
    model = fit_least_squares(
        samples.where(~F.col("imputed") & ~F.col("held_out")),
        features,
        F.col("observed"),
    )

    estimate = F.least(
        F.greatest(F.rint(model.score(features)), F.lit(LOWEST_GRADE)),
        F.lit(HIGHEST_GRADE),
    )
    estimated = samples.select(
        "row_index",
        "observed",
        "held_out",
        "imputed",
        estimate.cast("int").alias("estimate"),
    )
    return estimated.withColumn("cell_size", F.coalesce("observed", "estimate"))


def score_class_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the nine cell grades predict benign or malignant, using five-fold cross-validation.

    Every labelled sample is scored by a model trained only on other patients.
    """
    return cross_validate_classifier(Extracts(spark, data_dir).read("cell_scores"))


def missing_score_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the cell size grades marked '?' from each sample's other grades, and flag the imputed rows.

    Every sample gets an ``estimate``, so imputation error can be measured on the ``held_out`` samples.
    """
    return impute_cell_size(Extracts(spark, data_dir).read("cell_scores"))
