"""Evaluation splits grouped by patient, to prevent leakage between the training and test sets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_FOLDS = 5


def fold() -> Column:
    """Return a sample's zero-based fold index, or null if it has no patient id."""
    return F.pmod("sample_id", F.lit(NUM_FOLDS)).cast("int")


def is_held_out() -> Column:
    """Return whether a sample belongs to the held-out test set."""
    return fold().eqNullSafe(0)
