"""Exact statistics on the laboratory readings, used to assess columns before loading or dropping them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import quoted
from starloom.functions.values import finite_or_null, or_zero
from starloom.operators.medians import exact_medians
from starloom.operators.moments import pairwise_moments
from starloom.plans.samples import diagnosis_label, typed_scores
from starloom.schemas import GRADES, READINGS
from starloom.sources.extracts import Extracts

_DIAGNOSES = ["unknown", "M", "B"]


def _unpivot(df: DataFrame, columns: Sequence[str], *id_columns: str) -> DataFrame:
    """Unpivot ``columns`` into ``place`` (the column index) and ``value``. Non-finite values become null."""
    values = F.array(*quoted(columns)).cast("array<double>")
    return df.select(
        *id_columns, F.posexplode(values).alias("place", "value")
    ).withColumn("value", finite_or_null("value"))


def _name_at(names: Sequence[str], index_column: str) -> Column:
    return F.get(F.lit(list(names)), index_column)


def _position_range(spark: SparkSession, count: int, column_name: str) -> DataFrame:
    return spark.range(count, numPartitions=1).select(
        F.col("id").cast("int").alias(column_name)
    )


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the missing count, distinct count, min, max and mean of each numeric column in a single scan."""
    value_counts = _unpivot(df, columns).groupBy("place", "value").count()
    column_positions = _position_range(df.sparkSession, len(columns), "place")
    row_count = or_zero(F.sum("count"))
    missing_count = or_zero(F.sum(F.when(F.isnull("value"), F.col("count"))))
    mean = F.try_divide(
        F.sum(F.col("value") * F.col("count")), row_count - missing_count
    )
    return (
        value_counts.unionByName(column_positions, allowMissingColumns=True)
        .groupBy(_name_at(columns, "place").alias("column_name"))
        .agg(
            row_count.alias("row_count"),
            missing_count.alias("missing"),
            F.count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            mean.alias("mean_value"),
        )
    )


def summarize_readings_by_diagnosis(measures: DataFrame) -> DataFrame:
    """Compute the count, mean, standard deviation and exact median of each reading by diagnosis."""
    # Each sample unpivots to 30 rows, and grouping them by an integer key is faster than by a string.
    label_index = or_zero(
        F.array_position(F.lit(_DIAGNOSES), diagnosis_label()) - 1
    ).cast("int")
    readings = _unpivot(
        measures.withColumn("label_no", label_index), READINGS, "label_no"
    )
    group_keys = ["label_no", "place"]
    stats = readings.groupBy(*group_keys).agg(
        F.count("value").alias("value_count"),
        F.avg("value").alias("mean_value"),
        F.stddev_samp("value").alias("stddev_value"),
    )
    return stats.join(
        exact_medians(readings, group_keys, "value"), group_keys, "left"
    ).select(
        _name_at(_DIAGNOSES, "label_no").alias("diagnosis"),
        _name_at(READINGS, "place").alias("measure"),
        *("value_count", "mean_value", "stddev_value"),
        F.col("median").alias("median_value"),
    )


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation for each pair of ``columns``, using the rows where both are finite."""
    last_index = len(columns) - 1
    pairs = _position_range(df.sparkSession, last_index, "a").withColumn(
        "b", F.explode(F.sequence(F.col("a") + 1, F.lit(last_index)))
    )
    return pairs.join(pairwise_moments(df, columns), ["a", "b"], "left").select(
        _name_at(columns, "a").alias("measure_a"),
        _name_at(columns, "b").alias("measure_b"),
        or_zero("n").alias("pair_count"),
        F.try_divide("products", F.sqrt("squares_a") * F.sqrt("squares_b")).alias(
            "correlation"
        ),
    )


def laboratory_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the 10 grades and 30 readings before loading: missing count, distinct count, min, max and mean."""
    extracts = Extracts(spark, data_dir)

    def profile_table(
        table_name: str, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        return profile_columns(df, columns).select(
            F.lit(table_name).alias("table_name"), "*"
        )

    grades_profile = profile_table(
        "cell_scores", typed_scores(extracts.read("cell_scores")), GRADES
    )
    return grades_profile.union(
        profile_table("cell_measures", extracts.read("cell_measures"), READINGS)
    )


def diagnosis_measure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each of the 30 readings across malignant, benign and unlabelled samples.

    Reports the count, mean, sample standard deviation and exact median for each group.
    """
    return summarize_readings_by_diagnosis(
        Extracts(spark, data_dir).read("cell_measures")
    )


def measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all pairs of readings to identify redundant columns that can be dropped.

    Uses pairwise deletion: a missing reading does not exclude the sample from other pairs.
    """
    return pairwise_correlations(
        Extracts(spark, data_dir).read("cell_measures"), READINGS
    )
