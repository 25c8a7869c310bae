"""Primary key auditing, enforcement and auto-increment for tables without key constraints."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.sql import quote, quoted
from starloom.operators.ordering import add_row_numbers
from starloom.session import run_concurrently
from starloom.storage.folders import materialize


def unfit_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate key as ``key_value``. Only the key column is read."""
    counts = df.groupBy(F.col(quote(key)).alias("key_value")).count()
    return counts.where(F.isnull("key_value") | (F.col("count") > 1)).drop("count")


def find_key_violations(df: DataFrame, key: str, invalid_keys: DataFrame) -> DataFrame:
    """Report ``row_count``, ``distinct_rows`` and ``problem`` for each key returned by ``unfit_keys``.

    The distinct row count separates exact duplicates ('copies') from a 'conflict'. Only rows with
    invalid keys are compared. Grouping them by all columns distributes a hot key across tasks.
    """
    violating_rows = df.join(
        invalid_keys, F.equal_null(quote(key), "key_value"), "left_semi"
    )
    problem = (
        F.when(F.isnull("key_value"), "missing")
        .when(F.col("distinct_rows") == 1, "copies")
        .otherwise("conflict")
    )
    return (
        violating_rows.groupBy(*quoted(df.columns))
        .agg(F.count("*").alias("_copies"))
        .groupBy(F.col(quote(key)).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows"))
        .withColumn("problem", problem)
    )


class PrimaryKeySplit(NamedTuple):
    """Accepted rows and rejected primary key duplicates. Every source row is in exactly one of the two."""

    accepted: DataFrame
    repeats: DataFrame


def enforce_primary_key(
    df: DataFrame, key: str, row_number_col: str
) -> PrimaryKeySplit:
    """Enforce ``key`` as an auto-increment primary key, with rows inserted in ``row_number_col`` order.

    The first row for each key is accepted. Rows with a null key are all accepted and assigned keys
    starting at the maximum key plus one. ``row_number_col`` must be unique. Full rows are joined only
    to the duplicate keys, which avoids a shuffle as long as those are few enough to broadcast.
    """
    key_value = F.col(quote(key))
    row_number = F.col(quote(row_number_col))
    keyed_rows = df.where(key_value.isNotNull())

    def find_duplicate_keys() -> DataFrame:
        key_stats = keyed_rows.groupBy(key_value.alias("_key")).agg(
            F.min(row_number).alias("_first"), F.count("*").alias("_rows")
        )
        return materialize(
            key_stats.where(F.col("_rows") > 1).drop("_rows"), "repeated_keys"
        )

    def assign_missing_keys() -> DataFrame:
        max_key = df.agg(F.max(key_value)).first()[0] or 0
        return add_row_numbers(
            df.where(key_value.isNull()).drop(key), [row_number], key, start=max_key + 1
        )

    duplicate_keys, auto_keyed_rows = run_concurrently(
        df.sparkSession, find_duplicate_keys, assign_missing_keys
    )
    is_duplicate = (key_value == F.col("_key")) & (row_number > F.col("_first"))
    return PrimaryKeySplit(
        accepted=keyed_rows.join(duplicate_keys, is_duplicate, "left_anti").unionByName(
            auto_keyed_rows
        ),
        repeats=keyed_rows.join(duplicate_keys, is_duplicate, "left_semi"),
    )
