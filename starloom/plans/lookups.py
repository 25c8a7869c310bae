"""Dimension lookups for reports. Unlike the silver joins, these never drop or duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.values import normalize_code
from starloom.operators.skew import prepare_for_skew_join

UNKNOWN = "unknown"


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add a ``category`` column, looked up by ``product_id``."""
    joined = df.join(products.select("product_id", "category"), "product_id", "left")
    return joined.fillna({"category": UNKNOWN})


def with_state(
    df: DataFrame, addresses: DataFrame, address_id_column: str, output_column: str
) -> DataFrame:
    """Add the address's state as ``output_column``, using the minimum if duplicate address rows conflict."""
    state = F.min(F.nullif(normalize_code("state_province"), F.lit("")))
    states = prepare_for_skew_join(
        addresses.groupBy("address_key").agg(state.alias(output_column)), "address_key"
    )
    joined = df.join(states, F.col(address_id_column) == F.col("address_key"), "left")
    return joined.drop("address_key").fillna({output_column: UNKNOWN})


def with_calendar_span(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add a ``span`` struct containing the calendar's ``first`` and ``last`` dates."""
    span = calendar.agg(
        F.struct(
            F.min("calendar_date").alias("first"), F.max("calendar_date").alias("last")
        )
    )
    return df.withColumn("span", span.scalar())
