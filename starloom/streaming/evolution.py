"""Schema evolution reports on the fields that upstream producers have added to their order files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.sql import string_literal
from starloom.plans.silver import SILVER
from starloom.sources.extracts import Extracts
from starloom.storage.loads import run_number
from starloom.storage.warehouse import Warehouse
from starloom.streaming.added_fields import added_fields
from starloom.streaming.bronze import INTAKE, start_bronze
from starloom.streaming.runner import await_queries


def summarize_source_files(
    warehouse: Warehouse, last_loads: Sequence[int]
) -> DataFrame:
    """Return each source file's run number, bronze and silver row counts, added value count and added field names.

    ``last_loads`` holds the last bronze load number of each run. Runs are numbered from 1.
    """
    intake_table = warehouse.table(INTAKE)
    field_name_exprs = (
        f"if({field.column} IS NULL OR is_variant_null({field.column}), NULL, {string_literal(field.json_name)})"
        for field in added_fields(intake_table)
    )
    non_null_fields = F.array_compact(
        F.expr(f"array({', '.join(field_name_exprs)})").cast("array<string>")
    )
    records_df = (
        intake_table.read()
        .where(F.isnull("problem"))
        .withColumn("filled", non_null_fields)
    )
    bronze_stats_df = records_df.groupBy("source_file").agg(
        F.min(run_number(last_loads)).alias("run_no"),
        F.count("*").alias("bronze_rows"),
        F.sum(F.size("filled")).alias("added_values"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("filled")))).alias(
            "added_fields"
        ),
    )
    silver_stats_df = (
        warehouse.read(SILVER)
        .groupBy("source_file")
        .agg(F.count("*").alias("silver_rows"))
    )
    summary_df = bronze_stats_df.join(silver_stats_df, "source_file", "left").fillna(
        {"silver_rows": 0}
    )
    return summary_df.select(
        "source_file",
        "run_no",
        "bronze_rows",
        "silver_rows",
        "added_values",
        "added_fields",
    )


def stream_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve the bronze schema as producers add fields, without dropping or duplicating records.

    The stream starts with the declared fields and discovers the rest. Returns each record's
    undeclared currency, gift wrap, comment and promotion fields, with null for missing values.
    """
    warehouse = Warehouse.scratch(spark, "bronze")
    await_queries(
        start_bronze(warehouse, Extracts(spark, data_dir).stream_files("order_files"))
    )
    table = warehouse.table(INTAKE)
    column_map = {field.json_name: field.column for field in added_fields(table)}

    def extract_added_field(
        name: str, path: str = "$", sql_type: str = "string"
    ) -> Column:
        return (
            F.try_variant_get(column_map[name], path, sql_type)
            if name in column_map
            else F.lit(None).cast(sql_type)
        )

    records_df = table.read().where(F.isnull("problem"))
    return records_df.select(
        "source_file",
        "sales_order_detail_id",
        extract_added_field("CurrencyCode").alias("currency_code"),
        extract_added_field("GiftWrap").alias("gift_wrap"),
        extract_added_field("Comment").alias("comment"),
        extract_added_field("Promotion", "$.Code").alias("promotion_code"),
        extract_added_field("Promotion", "$.Percent", "double").alias(
            "promotion_percent"
        ),
    )
