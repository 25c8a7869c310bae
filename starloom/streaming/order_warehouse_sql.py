"""DuckDB reference query for the gold product count of the end-to-end order warehouse pipeline."""

from starloom.plans.dimensions_sql import ADDRESS_DIMENSION, CUSTOMER_DIMENSION
from starloom.plans.gold_sql import product_count_sql
from starloom.plans.silver_sql import silver_sql
from starloom.streaming.bronze_sql import BRONZE_RECORDS

PRODUCT_COUNT_FROM_FILES = f"""
WITH bronze AS MATERIALIZED ({BRONZE_RECORDS}),
dim_customer AS MATERIALIZED ({CUSTOMER_DIMENSION}),
dim_address AS MATERIALIZED ({ADDRESS_DIMENSION})
{product_count_sql(silver_sql("bronze", "dim_customer", "dim_address"))}
"""
