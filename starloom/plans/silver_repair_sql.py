"""DuckDB SQL for silver rejects, reconciliation and replay."""

from starloom.plans.shared_sql import KEYED_ADDRESSES
from starloom.plans.silver_sql import silver_sql

_ROLES = (
    ("customer", "customer_id", "customer_docs", "customer_id"),
    ("product", "product_id", "products", "product_id"),
    ("ship_to", "ship_to_address_id", KEYED_ADDRESSES, "address_key"),
    ("bill_to", "bill_to_address_id", KEYED_ADDRESSES, "address_key"),
    ("order_date", "order_date::DATE", "calendar_days", "calendar_date"),
    ("due_date", "due_date::DATE", "calendar_days", "calendar_date"),
    ("ship_date", "ship_date::DATE", "calendar_days", "calendar_date"),
)

FAILED_ROLES = " UNION ALL ".join(
    f"""
    SELECT DISTINCT source_file, record_no, '{role}' AS dimension_role,
           if({foreign_key} IS NULL, 'null_key', 'no_match') AS reason, {foreign_key}::VARCHAR AS key_value
    FROM order_lines line
    WHERE NOT EXISTS (FROM {dimension} member WHERE member.{dimension_key} = line.{foreign_key})"""
    for role, foreign_key, dimension, dimension_key in _ROLES
)

RECONCILIATION = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS line_no FROM order_lines),
silver AS (
    SELECT source_file, count(*) AS made, count(DISTINCT line_no) AS kept, sum(line_total) AS total
    FROM ({silver_sql("numbered")}) GROUP BY ALL),
bronze AS (SELECT source_file, count(*) AS bronze_rows, sum(line_total) AS total FROM order_lines GROUP BY ALL)
SELECT source_file, bronze_rows, bronze_rows - coalesce(kept, 0) AS rejected_rows,
       coalesce(made - kept, 0) AS extra_rows, coalesce(made, 0) AS silver_rows,
       coalesce(bronze.total, 0)::DECIMAL(29,4) AS bronze_total,
       coalesce(silver.total, 0)::DECIMAL(29,4) AS silver_total
FROM bronze LEFT JOIN silver USING (source_file)
"""

REPLAYED_LINES = f"""
WITH late_customers AS (
    FROM customer_updates ANTI JOIN customer_docs USING (customer_id)
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY update_id) = 1)
SELECT source_file, record_no, sales_order_detail_id, customer_id, first_name, last_name, product_number, line_total
FROM ({silver_sql(customers="late_customers")})
"""
