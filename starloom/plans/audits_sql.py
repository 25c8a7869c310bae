"""DuckDB SQL reference queries for the load's data quality checks."""

from starloom.plans.shared_sql import ADDRESS_KEY
from starloom.schemas import EXTRACTS

_AUDITED_SOURCES = (
    ("customer_docs", "customer_id", "customer_id, doc_id"),
    ("addresses", ADDRESS_KEY, "address_id"),
    ("products", "product_id", "product_id"),
    ("cell_scores", "sample_id", "sample_id, row_index"),
    ("cell_measures", "sample_id", "sample_id, row_index"),
)

KEY_VIOLATIONS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, key_value, count(*) AS row_count, count(DISTINCT keyed) AS distinct_rows,
           CASE WHEN key_value IS NULL THEN 'missing'
                WHEN distinct_rows = 1 THEN 'copies'
                ELSE 'conflict' END AS problem
    FROM (SELECT {key} AS key_value, * EXCLUDE ({excluded_cols}) FROM {table}) keyed
    GROUP BY key_value
    HAVING key_value IS NULL OR count(*) > 1"""
    for table, key, excluded_cols in _AUDITED_SOURCES
)

_RULES = {
    "missing_key": "sales_order_id IS NULL OR sales_order_detail_id IS NULL",
    "quantity": "order_qty <= 0",
    "line_total": """isfinite(unit_price) AND isfinite(unit_price_discount)
        AND abs(line_total - order_qty * unit_price * (1 - unit_price_discount)) > 0.01""",
    "total_due": """isfinite(total_due) AND isfinite(sub_total) AND isfinite(tax_amt) AND isfinite(freight)
        AND abs(total_due - (sub_total + tax_amt + freight)) > 0.01""",
    "ship_before_order": "ship_date < order_date",
}

RULE_VIOLATIONS = " UNION ALL ".join(
    f"SELECT DISTINCT source_file, record_no, '{rule}' AS rule, sales_order_detail_id FROM order_lines WHERE {condition}"
    for rule, condition in _RULES.items()
)

_PREVIEW_COLUMNS = (
    ("products", "product_id", "product_number"),
    ("calendar_days", "calendar_date", "week_day_name"),
    ("customer_docs", "doc_id", "last_name"),
    ("cell_scores", "row_index", "s6"),
    ("cell_measures", "row_index", "diag"),
)

DIMENSION_PREVIEW = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, row_number() OVER (ORDER BY {key})::INT AS position,
           {key}::VARCHAR AS row_key, {display_col} AS shown_value
    FROM {table}
    QUALIFY position <= 5""" for table, key, display_col in _PREVIEW_COLUMNS)

_SOURCE_BY_TABLE = {
    "dim_customer": "customer_docs",
    "dim_address": "addresses",
    "dim_product": "products",
    "dim_date": "calendar_days",
    "orders_bronze": "order_lines",
}

CATALOG_COLUMNS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, unnest({list(EXTRACTS[source])}) AS column_name,
           unnest(generate_series(1, {len(EXTRACTS[source])}))::INT AS position,
           unnest({list(EXTRACTS[source].values())}) AS data_type, (SELECT count(*) FROM {source}) AS row_count"""
    for table, source in _SOURCE_BY_TABLE.items()
)
