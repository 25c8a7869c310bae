"""DuckDB SQL equivalents of the gold product counts."""

from starloom.plans.silver_sql import SILVER_SQL


def product_count_sql(silver_query: str, period: str = "order_month") -> str:
    """Build SQL that counts the products in ``silver_query`` per customer and period."""
    return f"""
        SELECT customer_id, last_name, first_name, {period}, count(product_id) AS product_count
        FROM ({silver_query})
        GROUP BY ALL
        ORDER BY product_count DESC"""


PRODUCT_COUNT = product_count_sql(SILVER_SQL)

MONTHLY_PRODUCT_COUNT = product_count_sql(SILVER_SQL, "order_year, order_month")
