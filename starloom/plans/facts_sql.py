"""DuckDB SQL equivalents of the order and order line fact tables."""

from starloom.plans.shared_sql import CURRENT_LINES, CURRENT_ORDERS, KEYED_ADDRESSES

_DATE_KEYS = ", ".join(
    f"if({column}::DATE IN (SELECT calendar_date FROM calendar_days), strftime({column}, '%Y%m%d')::INT, -1) AS {column}_key"
    for column in ("order_date", "due_date", "ship_date")
)

LINE_FACTS = f"""
WITH address_keys AS (SELECT address_key FROM {KEYED_ADDRESSES})
SELECT sales_order_detail_id, sales_order_id,
       if(customer_id IN (SELECT customer_id FROM customer_docs), customer_id, -1) AS customer_key,
       if(product_id IN (SELECT product_id FROM products), product_id, -1) AS product_key,
       if(ship_to_address_id IN (FROM address_keys), ship_to_address_id, -1) AS ship_to_key,
       if(bill_to_address_id IN (FROM address_keys), bill_to_address_id, -1) AS bill_to_key,
       {_DATE_KEYS}, order_qty, line_total
FROM {CURRENT_LINES}
"""

ORDER_FACTS = f"""
WITH totals AS (SELECT sales_order_id, count(*) AS counted, sum(line_total) AS total FROM {CURRENT_LINES} GROUP BY ALL)
SELECT sales_order_id, revision_number, customer_id, order_date, status, sub_total, tax_amt, freight, total_due,
       coalesce(counted, 0) AS line_count, coalesce(total, 0)::DECIMAL(29,4) AS lines_total,
       coalesce(abs(lines_total - sub_total) <= 0.01, false) AS balanced
FROM {CURRENT_ORDERS} LEFT JOIN totals USING (sales_order_id)
"""
