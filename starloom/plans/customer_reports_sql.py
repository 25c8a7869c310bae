"""DuckDB SQL equivalents of the customer reports."""

from starloom.plans.shared_sql import CURRENT_LINES, CURRENT_ORDERS

CUSTOMER_VALUE = f"""
SELECT *, (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS value_band
FROM (SELECT customer_id, count(DISTINCT sales_order_id) AS order_count,
             min(order_date)::DATE AS first_order, max(order_date)::DATE AS last_order,
             coalesce(sum(line_total), 0)::DECIMAL(29,4) AS revenue
      FROM {CURRENT_LINES}
      WHERE status = 5 AND customer_id IS NOT NULL
      GROUP BY ALL)
"""

CUSTOMER_COHORTS = f"""
WITH placed AS (
    SELECT customer_id, date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, order_date::DATE)::INT AS months_since
    FROM {CURRENT_ORDERS}
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM placed GROUP BY ALL)
SELECT cohort_month, months_since, count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       active_customers / members AS retention
FROM placed JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since, members
"""

CUSTOMER_GROUPS = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT customer_id, unnest([ship_to_address_id, bill_to_address_id]) AS address_id
    FROM order_lines WHERE customer_id IS NOT NULL),
links AS (SELECT DISTINCT a.customer_id, b.customer_id AS partner FROM uses a JOIN uses b USING (address_id)),
reached (customer_id, origin) AS (
    SELECT DISTINCT customer_id, customer_id FROM uses
    UNION
    SELECT partner, origin FROM reached JOIN links USING (customer_id) WHERE origin < partner)
SELECT customer_id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY customer_id
"""
