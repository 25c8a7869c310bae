"""DuckDB SQL for the sales reports."""

from starloom.plans.shared_sql import CURRENT_LINES, STATES

_SALES = f"""
    SELECT line.*, coalesce(category, 'unknown') AS category,
           year(order_date)::INT AS order_year, month(order_date)::INT AS order_month
    FROM {CURRENT_LINES} line LEFT JOIN products USING (product_id)
    WHERE status = 5 AND order_date IS NOT NULL"""

SALES_ROLLUP = f"""
SELECT (3 - grouping(category) - grouping(order_year) - grouping(order_month))::INT AS detail_level,
       category, order_year, order_month, count(*) AS line_count, count(DISTINCT sales_order_id) AS order_count,
       coalesce(sum(order_qty), 0)::BIGINT AS units, coalesce(sum(line_total), 0)::DECIMAL(29,4) AS revenue
FROM ({_SALES})
GROUP BY ROLLUP (category, order_year, order_month)
HAVING count(*) > 0
"""

TOP_PRODUCTS_BY_STATE = f"""
WITH revenues AS (
    SELECT coalesce(state, 'unknown') AS ship_state, order_year, product_id, product_number,
           coalesce(sum(line_total), 0)::DECIMAL(29,4) AS revenue
    FROM ({_SALES}) JOIN products USING (product_id) LEFT JOIN {STATES} ON ship_to_address_id = address_key
    GROUP BY ALL)
SELECT ship_state, order_year,
       row_number() OVER (PARTITION BY ship_state, order_year ORDER BY revenue DESC, product_id)::INT AS position,
       product_id, product_number, revenue
FROM revenues
QUALIFY position <= 5
"""

DAILY_SALES_TREND = f"""
WITH daily AS (
    SELECT category, calendar_date, sum(line_total) AS sold
    FROM ({_SALES}) JOIN calendar_days ON order_date::DATE = calendar_date
    GROUP BY ALL),
series AS (SELECT unnest((SELECT list(DISTINCT category) FROM daily)) AS category, calendar_date FROM calendar_days)
SELECT category, calendar_date, coalesce(sold, 0)::DECIMAL(29,4) AS revenue,
       coalesce(sum(sold) OVER four_weeks, 0)::DECIMAL(29,4) AS revenue_28_days,
       coalesce(sum(sold) OVER year_so_far, 0)::DECIMAL(29,4) AS revenue_year_to_date
FROM series LEFT JOIN daily USING (category, calendar_date)
WINDOW four_weeks AS (PARTITION BY category ORDER BY calendar_date RANGE INTERVAL 27 DAYS PRECEDING),
       year_so_far AS (PARTITION BY category, year(calendar_date) ORDER BY calendar_date)
"""

PRODUCT_PAIRS = """
WITH baskets AS (
    SELECT DISTINCT sales_order_id, product_id FROM order_lines
    WHERE sales_order_id IS NOT NULL AND product_id IS NOT NULL),
members AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS support FROM baskets)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS order_count,
       count(*) * (SELECT count(DISTINCT sales_order_id) FROM baskets) / (a.support * b.support) AS lift
FROM members a JOIN members b ON a.sales_order_id = b.sales_order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.support, b.support
HAVING count(*) >= 3
"""
