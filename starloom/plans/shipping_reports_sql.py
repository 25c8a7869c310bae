"""DuckDB SQL for the shipping reports."""

from starloom.plans.shared_sql import CURRENT_ORDERS, STATES

BILL_TO_SHIP_FLOWS = f"""
SELECT coalesce(bill_to.state, 'unknown') AS bill_state, coalesce(ship_to.state, 'unknown') AS ship_state,
       count(*) AS order_count, count(*) FILTER (bill_to_address_id != ship_to_address_id) AS other_address_orders,
       coalesce(sum(total_due), 0) AS total_due, coalesce(sum(freight), 0) AS freight
FROM {CURRENT_ORDERS}
LEFT JOIN {STATES} bill_to ON bill_to_address_id = bill_to.address_key
LEFT JOIN {STATES} ship_to ON ship_to_address_id = ship_to.address_key
WHERE status = 5
GROUP BY ALL
"""

SHIPPING_TIMELINESS = f"""
SELECT upper(trim(ship_method, ' ')) AS ship_method, calendar_year AS order_year, week_day_name AS order_day_name,
       count(*) AS order_count, count(*) FILTER (ship_date::DATE > due_date::DATE) AS late_orders,
       avg(ship_date::DATE - order_date::DATE) AS mean_days,
       list_sort(list(ship_date::DATE - order_date::DATE))[(9 * count(*) + 9) // 10]::INT AS p90_days
FROM {CURRENT_ORDERS} JOIN calendar_days ON order_date::DATE = calendar_date
WHERE due_date::DATE IN (SELECT calendar_date FROM calendar_days)
  AND ship_date::DATE IN (SELECT calendar_date FROM calendar_days)
GROUP BY 1, 2, 3
"""

OPEN_ORDER_BACKLOG = f"""
WITH waits AS (
    SELECT order_date::DATE AS opened, due_date::DATE AS due, coalesce(ship_date::DATE, DATE 'infinity') AS closed
    FROM {CURRENT_ORDERS}
    WHERE coalesce(status, 0) NOT IN (4, 6))
SELECT calendar_date, count(opened) AS open_orders, count(*) FILTER (due < calendar_date) AS overdue_orders
FROM calendar_days LEFT JOIN waits ON opened <= calendar_date AND calendar_date < closed
GROUP BY ALL
"""
