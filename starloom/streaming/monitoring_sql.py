"""DuckDB reference queries for the final output of the monitoring streams."""

HOURLY_ACTIVITY = """
SELECT date_trunc('hour', modified_date) AS window_start,
       count(*) FILTER (NOT late) AS on_time_records, count(*) FILTER (late) AS late_records,
       coalesce(sum(line_total) FILTER (NOT late), 0)::DECIMAL(29,4) AS on_time_total
FROM (SELECT *, arrived_at > modified_date + INTERVAL 24 HOURS AS late FROM order_lines)
WHERE modified_date IS NOT NULL
GROUP BY ALL
"""

ORDER_REVISIONS = """
SELECT sales_order_id, revision_number, count(*) AS line_count,
       coalesce(sum(line_total), 0)::DECIMAL(29,4) AS lines_total,
       min(arrived_at) AS first_arrival, max(arrived_at) AS last_arrival,
       coalesce(abs(lines_total - max(sub_total)) <= 0.01, false) AS complete
FROM (FROM order_lines
      WHERE sales_order_id IS NOT NULL AND revision_number IS NOT NULL AND sales_order_detail_id IS NOT NULL
      QUALIFY 1 = row_number() OVER (PARTITION BY sales_order_id, revision_number, sales_order_detail_id
                                     ORDER BY arrived_at, source_file, record_no))
GROUP BY sales_order_id, revision_number
"""

SHIPMENT_MATCHES = """
WITH events AS (
    SELECT DISTINCT sales_order_detail_id, modified_date, status FROM order_lines
    WHERE sales_order_detail_id IS NOT NULL AND modified_date IS NOT NULL)
SELECT opening.sales_order_detail_id, opening.modified_date AS opened_at,
       min(notice.modified_date) AS shipped_at, shipped_at IS NULL AS overdue
FROM events opening
LEFT JOIN (FROM events WHERE status = 5) notice
       ON notice.sales_order_detail_id = opening.sales_order_detail_id
      AND notice.modified_date BETWEEN opening.modified_date AND opening.modified_date + INTERVAL 14 DAYS
WHERE opening.status IN (1, 2, 3)
GROUP BY 1, 2
"""
