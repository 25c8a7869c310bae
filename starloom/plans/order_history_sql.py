"""DuckDB SQL for order milestones and revision history."""

from starloom.plans.order_history import TRACKED_FIELDS

ORDER_MILESTONES = """
SELECT sales_order_id, min(arrived_at) AS first_seen,
       min(modified_date) FILTER (status IN (1, 2, 3)) AS opened_at,
       min(modified_date) FILTER (status = 5) AS shipped_at,
       min(modified_date) FILTER (status IN (4, 6)) AS called_off_at,
       max(revision_number) AS last_revision,
       date_sub('hour', opened_at, least(shipped_at, called_off_at)) AS hours_open
FROM order_lines
WHERE sales_order_id IS NOT NULL
GROUP BY sales_order_id
"""

_REVISIONS = """
WITH revisions AS MATERIALIZED (
    SELECT *, dense_rank() OVER (PARTITION BY sales_order_detail_id ORDER BY revision_number) AS step
    FROM order_lines
    WHERE sales_order_detail_id IS NOT NULL AND revision_number IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY sales_order_detail_id, revision_number
                                   ORDER BY modified_date DESC NULLS LAST, source_file DESC, record_no DESC))"""

REVISION_CHANGES = _REVISIONS + " UNION ALL ".join(f"""
    SELECT later.sales_order_detail_id, later.revision_number, '{field}' AS field_name,
           CASE WHEN earlier.{field} IS NULL THEN 'filled'
                WHEN later.{field} IS NULL THEN 'cleared'
                ELSE 'altered' END AS change
    FROM revisions later
    JOIN revisions earlier ON earlier.sales_order_detail_id = later.sales_order_detail_id
                          AND earlier.step = later.step - 1
    WHERE earlier.{field} IS DISTINCT FROM later.{field}""" for field in TRACKED_FIELDS)
