"""DuckDB SQL equivalents of the customer dimension maintenance jobs."""

from starloom.plans.dimensions_sql import CUSTOMER_DIMENSION
from starloom.plans.shared_sql import CURRENT_ORDERS

_DETAILS = "first_name, last_name, company_name, email_address"
_COLUMNS = f"customer_id, {_DETAILS}, modified_date"


def _latest_versions_sql(partition_by: str, updates: str = "customer_updates") -> str:
    return f"""
        SELECT {_COLUMNS}, update_id
        FROM (FROM customer_docs UNION ALL BY NAME FROM {updates})
        WHERE customer_id IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY {partition_by} ORDER BY modified_date DESC NULLS LAST, update_id DESC NULLS LAST, doc_id DESC)"""


def current_customers_sql(updates: str = "customer_updates") -> str:
    """Build a query for the latest version of each customer across the documents and ``updates``."""
    return _latest_versions_sql("customer_id", updates)


_VERSIONS = f"(FROM ({_latest_versions_sql('customer_id, modified_date')}) WHERE modified_date IS NOT NULL)"

APPENDED_CUSTOMER_ROWS = f"SELECT {_COLUMNS} FROM customer_docs UNION ALL SELECT {_COLUMNS} FROM customer_updates"

CURRENT_CUSTOMERS = current_customers_sql()

CUSTOMER_HISTORY = f"""
WITH changes AS (
    FROM {_VERSIONS}
    QUALIFY lag([{_DETAILS}]) OVER (PARTITION BY customer_id ORDER BY modified_date) IS DISTINCT FROM [{_DETAILS}])
SELECT customer_id, row_number() OVER in_time::INT AS version_no, {_DETAILS},
       modified_date AS valid_from, lead(modified_date) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY customer_id ORDER BY modified_date)
"""

ORDERS_WITH_CUSTOMER_AS_OF = f"""
SELECT sales_order_id, placed.customer_id, order_date, first_name, last_name, company_name,
       known.modified_date AS version_date
FROM {CURRENT_ORDERS} placed
LEFT JOIN {_VERSIONS} known ON placed.customer_id = known.customer_id AND known.modified_date <= order_date
QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY known.modified_date DESC) = 1
"""

CUSTOMER_KEYS = """
SELECT customer_id, row_number() OVER (ORDER BY min(load_no), customer_id) AS customer_key, min(load_no) AS load_no
FROM (SELECT customer_id, 1 AS load_no FROM customer_docs UNION ALL SELECT customer_id, 2 FROM customer_updates)
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

_STATES = f"SELECT customer_id, list_sort(list(DISTINCT [{_DETAILS}])) AS states, count(*) AS documents"

CUSTOMER_SNAPSHOT_DIFF = f"""
WITH stored AS ({_STATES} FROM customer_docs WHERE customer_id IS NOT NULL GROUP BY ALL),
exported AS ({_STATES} FROM ({CUSTOMER_DIMENSION}) WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT customer_id,
       CASE WHEN stored.states IS NULL THEN 'added'
            WHEN exported.states IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       coalesce(stored.documents, 0) AS old_documents, coalesce(exported.documents, 0) AS new_documents
FROM stored FULL JOIN exported USING (customer_id)
WHERE stored.states IS DISTINCT FROM exported.states
"""
