"""DuckDB SQL for the expected results of the streaming merges."""

from starloom.plans.shared_sql import CURRENT_LINES

# Excludes source_file, since deduplication may keep any one of the duplicates.
DISTINCT_RECORDS = (
    "SELECT DISTINCT * EXCLUDE (source_file, record_no, arrived_at) FROM order_lines"
)

LATEST_LINES = f"SELECT * EXCLUDE (arrived_at) FROM {CURRENT_LINES}"
