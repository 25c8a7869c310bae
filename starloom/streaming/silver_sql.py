"""DuckDB reference query for the final output of the silver stream."""

from starloom.plans.silver_sql import SILVER_SQL, STABLE_SILVER_COLUMNS

SILVER_ROWS = f"SELECT {STABLE_SILVER_COLUMNS} FROM ({SILVER_SQL})"
