"""DuckDB SQL equivalent of the incremental extract."""

UPDATES_BY_LOAD = """
SELECT *, CASE WHEN year(arrived_at) < 2023 THEN 1 WHEN year(arrived_at) = 2023 THEN 2 ELSE 3 END::BIGINT AS load_no
FROM customer_updates
"""
