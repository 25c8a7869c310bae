"""DuckDB SQL for the bronze table and its rescued values."""

from starloom.plans.shared_sql import ORDER_RECORDS, PARSED_ORDER_FILES, json_value
from starloom.schemas import ORDER_FIELDS

# Excludes receipt_time, which differs between runs.
BRONZE_RECORDS = f"""
SELECT {", ".join(f"{json_value(field)} AS {field.column}" for field in ORDER_FIELDS)}, file_path AS source_file
FROM {ORDER_RECORDS}
"""

UNUSABLE_FILES = f"""
SELECT file_path AS source_file, layout AS problem FROM {PARSED_ORDER_FILES} WHERE layout IN ('blank', 'broken')
"""

RESCUED_VALUES = f"WITH records AS MATERIALIZED {ORDER_RECORDS}" + " UNION ALL ".join(
    f"""
    SELECT file_path AS source_file, record_no, '{field.json_name}' AS field_name,
           item ->> '$.{field.json_name}' AS raw_value
    FROM records
    WHERE raw_value IS NOT NULL AND {json_value(field)} IS NULL"""
    for field in ORDER_FIELDS
)
