"""DuckDB SQL equivalents of the raw file inspection queries."""

from starloom.plans.shared_sql import (
    CSV_RECORDS,
    DOCUMENTS,
    ORDER_RECORDS,
    PARSED_ORDER_FILES,
)
from starloom.schemas import ORDER_FIELDS

FILE_MANIFEST = """
SELECT file_path, folder, split(file_path, '/')[-1] AS file_name, strlen(body) AS size_bytes, arrived_at
FROM batch_files
"""

FILE_TRIAGE = f"""
SELECT file_path, layout, coalesce(len(items), 0) AS records,
       CASE WHEN records > 0 THEN nullif(first(file_path) OVER uploads, file_path) END AS copy_of
FROM {PARSED_ORDER_FILES}
WINDOW uploads AS (PARTITION BY body ORDER BY arrived_at, file_path)
"""

SCHEMA_DRIFT = f"""
SELECT member.key AS field_name,
       CASE WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN member.type = 'VARCHAR' THEN 'string'
            ELSE lower(member.type) END AS json_kind,
       member.key IN {tuple(field.json_name for field in ORDER_FIELDS)} AS declared,
       count(*) AS records, count(DISTINCT file_path) AS files,
       min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM {ORDER_RECORDS}, LATERAL json_each(item) member
GROUP BY 1, 2, 3
"""

DOCUMENT_FIELDS = f"""
WITH fields AS (
    SELECT folder AS collection, replace(node.fullkey[3:], '"', '') AS field_path,
           list(DISTINCT node.type) FILTER (node.type != 'NULL') AS kinds,
           count(*) AS present, count(*) FILTER (node.type = 'NULL') AS null_values
    FROM {DOCUMENTS}, LATERAL json_tree(item) node
    WHERE node.fullkey != '$' AND NOT contains(node.fullkey, '[')
    GROUP BY 1, 2)
SELECT collection, field_path,
       CASE WHEN kinds = ['BOOLEAN'] THEN 'boolean'
            WHEN kinds = ['ARRAY'] THEN 'array'
            WHEN kinds = ['OBJECT'] THEN 'struct'
            WHEN kinds <@ ['BIGINT', 'UBIGINT'] THEN 'bigint'
            WHEN kinds <@ ['BIGINT', 'UBIGINT', 'DOUBLE'] THEN 'double'
            ELSE 'string' END AS inferred_type,
       present, null_values
FROM fields
"""


def _infer_type_sql(expr: str) -> str:
    return f"""
        CASE WHEN bool_and(regexp_full_match({expr}, '[+-]?[0-9]{{1,18}}')) THEN 'bigint'
             WHEN bool_and(regexp_full_match({expr}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'))
             THEN 'double' ELSE 'string' END"""


CSV_COLUMN_TYPES = f"""
WITH counted AS (
    FROM {CSV_RECORDS}
    QUALIFY len(fields) = first(len(fields)) OVER (PARTITION BY file_path ORDER BY record_no) AND record_no > 1),
cells AS (
    SELECT folder, generate_subscripts(fields, 1)::INT AS position, nullif(unnest(fields), '') AS cell FROM counted)
SELECT folder, position, count(*) AS field_count, count(*) - count(cell) AS empty_fields,
       count(*) FILTER (cell = '?') AS marker_fields,
       {_infer_type_sql("cell")} AS inferred_type, {_infer_type_sql("nullif(cell, '?')")} AS type_without_marker
FROM cells
GROUP BY ALL
"""
