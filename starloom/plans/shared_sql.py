"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

from starloom.schemas import Field

ADDRESS_KEY = "CASE WHEN regexp_full_match(address_id, ' *[0-9]+ *') THEN try_cast(address_id AS BIGINT) END"
KEYED_ADDRESSES = f"(SELECT {ADDRESS_KEY} AS address_key, * FROM addresses)"
CELL_SIZE = "CASE WHEN regexp_full_match(s6, ' *[0-9]{1,9} *') THEN s6::INT END"
DIAGNOSIS = (
    "CASE WHEN upper(trim(diag, ' ')) IN ('M', 'B') THEN upper(trim(diag, ' ')) END"
)


def _latest_records_sql(key: str) -> str:
    return f"""(
        FROM order_lines WHERE {key} IS NOT NULL
        QUALIFY 1 = row_number() OVER (PARTITION BY {key} ORDER BY
            revision_number DESC NULLS LAST, modified_date DESC NULLS LAST, source_file DESC, record_no DESC))"""


CURRENT_LINES = _latest_records_sql("sales_order_detail_id")
CURRENT_ORDERS = _latest_records_sql("sales_order_id")

STATES = f"""(
    SELECT address_key, min(upper(trim(state_province, ' '))) AS state
    FROM {KEYED_ADDRESSES} WHERE trim(state_province, ' ') != '' GROUP BY ALL)"""

_BLANK = r"regexp_full_match({}, '[ \t\r\n]*')"
_ARRAY_OF_OBJECTS = (
    "json_type(whole) = 'ARRAY' "
    "AND len([item FOR item IN json_extract(whole, '$[*]') IF json_type(item) != 'OBJECT']) = 0"
)

# One row per order file, with its detected layout and parsed records.
PARSED_ORDER_FILES = f"""(
    SELECT file_path, arrived_at, body,
           CASE WHEN {_BLANK.format("body")} THEN 'blank'
                WHEN {_ARRAY_OF_OBJECTS} THEN 'array'
                WHEN json_type(whole) = 'OBJECT' THEN 'object'
                WHEN list_bool_and([json_type(line) IS NOT DISTINCT FROM 'OBJECT' FOR line IN lines]) THEN 'lines'
                ELSE 'broken' END AS layout,
           CASE layout WHEN 'array' THEN json_extract(whole, '$[*]')
                       WHEN 'object' THEN [whole]
                       WHEN 'lines' THEN lines END AS items
    FROM (SELECT *, try_cast(body AS JSON) AS whole,
                 [try_cast(line AS JSON) FOR line IN split(body, chr(10)) IF NOT {_BLANK.format("line")}] AS lines
          FROM order_files))"""

ORDER_RECORDS = f"""(
    SELECT file_path, arrived_at, unnest(items) AS item, generate_subscripts(items, 1)::INT AS record_no
    FROM {PARSED_ORDER_FILES})"""

# One row per JSON export, with its parsed documents (null unless the file is a valid array of objects).
PARSED_EXPORTS = f"""(
    SELECT folder, CASE WHEN {_ARRAY_OF_OBJECTS} THEN json_extract(whole, '$[*]') END AS items
    FROM (SELECT folder, try_cast(body AS JSON) AS whole FROM batch_files WHERE suffix(file_path, '.json')))"""

DOCUMENTS = f"(SELECT folder, unnest(items) AS item FROM {PARSED_EXPORTS})"

# One row per CSV record, including the header, with its record number and parsed fields.
CSV_RECORDS = r"""(
    SELECT file_path, folder, record_no,
           [if(field[1] = '"', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^,"])*),', 1)] AS fields
    FROM (SELECT file_path, folder, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
          FROM (SELECT *, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS records
                FROM batch_files WHERE suffix(file_path, '.csv'))))"""


def json_value(field: Field) -> str:
    """Build a SQL expression that extracts ``field`` from the JSON ``item``, yielding null on a type mismatch."""
    path = f"'$.{field.json_name}'"
    raw_value = f"(item ->> {path})"
    json_type = f"json_type(item, {path})"
    match field.sql_type:
        case "string":
            return raw_value
        case "timestamp_ntz":
            type_check = rf"regexp_full_match({raw_value}, '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?')"
            sql_type = "TIMESTAMP"
        case "boolean":
            type_check = f"{json_type} = 'BOOLEAN'"
            sql_type = field.sql_type
        case "tinyint" | "smallint" | "bigint":
            type_check = f"{json_type} IN ('BIGINT', 'UBIGINT')"
            sql_type = field.sql_type
        case _:
            type_check = f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
            sql_type = field.sql_type
    return f"CASE WHEN {type_check} THEN try_cast({raw_value} AS {sql_type}) END"
