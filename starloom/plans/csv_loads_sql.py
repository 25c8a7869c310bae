"""DuckDB SQL equivalents of the CSV loads."""

from starloom.plans.shared_sql import CSV_RECORDS
from starloom.schemas import MEASURE_COLUMNS, SCORE_COLUMNS, Columns


def _cast_fields_sql(columns: Columns, field_template: str = "fields[{}]") -> list[str]:
    def cast_sql(expr: str, sql_type: str) -> str:
        if sql_type == "string":
            return f"nullif({expr}, '')"
        pattern = "[0-9.eE+-]+" if sql_type == "double" else "[+-]?[0-9]+"
        return f"CASE WHEN regexp_full_match({expr}, ' *{pattern} *') THEN try_cast({expr} AS {sql_type}) END"

    return [
        f"{cast_sql(field_template.format(index), sql_type)} AS {name}"
        for index, (name, sql_type) in enumerate(columns.items(), start=1)
    ]


def _samples_sql(folder: str, columns: Columns) -> str:
    return f"""
        SELECT file_path AS source_file, {", ".join(_cast_fields_sql(columns))}
        FROM {CSV_RECORDS}
        WHERE folder = '{folder}' AND record_no > 1 AND len(fields) = {len(columns)}"""


def _header_records_sql(folder: str, columns: Columns, field_template: str) -> str:
    return f"""
        SELECT file_path AS source_file, {", ".join(_cast_fields_sql(columns, field_template)[1:])}
        FROM {CSV_RECORDS}
        WHERE folder = '{folder}' AND record_no = 1 AND len(fields) = {len(columns)} AND fields[1] = 'index'"""


SCORE_SAMPLES = _samples_sql("scores", SCORE_COLUMNS)

MEASURE_SAMPLES = _samples_sql("measures", MEASURE_COLUMNS)

SCORE_HEADERS = _header_records_sql(
    "scores", SCORE_COLUMNS, "regexp_replace(fields[{}], '[.][0-9]+$', '')"
)

# Measurements start at the fourth field and keep their decimal point.
MEASURE_HEADERS = _header_records_sql(
    "measures",
    MEASURE_COLUMNS,
    "array_to_string(split(fields[{0}], '.')[:if({0} > 3, 2, 1)], '.')",
)
