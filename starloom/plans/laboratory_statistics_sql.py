"""DuckDB SQL for the laboratory statistics."""

from collections.abc import Sequence

from starloom.plans.laboratory_sql import TYPED_SCORES
from starloom.plans.shared_sql import DIAGNOSIS
from starloom.schemas import GRADES, READINGS


def _unpivot_sql(relation: str, columns: Sequence[str]) -> str:
    values = ", ".join(
        f"if(isfinite({column}::DOUBLE), {column}::DOUBLE, NULL)" for column in columns
    )
    return f"(SELECT *, unnest({list(columns)}) AS name, unnest([{values}]) AS reading FROM {relation})"


def _profile_sql(table_name: str, relation: str, columns: Sequence[str]) -> str:
    return f"""
        SELECT '{table_name}' AS table_name, name AS column_name, count(row_index) AS row_count,
               count(row_index) - count(reading) AS missing, count(DISTINCT reading) AS distinct_values,
               min(reading) AS min_value, max(reading) AS max_value, avg(reading) AS mean_value
        FROM (SELECT unnest({list(columns)}) AS name) LEFT JOIN {_unpivot_sql(relation, columns)} USING (name)
        GROUP BY name"""


COLUMN_PROFILE = f"""
{_profile_sql("cell_scores", TYPED_SCORES, GRADES)}
UNION ALL
{_profile_sql("cell_measures", "cell_measures", READINGS)}
"""

READINGS_BY_DIAGNOSIS = f"""
SELECT coalesce({DIAGNOSIS}, 'unknown') AS diagnosis, name AS measure, count(reading) AS value_count,
       avg(reading) AS mean_value, stddev_samp(reading) AS stddev_value, median(reading) AS median_value
FROM {_unpivot_sql("cell_measures", READINGS)}
GROUP BY ALL
"""

READING_CORRELATIONS = f"""
WITH readings AS (SELECT row_index, name, reading FROM {_unpivot_sql("cell_measures", READINGS)} WHERE reading IS NOT NULL),
pairs AS (SELECT 'm' || range AS measure_a, 'm' || unnest(range(range + 1, 31)) AS measure_b FROM range(1, 30)),
found AS (
    SELECT a.name AS measure_a, b.name AS measure_b, count(*) AS together,
           CASE WHEN min(a.reading) < max(a.reading) AND min(b.reading) < max(b.reading)
                THEN corr(a.reading, b.reading) END AS correlation
    FROM readings a JOIN readings b USING (row_index)
    GROUP BY 1, 2)
SELECT measure_a, measure_b, coalesce(together, 0) AS pair_count, correlation
FROM pairs LEFT JOIN found USING (measure_a, measure_b)
"""
