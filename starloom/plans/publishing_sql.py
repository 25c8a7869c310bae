"""DuckDB SQL for the published patient facts."""

from starloom.plans.samples import MEASURE_CLEANING
from starloom.plans.shared_sql import CELL_SIZE
from starloom.schemas import READINGS

_FIRST_PER_SAMPLE = "(FROM {} WHERE sample_id IS NOT NULL QUALIFY row_index = min(row_index) OVER (PARTITION BY sample_id))"
_COLUMN_RENAMES = MEASURE_CLEANING.rename
_READINGS = (
    f"if(isfinite({name}), {name}, NULL) AS {_COLUMN_RENAMES[name]}"
    for name in READINGS
    if name in _COLUMN_RENAMES
)

KEYED_FACTS = f"""
SELECT sample_id AS patient_id, s3 AS cell_size_uniformity, s4 AS cell_shape_uniformity, {CELL_SIZE} AS cell_size,
       s8 AS bland_chromatin, s9 AS normal_nucleoli, s10 AS mitoses, measured.row_index, diag AS diagnosis,
       {", ".join(_READINGS)}
FROM {_FIRST_PER_SAMPLE.format("cell_measures")} measured LEFT JOIN {_FIRST_PER_SAMPLE.format("cell_scores")} USING (sample_id)
"""
