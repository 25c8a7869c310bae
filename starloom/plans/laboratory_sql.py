"""DuckDB SQL equivalents of the keyed, cleaned, extracted and published laboratory tables."""

from starloom.plans.shared_sql import CELL_SIZE

TYPED_SCORES = f"(SELECT * REPLACE ({CELL_SIZE} AS s6) FROM cell_scores)"


def keyed_dimension_sql(samples: str) -> str:
    """Build SQL that enforces ``sample_id`` as an auto-increment primary key on ``samples``."""
    return f"""
        FROM {samples} WHERE sample_id IS NOT NULL QUALIFY row_index = min(row_index) OVER (PARTITION BY sample_id)
        UNION ALL
        SELECT * REPLACE (
            (SELECT coalesce(max(sample_id), 0) FROM {samples}) + row_number() OVER (ORDER BY row_index) AS sample_id)
        FROM {samples} WHERE sample_id IS NULL"""


KEYED_SCORES = keyed_dimension_sql(TYPED_SCORES)

DEDUPLICATED_SCORES = """
SELECT min(row_index) AS row_index, * EXCLUDE (row_index), count(*) AS copies
FROM cell_scores WHERE sample_id IS NOT NULL GROUP BY ALL
UNION ALL
SELECT *, 1 FROM cell_scores WHERE sample_id IS NULL
"""

LARGE_MALIGNANT_SAMPLES = """
SELECT row_index, sample_id AS patient_id, m1 AS radius, m2 AS texture, m4 AS area
FROM cell_measures
WHERE upper(trim(diag, ' ')) = 'M' AND m1 >= 15 AND NOT isnan(m1)
"""

PUBLISHED_SCORES = f"""
SELECT sample_id AS patient_id, s3 AS cell_size_uniformity, s4 AS cell_shape_uniformity, s6 AS cell_size,
       s8 AS bland_chromatin, s9 AS normal_nucleoli, s10 AS mitoses
FROM {TYPED_SCORES}
"""
