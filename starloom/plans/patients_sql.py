"""DuckDB SQL for the patient fact tables and their reports."""

from starloom.plans.shared_sql import CELL_SIZE, DIAGNOSIS

PATIENT_FACTS = f"""
SELECT measure.sample_id AS patient_id, s3 AS cell_size_uniformity, s4 AS cell_shape_uniformity,
       {CELL_SIZE} AS cell_size, s8 AS bland_chromatin, s9 AS normal_nucleoli, s10 AS mitoses,
       measure.row_index, diag AS diagnosis, m1 AS radius, m2 AS texture, m3 AS perimeter, m4 AS area,
       m5 AS smoothness, m6 AS compactness, m7 AS concavity, m8 AS symmetry, m9 AS fractal_dimension,
       m10 AS mean_intensity, m11 AS standard_error, m12 AS worst_radius, m13 AS worst_texture,
       m14 AS worst_perimeter, m15 AS worst_area, m16 AS worst_smoothness, m17 AS worst_compactness,
       m18 AS worst_concavity
FROM cell_scores score RIGHT JOIN cell_measures measure ON score.sample_id = measure.sample_id
"""

FACTS_SUMMARY = f"""
SELECT patient_id, sum(area) AS total_cancerous_area, sum(cell_size)::BIGINT AS total_cell_size
FROM ({PATIENT_FACTS})
GROUP BY ALL
ORDER BY total_cancerous_area DESC NULLS LAST
"""

FACT_PAIRS_SUMMARY = f"""
WITH facts AS ({PATIENT_FACTS})
SELECT patient_id, count(*) AS pair_count, sum(b.area) AS total_cancerous_area,
       sum(a.cell_size)::BIGINT AS total_cell_size
FROM facts a JOIN facts b USING (patient_id)
GROUP BY ALL
ORDER BY total_cancerous_area DESC NULLS LAST
"""

MERGE_COVERAGE = """
SELECT sample_id AS patient_id, coalesce(scores.n, 0) AS score_rows, coalesce(measures.n, 0) AS measure_rows,
       measure_rows * greatest(score_rows, 1) AS fact_rows,
       CASE WHEN measure_rows = 0 THEN 'dropped'
            WHEN score_rows = 0 THEN 'no_scores'
            WHEN score_rows = 1 AND measure_rows = 1 THEN 'matched'
            ELSE 'multiplied' END AS outcome
FROM (SELECT sample_id, count(*) AS n FROM cell_scores GROUP BY ALL) scores
FULL JOIN (SELECT sample_id, count(*) AS n FROM cell_measures GROUP BY ALL) measures USING (sample_id)
WHERE sample_id IS NOT NULL
"""

NULL_MATCHING_MERGE = f"""
SELECT measure.sample_id AS patient_id, score.row_index AS row_index_x, {CELL_SIZE} AS cell_size,
       measure.row_index AS row_index_y, diag AS diagnosis, m4 AS area
FROM cell_scores score RIGHT JOIN cell_measures measure ON score.sample_id IS NOT DISTINCT FROM measure.sample_id
"""

_LATEST_PER_SAMPLE = "WHERE sample_id IS NOT NULL QUALIFY row_index = max(row_index) OVER (PARTITION BY sample_id)"

LATEST_FACTS = f"""
SELECT sample_id AS patient_id, measure.row_index AS measure_row, diag AS diagnosis, m1 AS radius, m4 AS area,
       score.row_index AS score_row, s3 AS cell_size_uniformity, s4 AS cell_shape_uniformity, {CELL_SIZE} AS cell_size
FROM (FROM cell_measures {_LATEST_PER_SAMPLE}) measure LEFT JOIN (FROM cell_scores {_LATEST_PER_SAMPLE}) score USING (sample_id)
"""

LABEL_AGREEMENT = f"""
WITH labels AS (
    SELECT sample_id, 'score' AS source, CASE s10 WHEN 2 THEN 'B' WHEN 4 THEN 'M' END AS label FROM cell_scores
    UNION ALL
    SELECT sample_id, 'measure', {DIAGNOSIS} FROM cell_measures),
verdicts AS (
    SELECT sample_id, source, if(min(label) = max(label), min(label), 'mixed') AS verdict
    FROM labels WHERE label IS NOT NULL GROUP BY ALL)
SELECT sample_id AS patient_id, graded.verdict AS score_label, measured.verdict AS measure_label,
       score_label = measure_label AND score_label != 'mixed' AS agree
FROM verdicts graded JOIN verdicts measured USING (sample_id)
WHERE graded.source = 'score' AND measured.source = 'measure'
"""
