"""Reference SQL (DuckDB) for student records and the outcomes of corrections."""

from .panel_sql import CYCLE_GRADE_SQL, resolved_commune_sql

#: Both registers as delivered, and each key's winning correction.
_FEED = """delivered AS (
  SELECT 'primary' AS register, school_year_start, ele_id, ele_com_id AS com_id, pays_res, cycle_code AS grade_code, loaded_at FROM primary_enrolment
  UNION ALL SELECT 'secondary', school_year_start, ele_id, com_id, pays_res, niveau, loaded_at FROM secondary_enrolment
), sent AS (SELECT DISTINCT * FROM register_corrections),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY register, school_year_start, ele_id ORDER BY recorded_at DESC, correction_id DESC) AS place FROM sent
)"""

STUDENT_YEAR_RECORD_SQL = f"""
WITH {_FEED},
corrected AS (
  SELECT * FROM delivered d WHERE ele_id IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM sent s WHERE s.register = d.register AND s.school_year_start = d.school_year_start AND s.ele_id = d.ele_id)
  UNION ALL
  SELECT register, school_year_start, ele_id, com_id, pays_res, grade_code, recorded_at FROM ranked WHERE place = 1 AND action = 'upsert'
), graded AS (
  SELECT ele_id, school_year_start, CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id, loaded_at,
         CAST(CASE WHEN register = 'secondary' THEN CASE WHEN grade_code BETWEEN 7 AND 13 THEN grade_code END
              WHEN grade_code IN (21, 22, 29, 31, 32, 39, 41, 42, 49) THEN {CYCLE_GRADE_SQL.replace('cycle_code', 'grade_code')} END AS INTEGER) AS grade
  FROM corrected
), settled AS (SELECT * FROM graded WHERE grade IS NOT NULL)
SELECT ele_id, school_year_start, com_id, grade, loaded_at,
       (SELECT COUNT(DISTINCT (o.com_id, o.grade)) FROM settled o WHERE o.ele_id = s.ele_id AND o.school_year_start = s.school_year_start) - 1 AS alternatives
FROM settled s
QUALIFY ROW_NUMBER() OVER (PARTITION BY ele_id, school_year_start ORDER BY loaded_at DESC, grade DESC, com_id) = 1
"""

CORRECTION_OUTCOMES_SQL = f"""
WITH {_FEED}
SELECT r.correction_id, r.register, r.school_year_start, r.ele_id,
       CASE WHEN any_value(r.place) > 1 THEN 'superseded'
            WHEN any_value(r.action) = 'delete' THEN CASE WHEN COUNT(d.register) > 0 THEN 'deleted' ELSE 'nothing_to_delete' END
            WHEN COUNT(d.register) = 0 THEN 'inserted'
            WHEN bool_and(d.com_id IS NOT DISTINCT FROM r.com_id AND d.pays_res IS NOT DISTINCT FROM r.pays_res
                          AND d.grade_code IS NOT DISTINCT FROM r.grade_code) THEN 'unchanged'
            ELSE 'changed' END AS outcome,
       COUNT(d.register) AS register_rows
FROM ranked r LEFT JOIN delivered d ON d.register = r.register AND d.school_year_start = r.school_year_start AND d.ele_id = r.ele_id
GROUP BY r.correction_id, r.register, r.school_year_start, r.ele_id
"""
