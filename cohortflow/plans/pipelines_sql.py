"""Reference SQL (DuckDB) for the register load, the correction merge and the stream results.

Each constant is a complete query over the tables registered as views under
their own names; the tests compare the jobs with them.
"""

from ..operators.panel_sql import CYCLE_GRADE_SQL, resolved_commune_sql

# Both raw registers stacked on common columns.
TAGGED_REGISTERS_SQL = """SELECT 'primary' AS register, school_year_start, ele_id, ele_com_id AS com_id, pays_res,
         cycle_code AS grade_code, loaded_at
  FROM primary_enrolment
  UNION ALL
  SELECT 'secondary' AS register, school_year_start, ele_id, com_id, pays_res, niveau AS grade_code, loaded_at
  FROM secondary_enrolment"""

REGISTER_LOAD_SQL = f"""SELECT register, school_year_start, ele_id,
       CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id,
       CAST(CASE WHEN register = 'primary' THEN {CYCLE_GRADE_SQL.replace('cycle_code', 'grade_code')}
                 ELSE grade_code END AS INTEGER) AS grade,
       loaded_at
FROM ({TAGGED_REGISTERS_SQL}) r
WHERE school_year_start BETWEEN 2018 AND 2023
  AND ((register = 'primary' AND grade_code IN (21, 22, 29, 31, 32, 39, 41, 42, 49))
    OR (register = 'secondary' AND grade_code BETWEEN 7 AND 13))"""

REGISTER_CORRECTION_MERGE_SQL = f"""WITH c AS (SELECT DISTINCT * FROM register_corrections),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY register, school_year_start, ele_id
                                 ORDER BY recorded_at DESC, correction_id DESC) AS rn
    FROM c) ranked
  WHERE rn = 1
),
r AS ({TAGGED_REGISTERS_SQL})
SELECT r.register, r.school_year_start, r.ele_id, r.com_id, r.pays_res, r.grade_code, r.loaded_at
FROM r
WHERE r.ele_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM w WHERE w.register = r.register
                    AND w.school_year_start = r.school_year_start AND w.ele_id = r.ele_id)
UNION ALL
SELECT register, school_year_start, ele_id, com_id, pays_res, grade_code, recorded_at AS loaded_at
FROM w WHERE action = 'upsert'"""

STREAMING_HEADCOUNT_SQL = f"""SELECT CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id, school_year_start,
       COUNT(*) AS tot
FROM (SELECT DISTINCT * FROM secondary_enrolment
      WHERE niveau BETWEEN 7 AND 13 AND school_year_start BETWEEN 2018 AND 2023) d
GROUP BY 1, 2"""

REGISTER_STREAM_QUARANTINE_SQL = f"""SELECT register, school_year_start, ele_id, grade_code, loaded_at,
       CASE WHEN school_year_start NOT BETWEEN 2018 AND 2023 THEN 'year_out_of_range'
            WHEN ele_id IS NULL THEN 'null_student'
            ELSE 'bad_grade' END AS reason
FROM ({TAGGED_REGISTERS_SQL}) r
WHERE school_year_start NOT BETWEEN 2018 AND 2023
   OR ele_id IS NULL
   OR NOT coalesce((register = 'primary' AND grade_code IN (21, 22, 29, 31, 32, 39, 41, 42, 49))
                OR (register = 'secondary' AND grade_code BETWEEN 7 AND 13), false)"""

REGISTER_CATALOG_TABLES_SQL = """
SELECT 'dirty.primary_enrolment' AS table_name, school_year_start, COUNT(*) AS rows, MAX(loaded_at) AS last_loaded_at
FROM primary_enrolment GROUP BY school_year_start
UNION ALL
SELECT 'dirty.secondary_enrolment', school_year_start, COUNT(*), MAX(loaded_at) FROM secondary_enrolment GROUP BY school_year_start
UNION ALL
SELECT 'masterdata.communes', NULL, COUNT(*), NULL FROM communes
"""
