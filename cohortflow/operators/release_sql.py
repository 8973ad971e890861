"""Reference SQL (DuckDB) for released counts."""

from .panel_sql import CYCLE_GRADE_SQL, resolved_commune_sql

#: Rows of known students with a panel grade, every school year.
KNOWN_ROWS_SQL = f"""SELECT 'primary' AS register, school_year_start, ele_id, CAST({resolved_commune_sql('ele_com_id')} AS INTEGER) AS com_id,
       CAST({CYCLE_GRADE_SQL} AS INTEGER) AS grade, loaded_at
  FROM primary_enrolment WHERE ele_id IS NOT NULL AND cycle_code IN (21, 22, 29, 31, 32, 39, 41, 42, 49)
  UNION ALL
  SELECT 'secondary', school_year_start, ele_id, CAST({resolved_commune_sql('com_id')} AS INTEGER), niveau, loaded_at
  FROM secondary_enrolment WHERE ele_id IS NOT NULL AND niveau BETWEEN 7 AND 13"""

#: Every count of the release before any is withheld.
GRADE_COUNTS_SQL = f"""
SELECT school_year_start, com_id, grade, CAST(COUNT(*) AS BIGINT) AS tot
FROM (SELECT school_year_start, CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id, niveau AS grade
      FROM secondary_enrolment WHERE niveau BETWEEN 7 AND 13 AND school_year_start BETWEEN 2018 AND 2023) r
GROUP BY GROUPING SETS ((school_year_start, com_id, grade), (school_year_start, com_id), (school_year_start, grade), (school_year_start))
"""

CAREER_RELEASE_SQL = f"""
WITH known AS (SELECT * FROM ({KNOWN_ROWS_SQL}) r WHERE school_year_start BETWEEN 2018 AND 2023),
last AS (SELECT ele_id, com_id AS com FROM known QUALIFY ROW_NUMBER() OVER (PARTITION BY ele_id ORDER BY school_year_start DESC, com_id) = 1),
careers AS (
  SELECT ele_id, [{', '.join(f'MAX(grade) FILTER (school_year_start = {y})' for y in range(2018, 2024))}] AS career FROM known GROUP BY ele_id
), groups AS (SELECT com, career, COUNT(*) AS n FROM careers JOIN last USING (ele_id) GROUP BY com, career)
SELECT CAST(com AS INTEGER) AS com_id, career, CAST(n AS BIGINT) AS students FROM groups WHERE n >= 5
UNION ALL
SELECT NULL, career, CAST(SUM(n) AS BIGINT) FROM groups WHERE n < 5 GROUP BY career HAVING SUM(n) >= 5
"""
