"""Reference SQL (DuckDB) for the student-level analyses, written with joins."""

from .panel_sql import PANEL_CTE, STUDENT_PANEL_CTE, resolved_commune_sql

STUDENT_GAP_YEARS_SQL = f"""
{STUDENT_PANEL_CTE}
SELECT ele_id, first_year, last_year, CAST(last_year - first_year + 1 - n_years AS INTEGER) AS missing_years
FROM (
  SELECT ele_id, MIN(school_year_start) AS first_year, MAX(school_year_start) AS last_year,
         COUNT(DISTINCT school_year_start) AS n_years
  FROM spanel GROUP BY ele_id
) s
WHERE last_year - first_year + 1 - n_years >= 1
"""

GRADE_TRANSITION_MATRIX_SQL = f"""
{STUDENT_PANEL_CTE}
SELECT a.school_year_start, a.grade AS from_grade, b.grade AS to_grade,
       CAST(COUNT(DISTINCT a.ele_id) AS BIGINT) AS students
FROM spanel a JOIN spanel b ON a.ele_id = b.ele_id AND b.school_year_start = a.school_year_start + 1
GROUP BY 1, 2, 3
"""

PROGRESSION_RATES_SQL = f"""
{STUDENT_PANEL_CTE}
SELECT a.school_year_start, a.grade,
       CAST(COUNT(*) AS BIGINT) AS students,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM spanel b WHERE b.ele_id = a.ele_id
             AND b.school_year_start = a.school_year_start + 1 AND b.grade = a.grade + 1)) AS BIGINT) AS promoted,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM spanel b WHERE b.ele_id = a.ele_id
             AND b.school_year_start = a.school_year_start + 1 AND b.grade = a.grade)) AS BIGINT) AS repeated,
       CAST(COUNT(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM spanel b WHERE b.ele_id = a.ele_id
             AND b.school_year_start = a.school_year_start + 1)) AS BIGINT) AS absent,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM spanel b WHERE b.ele_id = a.ele_id
             AND b.school_year_start = a.school_year_start + 1 AND b.grade = a.grade + 1)) AS DOUBLE)
         / COUNT(*) AS promotion_rate
FROM spanel a
WHERE a.school_year_start BETWEEN 2020 AND 2022
GROUP BY 1, 2
"""

REPEAT_RATE_BY_GRADE_SQL = f"""
{STUDENT_PANEL_CTE},
base AS (
  SELECT DISTINCT a.ele_id, a.school_year_start + 1 AS school_year_start, a.grade
  FROM spanel a JOIN spanel b ON a.ele_id = b.ele_id AND b.school_year_start = a.school_year_start + 1
  WHERE a.school_year_start BETWEEN 2020 AND 2022
)
SELECT school_year_start, grade, base, repeaters, CAST(repeaters AS DOUBLE) / base AS rate
FROM (
  SELECT x.school_year_start, x.grade, CAST(COUNT(*) AS BIGINT) AS base,
         CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM spanel b WHERE b.ele_id = x.ele_id
               AND b.school_year_start = x.school_year_start AND b.grade = x.grade)) AS BIGINT) AS repeaters
  FROM base x GROUP BY 1, 2
) r
"""

SYSTEM_EXITS_SQL = f"""
{STUDENT_PANEL_CTE},
span AS (SELECT ele_id, MAX(school_year_start) AS last_year FROM spanel GROUP BY ele_id)
SELECT p.school_year_start, p.grade, CAST(COUNT(DISTINCT p.ele_id) AS BIGINT) AS exits
FROM spanel p JOIN span s ON p.ele_id = s.ele_id AND p.school_year_start = s.last_year
WHERE p.school_year_start < 2023
GROUP BY 1, 2
"""

SYSTEM_ENTRIES_SQL = f"""
{STUDENT_PANEL_CTE},
span AS (SELECT ele_id, MIN(school_year_start) AS first_year FROM spanel GROUP BY ele_id)
SELECT p.school_year_start, p.grade, CAST(COUNT(DISTINCT p.ele_id) AS BIGINT) AS entries
FROM spanel p JOIN span s ON p.ele_id = s.ele_id AND p.school_year_start = s.first_year
WHERE p.school_year_start > 2020
GROUP BY 1, 2
"""

SAME_YEAR_GRADE_CONFLICTS_SQL = f"""
{PANEL_CTE}
SELECT school_year_start, com_id, ele_id, list_sort(list(DISTINCT grade)) AS grades
FROM panel
WHERE ele_id IS NOT NULL
GROUP BY 1, 2, 3
HAVING COUNT(DISTINCT grade) >= 2
"""

COMMUNE_MOVES_SQL = f"""
{PANEL_CTE},
places AS (SELECT DISTINCT school_year_start, com_id, ele_id FROM panel WHERE ele_id IS NOT NULL)
SELECT a.school_year_start, a.com_id AS from_com_id, b.com_id AS to_com_id,
       CAST(COUNT(DISTINCT a.ele_id) AS BIGINT) AS students
FROM places a JOIN places b ON a.ele_id = b.ele_id AND b.school_year_start = a.school_year_start + 1
WHERE a.com_id <> b.com_id
GROUP BY 1, 2, 3
"""

NATIONAL_GRADE_HEADCOUNT_SQL = f"""
{PANEL_CTE}
SELECT school_year_start, grade, CAST(COUNT(*) AS BIGINT) AS tot FROM panel GROUP BY 1, 2
UNION ALL
SELECT school_year_start, CAST(NULL AS INTEGER) AS grade, CAST(COUNT(*) AS BIGINT) AS tot FROM panel GROUP BY 1
"""

COMMUNE_GRADE_CUBE_SQL = f"""
{PANEL_CTE}
SELECT com_id, grade, CAST(COUNT(*) AS BIGINT) AS tot
FROM panel WHERE school_year_start = 2023
GROUP BY CUBE (com_id, grade)
"""

COHORT_SURVIVAL_SQL = """
WITH cohort AS (
  SELECT DISTINCT ele_id FROM secondary_enrolment
  WHERE school_year_start = 2020 AND niveau = 7 AND ele_id IS NOT NULL
),
yearly AS (
  SELECT s.school_year_start, CAST(COUNT(DISTINCT s.ele_id) AS BIGINT) AS students
  FROM secondary_enrolment s JOIN cohort c ON s.ele_id = c.ele_id
  WHERE s.school_year_start BETWEEN 2020 AND 2023 AND s.niveau BETWEEN 7 AND 13
  GROUP BY 1
)
SELECT school_year_start, students, CAST(students AS DOUBLE) / (SELECT COUNT(*) FROM cohort) AS share
FROM yearly
"""

PRIMARY_SECONDARY_TRANSITION_SQL = f"""
WITH grade6 AS (
  SELECT DISTINCT school_year_start, CAST({resolved_commune_sql('ele_com_id')} AS INTEGER) AS com_id, ele_id
  FROM primary_enrolment
  WHERE school_year_start BETWEEN 2020 AND 2022 AND cycle_code IN (42, 49) AND ele_id IS NOT NULL
),
started AS (
  SELECT DISTINCT school_year_start, ele_id FROM secondary_enrolment WHERE niveau = 7 AND ele_id IS NOT NULL
)
SELECT g.school_year_start, g.com_id, CAST(COUNT(*) AS BIGINT) AS grade6,
       CAST(COUNT(s.ele_id) AS BIGINT) AS continued
FROM grade6 g
LEFT JOIN started s ON s.ele_id = g.ele_id AND s.school_year_start = g.school_year_start + 1
GROUP BY 1, 2
"""
