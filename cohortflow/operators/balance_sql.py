"""Reference SQL (DuckDB) for the headcount balance."""

from .release_sql import KNOWN_ROWS_SQL

HEADCOUNT_BALANCE_SQL = f"""
WITH known AS ({KNOWN_ROWS_SQL}),
students AS (SELECT DISTINCT school_year_start AS y, com_id, ele_id FROM known WHERE register = 'secondary'),
pupils AS (SELECT DISTINCT school_year_start AS y, ele_id FROM known WHERE register = 'primary'),
finals AS (SELECT DISTINCT school_year_start AS y, ele_id FROM known WHERE grade = 13),
present AS (SELECT DISTINCT y, ele_id FROM students),
cells AS (
  SELECT y, com_id, ele_id FROM students WHERE y BETWEEN 2021 AND 2023
  UNION SELECT y + 1, com_id, ele_id FROM students WHERE y BETWEEN 2020 AND 2022
), judged AS (
  SELECT c.*, n.ele_id IS NOT NULL AS now, b.ele_id IS NOT NULL AS before,
         EXISTS (SELECT 1 FROM present p WHERE p.ele_id = c.ele_id AND p.y = c.y - 1) AS student_before,
         EXISTS (SELECT 1 FROM present p WHERE p.ele_id = c.ele_id AND p.y = c.y) AS student_now,
         EXISTS (SELECT 1 FROM pupils p WHERE p.ele_id = c.ele_id AND p.y = c.y - 1) AS pupil_before,
         EXISTS (SELECT 1 FROM finals p WHERE p.ele_id = c.ele_id AND p.y = c.y - 1) AS final_before
  FROM cells c
  LEFT JOIN students n ON n.y = c.y AND n.com_id = c.com_id AND n.ele_id = c.ele_id
  LEFT JOIN students b ON b.y = c.y - 1 AND b.com_id = c.com_id AND b.ele_id = c.ele_id
)
SELECT com_id, y AS school_year_start, COUNT(*) FILTER (before) AS opening,
       COUNT(*) FILTER (NOT before AND student_before) AS moved_in,
       COUNT(*) FILTER (NOT before AND NOT student_before AND pupil_before) AS from_primary,
       COUNT(*) FILTER (NOT before AND NOT student_before AND NOT pupil_before) AS entered,
       COUNT(*) FILTER (NOT now AND student_now) AS moved_out,
       COUNT(*) FILTER (NOT now AND NOT student_now AND final_before) AS finished,
       COUNT(*) FILTER (NOT now AND NOT student_now AND NOT final_before) AS gone,
       COUNT(*) FILTER (now) AS closing
FROM judged GROUP BY com_id, y
"""
