"""Reference SQL (DuckDB) for the delivery gate and the headcount still to come."""

from .panel_sql import resolved_commune_sql

DELIVERY_GATE_SQL = """
WITH known AS (
  SELECT 'primary' AS register, school_year_start AS y, ele_id, cycle_code AS code FROM primary_enrolment WHERE ele_id IS NOT NULL
  UNION ALL SELECT 'secondary', school_year_start, ele_id, niveau FROM secondary_enrolment WHERE ele_id IS NOT NULL
), due AS (
  SELECT DISTINCT 'primary' AS register, y + 1 AS y, ele_id FROM known WHERE register = 'primary' AND code IN (21, 22, 29, 31, 32, 39, 41)
  UNION SELECT 'secondary', y + 1, ele_id FROM known
  WHERE (register = 'primary' AND code IN (42, 49)) OR (register = 'secondary' AND code BETWEEN 7 AND 12)
), held AS (SELECT register, y, COUNT(*) AS rows, COUNT(DISTINCT ele_id) AS students FROM known GROUP BY ALL),
counted AS (
  SELECT h.*, (SELECT COUNT(*) FROM due d WHERE d.register = h.register AND d.y = h.y) AS due,
         (SELECT COUNT(*) FROM due d SEMI JOIN known k ON k.register = d.register AND k.y = d.y AND k.ele_id = d.ele_id
          WHERE d.register = h.register AND d.y = h.y) AS returned
  FROM held h
)
SELECT register, y AS school_year_start, rows, students, due, returned,
       CASE WHEN rows > 1.5 * students THEN 'doubled' WHEN due = 0 THEN 'unchecked' WHEN returned < 0.8 * due THEN 'partial' ELSE 'whole' END AS verdict
FROM counted
"""

HEADCOUNT_NOWCAST_SQL = f"""
WITH aged AS (
  SELECT CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id, school_year_start AS y,
         GREATEST(0, year(loaded_at AT TIME ZONE 'UTC') - school_year_start) AS age
  FROM secondary_enrolment
  WHERE niveau BETWEEN 7 AND 13 AND school_year_start BETWEEN 2018 AND 2023 AND year(loaded_at AT TIME ZONE 'UTC') <= 2024
), growth AS (
  SELECT a, COALESCE(COUNT(*) FILTER (age <= a + 1) / NULLIF(COUNT(*) FILTER (age <= a), 0), 1) AS f
  FROM range(1, 6) t(a) LEFT JOIN aged ON y + a + 1 <= 2024 GROUP BY a
)
SELECT com_id, y AS school_year_start, COUNT(*) AS loaded,
       COUNT(*) * COALESCE((SELECT product(f) FROM growth WHERE a BETWEEN 2024 - y AND 2024 - 2019), 1) AS expected
FROM aged GROUP BY com_id, y
"""
