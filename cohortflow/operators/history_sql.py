"""Reference SQL (DuckDB) for the headcount history and its analyses."""

from .panel_sql import RESIDENCE_BUCKET_SQL, resolved_commune_sql

HISTORY_CTE = f"""WITH history AS (
  SELECT CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id, school_year_start,
         CAST(COUNT(*) AS BIGINT) AS tot
  FROM secondary_enrolment
  WHERE school_year_start BETWEEN 2018 AND 2023 AND niveau BETWEEN 7 AND 13
  GROUP BY 1, 2
)"""

HEADCOUNT_HISTORY_SQL = f"""
{HISTORY_CTE}
SELECT com_id, school_year_start, tot FROM history
"""

HEADCOUNT_YOY_CHANGE_SQL = f"""
{HISTORY_CTE}
SELECT h.com_id, h.school_year_start, h.tot, p.tot AS prev_tot, h.tot - p.tot AS change
FROM history h
LEFT JOIN history p ON p.com_id = h.com_id AND p.school_year_start = h.school_year_start - 1
WHERE h.school_year_start BETWEEN 2019 AND 2023
"""

TOP_GROWTH_COMMUNES_SQL = f"""
{HISTORY_CTE},
growth AS (
  SELECT a.com_id, a.tot AS tot2022, b.tot AS tot2023, b.tot - a.tot AS change
  FROM history a JOIN history b ON a.com_id = b.com_id
  WHERE a.school_year_start = 2022 AND b.school_year_start = 2023
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY change DESC, com_id ASC) AS INTEGER) AS rank,
       com_id, tot2022, tot2023, change
FROM growth
QUALIFY rank <= 10
"""

HEADCOUNT_TREND_FIT_SQL = f"""
{HISTORY_CTE},
fit AS (
  SELECT com_id, CAST(COUNT(*) AS INTEGER) AS years,
         regr_slope(CAST(tot AS DOUBLE), CAST(school_year_start - 2023 AS DOUBLE)) AS slope,
         regr_intercept(CAST(tot AS DOUBLE), CAST(school_year_start - 2023 AS DOUBLE)) AS level
  FROM history GROUP BY com_id
)
SELECT com_id, years,
       CASE WHEN years >= 2 THEN slope END AS slope,
       CASE WHEN years >= 2 THEN level END AS level
FROM fit
"""

CROSS_BORDER_HEADCOUNT_SQL = f"""
SELECT school_year_start, bucket,
       CASE bucket WHEN 0 THEN 'unknown in Luxembourg' WHEN 1 THEN 'France' WHEN 2 THEN 'Allemagne'
                   WHEN 3 THEN 'Belgique' WHEN 4 THEN 'completely unknown' END AS label,
       tot
FROM (
  SELECT school_year_start, CAST({RESIDENCE_BUCKET_SQL} AS INTEGER) AS bucket, CAST(COUNT(*) AS BIGINT) AS tot
  FROM secondary_enrolment
  WHERE com_id IS NULL AND school_year_start BETWEEN 2018 AND 2023 AND niveau BETWEEN 7 AND 13
  GROUP BY 1, 2
) b
"""
