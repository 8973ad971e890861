"""Reference SQL (DuckDB) for commune labels."""

from .panel_sql import resolved_commune_sql

LABEL_SQL = """CASE WHEN x.com_id = 0 THEN 'unknown in Luxembourg'
            WHEN x.com_id = 1 THEN 'France'
            WHEN x.com_id = 2 THEN 'Allemagne'
            WHEN x.com_id = 3 THEN 'Belgique'
            WHEN x.com_id = 4 THEN 'completely unknown'
            ELSE c.nom END"""

LABEL_JOIN_SQL = "LEFT JOIN communes c ON c.id = x.com_id AND c.id NOT IN (0, 1, 2, 3, 4)"

COMMUNE_LABEL_SQL = f"""
SELECT x.com_id, {LABEL_SQL} AS commune
FROM (
  SELECT DISTINCT CAST({resolved_commune_sql('ele_com_id')} AS INTEGER) AS com_id FROM primary_enrolment
  UNION
  SELECT DISTINCT CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id FROM secondary_enrolment
) x
{LABEL_JOIN_SQL}
"""
