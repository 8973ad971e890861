"""Reference SQL (DuckDB) for the residence, code and panel operators.

Each constant is a complete query over the tables registered as views under
their own names; the tests compare the Spark operators with them.
"""

# Residence resolution of a raw commune id column and a residence text column.
def resolved_commune_sql(id_col: str, text_col: str = "pays_res") -> str:
    return f"""CASE WHEN {id_col} IS NOT NULL THEN {id_col}
             WHEN lower(strip_accents({text_col})) = 'luxembourg' THEN 0
             WHEN lower(strip_accents({text_col})) = 'france' THEN 1
             WHEN lower(strip_accents({text_col})) = 'allemagne' THEN 2
             WHEN lower(strip_accents({text_col})) = 'belgique' THEN 3
             ELSE 4 END"""


RESIDENCE_BUCKET_SQL = """CASE WHEN lower(strip_accents(pays_res)) = 'luxembourg' THEN 0
             WHEN lower(strip_accents(pays_res)) = 'france' THEN 1
             WHEN lower(strip_accents(pays_res)) = 'allemagne' THEN 2
             WHEN lower(strip_accents(pays_res)) = 'belgique' THEN 3
             ELSE 4 END"""

CYCLE_GRADE_SQL = """CASE WHEN cycle_code = 21 THEN 1
             WHEN cycle_code IN (22, 29) THEN 2
             WHEN cycle_code = 31 THEN 3
             WHEN cycle_code IN (32, 39) THEN 4
             WHEN cycle_code = 41 THEN 5
             WHEN cycle_code IN (42, 49) THEN 6
             ELSE cycle_code END"""

PRIMARY_ROWS_SQL = f"""SELECT school_year_start, CAST({resolved_commune_sql('ele_com_id')} AS INTEGER) AS com_id,
         ele_id, CAST({CYCLE_GRADE_SQL} AS INTEGER) AS grade
  FROM primary_enrolment
  WHERE school_year_start BETWEEN 2020 AND 2023
    AND cycle_code IN (21, 22, 29, 31, 32, 39, 41, 42, 49)"""

SECONDARY_ROWS_SQL = f"""SELECT school_year_start, CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id,
         ele_id, niveau AS grade
  FROM secondary_enrolment
  WHERE school_year_start BETWEEN 2020 AND 2023 AND niveau BETWEEN 7 AND 13"""

# The de-duplicated commune panel, as a leading WITH clause.
PANEL_CTE = f"""WITH panel AS (
  SELECT DISTINCT * FROM (
  {PRIMARY_ROWS_SQL}
  UNION ALL
  {SECONDARY_ROWS_SQL}
  ) r
)"""

# The de-duplicated student panel (no communes, known students only), as a leading WITH clause.
STUDENT_PANEL_CTE = f"""WITH spanel AS (
  SELECT DISTINCT school_year_start, ele_id, grade FROM (
  {PRIMARY_ROWS_SQL}
  UNION ALL
  {SECONDARY_ROWS_SQL}
  ) r
  WHERE ele_id IS NOT NULL
)"""

RESOLVE_RESIDENCE_SQL = f"""
SELECT raw_com_id, pays_res, CAST({resolved_commune_sql('raw_com_id')} AS INTEGER) AS com_id,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM (
  SELECT ele_com_id AS raw_com_id, pays_res FROM primary_enrolment
  UNION ALL
  SELECT com_id AS raw_com_id, pays_res FROM secondary_enrolment
) r
GROUP BY raw_com_id, pays_res
"""

CYCLE_TO_GRADE_SQL = f"""
SELECT cycle_code, CAST({CYCLE_GRADE_SQL} AS INTEGER) AS grade,
       COALESCE(cycle_code IN (21, 22, 29, 31, 32, 39, 41, 42, 49), FALSE) AS in_scope,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM primary_enrolment
GROUP BY cycle_code
"""

PRIMARY_ROSTER_SQL = f"""
SELECT school_year_start, com_id, ele_id, grade, CAST(COUNT(*) AS BIGINT) AS tot
FROM ({PRIMARY_ROWS_SQL}) r
GROUP BY ALL
"""

SECONDARY_ROSTER_SQL = f"""
SELECT school_year_start, com_id, ele_id, grade, CAST(COUNT(*) AS BIGINT) AS tot
FROM ({SECONDARY_ROWS_SQL}) r
GROUP BY ALL
"""

ENROLMENT_PANEL_SQL = f"""
{PANEL_CTE}
SELECT school_year_start, com_id, ele_id, grade FROM panel
"""
