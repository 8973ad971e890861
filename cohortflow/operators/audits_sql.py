"""Reference SQL (DuckDB) for the register audits."""

from .panel_sql import resolved_commune_sql

TAGGED_CTE = """WITH reg AS (
  SELECT 'primary' AS register, school_year_start, ele_id, ele_com_id AS com_id, pays_res,
         cycle_code AS grade_code, loaded_at
  FROM primary_enrolment
  UNION ALL
  SELECT 'secondary' AS register, school_year_start, ele_id, com_id, pays_res, niveau AS grade_code, loaded_at
  FROM secondary_enrolment
)"""

FOLDED_BUCKET = """CASE lower(strip_accents({x}))
             WHEN 'luxembourg' THEN 0 WHEN 'france' THEN 1 WHEN 'allemagne' THEN 2 WHEN 'belgique' THEN 3
             ELSE 4 END"""

UNMATCHED_RESIDENCE_AUDIT_SQL = f"""
{TAGGED_CTE}
SELECT pays_res, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST({FOLDED_BUCKET.format(x="regexp_replace(pays_res, '^\\s+|\\s+$', '', 'g')")} AS INTEGER) AS bucket_if_trimmed
FROM reg
WHERE com_id IS NULL AND ({FOLDED_BUCKET.format(x='pays_res')}) = 4
GROUP BY pays_res
"""

UNKNOWN_COMMUNE_AUDIT_SQL = f"""
{TAGGED_CTE}
SELECT register, com_id, CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT ele_id) AS BIGINT) AS students
FROM reg
WHERE com_id IS NOT NULL AND com_id NOT IN (SELECT id FROM communes)
GROUP BY 1, 2
"""

COMMUNE_DIMENSION_AUDIT_SQL = """
SELECT id, CAST(COUNT(*) AS BIGINT) AS rows, list_sort(list(nom)) AS names
FROM communes GROUP BY id HAVING COUNT(*) >= 2
"""

LATE_LOAD_AUDIT_SQL = f"""
{TAGGED_CTE},
timed AS (
  SELECT register, school_year_start, epoch_us(loaded_at) AS loaded,
         epoch_us(make_timestamptz(school_year_start + 1, 1, 1, 0, 0, 0.0, 'UTC')) AS cutoff
  FROM reg
)
SELECT register, school_year_start, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE loaded > cutoff) AS BIGINT) AS late_rows,
       CAST(CASE WHEN COUNT(*) FILTER (WHERE loaded > cutoff) > 0
                 THEN MAX(loaded - cutoff) // 86400000000 END AS BIGINT) AS max_delay_days
FROM timed GROUP BY 1, 2
"""

REGISTER_QUALITY_REPORT_SQL = f"""
{TAGGED_CTE}
SELECT a.register, a.school_year_start, a.rows, a.rows - d.full_rows AS exact_copies,
       d.full_rows - d.content_rows AS redelivered, a.null_student, a.null_commune, a.invalid_grade
FROM (
  SELECT register, school_year_start, CAST(COUNT(*) AS BIGINT) AS rows,
         CAST(COUNT(*) FILTER (WHERE ele_id IS NULL) AS BIGINT) AS null_student,
         CAST(COUNT(*) FILTER (WHERE com_id IS NULL) AS BIGINT) AS null_commune,
         CAST(COUNT(*) FILTER (WHERE CASE WHEN register = 'primary'
                                          THEN grade_code IS NULL OR grade_code NOT IN (11, 21, 22, 29, 31, 32, 39, 41, 42, 49)
                                          ELSE grade_code IS NULL OR grade_code NOT BETWEEN 7 AND 14 END) AS BIGINT) AS invalid_grade
  FROM reg GROUP BY 1, 2
) a
JOIN (
  SELECT register, school_year_start,
         CAST((SELECT COUNT(*) FROM (SELECT DISTINCT * FROM reg r2
               WHERE r2.register = r.register AND r2.school_year_start = r.school_year_start)) AS BIGINT) AS full_rows,
         CAST((SELECT COUNT(*) FROM (SELECT DISTINCT register, school_year_start, ele_id, com_id, pays_res, grade_code
               FROM reg r3 WHERE r3.register = r.register AND r3.school_year_start = r.school_year_start)) AS BIGINT) AS content_rows
  FROM (SELECT DISTINCT register, school_year_start FROM reg) r
) d ON a.register = d.register AND a.school_year_start = d.school_year_start
"""

SNAPSHOT_AS_OF = "2024-01-01 00:00:00+00"

REGISTER_SNAPSHOT_AS_OF_SQL = f"""
{TAGGED_CTE}
SELECT register, school_year_start, CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id,
       CAST(COUNT(*) AS BIGINT) AS rows
FROM reg
WHERE loaded_at <= TIMESTAMPTZ '{SNAPSHOT_AS_OF}'
GROUP BY 1, 2, 3
"""
