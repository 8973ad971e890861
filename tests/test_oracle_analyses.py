"""Student-level analyses and register audits against DuckDB SQL on the sf0.01 tables."""

import pytest

from cohortflow.operators import audits_sql, cohorts_sql
from cohortflow.plans import jobs

from .compare import assert_same, duck

CASES = {
    "student_gap_years": (jobs.student_gap_years, cohorts_sql.STUDENT_GAP_YEARS_SQL),
    "grade_transition_matrix": (jobs.grade_transition_matrix, cohorts_sql.GRADE_TRANSITION_MATRIX_SQL),
    "progression_rates": (jobs.progression_rates, cohorts_sql.PROGRESSION_RATES_SQL),
    "repeat_rate_by_grade": (jobs.repeat_rate_by_grade, cohorts_sql.REPEAT_RATE_BY_GRADE_SQL),
    "system_exits": (jobs.system_exits, cohorts_sql.SYSTEM_EXITS_SQL),
    "system_entries": (jobs.system_entries, cohorts_sql.SYSTEM_ENTRIES_SQL),
    "same_year_grade_conflicts": (jobs.same_year_grade_conflicts, cohorts_sql.SAME_YEAR_GRADE_CONFLICTS_SQL),
    "commune_moves": (jobs.commune_moves, cohorts_sql.COMMUNE_MOVES_SQL),
    "national_grade_headcount": (jobs.national_grade_headcount, cohorts_sql.NATIONAL_GRADE_HEADCOUNT_SQL),
    "commune_grade_cube": (jobs.commune_grade_cube, cohorts_sql.COMMUNE_GRADE_CUBE_SQL),
    "cohort_survival": (jobs.cohort_survival, cohorts_sql.COHORT_SURVIVAL_SQL),
    "primary_secondary_transition": (
        jobs.primary_secondary_transition,
        cohorts_sql.PRIMARY_SECONDARY_TRANSITION_SQL,
    ),
    "unmatched_residence_audit": (jobs.unmatched_residence_audit, audits_sql.UNMATCHED_RESIDENCE_AUDIT_SQL),
    "unknown_commune_audit": (jobs.unknown_commune_audit, audits_sql.UNKNOWN_COMMUNE_AUDIT_SQL),
    "commune_dimension_audit": (jobs.commune_dimension_audit, audits_sql.COMMUNE_DIMENSION_AUDIT_SQL),
    "late_load_audit": (jobs.late_load_audit, audits_sql.LATE_LOAD_AUDIT_SQL),
    "register_quality_report": (jobs.register_quality_report, audits_sql.REGISTER_QUALITY_REPORT_SQL),
    "register_snapshot_as_of": (jobs.register_snapshot_as_of, audits_sql.REGISTER_SNAPSHOT_AS_OF_SQL),
}


@pytest.fixture(scope="module")
def con(sf_dir):
    return duck(sf_dir)


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, sf_dir, con, name):
    job, sql = CASES[name]
    assert_same(job(spark, sf_dir), con, sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_con, sql)
