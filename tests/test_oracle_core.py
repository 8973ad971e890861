"""Core pipeline operators against independent DuckDB SQL on the sf0.01 tables."""

import pytest

from cohortflow.operators import history_sql, panel_sql, report_sql
from cohortflow.plans import jobs

from .compare import assert_same, duck

CASES = {
    "resolve_residence": (jobs.resolve_residence, panel_sql.RESOLVE_RESIDENCE_SQL),
    "cycle_to_grade": (jobs.cycle_to_grade, panel_sql.CYCLE_TO_GRADE_SQL),
    "primary_roster": (jobs.primary_roster, panel_sql.PRIMARY_ROSTER_SQL),
    "secondary_roster": (jobs.secondary_roster, panel_sql.SECONDARY_ROSTER_SQL),
    "enrolment_panel": (jobs.enrolment_panel, panel_sql.ENROLMENT_PANEL_SQL),
    "headcount_history": (jobs.headcount_history, history_sql.HEADCOUNT_HISTORY_SQL),
    "commune_label": (jobs.commune_label, report_sql.COMMUNE_LABEL_SQL),
    "headcount_yoy_change": (jobs.headcount_yoy_change, history_sql.HEADCOUNT_YOY_CHANGE_SQL),
    "top_growth_communes": (jobs.top_growth_communes, history_sql.TOP_GROWTH_COMMUNES_SQL),
    "headcount_trend_fit": (jobs.headcount_trend_fit, history_sql.HEADCOUNT_TREND_FIT_SQL),
    "cross_border_headcount": (jobs.cross_border_headcount, history_sql.CROSS_BORDER_HEADCOUNT_SQL),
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


@pytest.mark.parametrize("name", ["enrolment_panel", "headcount_history", "commune_label"])
def test_matches_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    job, sql = CASES[name]
    assert_same(job(spark, odd_dir), odd_con, sql)
