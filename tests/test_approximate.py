"""Approximate queries checked against exact answers computed in DuckDB."""

import pytest

from cohortflow.operators import history_sql
from cohortflow.operators.panel_sql import resolved_commune_sql
from cohortflow.plans import jobs

from .compare import duck

EXACT_DISTINCT_SQL = f"""
SELECT com_id, school_year_start, COUNT(DISTINCT ele_id) AS students FROM (
  SELECT CAST({resolved_commune_sql('ele_com_id')} AS INTEGER) AS com_id, school_year_start, ele_id
  FROM primary_enrolment
  UNION ALL
  SELECT CAST({resolved_commune_sql('com_id')} AS INTEGER) AS com_id, school_year_start, ele_id
  FROM secondary_enrolment
) r
WHERE school_year_start BETWEEN 2018 AND 2023 AND ele_id IS NOT NULL
GROUP BY 1, 2
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, sf_dir, odd_dir):
    d = sf_dir if request.param == "sf0.01" else odd_dir
    return d, duck(d)


def test_approx_distinct_students_within_five_percent(spark, case):
    d, con = case
    exact = {(c, y): n for c, y, n in con.execute(EXACT_DISTINCT_SQL).fetchall()}
    got = {(r.com_id, r.school_year_start): r.students for r in jobs.approx_distinct_students(spark, d).collect()}
    assert set(got) == set(exact)
    close = sum(1 for k, n in exact.items() if abs(got[k] - n) <= 0.05 * n)
    assert close >= 0.95 * len(exact)
    assert min(got.values()) >= 1


def test_commune_size_quantiles_rank_bounds(spark, case):
    d, con = case
    hist = con.execute(history_sql.HEADCOUNT_HISTORY_SQL).fetchall()
    by_year: dict[int, list[int]] = {}
    for _, y, tot in hist:
        by_year.setdefault(y, []).append(tot)
    got = {r.school_year_start: r for r in jobs.approx_commune_size_quantiles(spark, d).collect()}
    assert set(got) == set(by_year)
    for y, counts in by_year.items():
        counts.sort()
        n = len(counts)
        row = got[y]
        assert row.q10 <= row.q50 <= row.q90
        for p, v in ((0.1, row.q10), (0.5, row.q50), (0.9, row.q90)):
            ranks = [i + 1 for i, c in enumerate(counts) if c == v]
            assert ranks, (y, p, v)
            assert any(abs(r - p * n) <= 0.01 * n + 1 for r in ranks), (y, p, v, ranks, n)


def test_heavy_hitters_cover_large_shares(spark, case):
    d, con = case
    hist = con.execute(history_sql.HEADCOUNT_HISTORY_SQL).fetchall()
    totals: dict[int, int] = {}
    for _, y, tot in hist:
        totals[y] = totals.get(y, 0) + tot
    share = {(c, y): tot / totals[y] for c, y, tot in hist}
    got = {(r.com_id, r.school_year_start): r.share_est for r in jobs.heavy_hitter_communes(spark, d).collect()}
    for k, s in share.items():
        if s >= 0.05:
            assert k in got, (k, s)
    for k, est in got.items():
        assert share[k] >= 0.04, (k, share[k])
        assert abs(est - share[k]) <= 0.005
