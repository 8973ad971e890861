"""The parts of a forecast against the projection and a plain year-by-year count."""

import random

import pytest

from cohortflow.config import DEFAULT_CONFIG
from cohortflow.operators import projection
from cohortflow.operators.drivers import PARTS, forecast_drivers
from cohortflow.plans import jobs

LADDER = "com_id int, grade int, stock long, rep long, arr long, dep long"


def _plain(ladder, config):
    """Exact scaled parts per (commune, year), following every group of students up the ladder a year at a time."""
    lo, hi = config.report_grades
    out = {}
    for commune in {row[0] for row in ladder}:
        rows = sorted((g, s * config.scale, r or 0, i or 0, e or 0) for c, g, s, r, i, e in ladder if c == commune)
        for step, year in enumerate(config.forecast_years):
            parts = [0, 0, 0, 0]
            shown = [i for i, row in enumerate(rows) if lo <= row[0] + 1 <= hi]
            for i in shown:
                if i >= step:
                    parts[0] += rows[i - step][1] - rows[i - step][2]
                parts[1] += rows[i + 1][2] if i + 1 < len(rows) else 0
                parts[2] += sum(rows[j][3] for j in range(max(0, i - step + 1), min(len(rows), i + 2)))
                parts[3] -= sum(rows[j][4] for j in range(max(0, i - step), i + 1))
            if shown:
                out[commune, year] = parts
    return out


def test_parts_add_up_and_stay_within_one_of_their_exact_value(spark):
    r = random.Random(4)
    ladder = [
        (c, g, r.randrange(60), *(r.choice([None, r.randrange(90)]) for _ in range(3)))
        for c in range(30) for g in range(1, 14) if r.random() < 0.8
    ]
    df = spark.createDataFrame(ladder, LADDER)
    want = _plain(ladder, DEFAULT_CONFIG)
    got = {(x.com_id, x.school_year_start): x for x in forecast_drivers(df, DEFAULT_CONFIG).collect()}
    assert got.keys() == want.keys()
    for key, row in got.items():
        assert sum(row[part] for part in PARTS) == row.forecast
        for part, exact in zip(PARTS, want[key]):
            assert abs(row[part] - exact / DEFAULT_CONFIG.scale) < 1 or row[part] * DEFAULT_CONFIG.scale == exact
    totals = projection.forecast_totals(projection.cohort_projection_scaled(df, DEFAULT_CONFIG), DEFAULT_CONFIG).collect()
    assert {(t.com_id, y): t[str(y)] for t in totals for y in DEFAULT_CONFIG.forecast_years} == {k: x.forecast for k, x in got.items()}


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_parts_explain_the_published_forecast(spark, request, which):
    data = request.getfixturevalue(which)
    rows = jobs.forecast_drivers(spark, data).collect()
    totals = jobs.forecast_totals(spark, data).collect()
    assert {(x.com_id, x.school_year_start): x.forecast for x in rows} == {
        (t.com_id, y): t[str(y)] for t in totals for y in DEFAULT_CONFIG.forecast_years
    }
    assert all(sum(x[part] for part in PARTS) == x.forecast and x.departures <= 0 for x in rows)


def test_an_empty_ladder_has_no_forecast_to_explain(spark):
    assert forecast_drivers(spark.createDataFrame([], LADDER), DEFAULT_CONFIG).collect() == []
