"""Forecast ranges against a brute force over every corner of the per-cell flow ranges.

The registers are generated from a seeded random walk of made-up students,
with copies, unknown ids and students changing commune.
"""

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from cohortflow.config import DEFAULT_CONFIG
from cohortflow.operators import flows as fl
from cohortflow.operators import intervals as iv
from cohortflow.operators import panel as pa
from cohortflow.plans import forecast as fc

from .test_golden import registers


def _walk_rows(seed=7, students=90):
    rng = random.Random(seed)
    rows = []
    for ele in range(1, students + 1):
        com = 10 if rng.random() < 0.7 else 20
        year = rng.randint(2020, 2023)
        grade = rng.randint(6, 9)
        for _ in range(rng.randint(1, 3)):
            if year > 2023:
                break
            code = "p42" if grade == 6 else f"s{grade}"
            rows.append((ele, com, None, year, code))
            if rng.random() < 0.1:
                rows.append((ele, com, None, year, code))
            if rng.random() < 0.1:
                com = 30 - com
            year += 1 if rng.random() < 0.9 else 2
            grade += 0 if rng.random() < 0.2 else 1
    for year, grade in [(2021, 7), (2022, 7), (2023, 8), (2023, 8)]:
        rows.append((None, 10, None, year, f"s{grade}"))
    return rows


def _round_half_away(x):
    sign = 1 if x >= 0 else -1
    return sign * int(abs(x) + Fraction(1, 2))


def _project(ladder, arrivals, departures, config):
    """Totals of the report grades per horizon by the year-by-year balance."""
    n = len(ladder)
    R = [c["R"] for c in ladder] + [0]
    I = list(arrivals) + [0]
    E = list(departures)
    prev = [c["T"] for c in ladder]
    lo, hi = config.report_grades
    totals = []
    for h in range(config.horizon):
        now = []
        for i in range(n):
            before = prev[i] if h == 0 else (prev[i - 1] if i > 0 else R[0] + I[0])
            now.append(before - R[i] - E[i] + R[i + 1] + I[i + 1])
        totals.append(sum(v for c, v in zip(ladder, now) if lo <= c["grade"] + 1 <= hi))
        prev = now
    return totals


def _brute_force(cells, config):
    by_cell = defaultdict(dict)
    for r in cells:
        by_cell[(r.com_id, r.grade)][r.school_year_start] = r
    ladders = defaultdict(list)
    for (com, grade), years in by_cell.items():
        base = years.get(config.base_year)
        flows = {}
        for name, col in [("R", "repeaters"), ("I", "arrivals"), ("E", "departures")]:
            seen = [getattr(r, col) for r in years.values() if getattr(r, col) > 0]
            flows[name] = (Fraction(sum(seen), len(seen)), min(seen), max(seen)) if seen else None
        if base is None or all(v is None for v in flows.values()):
            continue
        zero = (0, 0, 0)
        ladders[com].append(
            {"grade": grade, "T": base.rows, "R": (flows["R"] or zero)[0], "I": flows["I"] or zero,
             "E": flows["E"] or zero}
        )
    out = {}
    for com, ladder in ladders.items():
        ladder.sort(key=lambda c: c["grade"])
        mean = _project(ladder, [c["I"][0] for c in ladder], [c["E"][0] for c in ladder], config)
        corners = [
            _project(ladder, ins, outs, config)
            for ins in itertools.product(*[(c["I"][1], c["I"][2]) for c in ladder])
            for outs in itertools.product(*[(c["E"][1], c["E"][2]) for c in ladder])
        ]
        for h, year in enumerate(config.forecast_years):
            out[(com, year)] = (
                _round_half_away(min(t[h] for t in corners)),
                _round_half_away(mean[h]),
                _round_half_away(max(t[h] for t in corners)),
            )
    return out


@pytest.fixture(scope="module")
def walk(spark):
    return registers(spark, _walk_rows())


def test_interval_ends_are_the_extreme_corners(walk):
    primary, secondary, _ = walk
    cells = fl.event_cells(fl.panel_events(pa.panel_rows(primary, secondary)))
    got = {
        (r.com_id, r.school_year_start): (r.low, r.forecast, r.high)
        for r in iv.forecast_interval(iv.flow_ranges(cells)).collect()
    }
    want = _brute_force(cells.collect(), DEFAULT_CONFIG)
    assert got == want
    assert any(low < high for low, _, high in got.values())


def test_interval_forecast_equals_forecast_totals(spark, sf_dir):
    from cohortflow.sources import Registers

    r = Registers.load(spark, sf_dir)
    totals = {row.com_id: row for row in fc.flow_model(r.primary, r.secondary).totals.collect()}
    cells = fl.event_cells(fl.panel_events(pa.panel_rows(r.primary, r.secondary)))
    rows = iv.forecast_interval(iv.flow_ranges(cells)).collect()
    assert len(rows) == len(totals) * DEFAULT_CONFIG.horizon
    for row in rows:
        assert row.forecast == totals[row.com_id][str(row.school_year_start)]
        assert row.low <= row.forecast <= row.high


def test_backtest_coverage_recomputes_from_ranges_and_history(spark, sf_dir):
    from cohortflow.operators import history as hi
    from cohortflow.plans import backtest as bt
    from cohortflow.sources import Registers

    r = Registers.load(spark, sf_dir)
    past = bt.backtest_config(DEFAULT_CONFIG, DEFAULT_CONFIG.base_year - 2)
    cells = fl.event_cells(fl.panel_events(pa.panel_rows(r.primary, r.secondary, past), past))
    ranges = iv.forecast_interval(iv.flow_ranges(cells, past), past).collect()
    actual = {(h.com_id, h.school_year_start): h.tot for h in hi.headcount_history(r.secondary).collect()}
    later = [y for y in past.forecast_years if y <= DEFAULT_CONFIG.base_year]
    want = {}
    for row in ranges:
        if row.school_year_start not in later:
            continue
        a = actual.get((row.com_id, row.school_year_start), 0)
        n, inside, below, above, width = want.get(row.school_year_start, (0, 0, 0, 0, 0))
        want[row.school_year_start] = (n + 1, inside + (row.low <= a <= row.high), below + (a < row.low),
                                       above + (a > row.high), width + row.high - row.low)
    got = {g.school_year_start: g for g in bt.interval_coverage(r.primary, r.secondary).collect()}
    assert set(got) == set(later) == set(want)
    for year, (n, inside, below, above, width) in want.items():
        g = got[year]
        assert (g.base_year, g.horizon) == (past.base_year, year - past.base_year)
        assert (g.communes, g.inside, g.below, g.above) == (n, inside, below, above)
        assert g.coverage == pytest.approx(inside / n)
        assert g.mean_width == pytest.approx(width / n)
    cohort = {
        (b.com_id, b.school_year_start): b.forecast
        for b in bt.forecast_backtest(r.primary, r.secondary).collect()
        if b.method == "cohort_flow"
    }
    assert {(x.com_id, x.school_year_start): float(x.forecast) for x in ranges if x.school_year_start in later} == cohort
