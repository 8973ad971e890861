"""The cohort-flow model against a plain Python version that follows each student and each cohort by hand.

It starts from the de-duplicated panel and the yearly headcounts, which have
their own tests, and keeps all means as fractions.
"""

from collections import Counter, defaultdict
from fractions import Fraction
from math import floor

import pytest

from cohortflow.plans import jobs

from .compare import rows_of_spark

FLOWS = ("repeating", "arriving", "leaving")


class Model:
    def __init__(self, panel):
        stays = defaultdict(set)
        for row in panel:
            stays[row.com_id, row.ele_id].add((row.school_year_start, row.grade))
        self.spans, self.counts, self.stock = {}, {f: Counter() for f in FLOWS}, Counter()
        for (commune, student), seen in stays.items():
            seen = sorted(seen)
            self.spans[commune, student] = seen[0][0], seen[-1][0]
            if student is None:
                seen_before = []
            else:
                seen_before = list(zip(seen, seen[1:]))
            for (_, before), (year, grade) in seen_before:
                self.counts["repeating"][commune, grade, year] += before == grade
            for year, grade in seen:
                self.stock[commune, grade] += year == 2023
                if student is not None:
                    self.counts["arriving"][commune, grade, year] += year == seen[0][0] and year > 2020 and grade > 1
                    self.counts["leaving"][commune, grade, year] += year == seen[-1][0] and year < 2023 and grade < 13
        self.means = {}
        for flow, counts in self.counts.items():
            self.counts[flow] = counts = +counts
            years = defaultdict(list)
            for (commune, grade, _), n in counts.items():
                years[commune, grade].append(n)
            self.means[flow] = {cell: Fraction(sum(n), len(n)) for cell, n in years.items()}

    def ladder(self):
        """Per commune, its grades that have students in the base year and some flow."""
        rungs = defaultdict(list)
        for commune, grade in sorted({c for m in self.means.values() for c in m}):
            if self.stock[commune, grade]:
                rungs[commune].append(grade)
        return rungs

    def forecast(self):
        """Expected students per commune, next grade and year ahead, one cohort at a time."""
        out = {}
        for commune, grades in self.ladder().items():
            def of(flow, i):
                return self.means[flow].get((commune, grades[i]), 0) if 0 <= i < len(grades) else 0

            for i, grade in enumerate(grades):
                for ahead in range(1, 7):
                    start = i - ahead + 1  # the rung where this cohort stands today
                    cohort = self.stock[commune, grades[start]] - of("repeating", start) if start >= 0 else 0
                    cohort += of("repeating", i + 1)
                    for rung in range(start, i + 1):
                        cohort += of("arriving", rung + 1) - of("leaving", rung)
                    out[commune, grade + 1, ahead] = cohort
        return out


@pytest.fixture(scope="module")
def model(spark, sf_dir):
    return Model(jobs.enrolment_panel(spark, sf_dir).collect())


def test_yearly_flows(spark, sf_dir, model):
    for job, flow in ((jobs.repeater_counts, "repeating"), (jobs.inflow_counts, "arriving"), (jobs.outflow_counts, "leaving")):
        got = {(r.com_id, r.grade, r.school_year_start): next(v for k, v in r.asDict().items() if k.startswith("number_"))
               for r in job(spark, sf_dir).collect()}
        assert got == model.counts[flow], flow


def test_presence_spans(spark, sf_dir, model):
    got = {(r.com_id, r.ele_id): (r.first_year, r.last_year) for r in jobs.presence_spans(spark, sf_dir).collect()}
    assert {k: v for k, v in got.items() if k[1] is not None} == {k: v for k, v in model.spans.items() if k[1] is not None}


def test_mean_flows_and_flow_table(spark, sf_dir, model):
    for job, flow in ((jobs.mean_repeaters, "repeating"), (jobs.mean_inflow, "arriving"), (jobs.mean_outflow, "leaving")):
        got = {(r[0], r[1]): r[2] for r in job(spark, sf_dir).collect()}
        assert got == pytest.approx({k: float(v) for k, v in model.means[flow].items()}), flow
    cells = {c for m in model.means.values() for c in m}
    got = {(r[0], r[1]): r[2:] for r in jobs.flow_table(spark, sf_dir).collect()}
    assert got.keys() == cells
    for cell, values in got.items():
        want = [model.means[f].get(cell) for f in FLOWS]
        assert list(values) == [None if w is None else pytest.approx(float(w)) for w in want]


def test_stock_and_ladder(spark, sf_dir, model):
    assert {(r.com_id, r.grade): r.tot for r in jobs.base_stock(spark, sf_dir).collect()} == +model.stock
    rungs = {(c, g): model.stock[c, g] for c, grades in model.ladder().items() for g in grades}
    assert {(r.com_id, r.grade): r.stock for r in jobs.grade_ladder(spark, sf_dir).collect()} == rungs


@pytest.mark.parametrize("job", [jobs.cohort_projection, jobs.cohort_projection_iterative])
def test_projection(spark, sf_dir, model, job):
    want = {k: float(v) for k, v in model.forecast().items()}
    got = {(r[0], r[1], h): r[1 + h] for r in job(spark, sf_dir).collect() for h in range(1, 7)}
    assert got == pytest.approx(want)


def test_totals_and_reports(spark, sf_dir, model):
    sums = defaultdict(lambda: [Fraction(0)] * 6)
    for (commune, grade, ahead), n in model.forecast().items():
        if 7 <= grade <= 13:
            sums[commune] = [v + n * (i == ahead - 1) for i, v in enumerate(sums[commune])]
    totals = {c: tuple(floor(abs(x) + Fraction(1, 2)) * (1 if x >= 0 else -1) for x in v) for c, v in sums.items()}
    years = defaultdict(dict)
    for r in jobs.headcount_history(spark, sf_dir).collect():
        years[r.com_id][r.school_year_start] = r.tot
    history = {c: tuple(y.get(x) for x in range(2018, 2024)) for c, y in years.items()}
    both = {(c, *history[c], *totals[c]) for c in history if c in totals}
    assert {tuple(r) for r in jobs.forecast_totals(spark, sf_dir).collect()} == {(c, *v) for c, v in totals.items()}
    assert {tuple(r) for r in jobs.history_pivot(spark, sf_dir).collect()} == {(c, *v) for c, v in history.items()}
    assert {tuple(r) for r in jobs.history_with_forecast(spark, sf_dir).collect()} == both
    labels = defaultdict(set)
    for r in jobs.commune_label(spark, sf_dir).collect():
        labels[r.com_id].add(r.commune)
    report = rows_of_spark(jobs.enrolment_report(spark, sf_dir))
    assert sorted(r[1:] for r in report) == sorted(row for row in both for _ in labels[row[0]])
    assert all(r[0] in labels[r[1]] for r in report)
    named = jobs.headcount_history_report(spark, sf_dir).collect()
    assert {tuple(r)[1:] for r in named} == {(c, *v) for c, v in history.items()} and all(r[0] in labels[r[1]] for r in named)
