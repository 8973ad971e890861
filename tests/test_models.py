"""Forecast models, backtest, risk scores, publishing and the yearly refresh.

These queries have no single exact answer in SQL; they are checked against
brute-force Python on small inputs, held-out accuracy, or exact equality
with another query where the design promises it.
"""

import math
import random
import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT_CONFIG as C
from cohortflow.operators import markov as mk
from cohortflow.operators import regression as rg
from cohortflow.operators import risk as rk
from cohortflow.plans import backtest as bt
from cohortflow.plans import jobs
from cohortflow.plans import pipelines as pl

from .compare import rows_of_spark


def _brute_difference_forecast(history_rows, config):
    by_commune = defaultdict(dict)
    for com_id, year, tot in history_rows:
        by_commune[com_id][year] = tot
    out = {}
    for com_id, years in by_commune.items():
        h = [years.get(y, 0) for y in config.history_years]
        d = np.diff(np.array(h, dtype=float))
        x = np.array(config.history_years[1:], dtype=float) - config.base_year
        b, a = np.polyfit(x, d, 1)
        level = h[-1]
        for k in range(1, config.horizon + 1):
            level += a + b * k
            out[(com_id, config.base_year + k)] = level
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_difference_regression_matches_numpy(spark, sf_dir, odd_dir, which):
    data = sf_dir if which == "sf0.01" else odd_dir
    history = [tuple(r) for r in jobs.headcount_history(spark, data).collect()]
    want = _brute_difference_forecast(history, C)
    got = {(r.com_id, r.school_year_start): r.forecast for r in jobs.difference_regression_forecast(spark, data).collect()}
    assert set(got) == set(want)
    for key, value in want.items():
        assert math.isclose(got[key], value, rel_tol=1e-9, abs_tol=1e-6), key


def _brute_markov(panel_rows, config):
    """Plain-Python Markov projection over (commune, grade) states."""
    by_student = defaultdict(lambda: defaultdict(set))
    stock = defaultdict(float)
    for year, com_id, ele_id, grade in panel_rows:
        if year == config.base_year:
            stock[(com_id, grade)] += 1
        if ele_id is not None:
            by_student[ele_id][year].add((com_id, grade))
    origin, flow, entries = defaultdict(int), defaultdict(float), defaultdict(float)
    n_years = config.base_year - config.first_panel_year
    for years in by_student.values():
        for year, states in years.items():
            nxt = years.get(year + 1, set())
            if year < config.base_year:
                for s in states:
                    origin[s] += 1
                    for t in nxt:
                        flow[(s, t)] += 1 / len(nxt)
            if year > config.first_panel_year and not years.get(year - 1):
                for s in states:
                    entries[s] += 1 / n_years
    prob = {(s, t): w / origin[s] for (s, t), w in flow.items()}
    out = {}
    for year in config.forecast_years:
        new = defaultdict(float)
        for (s, t), p in prob.items():
            if s in stock:
                new[t] += stock[s] * p
        for s, e in entries.items():
            new[s] += e
        stock = new
        for s, v in stock.items():
            out[(s[0], s[1], year)] = v
    return out


def test_markov_projection_matches_brute_force_on_built_rows(spark):
    # Made-up panel: a repeat, a move, an exit, an entry, a gap year, two grades in
    # one year and rows without a student id.
    rows = [
        (2020, 1, 10, 7), (2021, 1, 10, 8), (2022, 1, 10, 8), (2023, 2, 10, 9),
        (2020, 1, 11, 7), (2021, 1, 11, 8),
        (2022, 2, 12, 7), (2023, 2, 12, 8),
        (2020, 1, 13, 9), (2022, 1, 13, 10), (2023, 1, 13, 11),
        (2021, 2, 14, 7), (2021, 2, 14, 8), (2022, 2, 14, 8), (2023, 2, 14, 9),
        (2020, 1, None, 7), (2023, 1, None, 8), (2023, 2, None, 9),
    ]
    panel = spark.createDataFrame(rows, "school_year_start INT, com_id INT, ele_id BIGINT, grade INT")
    want = _brute_markov(rows, C)
    got = {(r.com_id, r.grade, r.school_year_start): r.headcount for r in mk.markov_projection(panel, C).collect()}
    for key, value in want.items():
        assert math.isclose(got.get(key, 0.0), value, rel_tol=1e-9, abs_tol=1e-9), key
    assert all(abs(v) < 1e-9 for k, v in got.items() if k not in want)


def test_markov_projection_matches_brute_force_on_tables(spark, small_dir):
    panel = jobs.enrolment_panel(spark, small_dir)
    rows = [tuple(r) for r in panel.select("school_year_start", "com_id", "ele_id", "grade").collect()]
    want = _brute_markov(rows, C)
    got = {(r.com_id, r.grade, r.school_year_start): r.headcount for r in jobs.markov_grade_projection(spark, small_dir).collect()}
    assert {k for k, v in want.items() if v > 1e-9} <= set(got)
    for key, value in want.items():
        assert math.isclose(got.get(key, 0.0), value, rel_tol=1e-7, abs_tol=1e-7), key


def test_markov_first_year_total_is_kept_stock_plus_entries(spark, sf_dir):
    # Mass balance: each state keeps the share of its stock that stays in the system.
    panel = jobs.enrolment_panel(spark, sf_dir)
    counts = mk.state_counts(mk.student_moves(panel, C), C)
    stay = {
        (r.com_id, r.grade): r.p
        for r in mk.transition_probabilities(counts).groupBy("com_id", "grade").agg(F.sum("p").alias("p")).collect()
    }
    entries = sum(r.entries for r in mk.mean_entries(counts, C).collect())
    stock = panel.where(F.col("school_year_start") == C.base_year).groupBy("com_id", "grade").count().collect()
    want = sum(r["count"] * stay.get((r.com_id, r.grade), 0.0) for r in stock) + entries
    proj = jobs.markov_grade_projection(spark, sf_dir)
    got = proj.where(F.col("school_year_start") == C.base_year + 1).agg(F.sum("headcount")).first()[0]
    assert math.isclose(got, want, rel_tol=1e-9)
    assert sorted(r[0] for r in proj.select("school_year_start").distinct().collect()) == C.forecast_years


def test_backtest_cohort_forecast_equals_shifted_run(spark, sf_dir):
    r = jobs._regs(spark, sf_dir)
    past = bt.backtest_config(C, C.base_year - 2)
    totals = jobs.fc.flow_model(r.primary, r.secondary, past).totals.collect()
    want = {(t.com_id, y): float(t[str(y)]) for t in totals for y in (2022, 2023) if t[str(y)] is not None}
    out = jobs.forecast_backtest(spark, sf_dir)
    got = {(x.com_id, x.school_year_start): x.forecast for x in out.where("method = 'cohort_flow'").collect()}
    assert got == want
    history = {(h.com_id, h.school_year_start): h.tot for h in jobs.headcount_history(spark, sf_dir).collect()}
    for x in out.collect():
        assert x.actual == history.get((x.com_id, x.school_year_start), 0)
        assert math.isclose(x.error, x.forecast - x.actual, abs_tol=1e-9)


def test_backtest_regression_uses_only_earlier_years(spark, sf_dir):
    r = jobs._regs(spark, sf_dir)
    past = bt.backtest_config(C, C.base_year - 2)
    cut = r.secondary.where(F.col("school_year_start") <= past.base_year)
    direct = rg.difference_regression_forecast(jobs.hi.headcount_history(cut, past), past)
    want = {(x.com_id, x.school_year_start): x.forecast for x in direct.collect() if x.school_year_start <= C.base_year}
    out = jobs.forecast_backtest(spark, sf_dir).where("method = 'difference_regression'")
    got = {(x.com_id, x.school_year_start): x.forecast for x in out.collect()}
    assert got.keys() == want.keys()
    for key in want:
        assert math.isclose(got[key], want[key], rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def features(spark, sf_dir):
    f = rk.student_features(jobs._model_panel(spark, sf_dir, C), C).cache()
    yield f
    f.unpersist()


def _held_out(features, label):
    """AUC, log loss and that of the base rate, on a year the model has not seen."""
    model = rk.fit_risk_model(features, label, C.base_year - 1)
    # who is gone after the final grade has finished school and has no label
    held = rk.score(model, features.where((F.col("school_year_start") == C.base_year - 1) & F.col(label).isNotNull()))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label).evaluate(held)
    loss = -(F.col(label) * F.log("probability") + (1 - F.col(label)) * F.log(1 - F.col("probability")))
    rate, predicted, loss = held.agg(F.avg(label), F.avg("probability"), F.avg(loss)).first()
    return auc, loss, -(rate * math.log(rate) + (1 - rate) * math.log(1 - rate)), predicted / rate


def test_repeat_model_beats_base_rate_on_held_out_year(features):
    auc, loss, base_loss, _ = _held_out(features, "repeated")
    assert auc > 0.55 and loss < base_loss


def test_dropout_model_keeps_to_the_base_rate_where_leaving_is_random(features):
    """In the supplied registers no feature tells who leaves below the final grade."""
    _, loss, base_loss, ratio = _held_out(features, "left")
    assert loss < 1.01 * base_loss and 0.8 < ratio < 1.25


def test_dropout_model_beats_base_rate_on_held_out_year(spark):
    """Made-up students in grades 7 to 12, of whom those who have repeated a grade leave far more often."""
    r, rows = random.Random(12), []
    for student in range(4000):
        year, grade = r.randrange(2018, 2023), 7
        while year <= 2023 and grade < 13:
            rows.append((year, student, grade))
            repeats = len([x for x in rows[-6:] if x[1:] == (student, grade)]) > 1
            if r.random() < (0.5 if repeats else 0.05):
                break
            year, grade = year + 1, grade + (r.random() < 0.7)
    panel = spark.createDataFrame(rows, "school_year_start INT, ele_id BIGINT, grade INT")
    auc, loss, base_loss, _ = _held_out(rk.student_features(panel, C).cache(), "left")
    assert auc > 0.65 and loss < base_loss


def test_risk_features_use_no_later_years(spark):
    # Made-up student: grade 7 in 2018, repeats 7 in 2019, then 8 in 2021 after a gap.
    panel = spark.createDataFrame(
        [(2018, 1, 7), (2019, 1, 7), (2021, 1, 8), (2023, 1, 9)], "school_year_start INT, ele_id BIGINT, grade INT"
    )
    rows = {r.school_year_start: r for r in rk.student_features(panel, C).collect()}
    assert (rows[2018].seen_years, rows[2018].prior_repeats, rows[2018].had_gap) == (1, 0, 0)
    assert (rows[2019].seen_years, rows[2019].prior_repeats, rows[2019].repeated, rows[2018].repeated) == (2, 1, 0, 1)
    assert (rows[2019].left, rows[2021].had_gap, rows[2021].left) == (1, 1, 1)
    assert rows[2023].left is None and rows[2023].repeated is None


def test_risk_labels_tell_leaving_from_finishing_and_special_classes(spark):
    # Made-up students: 1 finishes, 2 goes on in a special class, 3 holds two grades and leaves.
    panel = spark.createDataFrame(
        [(2020, 1, 12), (2021, 1, 13), (2020, 2, 8), (2021, 2, 14), (2020, 3, 7), (2020, 3, 8)],
        "school_year_start INT, ele_id BIGINT, grade INT",
    )
    rows = {(r.ele_id, r.school_year_start): (r.grade, r.left) for r in rk.student_features(panel, C).collect()}
    assert rows == {(1, 2020): (12, 0), (1, 2021): (13, None), (2, 2020): (8, 0), (2, 2021): (14, 1), (3, 2020): (8, 1)}


@pytest.mark.parametrize("job", [jobs.dropout_risk_model, jobs.repeat_risk_model])
def test_risk_scores_cover_every_base_year_student(spark, odd_dir, job):
    scores = job(spark, odd_dir)
    panel = jobs._model_panel(spark, odd_dir, C).where(F.col("school_year_start") == C.base_year)
    assert scores.count() == panel.select("ele_id").distinct().count() == scores.select("ele_id").distinct().count()
    bad = scores.where(~F.col("probability").between(0, 1) | F.col("probability").isNull()).count()
    assert bad == 0


def test_incremental_refresh_equals_full_report(spark, sf_dir, scratch):
    full = rows_of_spark(jobs.enrolment_report(spark, sf_dir))
    assert rows_of_spark(pl.incremental_year_refresh(spark, sf_dir, output_root=scratch)) == full
    assert rows_of_spark(pl.incremental_year_refresh(spark, sf_dir, output_root=scratch)) == full
    for table in ("flow_table", "history_pivot", "enrolment_report"):  # the same delivery is written once
        assert len(os.listdir(os.path.join(scratch, table))) == 1


def test_forecast_publish_writes_dated_report(spark, sf_dir, scratch):
    import datetime as dt

    day = dt.date(2024, 9, 1)
    got = pl.forecast_publish(spark, sf_dir, output_root=scratch, run_date=day)
    assert rows_of_spark(got) == rows_of_spark(jobs.enrolment_report(spark, sf_dir))
    folder = os.path.join(scratch, "forecast", "base_year=2023", "horizon=6", "run_date=2024-09-01")
    assert len([v for v in os.listdir(folder) if v.startswith("version-")]) == 1
    pl.forecast_publish(spark, sf_dir, output_root=scratch, run_date=day)
    assert len([v for v in os.listdir(folder) if v.startswith("version-")]) == 1


def test_accuracy_summary_recomputes_from_backtest_rows(spark, sf_dir):
    rows = jobs.forecast_backtest(spark, sf_dir).collect()
    groups = defaultdict(list)
    for r in rows:
        groups[(r.method, r.base_year, r.school_year_start - r.base_year)].append(r)
    got = {(s.method, s.base_year, s.horizon): s for s in jobs.forecast_accuracy_summary(spark, sf_dir).collect()}
    assert set(got) == set(groups)
    for key, rs in groups.items():
        s = got[key]
        assert s.communes == len(rs) and s.actual == sum(r.actual for r in rs)
        assert math.isclose(s.wape, sum(abs(r.error) for r in rs) / sum(r.actual for r in rs), rel_tol=1e-9)
        pct = [r.abs_pct_error for r in rs if r.abs_pct_error is not None]
        assert math.isclose(s.mape, sum(pct) / len(pct), rel_tol=1e-9)


def test_calibration_bins_recompute_from_scores(spark, features):
    holdout = C.base_year - 1
    got = {r.bin: r for r in rk.calibration(features, "left", holdout).collect()}
    model = rk.fit_risk_model(features, "left", holdout)
    held = rk.score(model, features.where((F.col("school_year_start") == holdout) & F.col("left").isNotNull()))
    bins = defaultdict(list)
    for r in held.select("probability", "left").collect():
        bins[min(int(r.probability * 10), 9)].append(r)
    assert set(got) == set(bins)
    for b, rs in bins.items():
        g = got[b]
        assert g.students == len(rs) and g.lower <= g.predicted <= g.upper
        assert math.isclose(g.observed, sum(r.left for r in rs) / len(rs), rel_tol=1e-9)
    assert sum(g.students for g in got.values()) == held.count()
