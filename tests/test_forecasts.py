"""Population, reconciled and chosen forecasts, pooled rates and checks of deliveries against plain versions and held-out years."""

import random
from collections import defaultdict
from dataclasses import replace
from statistics import median

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT_CONFIG
from cohortflow.operators import deliveries, deliveries_sql, panel, pooled, population, reconcile
from cohortflow.plans import jobs, pipelines, selection
from cohortflow.plans.backtest import backtest_config
from cohortflow.sources import Registers

from .compare import assert_same, duck, rows_of_spark

STOCK = "com_id int, grade int, school_year_start int, n long"


@pytest.fixture(scope="module")
def registers(spark, sf_dir):
    return Registers.load(spark, sf_dir)


@pytest.fixture(scope="module")
def counts(registers):
    return selection.Counts.of(registers.primary, registers.secondary, DEFAULT_CONFIG, runs=3)


def test_population_forecast_equals_a_plain_version(spark):
    r = random.Random(6)
    stock = {(c, g, y): r.randrange(1, 60) for c in range(5) for g in range(1, 14) for y in range(2019, 2025) if r.random() < 0.8}
    got = {(x.com_id, x.school_year_start, x.grade): x.students for x in population.population_forecast(
        spark.createDataFrame([(*k, n) for k, n in stock.items()], STOCK), replace(DEFAULT_CONFIG, horizon=3), steadying=10.0).collect()}

    def n(c, g, y):
        return stock.get((c, g, y), 0)

    communes, years = range(5), range(2020, 2024)
    intakes = [sum(n(c, 1, y) for c in communes) for y in years]
    assert len(got) == 5 * 3 * 13
    for c in communes:
        now = {g: n(c, g, 2023) for g in range(1, 14)}
        for year in (2024, 2025, 2026):
            after = {1: sum(n(c, 1, y) for y in years) / sum(intakes) * median(intakes)}
            for g in range(2, 14):
                into, out = (sum(n(x, g, y + 1) for y in range(2020, 2023)) for x in (c,)), sum(n(c, g - 1, y) for y in range(2020, 2023))
                usual = sum(n(x, g, y + 1) for x in communes for y in range(2020, 2023)) / sum(n(x, g - 1, y) for x in communes for y in range(2020, 2023))
                after[g] = now[g - 1] * (next(into) + 10 * usual) / (out + 10)
            now = after
            assert all(abs(got[c, year, g] - now[g]) < 1e-6 for g in now)


def test_population_forecast_beats_expecting_no_change(counts):
    for base in (2021, 2022):
        rows = population.population_backtest(counts.stock, backtest_config(DEFAULT_CONFIG, base), 2023).collect()
        assert sum(r.error for r in rows if r.grade == 1) < sum(r.error_unchanged for r in rows if r.grade == 1)
        assert sum(r.error for r in rows) < 0.7 * sum(r.error_unchanged for r in rows)


def test_pooled_rates_follow_from_their_parts(spark, odd_dir):
    regs = Registers.load(spark, odd_dir)
    rows = panel.panel_rows(regs.primary, regs.secondary)
    own, events, students = defaultdict(set), defaultdict(int), defaultdict(int)
    for r in rows.where("ele_id is not null").distinct().collect():
        own[r.com_id, r.ele_id].add((r.school_year_start, r.grade))
    for (c, _), seen in own.items():
        seen = sorted(seen)
        for i, (y, g) in enumerate(seen):
            for flow, able, happened in (("repeated", y > 2020, i and seen[i - 1][1] == g), ("arrived", y > 2020 and g > 1, y == seen[0][0]),
                                         ("left", y < 2023 and g < 13, y == seen[-1][0])):
                students[flow, c, g] += able
                events[flow, c, g] += bool(able and happened)
    got = jobs.pooled_flow_rates(spark, odd_dir).collect()
    assert {(r.flow, r.com_id, r.grade): (r.student_years, r.events) for r in got} == {k: (n, events[k]) for k, n in students.items() if n}
    nation, weights = defaultdict(lambda: [0, 0]), defaultdict(set)
    for r in got:
        nation[r.flow, r.grade][0] += r.events
        nation[r.flow, r.grade][1] += r.student_years
        weights[r.flow, r.grade].add(r.weight)
    for r in got:
        happened, all_ = nation[r.flow, r.grade]
        assert abs(r.national_rate - happened / all_) < 1e-12 and 0 <= r.weight < float("inf")
        assert abs(r.pooled_rate - (r.events + r.weight * r.national_rate) / (r.student_years + r.weight)) < 1e-12
    assert all(len(w) == 1 for w in weights.values())


def test_weights_tell_true_differences_from_chance(spark):
    r = np.random.default_rng(8)
    rows = []
    for grade, spread in ((7, 0.0), (8, 0.2)):
        for c in range(300):
            rows.append(("left", c, grade, 2021, 60, int(r.binomial(60, 0.3 + spread * (1 if c % 2 else -1)))))
    found = pooled.pooled_flow_rates(spark.createDataFrame(rows, "flow string, com_id int, grade int, school_year_start int, student_years long, events long"))
    weight = {r.grade: r.weight for r in found.select("grade", "weight").distinct().collect()}
    assert weight[7] > 200 and weight[8] < 10


def test_pooling_foretells_small_communes_better(registers):
    rows = pooled.pooling_gain(pooled.flow_years(panel.panel_rows(registers.primary, registers.secondary))).collect()
    assert {r.flow for r in rows} == {"repeated", "arrived", "left"}
    assert all(r.pooled_error < r.own_error for r in rows)


def test_fitting_meets_both_margins_and_keeps_empty_cells():
    r = np.random.default_rng(3)
    cells = r.random((40, 7)) * (r.random((40, 7)) < 0.7)
    rows, columns = (2 * cells).sum(axis=1), r.random(7) + 3
    rows *= columns.sum() / rows.sum()
    fitted = reconcile.fit(cells, rows, columns)
    assert np.allclose(fitted.sum(axis=1), rows, atol=1e-6) and np.allclose(fitted.sum(axis=0), columns)
    assert ((fitted == 0) == (cells == 0)).all()


def test_reconciled_forecast_adds_up(spark, sf_dir, registers):
    got = jobs.reconciled_forecast(spark, sf_dir).toPandas()
    rows = panel.panel_rows(registers.primary, registers.secondary).withColumn("com_id", F.lit(0))
    nation = population.population_forecast(population.yearly_stock(rows)).where("grade between 7 and 13").toPandas()
    totals = got.groupby(["school_year_start", "grade"])["reconciled"].sum()
    assert np.allclose(totals, nation.set_index(["school_year_start", "grade"])["students"].reindex(totals.index))
    for _, year in got.groupby("school_year_start"):
        before, after = (year.groupby("com_id")[c].sum() / year[c].sum() for c in ("students", "reconciled"))
        assert np.allclose(before, after, atol=1e-6)
    assert ((got["students"] <= 0) == (got["reconciled"] == 0)).all()


def test_methods_are_chosen_without_later_years(spark, counts):
    past = replace(backtest_config(DEFAULT_CONFIG, 2021), horizon=2)
    later = F.col("school_year_start") > 2021
    changed = selection.Counts(
        counts.sequences.withColumn("seq", F.filter("seq", lambda x: x["school_year_start"] <= 2021)),
        counts.stock.withColumn("n", F.when(later, 1).otherwise(F.col("n"))), counts.history.withColumn("tot", F.when(later, 7).otherwise(F.col("tot"))),
    )
    assert rows_of_spark(selection.best_method_forecast(counts, past, 2)) == rows_of_spark(selection.best_method_forecast(changed, past, 2))


def test_chosen_methods_do_well_in_a_held_out_year(counts):
    error = {r.method: r.error for r in selection.held_out_errors(counts).collect()}
    assert error["chosen"] < min(error["no_change"], error["difference_regression"])


def test_each_commune_has_one_method_and_every_year(spark, odd_dir):
    rows = jobs.best_method_forecast(spark, odd_dir).collect()
    years = defaultdict(list)
    for r in rows:
        years[r.com_id, r.method].append(r.school_year_start)
    assert len({c for c, _ in years}) == len(years) and all(sorted(y) == DEFAULT_CONFIG.forecast_years for y in years.values())


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_deliveries_match_sql(spark, sf_dir, odd_dir, scratch, which):
    data = sf_dir if which == "sf0.01" else odd_dir
    for _ in range(2):
        assert_same(pipelines.delivery_gate(spark, data, output_root=scratch), duck(data), deliveries_sql.DELIVERY_GATE_SQL)
    assert_same(jobs.headcount_nowcast(spark, data), duck(data), deliveries_sql.HEADCOUNT_NOWCAST_SQL)
    assert all(r.expected >= r.loaded for r in jobs.headcount_nowcast(spark, data).collect())


def test_doubled_and_partial_deliveries_stay_out(spark, small_dir, scratch):
    data = f"{scratch}/tables"
    year = F.col("school_year_start")
    for name in ("primary_enrolment", "secondary_enrolment"):
        df = spark.read.parquet(f"{small_dir}/{name}.parquet").where(year.between(2019, 2023))
        some = df.where((year != 2021) | (F.col("ele_id") % 2 == 0))
        some.unionByName(df.where(year == 2023)).write.parquet(f"{data}/{name}.parquet")
    verdicts = {(r.register, r.school_year_start): r.verdict for r in pipelines.delivery_gate(spark, data, output_root=f"{scratch}/out").collect()}
    accepted = pipelines.accepted_registers(spark, data, output_root=f"{scratch}/out")
    for register, df in zip(("primary", "secondary"), accepted):
        assert verdicts[register, 2023] == "doubled" and verdicts[register, 2021] == "partial" and verdicts[register, 2020] == "whole"
        held = {r[0] for r in df.select("school_year_start").distinct().collect()}
        assert held == {y for (g, y), v in verdicts.items() if g == register and v in ("whole", "unchecked")} and 2023 not in held


def test_tasks_that_judge_deliveries_grow_in_number_with_the_rows(spark, monkeypatch):
    monkeypatch.setattr(deliveries, "TASK_ROWS", 100)
    present = spark.range(600).select(F.explode(F.array(F.lit(2020), F.lit(2021))).alias("school_year_start"), F.col("id").alias("ele_id"))
    verdicts = deliveries.delivery_gate(present.select(F.lit("secondary").alias("register"), "*", F.lit(8).alias("grade_code")))
    assert "hashpartitioning(ele_id" in (plan := verdicts._jdf.queryExecution().executedPlan().toString()) and ", 13), REPARTITION_BY_NUM" in plan
    assert sorted(map(tuple, verdicts.collect())) == [
        ("secondary", 2020, 600, 600, 0, 0, "unchecked"), ("secondary", 2021, 600, 600, 600, 600, "whole"),
    ]
