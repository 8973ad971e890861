"""Runnable jobs: each reads the tables in ``data_dir`` and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table, named
``<table>.parquet``; tables are read with their declared schemas.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..operators import audits as au
from ..operators import balance as ba
from ..operators import cohorts as co
from ..operators import corrections as cr
from ..operators import deliveries as dl
from ..operators import drivers as dr
from ..operators import flows as fl
from ..operators import history as hi
from ..operators import intervals as iv
from ..operators import markov as mk
from ..operators import panel as pa
from ..operators import pooled as pl
from ..operators import population as po
from ..operators import projection as pr
from ..operators import reconcile as rn
from ..operators import regression as rg
from ..operators import records as rec
from ..operators import release as rl
from ..operators import report as rp
from ..operators import risk as rk
from ..sources import Registers, read_table
from ..sources.storage import reliable
from . import backtest as bt
from . import forecast as fc
from . import selection as se


def _regs(spark: SparkSession, data_dir: str) -> Registers:
    return Registers.load(spark, data_dir)


def _cells(spark: SparkSession, data_dir: str, config: FlowConfig) -> DataFrame:
    r = _regs(spark, data_dir)
    return fl.event_cells(fl.panel_events(pa.panel_rows(r.primary, r.secondary, config), config))


def _flows(spark: SparkSession, data_dir: str, config: FlowConfig) -> DataFrame:
    return fl.flow_cells(_cells(spark, data_dir, config), config)


# Residence, codes and the panel.

def resolve_residence(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _regs(spark, data_dir)
    return pa.residence_resolution(r.primary, r.secondary, config)


def cycle_to_grade(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return pa.cycle_code_table(read_table(spark, data_dir, "primary_enrolment"), config)


def primary_roster(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return pa.primary_roster(read_table(spark, data_dir, "primary_enrolment"), config)


def secondary_roster(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return pa.secondary_roster(read_table(spark, data_dir, "secondary_enrolment"), config)


def enrolment_panel(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _regs(spark, data_dir)
    return pa.enrolment_panel(r.primary, r.secondary, config)


# Flows.

def repeater_counts(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return fl.repeater_counts(_cells(spark, data_dir, config))


def presence_spans(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _regs(spark, data_dir)
    return fl.presence_spans(pa.panel_rows(r.primary, r.secondary, config))


def inflow_counts(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return fl.inflow_counts(_cells(spark, data_dir, config))


def outflow_counts(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return fl.outflow_counts(_cells(spark, data_dir, config))


def mean_repeaters(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return fl.mean_of_counts(repeater_counts(spark, data_dir, config), "number_repeating", "avg_repeating")


def mean_inflow(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return fl.mean_of_counts(inflow_counts(spark, data_dir, config), "number_immigrant", "avg_immigrant")


def mean_outflow(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return fl.mean_of_counts(outflow_counts(spark, data_dir, config), "number_emigrant", "avg_emigrant")


def flow_table(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return fl.flow_table(_flows(spark, data_dir, config), config)


# Projection.

def base_stock(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return pr.base_stock(_flows(spark, data_dir, config), config)


def grade_ladder(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return pr.grade_ladder_view(pr.grade_ladder(_flows(spark, data_dir, config)), config)


def cohort_projection(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    ladder = pr.grade_ladder(_flows(spark, data_dir, config))
    return pr.cohort_projection_view(pr.cohort_projection_scaled(ladder, config), config)


def cohort_projection_iterative(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    ladder = pr.grade_ladder(_flows(spark, data_dir, config))
    return pr.cohort_projection_view(pr.cohort_projection_iterative_scaled(ladder, config), config)


def forecast_totals(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _regs(spark, data_dir)
    return fc.flow_model(r.primary, r.secondary, config).totals


def forecast_interval(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per commune and forecast year, the forecast with the range that the spread of the yearly flows allows."""
    return iv.forecast_interval(iv.flow_ranges(_cells(spark, data_dir, config), config), config)


# History and the report.

def headcount_history(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return hi.headcount_history(read_table(spark, data_dir, "secondary_enrolment"), config)


def history_pivot(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return hi.history_pivot(read_table(spark, data_dir, "secondary_enrolment"), config)


def history_with_forecast(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _regs(spark, data_dir)
    return fc.history_with_forecast(r.primary, r.secondary, config)


def commune_label(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _regs(spark, data_dir)
    return rp.commune_label(pa.resolved_communes(r.primary, r.secondary, config), r.communes, config)


def enrolment_report(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per commune, secondary headcount history beside the six-year cohort-flow forecast, labelled."""
    r = _regs(spark, data_dir)
    return fc.enrolment_report(r.primary, r.secondary, r.communes, config)


def headcount_history_report(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    r = _regs(spark, data_dir)
    return rp.headcount_history_report(hi.history_pivot(r.secondary, config), r.communes, config)


def headcount_yoy_change(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return hi.headcount_yoy_change(headcount_history(spark, data_dir, config), config)


def top_growth_communes(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return hi.top_growth_communes(headcount_history(spark, data_dir, config), config)


def headcount_trend_fit(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return hi.headcount_trend_fit(headcount_history(spark, data_dir, config), config)


def cross_border_headcount(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    return hi.cross_border_headcount(read_table(spark, data_dir, "secondary_enrolment"), config)


def approx_commune_size_quantiles(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    return hi.approx_commune_size_quantiles(headcount_history(spark, data_dir, config))


def heavy_hitter_communes(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    return hi.heavy_hitter_communes(read_table(spark, data_dir, "secondary_enrolment"), config)


def safe_headcount_release(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Secondary headcount per commune, grade and year for publication, small counts and what gives them away withheld."""
    return rl.safe_headcount_release(read_table(spark, data_dir, "secondary_enrolment"), config)


def headcount_nowcast(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each commune's final secondary headcount per school year, late register rows still to come included."""
    return dl.headcount_nowcast(read_table(spark, data_dir, "secondary_enrolment"), config)


def career_release(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Students' school careers for researchers, each shared by at least five students."""
    r = _regs(spark, data_dir)
    return rl.career_release(r.primary, r.secondary, config)


def headcount_balance(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each commune's yearly change in secondary students, split by who came from where and who left."""
    r = _regs(spark, data_dir)
    return ba.headcount_balance(r.primary, r.secondary, config)


# Student-level analyses.

def _student_histories(spark: SparkSession, data_dir: str, config: FlowConfig) -> DataFrame:
    r = _regs(spark, data_dir)
    rows = pa.panel_rows(r.primary, r.secondary, config).where("ele_id IS NOT NULL")
    return co.student_histories(rows.select("school_year_start", "ele_id", "grade"))


def _student_rows(spark: SparkSession, data_dir: str, config: FlowConfig) -> DataFrame:
    return co.student_rows(_student_histories(spark, data_dir, config))


def student_gap_years(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return co.student_gap_years(_student_histories(spark, data_dir, config))


def grade_transition_matrix(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    return co.grade_transition_matrix(_student_rows(spark, data_dir, config))


def progression_rates(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return co.progression_rates(_student_rows(spark, data_dir, config), config)


def repeat_rate_by_grade(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return co.repeat_rate_by_grade(_student_rows(spark, data_dir, config), config)


def system_exits(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return co.system_exits(_student_rows(spark, data_dir, config), config)


def system_entries(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return co.system_entries(_student_rows(spark, data_dir, config), config)


def same_year_grade_conflicts(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    r = _regs(spark, data_dir)
    return co.same_year_grade_conflicts(pa.panel_rows(r.primary, r.secondary, config))


def commune_moves(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    r = _regs(spark, data_dir)
    return co.commune_moves(pa.panel_rows(r.primary, r.secondary, config))


def national_grade_headcount(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    return co.national_grade_headcount(enrolment_panel(spark, data_dir, config))


def commune_grade_cube(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return co.commune_grade_cube(enrolment_panel(spark, data_dir, config), config)


def cohort_survival(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return co.cohort_survival(read_table(spark, data_dir, "secondary_enrolment"), config)


def primary_secondary_transition(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    r = _regs(spark, data_dir)
    return co.primary_secondary_transition(r.primary, r.secondary, config)


# Register audits.

def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    r = _regs(spark, data_dir)
    return au.tagged_registers(r.primary, r.secondary)


def correction_outcomes(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """What each correction did to the registers, for the offices that sent them."""
    return rec.correction_outcomes(_tagged(spark, data_dir), read_table(spark, data_dir, "register_corrections"))


def student_dossier(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Everything held on each student, to answer requests for access."""
    return rec.student_dossier(_tagged(spark, data_dir), read_table(spark, data_dir, "register_corrections"))


def unmatched_residence_audit(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    return au.unmatched_residence_audit(_tagged(spark, data_dir), config)


def unknown_commune_audit(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return au.unknown_commune_audit(_tagged(spark, data_dir), read_table(spark, data_dir, "communes"))


def commune_dimension_audit(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    return au.commune_dimension_audit(read_table(spark, data_dir, "communes"))


def late_load_audit(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return au.late_load_audit(_tagged(spark, data_dir))


def register_quality_report(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    return au.register_quality_report(_tagged(spark, data_dir))


def register_snapshot_as_of(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    as_of: str | None = None,
) -> DataFrame:
    """Register headcounts as loaded by ``as_of`` (default: the cutoff of the base school year)."""
    moment = (
        F.to_timestamp(F.lit(as_of))
        if as_of is not None
        else au.school_year_cutoff(F.lit(config.base_year))
    )
    return au.register_snapshot_as_of(_tagged(spark, data_dir), moment, config)


def approx_distinct_students(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    return au.approx_distinct_students(_tagged(spark, data_dir), config)


# Models and backtests.

def markov_grade_projection(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Headcount per commune and grade for the forecast years from repeated transition probabilities."""
    r = _regs(spark, data_dir)
    return mk.markov_projection(pa.panel_rows(r.primary, r.secondary, config), config)


def difference_regression_forecast(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Commune headcount forecast from a line fitted to the yearly headcount differences."""
    return rg.difference_regression_forecast(headcount_history(spark, data_dir, config), config)


def _model_panel(spark: SparkSession, data_dir: str, config: FlowConfig) -> DataFrame:
    """Known students' distinct (year, grade) rows over all history years, special classes included."""
    r = _regs(spark, data_dir)
    grades = (config.secondary_grades[0], rk.SPECIAL_CLASSES)
    wide = replace(config, first_panel_year=config.first_history_year, secondary_grades=grades)
    return pa.student_panel(r.primary, r.secondary, wide)


def full_population_forecast(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """All students per commune, grade and forecast year, with the yearly first-grade intake; labelled with the commune name."""
    r = _regs(spark, data_dir)
    stock = reliable(po.yearly_stock(pa.panel_rows(r.primary, r.secondary, config)))
    return rp.label_communes(po.population_forecast(stock, config), rp.joined_names(r.communes), config)


def pooled_flow_rates(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rates of repeating, arriving and leaving per commune and grade, steadied by the national rate."""
    r = _regs(spark, data_dir)
    return pl.pooled_flow_rates(reliable(pl.flow_years(pa.panel_rows(r.primary, r.secondary, config), config)))


def forecast_drivers(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """How much of each commune's forecast are students moving up, repeaters, arrivals and departures."""
    return dr.forecast_drivers(pr.grade_ladder(_flows(spark, data_dir, config)), config)


def reconciled_forecast(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Secondary students per commune, grade and forecast year, adjusted to the national forecast of each grade.

    The national forecast treats the country as one commune, so moves inside it cancel out.
    """
    r = _regs(spark, data_dir)
    rows = reliable(pa.panel_rows(r.primary, r.secondary, config).where("ele_id is not null").distinct())
    stock, whole = (reliable(po.yearly_stock(x)) for x in (rows, rows.withColumn("com_id", F.lit(0))))
    report = F.col("grade").between(*config.report_grades)
    national = po.population_forecast(whole, config).where(report).select("school_year_start", "grade", F.col("students").alias("total"))
    return rn.reconciled_forecast(po.population_forecast(stock, config).where(report), national)


def best_method_forecast(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each commune's secondary headcount forecast by the method that did best there, with the method's name and past error."""
    r = _regs(spark, data_dir)
    found = se.best_method_forecast(se.Counts.of(r.primary, r.secondary, config, runs=3), config, runs=3)
    return rp.label_communes(found, rp.joined_names(r.communes), config)


def dropout_risk_model(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each base-year student's probability of leaving the school system next year."""
    return rk.risk_scores(_model_panel(spark, data_dir, config), "left", config)


def repeat_risk_model(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each base-year student's probability of repeating the grade next year."""
    return rk.risk_scores(_model_panel(spark, data_dir, config), "repeated", config)


def forecast_backtest(spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecasts from two years before the base year beside the actual headcount of the later years."""
    r = _regs(spark, data_dir)
    return bt.forecast_backtest(r.primary, r.secondary, config)


def interval_backtest_coverage(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Share of communes whose actual headcount fell inside the forecast range from two years before the base year."""
    r = _regs(spark, data_dir)
    return bt.interval_coverage(r.primary, r.secondary, config)


def forecast_accuracy_summary(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Backtest errors of each forecast method summarised per horizon."""
    return bt.accuracy_summary(forecast_backtest(spark, data_dir, config))


def _corrected_registers(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Both registers after the correction feed, in their own column names.

    The winning corrections (a small fraction of the register) are computed
    once and checkpointed to the shared folder: every register read that
    follows joins them, and would otherwise aggregate the feed again.
    """
    r = _regs(spark, data_dir)
    winners = reliable(cr.winning_corrections(read_table(spark, data_dir, "register_corrections")))
    corrected = cr.apply_corrections(au.tagged_registers(r.primary, r.secondary), winners)
    return cr.native_register(corrected, "primary"), cr.native_register(corrected, "secondary")


def corrected_enrolment_report(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The enrolment report computed on the registers after the correction feed is applied."""
    primary, secondary = _corrected_registers(spark, data_dir)
    return fc.enrolment_report(primary, secondary, _regs(spark, data_dir).communes, config)


def correction_forecast_impact(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per commune and forecast year, the cohort-flow forecast before and after the correction feed."""
    r = _regs(spark, data_dir)
    primary, secondary = _corrected_registers(spark, data_dir)
    return fc.forecast_change(
        fc.flow_model(r.primary, r.secondary, config).totals, fc.flow_model(primary, secondary, config).totals, config
    )


def risk_model_calibration(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Held-out reliability of the dropout and repeat models: predicted against observed rate per probability bin."""
    features = reliable(rk.student_features(_model_panel(spark, data_dir, config), config))
    holdout = config.base_year - 1
    return rk.calibration(features, "left", holdout).unionByName(rk.calibration(features, "repeated", holdout))
