"""Choose the forecasting method of each commune by how it did from earlier base years.

The students are grouped once, over all years; every run, past or present, reads
the same sequences and counts.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..operators import flows as fl
from ..operators import history as hi
from ..operators import panel as pa
from ..operators import population as po
from ..operators import projection as pr
from ..operators import regression as rg
from ..sources.storage import reliable
from .backtest import backtest_config

#: Students whose error is taken to be the method's national one, so that luck in a small commune does not choose.
STEADYING = 100.0


@dataclass(frozen=True)
class Counts:
    """Everything the methods need, over all years from the first that a run uses."""

    sequences: DataFrame
    stock: DataFrame
    history: DataFrame

    @classmethod
    def of(cls, primary: DataFrame, secondary: DataFrame, config: FlowConfig, runs: int) -> "Counts":
        wide = replace(config, first_panel_year=config.first_panel_year - runs)
        sequences = reliable(fl.student_sequences(pa.panel_rows(primary, secondary, wide)))
        rows = sequences.select("com_id", "ele_id", F.inline("seq"))
        return cls(sequences, reliable(po.yearly_stock(rows)), reliable(hi.headcount_history(secondary, config)))


def method_forecasts(counts: Counts, config: FlowConfig) -> DataFrame:
    """Secondary headcount per commune, forecast year and method, from what was known in the base year."""
    year = F.col("school_year_start")
    seq = F.filter("seq", lambda x: x["school_year_start"].between(config.first_panel_year, config.base_year))
    events = fl.sequence_events(counts.sequences.withColumn("seq", seq).where(F.size("seq") > 0), config)
    ladder = pr.grade_ladder(fl.flow_cells(fl.event_cells(events), config))
    totals = pr.forecast_totals(pr.cohort_projection_scaled(ladder, config), config)
    known = counts.history.where(year <= config.base_year)
    years = F.explode(F.array(*map(F.lit, config.forecast_years))).alias("school_year_start")

    def named(method: str, df: DataFrame, forecast: str) -> DataFrame:
        return df.select("com_id", F.lit(method).alias("method"), F.col("school_year_start").cast("int").alias("school_year_start"), F.col(forecast).cast("double").alias("forecast"))

    grades = F.col("grade").between(*config.report_grades)
    cohorts = po.population_forecast(counts.stock, config).where(grades).groupBy("com_id", "school_year_start").agg(F.sum("students").alias("n"))
    return (
        named("cohort_flow", totals.unpivot("com_id", [str(y) for y in config.forecast_years], "school_year_start", "n"), "n")
        .unionByName(named("cohort_ratio", cohorts, "n"))
        .unionByName(named("difference_regression", rg.difference_regression_forecast(known, config), "forecast"))
        .unionByName(named("no_change", known.where(year == config.base_year).select("com_id", "tot", years), "tot"))
    )


def past_errors(counts: Counts, config: FlowConfig, runs: int) -> DataFrame:
    """Per commune and method: ``past_error``, the summed error over the summed headcount of the runs from earlier base years.

    Only years up to the configured base year are looked at.
    """
    errors = None
    for base in range(config.base_year - runs, config.base_year):
        past = backtest_config(config, base)
        found = method_forecasts(counts, replace(past, horizon=config.base_year - base))
        errors = found if errors is None else errors.unionByName(found)
    both = errors.join(counts.history, ["com_id", "school_year_start"], "left")
    actual = F.coalesce("tot", F.lit(0))
    own = both.groupBy("com_id", "method").agg(
        F.count(F.lit(1)).alias("times"), F.sum(F.abs(F.col("forecast") - actual)).alias("error"), F.sum(actual).cast("double").alias("actual")
    )
    national = own.groupBy("method").agg((F.sum("error") / F.sum("actual")).alias("usual"))
    steady = (F.col("error") + STEADYING * F.col("usual")) / (F.col("actual") + STEADYING)
    return own.join(F.broadcast(national), "method").select(  # one row per method
        "com_id", "method", "times", (F.col("error") / F.nullif("actual", F.lit(0.0))).alias("past_error"), steady.alias("expected_error")
    )


def best_method_forecast(counts: Counts, config: FlowConfig = DEFAULT_CONFIG, runs: int = 3) -> DataFrame:
    """The forecast of each commune by the method with the least error in the ``runs`` before: com_id, school_year_start, forecast, method, past_error.

    A method must have forecast the commune in most runs to be chosen.
    """
    errors = past_errors(counts, config, runs)
    forecasts = method_forecasts(counts, config)
    # a commune without a past keeps the simplest method that forecasts it
    order = F.struct(F.coalesce("expected_error", F.lit(float("inf"))).alias("error"), F.col("method") != "no_change", "method")
    able = forecasts.select("com_id", "method").distinct().join(errors, ["com_id", "method"], "left")
    chosen = able.groupBy("com_id").agg(F.min_by(F.struct("method", "past_error"), order).alias("best")).select("com_id", "best.*")
    return forecasts.join(chosen, ["com_id", "method"]).select("com_id", "school_year_start", "forecast", "method", "past_error")


def held_out_errors(counts: Counts, config: FlowConfig = DEFAULT_CONFIG, runs: int = 2) -> DataFrame:
    """Error in the base year of forecasts from the year before: by the methods chosen then, and by each method for all communes."""
    past = replace(backtest_config(config, config.base_year - 1), horizon=1)
    chosen = best_method_forecast(counts, past, runs).withColumn("method", F.lit("chosen")).drop("past_error")
    every = chosen.unionByName(method_forecasts(counts, past)).join(
        counts.history.where(F.col("school_year_start") == config.base_year), ["com_id", "school_year_start"], "left"
    )
    actual = F.coalesce("tot", F.lit(0))
    return every.groupBy("method").agg(
        F.count(F.lit(1)).alias("communes"), (F.sum(F.abs(F.col("forecast") - actual)) / F.sum(actual)).alias("error")
    )
