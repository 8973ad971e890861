"""Backtest of the forecasts: rerun from an earlier base year and compare with what happened.

The run keeps the history start and the panel length of the configuration
and moves the base year back; the cohort-flow forecast and the
difference-regression forecast of that run are set beside the actual
secondary headcount of every later year the registers hold. The forecast
range of that run is checked the same way: how often the actual headcount
falls inside it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..operators import flows as fl
from ..operators import history as hi
from ..operators import intervals as iv
from ..operators import panel as pa
from ..operators import regression as rg
from . import forecast as fc


def backtest_config(config: FlowConfig, base_year: int) -> FlowConfig:
    """``config`` moved back to ``base_year``, history still starting at the same year."""
    return replace(config.with_base_year(base_year), first_history_year=config.first_history_year)


def forecast_backtest(
    primary: DataFrame,
    secondary: DataFrame,
    config: FlowConfig = DEFAULT_CONFIG,
    base_year: int | None = None,
) -> DataFrame:
    """Per commune, method and later year: forecast from ``base_year`` against the actual headcount.

    Columns: com_id, base_year, method, school_year_start, forecast, actual,
    error (forecast - actual), abs_pct_error (NULL when actual is 0). A
    commune the forecast covers but that has no rows in a year has actual 0.
    """
    past = backtest_config(config, base_year if base_year is not None else config.base_year - 2)
    later = [y for y in past.forecast_years if y <= config.base_year]
    totals = fc.flow_model(primary, secondary, past).totals
    cohort = totals.unpivot("com_id", [str(y) for y in later], "year", "forecast").select(
        "com_id",
        F.lit("cohort_flow").alias("method"),
        F.col("year").cast("int").alias("school_year_start"),
        F.col("forecast").cast("double").alias("forecast"),
    )
    regression = (
        rg.difference_regression_forecast(hi.headcount_history(secondary, past), past)
        .where(F.col("school_year_start").isin(*later))
        .select("com_id", F.lit("difference_regression").alias("method"), "school_year_start", "forecast")
    )
    actual = hi.headcount_history(secondary, config).where(F.col("school_year_start").isin(*later))
    joined = cohort.unionByName(regression).join(actual, ["com_id", "school_year_start"], "left")
    act = F.coalesce(F.col("tot"), F.lit(0)).cast("long")
    err = F.col("forecast") - act
    return joined.select(
        "com_id",
        F.lit(past.base_year).alias("base_year"),
        "method",
        "school_year_start",
        "forecast",
        act.alias("actual"),
        err.alias("error"),
        F.when(act != 0, F.abs(err) / act).alias("abs_pct_error"),
    )


def accuracy_summary(backtest: DataFrame) -> DataFrame:
    """Per method and horizon: communes, actual and forecast totals, weighted and mean absolute percentage error.

    ``wape`` is the sum of absolute errors over the sum of actual headcounts;
    ``mape`` averages ``abs_pct_error`` over communes with a non-zero actual.
    """
    return (
        backtest.withColumn("horizon", F.col("school_year_start") - F.col("base_year"))
        .groupBy("method", "base_year", "horizon")
        .agg(
            F.count(F.lit(1)).alias("communes"),
            F.sum("actual").alias("actual"),
            F.sum("forecast").alias("forecast"),
            (F.sum(F.abs("error")) / F.sum("actual")).alias("wape"),
            F.avg("abs_pct_error").alias("mape"),
        )
    )


def interval_coverage(
    primary: DataFrame,
    secondary: DataFrame,
    config: FlowConfig = DEFAULT_CONFIG,
    base_year: int | None = None,
) -> DataFrame:
    """Per later year: how often the actual headcount fell inside the forecast range of an earlier base year.

    The range is the one ``forecast_interval`` gives when run from
    ``base_year`` (default two years before the configured base year); a
    commune the range covers but that has no rows in a year has actual 0.
    Columns: base_year, horizon, school_year_start, communes, inside, below,
    above, coverage (inside / communes), mean_width (mean of high - low).
    """
    past = backtest_config(config, base_year if base_year is not None else config.base_year - 2)
    later = [y for y in past.forecast_years if y <= config.base_year]
    cells = fl.event_cells(fl.panel_events(pa.panel_rows(primary, secondary, past), past))
    year = F.col("school_year_start")
    ranges = iv.forecast_interval(iv.flow_ranges(cells, past), past).where(year.isin(*later))
    actual = hi.headcount_history(secondary, config).where(year.isin(*later))
    act = F.coalesce(F.col("tot"), F.lit(0)).cast("long")
    return (
        ranges.join(actual, ["com_id", "school_year_start"], "left")
        .groupBy("school_year_start")
        .agg(
            F.count(F.lit(1)).alias("communes"),
            F.count_if(act.between(F.col("low"), F.col("high"))).alias("inside"),
            F.count_if(act < F.col("low")).alias("below"),
            F.count_if(act > F.col("high")).alias("above"),
            F.avg((F.col("high") - F.col("low")).cast("double")).alias("mean_width"),
        )
        .select(
            F.lit(past.base_year).alias("base_year"),
            (year - past.base_year).alias("horizon"),
            "school_year_start",
            "communes",
            "inside",
            "below",
            "above",
            (F.col("inside") / F.col("communes")).alias("coverage"),
            "mean_width",
        )
    )
