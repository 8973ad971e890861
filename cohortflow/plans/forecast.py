"""The cohort-flow forecast composed from the operators.

Student-level rows are shuffled once, by (com_id, ele_id), to build the
sequences from which all three flows are read; every later step works on
tables of at most communes x grades x years rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..operators import flows as fl
from ..operators import history as hi
from ..operators import panel as pa
from ..operators import projection as pr
from ..operators import report as rp


@dataclass(frozen=True)
class FlowModel:
    """The intermediate tables of one forecast run, all lazy."""

    events: DataFrame
    cells: DataFrame
    flows: DataFrame
    ladder: DataFrame
    projection: DataFrame
    totals: DataFrame


def flow_model(primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> FlowModel:
    events = fl.panel_events(pa.panel_rows(primary, secondary, config), config)
    cells = fl.event_cells(events)
    flows = fl.flow_cells(cells, config)
    ladder = pr.grade_ladder(flows)
    projection = pr.cohort_projection_scaled(ladder, config)
    totals = pr.forecast_totals(projection, config)
    return FlowModel(events, cells, flows, ladder, projection, totals)


def history_with_forecast(
    primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    totals = flow_model(primary, secondary, config).totals
    return rp.history_with_forecast(hi.history_pivot(secondary, config), totals, config)


def enrolment_report(
    primary: DataFrame, secondary: DataFrame, communes: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per commune: secondary headcount history beside the cohort-flow forecast, labelled."""
    return rp.enrolment_report(history_with_forecast(primary, secondary, config), communes, config)


def forecast_change(before: DataFrame, after: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Two runs' forecast totals side by side, one row per commune and forecast year.

    ``before`` and ``after`` are forecast totals (com_id and one column per
    forecast year). A commune forecast by only one run keeps a NULL for the
    other and a NULL change. Columns: com_id, school_year_start, forecast,
    corrected_forecast, change.
    """
    years = [str(y) for y in config.forecast_years]

    def long(totals: DataFrame, name: str) -> DataFrame:
        return totals.unpivot("com_id", years, "year", name).select(
            "com_id", F.col("year").cast("int").alias("school_year_start"), name
        )

    joined = long(before, "forecast").join(long(after, "corrected_forecast"), ["com_id", "school_year_start"], "full")
    return joined.select(
        "com_id",
        "school_year_start",
        "forecast",
        "corrected_forecast",
        (F.col("corrected_forecast") - F.col("forecast")).alias("change"),
    )
