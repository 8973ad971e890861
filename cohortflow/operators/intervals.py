"""Forecast ranges from the spread of the yearly flows.

The cohort-flow forecast moves each ladder cell by its *mean* yearly arrivals
and departures. Those means hide how much the flows vary from year to year.
This operator replaces the mean by the smallest and by the largest yearly
count seen for the cell (over the years in which the flow occurred, the same
years the mean uses) and projects again.

Arrivals enter the commune total only with a plus sign and departures only
with a minus sign, so the lowest total any mix of per-cell values in those
ranges can give is reached with every cell at its smallest arrivals and
largest departures, and the highest total with the reverse. ``low`` and
``high`` are therefore the exact ends of the range, not a sample.
Repeaters keep their mean: a cell's repeaters enter one row with a plus and
another with a minus sign, so they have no one direction.

The ladder (which cells are projected) is the forecast's own: a flow has a
smallest and largest count exactly when it has a mean. The point forecast is
recomputed on the same window, so ``low <= forecast <= high`` and
``forecast`` equals the forecast totals.

Plan: one aggregate of the event cells per (com_id, grade), one window over
each commune's ladder (at most one row per grade) evaluating the three
scenarios together, and one aggregate per commune. Nothing here touches
student-level rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import round_half_away, scaled_mean
from .flows import has_flow
from .projection import horizon_columns

SCENARIOS = ("low", "forecast", "high")


def flow_ranges(cells: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (com_id, grade): base-year stock, scaled mean flows, and scaled smallest and largest yearly flows.

    Columns com_id, grade, stock, rep, arr, dep, arr_min, arr_max, dep_min,
    dep_max; a flow's columns are NULL when it never occurs.
    """
    L = config.scale
    base = F.col("school_year_start") == config.base_year

    def occurred(c: str) -> F.Column:
        return F.when(F.col(c) > 0, F.col(c))

    agg = cells.groupBy("com_id", "grade").agg(
        F.sum(F.when(base, F.col("rows"))).alias("stock"),
        F.sum("repeaters").alias("rep_total"),
        F.count_if(F.col("repeaters") > 0).alias("rep_years"),
        F.sum("arrivals").alias("arr_total"),
        F.count_if(F.col("arrivals") > 0).alias("arr_years"),
        F.min(occurred("arrivals")).alias("arr_min"),
        F.max(occurred("arrivals")).alias("arr_max"),
        F.sum("departures").alias("dep_total"),
        F.count_if(F.col("departures") > 0).alias("dep_years"),
        F.min(occurred("departures")).alias("dep_min"),
        F.max(occurred("departures")).alias("dep_max"),
    )
    return agg.select(
        "com_id",
        "grade",
        F.col("stock").cast("long").alias("stock"),
        scaled_mean(F.col("rep_total"), F.col("rep_years"), L).alias("rep"),
        scaled_mean(F.col("arr_total"), F.col("arr_years"), L).alias("arr"),
        scaled_mean(F.col("dep_total"), F.col("dep_years"), L).alias("dep"),
        *[(F.col(c).cast("long") * L).alias(c) for c in ("arr_min", "arr_max", "dep_min", "dep_max")],
    )


def forecast_interval(ranges: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per commune and forecast year: low, forecast and high totals of the report grades.

    Columns com_id, school_year_start, low, forecast, high (BIGINT, each
    summed over the projected report grades and then rounded half away from
    zero, like the forecast totals).
    """
    L = config.scale
    z = F.lit(0).cast("long")
    ladder = ranges.where(F.col("stock").isNotNull() & has_flow())
    terms = ladder.select(
        "com_id",
        "grade",
        (F.col("stock") * L).alias("T"),
        *[F.coalesce(c, z).alias(n) for c, n in [("rep", "R"), ("arr", "I"), ("dep", "E")]],
        *[F.coalesce(c, z).alias(c) for c in ("arr_min", "arr_max", "dep_min", "dep_max")],
    )
    w = Window.partitionBy("com_id").orderBy("grade")
    projected = terms.select(
        "com_id",
        (F.col("grade") + 1).alias("grade"),
        *horizon_columns(w, "T", "R", "arr_min", "dep_max", config, prefix="low"),
        *horizon_columns(w, "T", "R", "I", "E", config, prefix="forecast"),
        *horizon_columns(w, "T", "R", "arr_max", "dep_min", config, prefix="high"),
    )
    lo, hi = config.report_grades
    names = [f"{s}{h}" for s in SCENARIOS for h in range(1, config.horizon + 1)]
    sums = projected.where(F.col("grade").between(lo, hi)).groupBy("com_id").agg(
        *[F.sum(n).alias(n) for n in names]
    )
    per_year = F.array(
        *[
            F.struct(
                F.lit(year).alias("school_year_start"),
                *[round_half_away(F.col(f"{s}{h}"), L).alias(s) for s in SCENARIOS],
            )
            for h, year in enumerate(config.forecast_years, start=1)
        ]
    )
    return sums.select("com_id", F.inline(per_year))
