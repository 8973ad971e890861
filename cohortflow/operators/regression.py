"""Forecast of commune headcount by a regression on year-to-year differences.

Per commune, the yearly secondary headcount of the history years (zero for a
year without rows once the commune has any) gives the differences
``d[y] = h[y] - h[y-1]``. A least-squares line ``d = a + b * y`` is fitted
to them, and the forecast adds the fitted differences to the base-year
headcount:

    h[T+k] = h[T] + sum over j = 1..k of (a + b * (T + j))

The fit is one grouped aggregate (``regr_slope`` / ``regr_intercept``) over
at most communes x years rows; the raw rows are reduced to that table by one
map-side-combined aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig


def complete_history(history: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Headcount per (com_id, year) for every history year, zero where the commune had no row."""
    years = F.array(*[F.lit(y) for y in config.history_years])
    by_year = F.map_from_entries(F.collect_list(F.struct("school_year_start", "tot"))).alias("by_year")
    communes = history.groupBy("com_id").agg(by_year)  # one entry per history year at most
    grid = communes.select("com_id", "by_year", F.explode(years).alias("school_year_start"))
    return grid.select(
        "com_id", "school_year_start", F.coalesce(F.col("by_year")[F.col("school_year_start")], F.lit(0)).cast("long").alias("tot")
    )


def difference_fit(history: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per commune: base-year headcount and the line fitted to the yearly differences.

    Columns: com_id, base_tot, intercept, slope. Years are centred on the
    base year, so ``intercept`` is the fitted difference into the base year.
    """
    before = F.lag("tot").over(Window.partitionBy("com_id").orderBy("school_year_start"))
    diffs = complete_history(history, config).withColumn("d", (F.col("tot") - before).cast("double"))
    x = (F.col("school_year_start") - config.base_year).cast("double")
    return diffs.groupBy("com_id").agg(
        F.max(F.when(F.col("school_year_start") == config.base_year, F.col("tot"))).alias("base_tot"),
        F.coalesce(F.regr_intercept("d", x), F.avg("d")).alias("intercept"),
        F.coalesce(F.regr_slope("d", x), F.lit(0.0)).alias("slope"),
    )


def difference_regression_forecast(history: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Forecast headcount per commune and forecast year.

    Columns: com_id, school_year_start, forecast (double), intercept, slope.
    With years centred on the base year, the sum of the first ``k`` fitted
    differences is ``k * a + b * k * (k + 1) / 2``.
    """
    fit = difference_fit(history, config)
    ks = F.array(*[F.lit(k) for k in range(1, config.horizon + 1)])
    rows = fit.select("com_id", "base_tot", "intercept", "slope", F.explode(ks).alias("k"))
    k = F.col("k").cast("double")
    forecast = F.col("base_tot") + k * F.col("intercept") + F.col("slope") * k * (k + 1) / 2
    return rows.select(
        "com_id",
        (F.lit(config.base_year) + F.col("k")).cast("int").alias("school_year_start"),
        forecast.cast("double").alias("forecast"),
        "intercept",
        "slope",
    )
