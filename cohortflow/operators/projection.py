"""Cohort projection: move the base-year stock up one grade a year.

The ladder of a commune is its (com_id, grade) cells that have both a
base-year stock and at least one mean flow, in grade order. With ``T`` the
stock and ``R``, ``I``, ``E`` the mean repeaters, arrivals and departures of
ladder row ``i``, the yearly balance of the next grade is

    N(next, y + 1) = N(row, y) - R(row) - E(row) + R(next) + I(next)

and unrolled over ``h`` years (``k = h - 1``), row ``i`` gives the headcount
labelled ``grade + 1``:

    P_h[i] = T[i-k] - R[i-k] + R[i+1] + sum(I[i-k+1 .. i+1]) - sum(E[i-k .. i])

Offsets count ladder rows, not grades: a grade missing from the ladder is
skipped, not filled. Missing terms are 0. Nothing is clamped at zero and no
new intake at the first ladder grade is modelled.

All values are carried as integers scaled by ``config.scale`` and rounded
once, after the per-commune sum, half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import round_half_away, unscale
from .flows import has_flow


def base_stock(flows: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Base-year panel headcount per (com_id, grade)."""
    return flows.where(F.col("stock").isNotNull()).select(
        F.lit(config.base_year).alias("school_year_start"),
        "com_id",
        "grade",
        F.col("stock").alias("tot"),
    )


def grade_ladder(flows: DataFrame) -> DataFrame:
    """Cells with both a base-year stock and at least one flow (scaled means kept)."""
    return flows.where(F.col("stock").isNotNull() & has_flow())


def grade_ladder_view(ladder: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """The ladder with its means exposed as doubles."""
    L = config.scale
    return ladder.select(
        "com_id",
        "grade",
        "stock",
        unscale(F.col("rep"), L).alias("avg_repeating"),
        unscale(F.col("arr"), L).alias("avg_immigrant"),
        unscale(F.col("dep"), L).alias("avg_emigrant"),
    )


def ladder_terms(ladder: DataFrame, config: FlowConfig) -> DataFrame:
    """Scaled stock ``T``, repeaters ``R``, arrivals ``I`` and departures ``E`` of each ladder row, NULL-free."""
    z = F.lit(0).cast("long")
    return ladder.select(
        "com_id",
        "grade",
        (F.col("stock") * config.scale).alias("T"),
        F.coalesce("rep", z).alias("R"),
        F.coalesce("arr", z).alias("I"),
        F.coalesce("dep", z).alias("E"),
    )


def projection_column(h: int) -> str:
    return f"p{h}"


def horizon_columns(w: Window, T: str, R: str, I: str, E: str, config: FlowConfig, prefix: str = "p") -> list[Column]:
    """The closed form over window ``w`` for every horizon, named ``<prefix>1..<prefix>H``.

    ``T``, ``R``, ``I`` and ``E`` name the scaled stock, repeaters, arrivals
    and departures of each ladder row, NULL-free.
    """
    z = F.lit(0).cast("long")

    def back(c: str, k: int) -> Column:
        return F.col(c) if k == 0 else F.coalesce(F.lag(c, k).over(w), z)

    r_next = F.coalesce(F.lead(R, 1).over(w), z)
    cols = []
    for h in range(1, config.horizon + 1):
        k = h - 1
        arrivals = F.coalesce(F.sum(I).over(w.rowsBetween(1 - k, 1)), z)
        departures = F.coalesce(F.sum(E).over(w.rowsBetween(-k, 0)), z)
        cols.append((back(T, k) - back(R, k) + r_next + arrivals - departures).alias(f"{prefix}{h}"))
    return cols


def cohort_projection_scaled(ladder: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Closed-form projection; columns com_id, grade (labelled grade + 1) and p1..pH scaled."""
    w = Window.partitionBy("com_id").orderBy("grade")
    t = ladder_terms(ladder, config)
    return t.select("com_id", (F.col("grade") + 1).alias("grade"), *horizon_columns(w, "T", "R", "I", "E", config))


def cohort_projection_iterative_scaled(ladder: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """The same projection computed by applying the yearly balance ``horizon`` times.

    Each step is one ``lag`` over the ladder: the headcount that row ``i``
    passes up next year is what row ``i - 1`` passed up this year, less the
    row's own repeaters and departures, plus the next row's repeaters and
    arrivals. Nothing is passed into the first ladder row, whose grade then
    holds only its repeaters and arrivals.
    """
    w = Window.partitionBy("com_id").orderBy("grade")
    z = F.lit(0).cast("long")
    df = ladder_terms(ladder, config).withColumn("R_next", F.coalesce(F.lead("R", 1).over(w), z)).withColumn(
        "I_next", F.coalesce(F.lead("I", 1).over(w), z)
    )
    inflow = F.col("R_next") + F.col("I_next") - F.col("R") - F.col("E")
    df = df.withColumn(projection_column(1), F.col("T") + inflow)
    for h in range(2, config.horizon + 1):
        prev = projection_column(h - 1)
        passed_up = F.coalesce(F.lag(prev, 1).over(w), F.col("R") + F.col("I"))
        df = df.withColumn(projection_column(h), passed_up + inflow)
    return df.select(
        "com_id",
        (F.col("grade") + 1).alias("grade"),
        *[projection_column(h) for h in range(1, config.horizon + 1)],
    )


def cohort_projection_view(projection: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Projected headcounts as doubles named ``tot<year>``."""
    L = config.scale
    return projection.select(
        "com_id",
        "grade",
        *[
            unscale(F.col(projection_column(h)), L).alias(f"tot{year}")
            for h, year in enumerate(config.forecast_years, start=1)
        ],
    )


def forecast_totals(projection: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per commune, the projected report grades summed, then rounded half away from zero.

    Columns com_id and one BIGINT column per forecast year, named by the year.
    """
    lo, hi = config.report_grades
    L = config.scale
    sums = projection.where(F.col("grade").between(lo, hi)).groupBy("com_id").agg(
        *[F.sum(projection_column(h)).alias(projection_column(h)) for h in range(1, config.horizon + 1)]
    )
    return sums.select(
        "com_id",
        *[
            round_half_away(F.col(projection_column(h)), L).alias(str(year))
            for h, year in enumerate(config.forecast_years, start=1)
        ],
    )
