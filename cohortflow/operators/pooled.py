"""Rates of repeating, arriving and leaving, steadied for communes with few students.

A commune's own rate is mixed with the national one as if ``weight`` more
students had behaved like the nation. The weight follows from the data: it is
small where communes truly differ and large where their rates scatter no more
than chance would have it (the method of moments for beta-binomial counts).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from .flows import event_cells, panel_events


def flow_years(panel_rows: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per flow, commune, grade and year: ``student_years`` (students who could) and ``events`` (those who did)."""
    cells = event_cells(panel_events(panel_rows.where(F.col("ele_id").isNotNull()), config))
    year, grade = F.col("school_year_start"), F.col("grade")
    after, before = year > config.first_panel_year, year < config.base_year

    def flow(name: str, able: Column, events: str) -> Column:
        return F.when(able, F.struct(F.lit(name).alias("flow"), F.col(events).alias("events")))

    flows = F.array_compact(F.array(
        flow("repeated", after, "repeaters"), flow("arrived", after & (grade > config.entry_grade), "arrivals"),
        flow("left", before & (grade < config.final_grade), "departures"),
    ))
    return cells.select("com_id", "grade", "school_year_start", F.col("rows").alias("student_years"), F.inline(flows))


def pooled_flow_rates(years: DataFrame) -> DataFrame:
    """Per flow, commune and grade: its own counts, the national rate, the weight of that rate and the mixture."""
    keys, n, events = ["flow", "grade"], F.col("student_years"), F.col("events")
    own = years.groupBy(*keys, "com_id").agg(F.sum("student_years").alias("student_years"), F.sum("events").alias("events"))
    sums = own.groupBy(*keys).agg(
        F.sum(n).cast("double").alias("all"), F.sum(events).cast("double").alias("happened"), F.count(F.lit(1)).alias("communes"),
        F.sum(n.cast("double") * n).alias("squares"), F.sum(events.cast("double") * events / n).alias("scatter"),
    )
    rate, spare = F.col("happened") / F.col("all"), F.col("communes") - 1
    # how far the communes' rates lie apart, in units of what chance alone would give
    apart = (F.col("scatter") - F.col("happened") * rate) / F.nullif(rate * (1 - rate), F.lit(0.0))
    likeness = (apart - spare) / F.nullif(F.col("all") - F.col("squares") / F.col("all") - spare, F.lit(0.0))
    weight = F.when(likeness >= 1, 0.0).when(likeness > 0, F.least(1 / likeness - 1, F.col("all"))).otherwise(F.col("all"))
    national = sums.select(*keys, rate.alias("national_rate"), weight.alias("weight"))
    return own.join(national, keys).select(
        "flow", "com_id", "grade", "student_years", "events", "national_rate", "weight",
        ((events + F.col("weight") * F.col("national_rate")) / (n + F.col("weight"))).alias("pooled_rate"),
    )


def pooling_gain(years: DataFrame, small: int = 50) -> DataFrame:
    """Per flow, how well rates of earlier years foretell each flow's last year where a commune's grade has under ``small`` student years.

    ``pooled_error``, ``own_error`` and ``national_error`` are mean squared
    errors of the expected share of students, weighted by students.
    """
    last = years.groupBy("flow").agg(F.max("school_year_start").alias("last"))
    dated = years.join(F.broadcast(last), "flow")  # three rows
    past = pooled_flow_rates(dated.where("school_year_start < last")).where(F.col("student_years") < small)
    held_out = dated.where("school_year_start = last").select("flow", "com_id", "grade", F.col("student_years").alias("n"), (F.col("events") / F.col("student_years")).alias("seen"))

    def error(rate: Column, name: str) -> Column:
        return (F.sum(F.col("n") * (rate - F.col("seen")) ** 2) / F.sum("n")).alias(name)

    return past.join(held_out, ["flow", "com_id", "grade"]).groupBy("flow").agg(
        F.count(F.lit(1)).alias("cells"), error(F.col("pooled_rate"), "pooled_error"),
        error(F.col("events") / F.col("student_years"), "own_error"), error(F.col("national_rate"), "national_error"),
    )
