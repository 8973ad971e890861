"""Forecast of all students by grade, first-grade intake included.

Each cohort moves up a grade a year and changes by the ratio that cohorts of the
same commune and grade showed in the panel years, which takes in repeaters,
arrivals and departures at once. Small communes show erratic ratios, so each is
steadied by the national one, as if the commune had ``steadying`` more students.

Nobody stands behind the first grade, so its intake is forecast by itself: the
median of the yearly national intakes, which one unusual year cannot move, dealt
to the communes by their share in the panel years.
"""

from __future__ import annotations

from statistics import median

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig

#: Students of average behaviour that each commune's ratios are mixed with.
STEADYING = 50.0


def yearly_stock(panel_rows: DataFrame) -> DataFrame:
    """Known students per commune, grade and year."""
    return panel_rows.where(F.col("ele_id").isNotNull()).groupBy("com_id", "grade", "school_year_start").agg(F.count_distinct("ele_id").alias("n"))


def progression(stock: DataFrame, config: FlowConfig = DEFAULT_CONFIG, steadying: float = STEADYING) -> DataFrame:
    """Per commune: ``now`` (students by grade in the base year), ``ratio`` (what a cohort grows by on its way into each grade) and ``intake``.

    ``stock`` is small: communes x grades x years. National figures are sums of it, one row.
    """
    first, last = config.entry_grade, config.final_grade
    year, grade, n = F.col("school_year_start"), F.col("grade"), F.col("n")
    stock = stock.where(year.between(config.first_panel_year, config.base_year))

    def total(condition: Column, grade_of: int) -> Column:
        return F.coalesce(F.sum(F.when(condition & (grade == grade_of), n)), F.lit(0)).cast("double")

    def by_grade(condition: Column, shift: int) -> Column:
        return F.array(*(total(condition, g - shift) for g in range(first, last + 1)))

    sums = [by_grade(year == config.base_year, 0).alias("now"), by_grade(year > config.first_panel_year, 0).alias("into"),
            by_grade(year < config.base_year, 1).alias("out_of"), F.array(*(total(year == y, first) for y in config.panel_years)).alias("entered")]
    national = stock.agg(*sums).first()
    usual = F.array(*(F.lit(a / b if b else 0.0) for a, b in zip(national["into"], national["out_of"])))
    steady = F.zip_with(
        F.arrays_zip("into", "out_of"), usual, lambda x, mean: (x["into"] + steadying * mean) / (x["out_of"] + steadying)
    )
    entered = F.aggregate("entered", F.lit(0.0), lambda a, x: a + x)
    intake = entered * (median(national["entered"]) / (sum(national["entered"]) or 1.0))
    return stock.groupBy("com_id").agg(*sums).select("com_id", "now", steady.alias("ratio"), intake.alias("intake"))


def population_forecast(stock: DataFrame, config: FlowConfig = DEFAULT_CONFIG, steadying: float = STEADYING) -> DataFrame:
    """Forecast students (``students``, a double) per commune, forecast year and grade."""
    grades = config.final_grade - config.entry_grade + 1
    df = progression(stock, config, steadying)
    for year in config.forecast_years:
        moved = F.zip_with(F.slice("now", 1, grades - 1), F.slice("ratio", 2, grades - 1), lambda n, r: n * r)
        df = df.withColumn("now", F.concat(F.array("intake"), moved)).withColumn(f"y{year}", F.col("now"))
    years = F.array(*(F.struct(F.lit(y).alias("school_year_start"), F.col(f"y{y}").alias("by_grade")) for y in config.forecast_years))
    rows = df.select("com_id", F.inline(years)).select("com_id", "school_year_start", F.posexplode("by_grade").alias("place", "students"))
    return rows.select("com_id", "school_year_start", (F.col("place") + config.entry_grade).cast("int").alias("grade"), "students")


def population_backtest(stock: DataFrame, past: FlowConfig, last_year: int) -> DataFrame:
    """Per grade and later year up to ``last_year``: summed errors over communes of the forecast from ``past``, and of expecting no change."""
    year = F.col("school_year_start")
    forecast = population_forecast(stock, past).where(year <= last_year)
    actual = stock.where(year.between(past.base_year + 1, last_year))
    unchanged = stock.where(year == past.base_year).select("com_id", "grade", F.col("n").alias("before"))
    both = forecast.join(actual, ["com_id", "grade", "school_year_start"], "full").join(unchanged, ["com_id", "grade"], "left")
    n = F.coalesce("n", F.lit(0))
    return both.groupBy("grade", "school_year_start").agg(
        F.sum(n).alias("actual"), F.sum(F.abs(F.coalesce("students", F.lit(0.0)) - n)).alias("error"),
        F.sum(F.abs(F.coalesce("before", F.lit(0)) - n)).cast("double").alias("error_unchanged"),
    )
