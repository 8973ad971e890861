"""Whether a delivered school year is whole, and how many of its rows are still to come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import cycle_to_grade, is_panel_cycle_code, is_secondary_grade, resolve_residence

#: Verdicts that let a delivery through to the forecast.
ACCEPTED = ("whole", "unchecked")
#: Register rows whose students one task holds in memory.
TASK_ROWS = 1_000_000


def delivery_gate(
    registers: DataFrame, config: FlowConfig = DEFAULT_CONFIG, most_rows: float = 1.5, least_returned: float = 0.8
) -> DataFrame:
    """Per register and school year: rows, students, students due from the year before, how many came, and a verdict.

    A student is due in the register of the next grade. Deliveries with more than
    ``most_rows`` rows a student are doubled; those missing more than the rest of
    ``least_returned`` are partial. ``registers`` is the stack of both registers.
    Rows are spread by student over as many tasks as their number asks for, so
    that the students a task holds do not grow with the registers.
    """
    code, primary = F.col("grade_code"), F.col("register") == "primary"
    grade = F.when(primary & is_panel_cycle_code(code, config), cycle_to_grade(code, config)).when(~primary & is_secondary_grade(code, config), code)
    next_register = F.when(grade < config.secondary_grades[0] - 1, "primary").when(grade < config.final_grade, "secondary")
    year = F.col("school_year_start")
    marks = F.array(
        F.struct(F.col("register"), year.alias("school_year_start"), F.lit(1).alias("row"), F.lit(False).alias("due")),
        F.struct(next_register.alias("register"), (year + 1).alias("school_year_start"), F.lit(0).alias("row"), F.lit(True).alias("due")),
    )
    known = registers.where(F.col("ele_id").isNotNull()).select("register", "school_year_start", "ele_id", "grade_code")
    students = (
        known.repartition(registers.count() // TASK_ROWS + 1, "ele_id").select("ele_id", F.inline(marks)).where(F.col("register").isNotNull())
        .groupBy("register", "school_year_start", "ele_id").agg(F.sum("row").alias("n"), F.max("due").alias("due"))
    )
    came = F.col("n") > 0
    sums = students.groupBy("register", "school_year_start").agg(
        F.sum("n").alias("rows"), F.count_if(came).alias("students"), F.count_if("due").alias("due"), F.count_if(F.col("due") & came).alias("returned")
    ).where("students > 0")
    verdict = (
        F.when(F.col("rows") > most_rows * F.col("students"), "doubled").when(F.col("due") == 0, "unchecked")
        .when(F.col("returned") < least_returned * F.col("due"), "partial").otherwise("whole")
    )
    return sums.withColumn("verdict", verdict)


def headcount_nowcast(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG, closing_year: int = 2024) -> DataFrame:
    """Per commune and school year: rows loaded by the end of ``closing_year``, and how many are expected in the end.

    Rows are sorted by age, the calendar years between school year and load. How
    much a school year still grew after each age, nationally, is learned from the
    years that are old enough; a younger year grows by the steps it has yet to take.
    """
    first = config.first_history_year
    load_year = F.year(F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")))
    cells = (
        secondary.where(F.col("school_year_start").between(first, config.base_year) & is_secondary_grade("niveau", config))
        .select(resolve_residence("com_id", "pays_res", config).alias("com_id"), "school_year_start", load_year.alias("load_year"))
        .where(F.col("load_year") <= closing_year)
        .groupBy("com_id", "school_year_start", F.greatest(F.lit(0), F.col("load_year") - F.col("school_year_start")).alias("age"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    ages = cells.groupBy("school_year_start", "age").agg(F.sum("n")).collect()  # school years x ages

    def growth(age: int) -> float:
        old = [(a, n) for y, a, n in ages if y + age + 1 <= closing_year]
        before = sum(n for a, n in old if a <= age)
        return sum(n for a, n in old if a <= age + 1) / before if before else 1.0

    factor, factors = 1.0, {first: 1.0}
    for year in range(first + 1, config.base_year + 1):
        factor *= growth(closing_year - year)
        factors[year] = factor
    to_come = F.element_at(F.array(*(F.lit(factors[y]) for y in sorted(factors))), F.col("school_year_start") - first + 1)
    return cells.groupBy("com_id", "school_year_start").agg(F.sum("n").alias("loaded")).withColumn("expected", F.col("loaded") * to_come)
