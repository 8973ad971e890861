"""Student-level analyses: transitions, progression, entries, exits, gaps and moves.

Most of these follow each known student across years regardless of commune.
They share one plan shape: the student panel is grouped by ``ele_id`` with a
map-side-combined ``collect_set`` of (year, grade), so every student's
history lands in one bounded array (at most years x grades entries), and
each question is answered by array functions on that history followed by a
small aggregate. Student-level rows cross the network once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import is_secondary_grade, resolve_residence


def student_histories(student_panel: DataFrame) -> DataFrame:
    """One row per student: sorted distinct (year, grade) pairs and sorted distinct years."""
    hist = student_panel.groupBy("ele_id").agg(
        F.array_sort(F.collect_set(F.struct("school_year_start", "grade"))).alias("seq")
    )
    return hist.select(
        "ele_id",
        "seq",
        F.array_distinct(F.transform("seq", lambda x: x["school_year_start"])).alias("years"),
    )


def student_rows(histories: DataFrame) -> DataFrame:
    """The student panel, each row carrying the student's span and next-year grades.

    Columns: ele_id, school_year_start, grade, first_year, last_year,
    n_years, next_grades (grades held the next year, empty when absent).
    """
    hist = histories
    rows = hist.select(
        "ele_id",
        "seq",
        F.element_at("years", 1).alias("first_year"),
        F.element_at("years", -1).alias("last_year"),
        F.size("years").alias("n_years"),
        F.explode("seq").alias("row"),
    )
    year = F.col("row")["school_year_start"]
    return rows.select(
        "ele_id",
        year.alias("school_year_start"),
        F.col("row")["grade"].alias("grade"),
        "first_year",
        "last_year",
        "n_years",
        F.transform(F.filter("seq", lambda x: x["school_year_start"] == year + 1), lambda x: x["grade"]).alias(
            "next_grades"
        ),
    )


def student_gap_years(histories: DataFrame) -> DataFrame:
    """Students with at least one missing year strictly between their first and last year."""
    first, last = F.element_at("years", 1), F.element_at("years", -1)
    missing = last - first + 1 - F.size("years")
    return histories.where(missing >= 1).select(
        "ele_id", first.alias("first_year"), last.alias("last_year"), missing.cast("int").alias("missing_years")
    )


def grade_transition_matrix(rows: DataFrame) -> DataFrame:
    """Students per (year, grade in that year, grade in the next year)."""
    return (
        rows.select("ele_id", "school_year_start", F.col("grade").alias("from_grade"),
                    F.explode("next_grades").alias("to_grade"))
        .groupBy("school_year_start", "from_grade", "to_grade")
        .agg(F.count(F.lit(1)).alias("students"))
    )


def progression_rates(rows: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (year, grade) before the base year: students promoted, repeating or absent next year."""
    nxt = F.col("next_grades")
    out = (
        rows.where(F.col("school_year_start") < config.base_year)
        .groupBy("school_year_start", "grade")
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.count_if(F.array_contains(nxt, F.col("grade") + 1)).alias("promoted"),
            F.count_if(F.array_contains(nxt, F.col("grade"))).alias("repeated"),
            F.count_if(F.size(nxt) == 0).alias("absent"),
        )
    )
    return out.withColumn("promotion_rate", F.col("promoted") / F.col("students"))


def repeat_rate_by_grade(rows: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (year, grade): of the students at that grade the year before who are present, the share repeating."""
    present = rows.where((F.size("next_grades") > 0) & (F.col("school_year_start") < config.base_year))
    out = present.groupBy((F.col("school_year_start") + 1).alias("school_year_start"), "grade").agg(
        F.count(F.lit(1)).alias("base"),
        F.count_if(F.array_contains("next_grades", F.col("grade"))).alias("repeaters"),
    )
    return out.withColumn("rate", F.col("repeaters") / F.col("base"))


def system_exits(rows: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Students last seen anywhere in the system in a year before the base year, per year and grade."""
    return (
        rows.where((F.col("school_year_start") == F.col("last_year")) & (F.col("school_year_start") < config.base_year))
        .groupBy("school_year_start", "grade")
        .agg(F.count(F.lit(1)).alias("exits"))
    )


def system_entries(rows: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Students first seen anywhere in the system after the first panel year, per year and grade."""
    return (
        rows.where(
            (F.col("school_year_start") == F.col("first_year"))
            & (F.col("school_year_start") > config.first_panel_year)
        )
        .groupBy("school_year_start", "grade")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


def same_year_grade_conflicts(panel_rows: DataFrame) -> DataFrame:
    """Known students holding two or more grades in one commune and year, with the grades."""
    return (
        panel_rows.where(F.col("ele_id").isNotNull())
        .groupBy("school_year_start", "com_id", "ele_id")
        .agg(F.array_sort(F.collect_set("grade")).alias("grades"))
        .where(F.size("grades") >= 2)
    )


def commune_moves(panel_rows: DataFrame) -> DataFrame:
    """Students per (year, commune that year, a different commune the next year)."""
    hist = (
        panel_rows.where(F.col("ele_id").isNotNull())
        .groupBy("ele_id")
        .agg(F.collect_set(F.struct("school_year_start", "com_id")).alias("seq"))
    )
    here = hist.select("ele_id", "seq", F.explode("seq").alias("here"))
    y, c = F.col("here")["school_year_start"], F.col("here")["com_id"]
    dest = F.filter("seq", lambda x: (x["school_year_start"] == y + 1) & (x["com_id"] != c))
    return (
        here.select(
            y.alias("school_year_start"),
            c.alias("from_com_id"),
            F.explode(F.transform(dest, lambda x: x["com_id"])).alias("to_com_id"),
        )
        .groupBy("school_year_start", "from_com_id", "to_com_id")
        .agg(F.count(F.lit(1)).alias("students"))
    )


def national_grade_headcount(panel: DataFrame) -> DataFrame:
    """Panel rows per (year, grade) and per year (grade NULL)."""
    return (
        panel.rollup("school_year_start", "grade")
        .agg(F.count(F.lit(1)).alias("tot"))
        .where(F.col("school_year_start").isNotNull())
    )


def commune_grade_cube(panel: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Base-year panel rows per (commune, grade), per commune, per grade and overall."""
    return (
        panel.where(F.col("school_year_start") == config.base_year)
        .cube("com_id", "grade")
        .agg(F.count(F.lit(1)).alias("tot"))
    )


def cohort_survival(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG, entry_grade: int = 7) -> DataFrame:
    """How many of the first panel year's entry-grade cohort hold a secondary row in each panel year."""
    first = config.first_panel_year
    year = F.col("school_year_start")
    enters = (year == first) & (F.col("niveau") == entry_grade)
    students = (
        secondary.where(F.col("ele_id").isNotNull() & year.between(first, config.base_year))
        .groupBy("ele_id")
        .agg(F.max(enters).alias("cohort"), F.collect_set(F.when(is_secondary_grade("niveau", config), year)).alias("years"))
    )
    counts = (
        students.where("cohort").select(F.explode("years").alias("school_year_start"))
        .groupBy("school_year_start").agg(F.count(F.lit(1)).alias("students"))
    )
    # ``counts`` has one row per panel year, so this unpartitioned window sees only those few rows.
    size = F.max(F.when(F.col("school_year_start") == first, F.col("students"))).over(Window.partitionBy())
    return counts.select("school_year_start", "students", (F.col("students") / size).alias("share"))


def primary_secondary_transition(
    primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Per (year, commune): last-year primary students, and how many start secondary the next year.

    A student in two communes counts in each; the next-year secondary row may
    be in any commune.
    """
    last_codes = sorted(c for c, g in config.cycle_code_grades.items() if g == max(config.cycle_code_grades.values()))
    first_secondary = config.secondary_grades[0]
    grade6 = (
        primary.where(
            F.col("school_year_start").between(config.first_panel_year, config.base_year - 1)
            & F.col("cycle_code").isin(*last_codes)
            & F.col("ele_id").isNotNull()
        )
        .select(
            "school_year_start",
            resolve_residence("ele_com_id", "pays_res", config).alias("com_id"),
            "ele_id",
        )
        .distinct()
    )
    started = (
        secondary.where(
            (F.col("niveau") == first_secondary)
            & F.col("ele_id").isNotNull()
            & F.col("school_year_start").between(config.first_panel_year + 1, config.base_year)
        )
        .select((F.col("school_year_start") - 1).alias("school_year_start"), "ele_id", F.lit(True).alias("continued"))
        .distinct()
    )
    return (
        grade6.join(started, ["school_year_start", "ele_id"], "left")
        .groupBy("school_year_start", "com_id")
        .agg(F.count(F.lit(1)).alias("grade6"), F.count_if(F.col("continued")).alias("continued"))
    )
