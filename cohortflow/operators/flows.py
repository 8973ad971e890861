"""Repeaters, arrivals and departures per commune, grade and year, and their means.

Events are read from each student's sequence in a commune: the distinct
(year, grade) pairs of that student there, sorted by year then grade. A NULL
student id forms one sequence per commune.

* A row *repeats* when its grade equals the grade of the previous row in
  the sequence, even across a missing year.
* A row is an *arrival* when its year is the first of the sequence, the year
  is after the first panel year and the grade is above the entry grade.
* A row is a *departure* when its year is the last of the sequence, the year
  is before the base year and the grade is below the final grade.

Arrivals and departures need a known student id. They are first and last
sight in a commune, so they include moves between communes, entries into and
exits from the school system.

Plan: the sequences come from one ``groupBy(com_id, ele_id)`` whose
``collect_set`` is combined map-side, so repeated rows collapse before the
shuffle and each group holds at most years x grades entries however many
copies or rows a student or commune has. Everything after that works on
small aggregated tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import scaled_mean, unscale

CELL_KEYS = ["com_id", "grade", "school_year_start"]


def student_sequences(rows: DataFrame) -> DataFrame:
    """One row per (com_id, ele_id) with its sorted distinct (year, grade) pairs.

    ``rows`` are panel rows, repeats allowed.
    """
    return rows.groupBy("com_id", "ele_id").agg(
        F.array_sort(F.collect_set(F.struct("school_year_start", "grade"))).alias("seq")
    )


def panel_events(rows: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """The de-duplicated panel with event flags, one row per (year, commune, student, grade).

    Columns: com_id, ele_id, school_year_start, grade, first_year, last_year,
    is_repeat, is_arrival, is_departure.
    """
    return sequence_events(student_sequences(rows), config)


def sequence_events(sequences: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """:func:`panel_events` from sequences that are at hand."""
    seq = F.col("seq")
    marked = F.transform(
        seq,
        lambda x, i: F.struct(
            x["school_year_start"].alias("school_year_start"),
            x["grade"].alias("grade"),
            F.when(i > 0, x["grade"] == seq[i - 1]["grade"]).otherwise(F.lit(False)).alias("is_repeat"),
        ),
    )
    events = sequences.select(
        "com_id",
        "ele_id",
        seq[0]["school_year_start"].alias("first_year"),
        F.element_at(seq, -1)["school_year_start"].alias("last_year"),
        F.inline(marked),
    )
    known = F.col("ele_id").isNotNull()
    year = F.col("school_year_start")
    grade = F.col("grade")
    return events.select(
        "com_id",
        "ele_id",
        "school_year_start",
        "grade",
        "first_year",
        "last_year",
        "is_repeat",
        (known & (year == F.col("first_year")) & (year > config.first_panel_year) & (grade > config.entry_grade)).alias(
            "is_arrival"
        ),
        (known & (year == F.col("last_year")) & (year < config.base_year) & (grade < config.final_grade)).alias(
            "is_departure"
        ),
    )


def event_cells(events: DataFrame) -> DataFrame:
    """Counts per (com_id, grade, year): panel rows, repeaters, arrivals and departures."""
    return events.groupBy(*CELL_KEYS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("is_repeat").alias("repeaters"),
        F.count_if("is_arrival").alias("arrivals"),
        F.count_if("is_departure").alias("departures"),
    )


def repeater_counts(cells: DataFrame) -> DataFrame:
    """Repeaters per (com_id, grade, year of the later row); only cells with repeaters."""
    return cells.where(F.col("repeaters") > 0).select(
        "com_id", "grade", "school_year_start", F.col("repeaters").alias("number_repeating")
    )


def inflow_counts(cells: DataFrame) -> DataFrame:
    """Arrivals per (com_id, year, grade); only cells with arrivals."""
    return cells.where(F.col("arrivals") > 0).select(
        "com_id", "school_year_start", "grade", F.col("arrivals").alias("number_immigrant")
    )


def outflow_counts(cells: DataFrame) -> DataFrame:
    """Departures per (com_id, year, grade), dated to the last year present; only cells with departures."""
    return cells.where(F.col("departures") > 0).select(
        "com_id", "school_year_start", "grade", F.col("departures").alias("number_emigrant")
    )


def presence_spans(rows: DataFrame) -> DataFrame:
    """First and last year of each student in each commune; NULL ids form one group per commune."""
    return rows.groupBy("com_id", "ele_id").agg(
        F.min("school_year_start").alias("first_year"),
        F.max("school_year_start").alias("last_year"),
    )


def mean_of_counts(counts: DataFrame, count_col: str, mean_col: str) -> DataFrame:
    """Mean yearly count per (com_id, grade) over the years that have a row.

    Years without an event have no row and do not count: 3, none, none
    average to 3.
    """
    return counts.groupBy("com_id", "grade").agg(F.avg(count_col).alias(mean_col))


def flow_cells(cells: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per (com_id, grade): base-year stock and the three mean flows as exact scaled integers.

    ``stock`` is the panel headcount of the base year (NULL when none);
    ``rep``, ``arr`` and ``dep`` are the means times ``config.scale``, NULL
    when the flow never occurs.
    """
    L = config.scale
    base = F.col("school_year_start") == config.base_year
    agg = cells.groupBy("com_id", "grade").agg(
        F.sum(F.when(base, F.col("rows"))).alias("stock"),
        F.sum("repeaters").alias("rep_total"),
        F.count_if(F.col("repeaters") > 0).alias("rep_years"),
        F.sum("arrivals").alias("arr_total"),
        F.count_if(F.col("arrivals") > 0).alias("arr_years"),
        F.sum("departures").alias("dep_total"),
        F.count_if(F.col("departures") > 0).alias("dep_years"),
    )
    return agg.select(
        "com_id",
        "grade",
        F.col("stock").cast("long").alias("stock"),
        scaled_mean(F.col("rep_total"), F.col("rep_years"), L).alias("rep"),
        scaled_mean(F.col("arr_total"), F.col("arr_years"), L).alias("arr"),
        scaled_mean(F.col("dep_total"), F.col("dep_years"), L).alias("dep"),
    )


def has_flow() -> F.Column:
    return F.col("rep").isNotNull() | F.col("arr").isNotNull() | F.col("dep").isNotNull()


def flow_table(flows: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """The three mean flows aligned per (com_id, grade); a cell exists if any flow does."""
    L = config.scale
    return flows.where(has_flow()).select(
        "com_id",
        "grade",
        unscale(F.col("rep"), L).alias("avg_repeating"),
        unscale(F.col("arr"), L).alias("avg_immigrant"),
        unscale(F.col("dep"), L).alias("avg_emigrant"),
    )


def flow_table_by_joins(mean_rep: DataFrame, mean_arr: DataFrame, mean_dep: DataFrame) -> DataFrame:
    """The same alignment built from the three separate means with full outer joins."""
    keys = ["com_id", "grade"]
    return mean_rep.join(mean_arr, keys, "full").join(mean_dep, keys, "full").select(
        "com_id", "grade", "avg_repeating", "avg_immigrant", "avg_emigrant"
    )
