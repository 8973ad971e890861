"""Markov projection of headcount over (commune, grade) states.

Each panel row is a student in a state (commune, grade) in a year. Between
two consecutive panel years a known student's row moves to the rows that
student holds the next year, its weight of one split evenly over them, or
leaves the system when there are none. Summed over the panel's transition
years and divided by the rows that could move, this gives the probability of
moving from each state to each state. Rows of students not seen the year
before are entries; their yearly mean per state is added every year.

The projection starts from the base-year stock (every panel row, unknown
students included) and applies the transition probabilities once per
forecast year:

    stock[y+1](s') = sum over s of stock[y](s) * P(s -> s') + entries(s')

Student rows cross the network once (grouped by student, every history
bounded by years x communes x grades); all later tables have at most
states x states rows, and each step is a join of two such tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..sources.storage import reliable

STATE = ["com_id", "grade"]


def student_moves(panel: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per known student's panel row before the base year, with the rows held the year after.

    Columns: school_year_start, com_id, grade, next (array of (com_id, grade)).
    """
    known = panel.where(F.col("ele_id").isNotNull())
    hist = known.groupBy("ele_id").agg(F.collect_set(F.struct("school_year_start", "com_id", "grade")).alias("seq"))
    rows = hist.select("seq", F.explode("seq").alias("row"))
    year = F.col("row")["school_year_start"]
    nxt = F.transform(
        F.filter("seq", lambda x: x["school_year_start"] == year + 1),
        lambda x: F.struct(x["com_id"].alias("com_id"), x["grade"].alias("grade")),
    )
    prev_count = F.size(F.filter("seq", lambda x: x["school_year_start"] == year - 1))
    return rows.select(
        year.alias("school_year_start"),
        F.col("row")["com_id"].alias("com_id"),
        F.col("row")["grade"].alias("grade"),
        nxt.alias("next"),
        (prev_count == 0).alias("entered"),
    )


def _record(to_com_id, to_grade, w, n, e) -> F.Column:
    return F.struct(
        to_com_id.cast("int").alias("to_com_id"),
        to_grade.cast("int").alias("to_grade"),
        w.cast("double").alias("w"),
        n.cast("long").alias("n"),
        e.cast("long").alias("e"),
    )


def state_counts(moves: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Everything the projection needs from the students, in one small table.

    Rows keyed (com_id, grade, to_com_id, to_grade): ``w`` is the weight that
    moved from the state to the target state over the transition years; rows
    with NULL targets carry ``n``, the rows that could move, and ``e``, the
    entries into the state. Each move row emits its records as one array,
    exploded into a single aggregate, so the moves are read once.
    """
    t = F.col("school_year_start")
    none = F.lit(None)
    # The panel ends at the base year, so rows of the base year have no next rows.
    flows = F.transform(
        "next", lambda x: _record(x["com_id"], x["grade"], F.lit(1.0) / F.size("next"), F.lit(0), F.lit(0))
    )
    marks = F.filter(
        F.array(
            F.when(t < config.base_year, _record(none, none, F.lit(0.0), F.lit(1), F.lit(0))),
            F.when(F.col("entered") & (t > config.first_panel_year), _record(none, none, F.lit(0.0), F.lit(0), F.lit(1))),
        ),
        lambda x: x.isNotNull(),
    )
    records = moves.select(*STATE, F.explode(F.concat(flows, marks)).alias("r"))
    return records.groupBy(*STATE, F.col("r")["to_com_id"].alias("to_com_id"), F.col("r")["to_grade"].alias("to_grade")).agg(
        F.sum(F.col("r")["w"]).alias("w"), F.sum(F.col("r")["n"]).alias("n"), F.sum(F.col("r")["e"]).alias("e")
    )


def transition_probabilities(counts: DataFrame) -> DataFrame:
    """P(state -> state') from ``state_counts``; leaving has no row.

    Columns: com_id, grade, to_com_id, to_grade, p.
    """
    totals = counts.where(F.col("to_com_id").isNull() & (F.col("n") > 0)).select(*STATE, "n")
    flows = counts.where(F.col("to_com_id").isNotNull()).select(*STATE, "to_com_id", "to_grade", "w")
    return flows.join(totals, STATE).select(*STATE, "to_com_id", "to_grade", (F.col("w") / F.col("n")).alias("p"))


def mean_entries(counts: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Mean yearly rows of students absent the year before, per state, over the panel's later years."""
    years = config.base_year - config.first_panel_year
    return counts.where(F.col("to_com_id").isNull() & (F.col("e") > 0)).select(
        *STATE, (F.col("e") / F.lit(float(years))).alias("entries")
    )


def markov_projection(
    panel: DataFrame, config: FlowConfig = DEFAULT_CONFIG, checkpoint: bool = True
) -> DataFrame:
    """Projected headcount per (commune, grade) for every forecast year.

    ``panel`` holds the panel rows (school_year_start, com_id, ele_id,
    grade), repeats allowed: the student grouping and the base-year count
    both ignore repeats, so no separate de-duplication shuffle is needed. Columns: com_id, grade, school_year_start,
    headcount (double). The state counts (at most states x states rows) are
    checkpointed to the shared checkpoint folder, so the student shuffle runs
    once, and so is each year's stock, so every step plans and runs as a join
    of two small tables instead of repeating the steps before it.
    """
    counts = state_counts(student_moves(panel, config), config)
    if checkpoint:
        counts = reliable(counts)
    probs = transition_probabilities(counts)
    entries = mean_entries(counts, config)
    # Distinct panel rows per state: distinct known students, and one row for
    # the unknown students of a state if there are any.
    unknown = F.max(F.col("ele_id").isNull().cast("int"))
    stock = (
        panel.where(F.col("school_year_start") == config.base_year)
        .groupBy(*STATE)
        .agg((F.count_distinct("ele_id") + unknown).cast("double").alias("headcount"))
    )
    steps = []
    for year in config.forecast_years:
        moved = (
            stock.join(probs, STATE)
            .groupBy(F.col("to_com_id").alias("com_id"), F.col("to_grade").alias("grade"))
            .agg(F.sum(F.col("headcount") * F.col("p")).alias("moved"))
        )
        stock = (
            moved.join(entries, STATE, "full_outer")
            .select(
                *STATE,
                (F.coalesce(F.col("moved"), F.lit(0.0)) + F.coalesce(F.col("entries"), F.lit(0.0))).alias(
                    "headcount"
                ),
            )
        )
        if checkpoint:
            stock = reliable(stock)
        steps.append(stock.select(*STATE, F.lit(year).alias("school_year_start"), "headcount"))
    out = steps[0]
    for step in steps[1:]:
        out = out.unionByName(step)
    return out
