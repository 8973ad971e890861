"""Why the number of secondary students of each commune changes from year to year.

A student is in the balance of a commune and year when seen there in that year
or the one before, and counts there once, under one cause, so the parts add up
to the change by construction. The causes are read from each student's history,
a bounded array, so student rows cross the network once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import is_panel_cycle_code, is_secondary_grade, resolve_residence

#: What brings a student into a commune's secondary schools, and what takes one out.
ARRIVALS = ("moved_in", "from_primary", "entered")
DEPARTURES = ("moved_out", "finished", "gone")


def headcount_balance(primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per commune and panel year after the first: opening and closing students, arrivals and departures by cause.

    A newcomer was in another commune's secondary school the year before, else in
    primary school, else nowhere; a leaver is in another commune now, else was in
    the final grade, else is gone.
    """
    seen = F.col("ele_id").isNotNull() & F.col("school_year_start").between(config.first_panel_year, config.base_year)
    pupils = primary.where(seen & is_panel_cycle_code("cycle_code", config)).select(
        "ele_id", "school_year_start", F.lit(None).cast("int").alias("com_id"), F.lit(False).alias("final")
    )
    students = secondary.where(seen & is_secondary_grade("niveau", config)).select(
        "ele_id", "school_year_start", resolve_residence("com_id", "pays_res", config).alias("com_id"), (F.col("niveau") == config.final_grade).alias("final")
    )
    year, com = F.col("school_year_start"), F.col("com_id")
    histories = pupils.unionByName(students).groupBy("ele_id").agg(
        F.collect_set(F.when(com.isNotNull(), F.struct("school_year_start", "com_id"))).alias("places"),
        F.collect_set(F.when(com.isNull(), year)).alias("primary_years"),
        F.collect_set(F.when(F.col("final"), year)).alias("final_years"),
    )

    def communes(y: int) -> Column:
        return F.transform(F.filter("places", lambda p: p["school_year_start"] == y), lambda p: p["com_id"])

    def causes(y: int) -> Column:
        before, now = communes(y - 1), communes(y)
        new = F.when(F.size(before) > 0, "moved_in").when(F.array_contains("primary_years", y - 1), "from_primary").otherwise("entered")
        old = F.when(F.size(now) > 0, "moved_out").when(F.array_contains("final_years", y - 1), "finished").otherwise("gone")
        return F.transform(F.array_union(before, now), lambda c: F.struct(
            c.alias("com_id"), F.lit(y).alias("school_year_start"),
            F.when(~F.array_contains(before, c), new).when(~F.array_contains(now, c), old).otherwise("stayed").alias("cause"),
        ))

    rows = histories.select(F.inline(F.concat(*(causes(y) for y in config.panel_years[1:]))))

    def count(*names: str) -> Column:
        return F.count_if(F.col("cause").isin(*names))

    return rows.groupBy("com_id", "school_year_start").agg(
        count("stayed", *DEPARTURES).alias("opening"), *(count(c).alias(c) for c in (*ARRIVALS, *DEPARTURES)), count("stayed", *ARRIVALS).alias("closing")
    )
