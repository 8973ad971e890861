"""What each commune's forecast is made of.

The projection is a sum of stock and mean flows, so running it with all terms
but one set to zero gives the share of that one, and the shares add up:

* ``moving_up``: students of the base year who have moved up without repeating
* ``repeaters``: students kept in the grade they were in
* ``arrivals`` and ``departures``: those who came to or left the commune since
  the base year, departures as a negative number

The parts are whole numbers that add up to the published forecast: each is
rounded down, and the students still missing go to the parts that lost most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import round_half_away
from .projection import horizon_columns, ladder_terms

#: The terms (stock, repeaters, arrivals, departures) with which the projection gives each part alone.
PARTS = {
    "moving_up": ("moved", "none", "none", "none"),
    "repeaters": ("R", "R", "none", "none"),
    "arrivals": ("none", "none", "I", "none"),
    "departures": ("none", "none", "none", "E"),
}


def forecast_drivers(ladder: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per commune and forecast year: ``forecast`` and the parts that add up to it."""
    w = Window.partitionBy("com_id").orderBy("grade")
    terms = ladder_terms(ladder, config).withColumns({"moved": F.col("T") - F.col("R"), "none": F.lit(0).cast("long")})
    shares = terms.select(
        "com_id",
        (F.col("grade") + 1).alias("grade"),
        *[c for part, given in PARTS.items() for c in horizon_columns(w, *given, config, prefix=part)],
    )
    names = [f"{part}{h}" for part in PARTS for h in range(1, config.horizon + 1)]
    totals = shares.where(F.col("grade").between(*config.report_grades)).groupBy("com_id").agg(*[F.sum(n).alias(n) for n in names])
    years = F.array(*[
        F.struct(F.lit(year).alias("school_year_start"), *[F.col(f"{part}{h}").alias(part) for part in PARTS])
        for h, year in enumerate(config.forecast_years, start=1)
    ])
    scaled = totals.select("com_id", F.inline(years))
    forecast = round_half_away(sum(F.col(part) for part in PARTS), config.scale)
    lost = {part: F.pmod(F.col(part), F.lit(config.scale)) for part in PARTS}
    down = {part: F.expr(f"({part} - pmod({part}, {config.scale})) div {config.scale}") for part in PARTS}
    # Most lost first; equal losses in the order of the parts.
    order = F.array_sort(F.array(*[F.struct((-lost[part]).alias("lost"), F.lit(i).alias("part")) for i, part in enumerate(PARTS)]))
    ranked = scaled.withColumns({"forecast": forecast, "_missing": forecast - sum(down.values()), "_order": F.transform(order, lambda x: x["part"])})
    return ranked.select(
        "com_id",
        "school_year_start",
        "forecast",
        *[
            (down[part] + (F.array_position("_order", i) <= F.col("_missing")).cast("long")).alias(part)
            for i, part in enumerate(PARTS)
        ],
    )
