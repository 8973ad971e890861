"""Exact arithmetic for mean flows.

Means of yearly counts have small denominators, and their sums hit exact
half-way values often, so they are carried as integers scaled by a common
denominator and divided only when exposed or rounded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def scaled_mean(total: Column, years: Column, scale: int) -> Column:
    """``total / years`` times ``scale``, as an exact long; NULL when ``years`` is 0.

    ``scale`` must be a multiple of every possible ``years``.
    """
    return F.when(years > 0, total.cast("long") * F.call_function("div", F.lit(scale), years.cast("long")))


def unscale(scaled: Column, scale: int) -> Column:
    """Expose a scaled integer as a double."""
    return scaled.cast("double") / F.lit(float(scale))


def round_half_away(scaled: Column, scale: int) -> Column:
    """Round ``scaled / scale`` to a whole number, ties away from zero, exactly."""
    s = scaled.cast("long")
    magnitude = F.call_function("div", F.abs(s) * 2 + scale, F.lit(2 * scale))
    return (F.signum(s).cast("long") * magnitude).cast("long")
