"""Make commune forecasts by grade agree with the national forecast.

The forecast of a commune is less certain than that of the nation. Iterative
proportional fitting scales the commune's grades in turn until each grade adds
up to the national figure and each commune keeps its share of all students. It
changes the pattern of the forecast as little as that allows, and a cell that is
empty stays empty.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fit(cells: np.ndarray, rows: np.ndarray, columns: np.ndarray, tolerance: float = 1e-10, rounds: int = 10_000) -> np.ndarray:
    """``cells`` scaled by row and by column until they add up to ``rows`` and ``columns`` (to the latter exactly)."""
    cells = cells.astype(float)
    for _ in range(rounds):
        across = cells.sum(axis=1)
        cells *= np.divide(rows, across, out=np.zeros_like(across), where=across > 0)[:, None]
        down = cells.sum(axis=0)
        cells *= np.divide(columns, down, out=np.zeros_like(down), where=down > 0)
        if np.abs(cells.sum(axis=1) - rows).max(initial=0) <= tolerance * max(1.0, columns.sum()):
            break
    return cells


def reconciled_forecast(communes: DataFrame, national: DataFrame) -> DataFrame:
    """``communes`` (com_id, school_year_start, grade, students) with ``reconciled``, which adds up to ``national`` (school_year_start, grade, total).

    Forecasts below zero count as empty. A grade that no commune has cannot be
    dealt out and is left out of the totals. Each year is one task: a table of
    communes by grades.
    """

    def settle(year: pd.DataFrame) -> pd.DataFrame:
        start = year.assign(students=year["students"].clip(lower=0)).pivot(index="com_id", columns="grade", values="students").fillna(0.0)
        totals = year.groupby("grade")["total"].first().reindex(start.columns).fillna(0.0).clip(lower=0).to_numpy()
        cells = start.to_numpy()
        totals = np.where(cells.sum(axis=0) > 0, totals, 0.0)
        share = cells.sum(axis=1) / max(cells.sum(), 1e-300)
        settled = pd.DataFrame(fit(cells, share * totals.sum(), totals), index=start.index, columns=start.columns)
        place = (start.index.get_indexer(year["com_id"]), start.columns.get_indexer(year["grade"]))
        return year.assign(reconciled=settled.to_numpy()[place])[["com_id", "school_year_start", "grade", "students", "reconciled"]]

    rows = communes.join(national, ["school_year_start", "grade"], "left").select(
        "com_id", "school_year_start", "grade", F.col("students").cast("double").alias("students"), F.col("total").cast("double").alias("total")
    )
    return rows.groupBy("school_year_start").applyInPandas(
        settle, "com_id int, school_year_start int, grade int, students double, reconciled double"
    )
