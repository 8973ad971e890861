"""Headcounts and school careers that can be published without giving a student away.

A published table shows totals beside its parts, so a withheld count may follow
from those around it. Seen as a graph, each commune and each grade is a node and
each count an edge between its commune and its grade; the totals run to two more
nodes. What the shown counts leave open at a node is the sum of its withheld
edges, so a withheld count can be worked out exactly if its edge is a bridge: if
no circle of withheld edges passes through it. Larger counts are withheld until
no small count is a bridge, and each of them only if showing it would make one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import cycle_to_grade, is_panel_cycle_code, is_secondary_grade, resolve_residence

Edge = tuple[object, object]


def grade_counts(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Secondary rows per year, commune and grade, with totals where ``com_id`` or ``grade`` is NULL."""
    year, keys = "school_year_start", ["school_year_start", "com_id", "grade"]
    cells = (
        secondary.where(F.col(year).between(config.first_history_year, config.base_year) & is_secondary_grade("niveau", config))
        .select(year, resolve_residence("com_id", "pays_res", config).alias("com_id"), F.col("niveau").cast("int").alias("grade"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("tot"))
    )
    return cells.groupingSets([keys, keys[:2], [year, "grade"], [year]], *keys).agg(F.sum("tot").alias("tot"))


def bridges(edges: dict[int, Edge]) -> set[int]:
    """The edges that lie on no circle."""
    near = defaultdict(list)
    for i, (a, b) in edges.items():
        near[a].append((b, i))
        near[b].append((a, i))
    met, lowest, found = {}, {}, set()
    for root in near:
        if root in met:
            continue
        met[root] = lowest[root] = len(met)
        path = [(root, None, iter(near[root]))]
        while path:
            node, by, others = path[-1]
            for other, i in others:
                if i == by:
                    continue
                if other not in met:
                    met[other] = lowest[other] = len(met)
                    path.append((other, i, iter(near[other])))
                    break
                lowest[node] = min(lowest[node], met[other])
            else:
                path.pop()
                if path:
                    above = path[-1][0]
                    lowest[above] = min(lowest[above], lowest[node])
                    if lowest[node] > met[above]:
                        found.add(by)
    return found


def forest(order: Iterable[int], edges: dict[int, Edge]) -> set[int]:
    """The edges, taken in ``order``, that join parts not joined before."""
    root, chosen = {}, set()

    def find(node: object) -> object:
        while (above := root.setdefault(node, node)) != node:
            root[node] = root[above]
            node = above
        return node

    for i in order:
        a, b = map(find, edges[i])
        if a != b:
            root[a] = b
            chosen.add(i)
    return chosen


def withheld(counts: list[tuple[object, object, int]], smallest: int) -> set[int]:
    """Places in ``counts`` (commune, grade, count) of one year to withhold.

    Two spanning forests of the smallest counts hold all the circles that are
    needed; from these, counts are shown again, the largest first.
    """
    edges = {i: (("commune", c), ("grade", g)) for i, (c, g, _) in enumerate(counts)}
    small = {i for i, (*_, n) in enumerate(counts) if n < smallest}
    if not small:
        return small
    order = sorted(edges, key=lambda i: (counts[i][2], i))
    first = forest(order, edges)
    second = forest([i for i in order if i not in first], edges)
    hidden = small | first | second
    for i in sorted(hidden - small, key=lambda i: (-counts[i][2], i)):
        if not bridges({j: edges[j] for j in hidden if j != i}) & small:
            hidden.remove(i)
    return hidden


def safe_headcount_release(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG, smallest: int = 5) -> DataFrame:
    """:func:`grade_counts` with ``tot`` NULL where it is below ``smallest`` or would give such a count away.

    Each year is settled in one task, on its table of communes by grades.
    """

    def settle(year: pd.DataFrame) -> pd.DataFrame:
        year = year.sort_values(["com_id", "grade"], na_position="last")
        places = year[["com_id", "grade"]].astype(object).where(year[["com_id", "grade"]].notna(), None)
        hidden = withheld([(c, g, int(n)) for c, g, n in zip(places["com_id"], places["grade"], year["tot"])], smallest)
        year["tot"] = [None if i in hidden else int(n) for i, n in enumerate(year["tot"])]
        return year.astype({"tot": "Int64", "com_id": "Int32", "grade": "Int32"})

    return grade_counts(secondary, config).groupBy("school_year_start").applyInPandas(
        settle, "school_year_start int, com_id int, grade int, tot bigint"
    )


def career_release(primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG, smallest: int = 5) -> DataFrame:
    """How many students share each school career, for groups of at least ``smallest``.

    A career is the highest grade of each history year, NULL for years without
    one. Careers are counted per commune of the student's latest year; students
    left in smaller groups are counted by career alone, with ``com_id`` NULL.
    """
    year = F.col("school_year_start")
    held = year.between(config.first_history_year, config.base_year) & F.col("ele_id").isNotNull()
    rows = primary.where(held & is_panel_cycle_code("cycle_code", config)).select(
        "ele_id", "school_year_start", cycle_to_grade("cycle_code", config).alias("grade"), resolve_residence("ele_com_id", "pays_res", config).alias("com_id")
    ).unionByName(secondary.where(held & is_secondary_grade("niveau", config)).select(
        "ele_id", "school_year_start", F.col("niveau").cast("int").alias("grade"), resolve_residence("com_id", "pays_res", config).alias("com_id")
    ))
    careers = rows.groupBy("ele_id").agg(
        F.array(*(F.max(F.when(year == y, F.col("grade"))) for y in config.history_years)).alias("career"),
        F.max(F.struct("school_year_start", (-F.col("com_id")).alias("c")))["c"].alias("c"),
    )
    groups = careers.groupBy((-F.col("c")).alias("com_id"), "career").agg(F.count(F.lit(1)).alias("students"))
    # rows of small groups fall together under the career alone; large ones keep their commune
    place = F.when(F.col("students") >= smallest, F.col("com_id"))
    return (
        groups.groupBy(place.alias("com_id"), "career").agg(F.sum("students").alias("students"))
        .where(F.col("students") >= smallest).select("com_id", "career", "students")
    )
