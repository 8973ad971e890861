"""Mix sources to target weights by pivotal dependent rounding.

Each document of a source should be taken target / source size times, which is
seldom a whole number. The whole part is taken as it is. The fractions left
over are rounded in pairs: one document hands probability to the other until
one of the two is at 0 or 1, in proportion to their sizes, so the expected
number of copies of each document and the words of the source both stay as they
were. Every group of documents leaves one unsettled document at most; those go
up a tree of groups until one is left per source, whose rounding is the only
error: less than one document.

Defined results: a null text has size 0; a null source is a source of its own;
rows equal in id, source and text are taken alike; an empty table gives an
empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import WORD, packed, row_key, unpacked, whole_text
from cohortflow.sources.storage import reliable


def source_targets(sizes: DataFrame, weights: tuple[int, ...], total_share: float, max_copies: float) -> DataFrame:
    """Add ``target`` and ``_number`` to one row per ``source`` with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn and share
    ``total_share`` of all sizes. A target stops at ``max_copies`` times its
    source; the excess goes to the others by weight. Sorted by the level at
    which each source is full, running sums give the level all others reach.
    """
    numbered = sizes.withColumn("__number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    turn = F.array(*map(F.lit, weights))[(F.col("__number") % len(weights)).cast("int")]
    full = Window.orderBy("__full", "__number")
    behind, everyone = full.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = total_share * F.sum("source_size").over(everyone) - F.coalesce(F.sum("__cap").over(behind), F.lit(0.0))
    level = left / (F.sum("__weight").over(everyone) - F.coalesce(F.sum("__weight").over(behind), F.lit(0)))
    return (
        numbered.withColumn("__weight", turn).withColumn("__cap", max_copies * F.col("source_size"))
        .withColumn("__full", F.col("__cap") / F.col("__weight"))
        .withColumn("__level", level)
        # the first source not filled at its level sets the level of all after it
        .withColumn("__first", F.when(F.col("__level") <= F.col("__full"), F.struct("__full", "__number", "__level")))
        .withColumn("__reached", F.coalesce(F.min("__first").over(everyone)["__level"], F.max("__full").over(everyone)))
        .withColumn("target", F.least("__cap", F.col("__reached") * F.col("__weight")))
        .select("source", "source_size", "target", "__number")
    )


def pivot(share: list[float], size: list[int], coins: list[float]) -> int | None:
    """Round ``share`` (0 to 1) in place, keeping the sum of share x size; return the one left unsettled, if any."""
    a = None
    for b in range(len(share)):
        if not size[b]:
            share[b] = float(coins[b] < share[b])
        if share[b] in (0.0, 1.0):
            continue
        if a is None:
            a = b
            continue
        up = min(size[a] * (1 - share[a]), size[b] * share[b])
        down = min(size[a] * share[a], size[b] * (1 - share[b]))
        moved = up if coins[b] * (up + down) < down else -down
        share[a], share[b] = share[a] + moved / size[a], share[b] - moved / size[b]
        for i in (a, b):
            if share[i] < 1e-9 or share[i] > 1 - 1e-9:
                share[i] = float(round(share[i]))
        a = next((i for i in (a, b) if share[i] not in (0.0, 1.0)), None)
    return a


def settle(items: DataFrame, seed: int, last: bool) -> DataFrame:
    """Pivot each group (``__number``, ``__group``); with ``last``, toss a coin for the one left."""

    def one(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["__k1", "__k2"], ignore_index=True)
        rng = np.random.default_rng([seed, int(last), *map(int, key)])
        share = rows["__share"].tolist()
        left = pivot(share, rows["__size"].tolist(), rng.random(len(rows)).tolist())
        if last and left is not None:
            share[left] = float(rng.random() < share[left])
        return rows.assign(__share=share)

    return items.groupBy("__number", "__group").applyInPandas(one, items.schema)


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (3, 1, 2),
    total_share: float = 1.5,
    max_copies: float = 2.0,
    seed: int = 23,
    group_rows: int = 2_000,
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``copies``, how often the mix takes the document."""
    sized = docs.withColumns({"size": F.regexp_count(whole_text(), F.lit(WORD)).cast("long")})
    keys = row_key("doc_id", "source", "text")
    items = reliable(
        sized.select(*keys, "source", "size").groupBy("__k1", "__k2", "source").agg(F.sum("size").alias("__size"))
    )
    sources = items.groupBy("source").agg(F.sum("__size").alias("source_size"), F.count("*").alias("__rows"))
    rows_of = sources.select(F.col("source").alias("__source"), "__rows")
    targets = source_targets(sources.drop("__rows"), weights, total_share, max_copies).join(
        rows_of, F.col("source").eqNullSafe(F.col("__source"))
    )
    targets = reliable(targets.select("__source", "source_size", "target", "__number", "__rows"))
    if targets.count() <= 100_000:
        targets = F.broadcast(targets)
    most = targets.agg(F.max("__rows")).first()[0] or 0

    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    groups = F.greatest(F.lit(1), F.ceil(F.col("__rows") / group_rows))
    spread = (
        items.join(targets, F.col("source").eqNullSafe(F.col("__source")))
        .withColumn("__whole", F.floor(rate + 1e-12).cast("int"))
        .withColumn("__share", F.greatest(rate - F.col("__whole"), F.lit(0.0)))
        .withColumn("__group", F.pmod("__k1", groups))
        .select("__k1", "__k2", "__number", "__group", "__size", "__share", "__whole", "source_size", "target")
    )
    decided, open_rows, level = [], spread, math.ceil(most / group_rows)
    whole = F.col("__share").isin(0.0, 1.0)
    while level > 1:
        settled = reliable(settle(open_rows, seed, last=False))
        decided.append(settled.where(whole))
        open_rows = settled.where(~whole).withColumn("__group", F.expr(f"__group div {group_rows}"))
        level = math.ceil(level / group_rows)
    decided.append(settle(open_rows, seed, last=True))
    copies = decided[0]
    for more in decided[1:]:
        copies = copies.unionByName(more)
    copies = copies.select("__k1", "__k2", "source_size", "target", (F.col("__whole") + F.col("__share").cast("int")).alias("copies"))
    return (
        sized.drop("source_size", "target", "copies").withColumns({"__k1": keys[0], "__k2": keys[1]})
        .join(copies, ["__k1", "__k2"]).drop("__k1", "__k2")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, with the columns of ``docs``."""
    taken = mix_sources(packed(docs, "doc_id", "source", "text"), **options)
    return unpacked(taken.withColumn("__copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))), docs.columns)
