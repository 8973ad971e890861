"""Secondary headcount history per commune and year, and analyses of it.

History counts raw register rows: repeated rows and NULL student ids count,
nothing is de-duplicated. It is never derived from the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import bucket_label, is_secondary_grade, resolve_residence, residence_bucket


def history_rows(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Secondary rows of the history years and report grades, with resolved commune."""
    return secondary.where(
        F.col("school_year_start").between(config.first_history_year, config.base_year)
        & F.col("niveau").between(*config.report_grades)
    ).select(
        resolve_residence("com_id", "pays_res", config).alias("com_id"),
        "school_year_start",
    )


def headcount_history(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw secondary rows per (com_id, year)."""
    return (
        history_rows(secondary, config)
        .groupBy("com_id", "school_year_start")
        .agg(F.count(F.lit(1)).alias("tot"))
    )


def history_pivot(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per commune, one BIGINT column per history year; NULL when the year has no row.

    A single conditional aggregation over the raw rows: the pivot costs one
    map-side-combined shuffle.
    """
    year = F.col("school_year_start")
    return (
        history_rows(secondary, config)
        .groupBy("com_id")
        .agg(*[F.sum(F.when(year == y, F.lit(1).cast("long"))).alias(str(y)) for y in config.history_years])
    )


def headcount_yoy_change(history: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each commune's headcount beside that of the year before, for the years after the first."""
    years = Window.partitionBy("com_id").orderBy("school_year_start")
    follows = F.lag("school_year_start").over(years) == F.col("school_year_start") - 1
    return (
        history.withColumn("prev_tot", F.when(follows, F.lag("tot").over(years)))
        .where(F.col("school_year_start") > config.first_history_year)
        .select("com_id", "school_year_start", "tot", "prev_tot", (F.col("tot") - F.col("prev_tot")).alias("change"))
    )


def top_growth_communes(history: DataFrame, config: FlowConfig = DEFAULT_CONFIG, top: int = 10) -> DataFrame:
    """The ``top`` communes with the largest headcount growth into the base year.

    Ties go to the smaller commune id. Only communes counted in both years
    qualify.
    """
    year = F.col("school_year_start")
    last, before = config.base_year, config.base_year - 1
    both = (
        history.where(year.isin(before, last))
        .groupBy("com_id")
        .agg(
            F.max(F.when(year == before, F.col("tot"))).alias(f"tot{before}"),
            F.max(F.when(year == last, F.col("tot"))).alias(f"tot{last}"),
        )
        .where(F.col(f"tot{before}").isNotNull() & F.col(f"tot{last}").isNotNull())
        .withColumn("change", F.col(f"tot{last}") - F.col(f"tot{before}"))
    )
    ranked = both.orderBy(F.col("change").desc(), F.col("com_id").asc()).limit(top)
    w = Window.orderBy(F.col("change").desc(), F.col("com_id").asc())
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "com_id", f"tot{before}", f"tot{last}", "change"
    )


def headcount_trend_fit(history: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Least-squares line of headcount on year per commune over the years with a count.

    ``level`` is the fitted value at the base year; slope and level are NULL
    when the commune has one year only. Years are centred on the base year,
    so the intercept is the level.
    """
    x = (F.col("school_year_start") - config.base_year).cast("double")
    y = F.col("tot").cast("double")
    fit = history.groupBy("com_id").agg(
        F.count(F.lit(1)).cast("int").alias("years"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("level"),
    )
    single = F.col("years") < 2
    return fit.select(
        "com_id",
        "years",
        F.when(single, F.lit(None)).otherwise(F.col("slope")).cast("double").alias("slope"),
        F.when(single, F.lit(None)).otherwise(F.col("level")).cast("double").alias("level"),
    )


def cross_border_headcount(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw secondary rows without a commune per (year, residence bucket), labelled."""
    return (
        secondary.where(
            F.col("com_id").isNull()
            & F.col("school_year_start").between(config.first_history_year, config.base_year)
            & is_secondary_grade("niveau", config)
        )
        .select("school_year_start", residence_bucket("pays_res", config).alias("bucket"))
        .groupBy("school_year_start", "bucket")
        .agg(F.count(F.lit(1)).alias("tot"))
        .select("school_year_start", "bucket", bucket_label("bucket", config).alias("label"), "tot")
    )


def approx_commune_size_quantiles(
    history: DataFrame, probabilities: tuple[float, ...] = (0.1, 0.5, 0.9), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of the commune headcounts of each year (``percentile_approx``)."""
    q = F.percentile_approx("tot", list(probabilities), accuracy)
    out = history.groupBy("school_year_start").agg(q.alias("q"))
    names = [f"q{round(p * 100)}" for p in probabilities]
    return out.select("school_year_start", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)])


def heavy_hitter_communes(
    secondary: DataFrame,
    config: FlowConfig = DEFAULT_CONFIG,
    min_share: float = 0.05,
    max_items: int = 10000,
) -> DataFrame:
    """Communes holding at least about ``min_share`` of a year's headcount, from a frequent-items sketch.

    Each year's raw rows feed an ``approx_top_k`` sketch of resolved commune
    ids, merged map-side, so the job never materialises per-commune counts.
    At most ``1 / min_share`` communes can reach the share, which bounds the
    number of items read from the sketch.
    """
    k = int(1.0 / (min_share * 0.8)) + 1
    rows = history_rows(secondary, config)
    sketch = rows.groupBy("school_year_start").agg(
        F.count(F.lit(1)).alias("total"),
        F.call_function("approx_top_k", F.col("com_id"), F.lit(k), F.lit(max_items)).alias("top"),
    )
    items = sketch.select("school_year_start", "total", F.explode("top").alias("item"))
    share = F.col("item")["count"].cast("double") / F.col("total")
    return items.select(
        "school_year_start", F.col("item")["item"].cast("int").alias("com_id"), share.alias("share_est")
    ).where(F.col("share_est") >= min_share - 0.005)
