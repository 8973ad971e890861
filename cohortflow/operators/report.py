"""Commune labels and the enrolment report.

Bucket ids 0-4 always carry their fixed label, one row each, whatever the
commune master data holds for those ids. Other ids take ``nom`` from every
master-data row with that id, so an id held twice gives two rows; an id the
master data lacks gets a NULL label.

The master data is tiny and the left side is one row per commune, so the
join is left to the optimizer: it broadcasts when the size statistics put
the master data under the broadcast threshold and falls back to a shuffle
join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import bucket_label


def label_communes(df: DataFrame, communes: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add a ``commune`` label column to ``df``, which has a ``com_id`` column."""
    buckets = sorted(config.bucket_labels)
    names = communes.where(~F.col("id").isin(*buckets)).select(F.col("id").alias("_label_id"), "nom")
    joined = df.join(names, df["com_id"] == names["_label_id"], "left")
    label = F.coalesce(bucket_label(F.col("com_id"), config), F.col("nom")).alias("commune")
    return joined.select(label, *[F.col(c) for c in df.columns])


def joined_names(communes: DataFrame) -> DataFrame:
    """The master data with one row per id; several names of an id are joined, so labels repeat no figures."""
    names = F.array_join(F.array_sort(F.collect_set(F.trim("nom"))), " / ")
    return communes.groupBy("id").agg(names.alias("nom"))


def commune_label(resolved: DataFrame, communes: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Label rows for distinct resolved commune ids: columns com_id, commune."""
    return label_communes(resolved.select("com_id"), communes, config).select("com_id", "commune")


def history_with_forecast(pivot: DataFrame, totals: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """History and forecast side by side, for communes that have both."""
    years = [str(y) for y in config.history_years + config.forecast_years]
    return pivot.join(totals, "com_id", "inner").select("com_id", *years)


def enrolment_report(
    wide: DataFrame, communes: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The labelled report: commune, com_id and one column per history and forecast year."""
    return label_communes(wide, communes, config)


def headcount_history_report(
    pivot: DataFrame, communes: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """The history pivot with commune labels."""
    return label_communes(pivot.select("com_id", *[str(y) for y in config.history_years]), communes, config)
