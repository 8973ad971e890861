"""Rosters and the student-by-year panel.

The panel merges both registers on one grade scale (primary cycles become
grades 1-6, secondary grades stay 7-13), resolves every row to the commune
used by all counts and keeps one row per (year, commune, student, grade).
Filters sit directly on the scans so that Parquet pushes them down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import (
    cycle_to_grade,
    is_panel_cycle_code,
    is_secondary_grade,
    resolve_residence,
)

PANEL_KEYS = ["school_year_start", "com_id", "ele_id", "grade"]


def primary_rows(primary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Primary-register rows of the panel years with resolved commune and grade, repeats kept."""
    return primary.where(
        F.col("school_year_start").between(config.first_panel_year, config.base_year)
        & is_panel_cycle_code("cycle_code", config)
    ).select(
        "school_year_start",
        resolve_residence("ele_com_id", "pays_res", config).alias("com_id"),
        "ele_id",
        cycle_to_grade("cycle_code", config).alias("grade"),
    )


def secondary_rows(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Secondary-register rows of the panel years with resolved commune, repeats kept."""
    return secondary.where(
        F.col("school_year_start").between(config.first_panel_year, config.base_year)
        & is_secondary_grade("niveau", config)
    ).select(
        "school_year_start",
        resolve_residence("com_id", "pays_res", config).alias("com_id"),
        "ele_id",
        F.col("niveau").cast("int").alias("grade"),
    )


def panel_rows(
    primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Both registers' panel rows stacked, before de-duplication.

    The two grade ranges are disjoint, so de-duplicating the stack equals
    stacking the de-duplicated rosters.
    """
    return primary_rows(primary, config).unionByName(secondary_rows(secondary, config))


def roster(rows: DataFrame) -> DataFrame:
    """Collapse repeated rows into one per panel key, counting them in ``tot``.

    A NULL student id is a key value of its own.
    """
    return rows.groupBy(*PANEL_KEYS).agg(F.count(F.lit(1)).alias("tot"))


def primary_roster(primary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return roster(primary_rows(primary, config))


def secondary_roster(secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    return roster(secondary_rows(secondary, config))


def enrolment_panel(
    primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per distinct (year, commune, student, grade) over both registers."""
    return panel_rows(primary, secondary, config).distinct()


def student_panel(
    primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """One row per distinct (year, student, grade), known students only; communes play no part."""
    return (
        panel_rows(primary, secondary, config)
        .where(F.col("ele_id").isNotNull())
        .select("school_year_start", "ele_id", "grade")
        .distinct()
    )


def residence_resolution(
    primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Every distinct (raw commune id, residence text) pair with its resolved commune.

    Rows are counted first and resolved after, so each distinct text is
    folded once rather than once per register row.
    """
    raw = primary.select(F.col("ele_com_id").alias("raw_com_id"), "pays_res").unionByName(
        secondary.select(F.col("com_id").alias("raw_com_id"), "pays_res")
    )
    return (
        raw.groupBy("raw_com_id", "pays_res")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "raw_com_id",
            "pays_res",
            resolve_residence("raw_com_id", "pays_res", config).alias("com_id"),
            "rows",
        )
    )


def cycle_code_table(primary: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distinct primary cycle code with its grade, whether it is in scope, and its row count."""
    return (
        primary.groupBy("cycle_code")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "cycle_code",
            cycle_to_grade("cycle_code", config).alias("grade"),
            is_panel_cycle_code("cycle_code", config).alias("in_scope"),
            "rows",
        )
    )


def resolved_communes(
    primary: DataFrame, secondary: DataFrame, config: FlowConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Distinct resolved commune ids over both registers, all years and codes.

    Only rows without a commune id fold their residence text; the distinct
    is aggregated map-side before the shuffle.
    """
    return (
        primary.select(resolve_residence("ele_com_id", "pays_res", config).alias("com_id"))
        .unionByName(secondary.select(resolve_residence("com_id", "pays_res", config).alias("com_id")))
        .distinct()
    )
