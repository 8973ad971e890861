"""Data-quality audits of the raw registers and the commune master data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import bucket_of_folded, fold_text, resolve_residence

MICROS_PER_DAY = 86_400_000_000

# Every cycle code the primary register may legitimately hold: pre-school (11) and the panel codes.
PRIMARY_VALID_CODES = (11, 21, 22, 29, 31, 32, 39, 41, 42, 49)
# Secondary grades including the special classes (14).
SECONDARY_VALID_GRADES = (7, 14)


def tagged_registers(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Both raw registers stacked on common columns with a ``register`` tag.

    Columns: register, school_year_start, ele_id, com_id (raw), pays_res,
    grade_code (cycle_code or niveau), loaded_at.
    """
    p = primary.select(
        F.lit("primary").alias("register"),
        "school_year_start",
        "ele_id",
        F.col("ele_com_id").alias("com_id"),
        "pays_res",
        F.col("cycle_code").alias("grade_code"),
        "loaded_at",
    )
    s = secondary.select(
        F.lit("secondary").alias("register"),
        "school_year_start",
        "ele_id",
        "com_id",
        "pays_res",
        F.col("niveau").alias("grade_code"),
        "loaded_at",
    )
    return p.unionByName(s)


def strip_blanks(col: Column) -> Column:
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def unmatched_residence_audit(registers: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Residence texts of students without a commune that land in the unknown bucket.

    Texts are counted first, then folded once each; ``bucket_if_trimmed``
    shows which bucket the text would reach without its surrounding blanks.
    """
    texts = (
        registers.where(F.col("com_id").isNull())
        .groupBy("pays_res")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    bucket = bucket_of_folded(fold_text("pays_res"), config)
    return texts.where(bucket == config.unknown_bucket).select(
        "pays_res",
        "rows",
        bucket_of_folded(fold_text(strip_blanks(F.col("pays_res"))), config).cast("int").alias("bucket_if_trimmed"),
    )


def unknown_commune_audit(registers: DataFrame, communes: DataFrame) -> DataFrame:
    """Raw commune ids of each register that the master data lacks, with rows and distinct students."""
    known = communes.select(F.col("id").alias("com_id")).distinct()
    return (
        registers.where(F.col("com_id").isNotNull())
        .join(known, "com_id", "left_anti")
        .groupBy("register", "com_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("ele_id").alias("students"))
    )


def commune_dimension_audit(communes: DataFrame) -> DataFrame:
    """Commune ids held by two or more master-data rows, with all their names sorted."""
    return (
        communes.groupBy("id")
        .agg(F.count(F.lit(1)).alias("rows"), F.sort_array(F.collect_list("nom")).alias("names"))
        .where(F.col("rows") >= 2)
    )


def school_year_cutoff(year: Column) -> Column:
    """1 January after the start of the school year, 00:00 UTC."""
    return F.make_timestamp(year + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def late_load_audit(registers: DataFrame) -> DataFrame:
    """Per register and school year: rows, rows loaded after the year's cutoff and the longest delay."""
    cutoff = F.unix_micros(school_year_cutoff(F.col("school_year_start")))
    loaded = F.unix_micros(F.col("loaded_at"))
    out = registers.groupBy("register", "school_year_start").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(loaded > cutoff).alias("late_rows"),
        F.max(loaded - cutoff).alias("max_delay_micros"),
    )
    delay_days = F.call_function("div", F.col("max_delay_micros"), F.lit(MICROS_PER_DAY))
    return out.select(
        "register",
        "school_year_start",
        "rows",
        "late_rows",
        F.when(F.col("late_rows") > 0, delay_days).alias("max_delay_days"),
    )


def invalid_grade(register: Column, grade_code: Column) -> Column:
    lo, hi = SECONDARY_VALID_GRADES
    valid = F.when(register == "primary", grade_code.isin(*PRIMARY_VALID_CODES)).otherwise(grade_code.between(lo, hi))
    return ~F.coalesce(valid, F.lit(False))


def register_quality_report(registers: DataFrame) -> DataFrame:
    """Per register and school year: rows, exact copies, re-deliveries and invalid values.

    ``exact_copies`` is rows minus distinct rows; ``redelivered`` is distinct
    rows minus distinct rows ignoring ``loaded_at``. Distinct rows are found by
    grouping (NULL is a value), with copies combined map-side.
    """
    cols = ["register", "school_year_start", "ele_id", "com_id", "pays_res", "grade_code"]
    full = registers.groupBy(*cols, "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    content = full.groupBy(*cols).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("versions"))
    n = F.col("n")
    return content.groupBy("register", "school_year_start").agg(
        F.sum(n).alias("rows"),
        (F.sum(n) - F.sum("versions")).alias("exact_copies"),
        (F.sum("versions") - F.count(F.lit(1))).alias("redelivered"),
        F.coalesce(F.sum(F.when(F.col("ele_id").isNull(), n)), F.lit(0)).cast("long").alias("null_student"),
        F.coalesce(F.sum(F.when(F.col("com_id").isNull(), n)), F.lit(0)).cast("long").alias("null_commune"),
        F.coalesce(F.sum(F.when(invalid_grade(F.col("register"), F.col("grade_code")), n)), F.lit(0))
        .cast("long")
        .alias("invalid_grade"),
    )


def register_snapshot_as_of(registers: DataFrame, as_of: Column, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows per register, school year and resolved commune loaded no later than ``as_of``."""
    return (
        registers.where(F.col("loaded_at") <= as_of)
        .select("register", "school_year_start", resolve_residence("com_id", "pays_res", config).alias("com_id"))
        .groupBy("register", "school_year_start", "com_id")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def approx_distinct_students(
    registers: DataFrame, config: FlowConfig = DEFAULT_CONFIG, rsd: float = 0.02
) -> DataFrame:
    """Approximate distinct known students per resolved commune and history year (HyperLogLog++)."""
    return (
        registers.where(
            F.col("school_year_start").between(config.first_history_year, config.base_year)
            & F.col("ele_id").isNotNull()
        )
        .select(resolve_residence("com_id", "pays_res", config).alias("com_id"), "school_year_start", "ele_id")
        .groupBy("com_id", "school_year_start")
        .agg(F.approx_count_distinct("ele_id", rsd).alias("students"))
    )
