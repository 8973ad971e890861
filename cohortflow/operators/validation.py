"""Row validation of the raw registers: a clean register table and a quarantine.

Both registers are stacked on common columns (see ``audits.tagged_registers``)
and every row is judged by a fixed list of rules; the first rule that fails
names the row's ``reason``. A row with no reason is clean. Judging is a
narrow projection, so the scan, the rules and the split into clean and
quarantined rows run inside one code-generated stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import cycle_to_grade, is_panel_cycle_code, is_secondary_grade, resolve_residence

YEAR_OUT_OF_RANGE = "year_out_of_range"
NULL_STUDENT = "null_student"
BAD_GRADE = "bad_grade"


def valid_grade(register: Column, grade_code: Column, config: FlowConfig = DEFAULT_CONFIG) -> Column:
    """True when the raw code maps to a panel grade: a known primary cycle code or a secondary grade 7-13."""
    return F.when(register == "primary", is_panel_cycle_code(grade_code, config)).otherwise(
        is_secondary_grade(grade_code, config)
    )


def rejection_reason(
    registers: DataFrame, config: FlowConfig = DEFAULT_CONFIG, require_student: bool = False
) -> Column:
    """The first failing rule of a tagged register row, NULL for a clean row.

    Rules in order: the school year lies in the history years, the student
    id is known (only when ``require_student``), the grade code is valid.
    """
    year_ok = F.col("school_year_start").between(config.first_history_year, config.base_year)
    reason = F.when(~F.coalesce(year_ok, F.lit(False)), F.lit(YEAR_OUT_OF_RANGE))
    if require_student:
        reason = reason.when(F.col("ele_id").isNull(), F.lit(NULL_STUDENT))
    return reason.when(~valid_grade(F.col("register"), F.col("grade_code"), config), F.lit(BAD_GRADE))


def judged(registers: DataFrame, config: FlowConfig = DEFAULT_CONFIG, require_student: bool = False) -> DataFrame:
    """Tagged register rows with their ``reason`` column."""
    return registers.withColumn("reason", rejection_reason(registers, config, require_student))


def clean_rows(judged_rows: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows without a reason, on one grade scale and with the resolved commune.

    Columns: register, school_year_start, ele_id, com_id, grade, loaded_at.
    Repeated rows stay repeated.
    """
    grade = F.when(F.col("register") == "primary", cycle_to_grade("grade_code", config)).otherwise(
        F.col("grade_code")
    )
    return judged_rows.where(F.col("reason").isNull()).select(
        "register",
        "school_year_start",
        "ele_id",
        resolve_residence("com_id", "pays_res", config).alias("com_id"),
        grade.cast("int").alias("grade"),
        "loaded_at",
    )


# Columns of the quarantine as reported; the stored quarantine keeps every raw column.
QUARANTINE_VIEW = ["register", "school_year_start", "ele_id", "grade_code", "loaded_at", "reason"]


def quarantined_rows(judged_rows: DataFrame) -> DataFrame:
    """Rows with a reason, one per failing input row, raw columns kept."""
    return judged_rows.where(F.col("reason").isNotNull())
