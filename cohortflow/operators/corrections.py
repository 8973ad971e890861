"""Applying the correction feed to the registers.

A correction targets one key (register, school year, student). Per key the
latest correction wins, ties going to the larger ``correction_id``; a winning
delete removes every register row of the key and a winning upsert replaces
them by one row, or inserts it when the register has none.

Choosing the winner is a ``max`` over a struct ordered (recorded_at,
correction_id), so it is associative, commutative and idempotent: it is
combined map-side before the shuffle, a correction delivered twice counts
once, and winners of separate batches merge into the winner of their union
in any order. Register rows without a student id cannot be targeted and
bypass the join entirely, so a hot NULL key never reaches a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["register", "school_year_start", "ele_id"]
REGISTER_COLUMNS = ["register", "school_year_start", "ele_id", "com_id", "pays_res", "grade_code", "loaded_at"]

# Fields of the winning correction, in the order that decides who wins.
_ORDER = ["recorded_at", "correction_id"]
_PAYLOAD = ["action", "com_id", "pays_res", "grade_code"]


def winning_corrections(corrections: DataFrame) -> DataFrame:
    """One row per key: the latest correction, ties to the larger ``correction_id``.

    Columns: register, school_year_start, ele_id, recorded_at, correction_id,
    action, com_id, pays_res, grade_code.
    """
    best = F.max(F.struct(*_ORDER, *_PAYLOAD)).alias("w")
    return corrections.groupBy(*KEY).agg(best).select(*KEY, *[F.col(f"w.{c}").alias(c) for c in _ORDER + _PAYLOAD])


def merge_corrections(registers: DataFrame, winners: DataFrame) -> DataFrame:
    """The registers with one row in place of all rows of each winner's key; a delete leaves a row marked ``deleted``.

    ``registers`` has the columns of ``REGISTER_COLUMNS`` and ``deleted``.
    Merging the same winners again changes nothing.
    """
    # Rows without a student match no correction; a hash of the row spreads them over the tasks of the join.
    known = F.col("ele_id").isNotNull()
    student = F.coalesce("ele_id", F.xxhash64("loaded_at", "com_id", "pays_res", "grade_code"))
    keys = ["register", "school_year_start", "_known", "_student"]
    corrected = winners.select("register", "school_year_start", F.lit(True).alias("_known"), F.col("ele_id").alias("_student"))
    kept = registers.withColumns({"_known": known, "_student": student}).join(corrected, keys, "left_anti")
    rows = winners.withColumns({"loaded_at": F.col("recorded_at"), "deleted": ~F.col("action").eqNullSafe("upsert")})
    columns = [*REGISTER_COLUMNS, "deleted"]
    return kept.select(*columns).unionByName(rows.select(*columns))


def apply_corrections(registers: DataFrame, winners: DataFrame) -> DataFrame:
    """The registers with every winning correction applied.

    ``registers`` is the tagged stack of both registers (see
    ``audits.tagged_registers``). Untargeted rows, repeats included, pass
    unchanged; an upserted row takes ``loaded_at`` from ``recorded_at``.
    """
    merged = merge_corrections(registers.withColumn("deleted", F.lit(False)), winners)
    return merged.where("not deleted").select(*REGISTER_COLUMNS)


def native_register(corrected: DataFrame, register: str) -> DataFrame:
    """One corrected register in its own column names."""
    rows = corrected.where(F.col("register") == register)
    if register == "primary":
        return rows.select(
            "school_year_start",
            "ele_id",
            F.col("com_id").alias("ele_com_id"),
            "pays_res",
            F.col("grade_code").alias("cycle_code"),
            "loaded_at",
        )
    return rows.select(
        "school_year_start", "ele_id", "com_id", "pays_res", F.col("grade_code").alias("niveau"), "loaded_at"
    )
