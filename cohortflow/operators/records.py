"""What the registers and the correction feed hold on each student, settled or in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import cycle_to_grade, is_panel_cycle_code, is_secondary_grade, resolve_residence
from .corrections import KEY, REGISTER_COLUMNS


def student_year_record(corrected: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """One record per known student and school year from the corrected registers (stacked, see ``apply_corrections``).

    The row loaded last wins, ties going to the higher grade, then to the lower
    commune id; ``alternatives`` counts the other pairs of commune and grade.
    The winner is a maximum, so neither order nor repeated rows matter.
    """
    code, primary = F.col("grade_code"), F.col("register") == "primary"
    grade = F.when(primary & is_panel_cycle_code(code, config), cycle_to_grade(code, config)).when(~primary & is_secondary_grade(code, config), code.cast("int"))
    rows = corrected.where(F.col("ele_id").isNotNull()).select(
        "ele_id", "school_year_start", resolve_residence("com_id", "pays_res", config).alias("com_id"), grade.alias("grade"), "loaded_at"
    ).where(F.col("grade").isNotNull())
    best = F.max(F.struct("loaded_at", "grade", (-F.col("com_id")).alias("c")))
    return rows.groupBy("ele_id", "school_year_start").agg(
        best.alias("best"), F.size(F.collect_set(F.struct("com_id", "grade"))).alias("pairs")
    ).select(
        "ele_id", "school_year_start", (-F.col("best.c")).alias("com_id"), "best.grade", "best.loaded_at",
        (F.col("pairs") - 1).cast("long").alias("alternatives"),
    )


def correction_outcomes(registers: DataFrame, corrections: DataFrame) -> DataFrame:
    """What each correction did to the registers as delivered, and how many rows it was aimed at.

    Only register rows with a corrected key are compared. All rows of a key hold
    the correction's values exactly if their smallest and largest do.
    """
    latest = Window.partitionBy(*KEY).orderBy(F.desc("recorded_at"), F.desc("correction_id"))
    values = F.struct("com_id", "pays_res", "grade_code")
    sent = corrections.dropDuplicates(["correction_id"]).select(
        "correction_id", *KEY, "action", values.alias("wanted"), (F.row_number().over(latest) == 1).alias("wins")
    )
    held = (
        registers.where(F.col("ele_id").isNotNull()).join(corrections.select(*KEY).distinct(), KEY, "left_semi")
        .groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"), F.min(values).alias("least"), F.max(values).alias("most"))
    )
    none = F.col("n").isNull()
    same = F.col("least").eqNullSafe(F.col("wanted")) & F.col("most").eqNullSafe(F.col("wanted"))
    outcome = (
        F.when(~F.col("wins"), "superseded")
        .when(F.col("action") == "delete", F.when(none, "nothing_to_delete").otherwise("deleted"))
        .when(none, "inserted").when(same, "unchanged").otherwise("changed")
    )
    return sent.join(held, KEY, "left").select(
        "correction_id", *KEY, outcome.alias("outcome"), F.coalesce("n", F.lit(0)).cast("long").alias("register_rows")
    )


def student_dossier(registers: DataFrame, corrections: DataFrame) -> DataFrame:
    """Every distinct row that the registers and the correction feed hold on each known student, as stored and in time order.

    Equal rows are counted before they are gathered, so a student's entry grows
    with what was recorded, not with how often it was delivered.
    """
    entry = ["recorded_at", "source", "register", "school_year_start", "com_id", "pays_res", "grade_code", "action", "correction_id"]
    stored = registers.select(*REGISTER_COLUMNS).withColumnsRenamed({"loaded_at": "recorded_at"}).withColumns({
        "source": F.lit("register"), "action": F.lit(None).cast("string"), "correction_id": F.lit(None).cast("long"),
    })
    rows = stored.unionByName(corrections.withColumn("source", F.lit("correction"))).where(F.col("ele_id").isNotNull())
    # One exchange by student serves both steps: equal rows lie side by side once sorted, and the first stands for all.
    equal = Window.partitionBy("ele_id", *entry).orderBy("ele_id")
    counted = rows.repartition("ele_id").select(
        "ele_id", *entry, F.count(F.lit(1)).over(equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("copies"),
        F.row_number().over(equal).alias("place"),
    ).where("place = 1")
    return counted.groupBy("ele_id").agg(F.sort_array(F.collect_list(F.struct(*entry, "copies"))).alias("records"))
