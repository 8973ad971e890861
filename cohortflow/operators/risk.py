"""Student-level risk scores: leaving the school system, repeating a grade.

Features of a student's row in year ``t`` use only the years up to ``t``:
the grade, how many years the student has been seen, how many times they
repeated, whether their record has a gap, whether ``t`` is their first year
and whether they hold two grades that year. Labels look one year ahead:
``left`` when the student has no row anywhere in ``t + 1``, special classes
included, ``repeated`` when they hold the same grade in ``t + 1``. Who is gone
after the final grade has finished school, not left it: such rows carry no
``left`` label, and their score follows from their history alone. A student with
two grades in a year has one row, that of the higher grade.

Rows are built with one shuffle by student (each history bounded by years x
grades), and a logistic regression from Spark ML is trained on the labelled
years before the scored year, so training is distributed like the rest of
the job.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark import StorageLevel

from ..config import DEFAULT_CONFIG, FlowConfig
from ..sources.storage import reliable

NUMERIC_FEATURES = ["seen_years", "prior_repeats", "had_gap", "first_seen", "multi_grade"]
LABELS = ("left", "repeated")
FINAL_GRADE, SPECIAL_CLASSES = 13, 14


def student_features(student_panel: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per student and year with features and next-year labels.

    ``student_panel`` holds distinct (school_year_start, ele_id, grade) rows
    of known students. Labels are NULL in the last year, which has no next
    year to look at.
    """
    hist = student_panel.groupBy("ele_id").agg(
        F.array_sort(F.collect_set(F.struct("school_year_start", "grade"))).alias("seq")
    )
    top = F.filter("seq", lambda x: ~F.exists(
        "seq", lambda y: (y["school_year_start"] == x["school_year_start"]) & (y["grade"] > x["grade"])
    ))
    rows = hist.select("ele_id", "seq", F.explode(top).alias("row"))
    t = F.col("row")["school_year_start"]
    g = F.col("row")["grade"]
    upto = F.filter("seq", lambda x: x["school_year_start"] <= t)
    years_upto = F.array_distinct(F.transform(upto, lambda x: x["school_year_start"]))
    first = F.array_min(years_upto)
    # A repeat: a (year, grade) pair up to t whose grade was also held the year before.
    repeats = F.size(
        F.filter(
            upto,
            lambda x: F.exists(
                F.col("seq"),
                lambda y: (y["school_year_start"] == x["school_year_start"] - 1) & (y["grade"] == x["grade"]),
            ),
        )
    )
    nxt = F.transform(F.filter("seq", lambda x: x["school_year_start"] == t + 1), lambda x: x["grade"])
    labelled = t < config.base_year
    out = rows.select(
        "ele_id",
        t.alias("school_year_start"),
        g.alias("grade"),
        F.size(years_upto).cast("double").alias("seen_years"),
        repeats.cast("double").alias("prior_repeats"),
        ((t - first + 1) > F.size(years_upto)).cast("double").alias("had_gap"),
        ((first == t) & (t > config.first_history_year)).cast("double").alias("first_seen"),
        (F.size(F.filter("seq", lambda x: x["school_year_start"] == t)) > 1).cast("double").alias("multi_grade"),
        F.when(labelled & (g != FINAL_GRADE), (F.size(nxt) == 0).cast("double")).alias("left"),
        F.when(labelled, F.array_contains(nxt, g).cast("double")).alias("repeated"),
    )
    return out


def _pipeline(label: str) -> Pipeline:
    return Pipeline(
        stages=[
            OneHotEncoder(inputCols=["grade"], outputCols=["grade_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=["grade_vec", *NUMERIC_FEATURES], outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=1e-4),
        ]
    )


def fit_risk_model(features: DataFrame, label: str, before_year: int) -> PipelineModel:
    """Fit the model for ``label`` on the labelled rows of the years before ``before_year``."""
    if label not in LABELS:
        raise ValueError(f"label must be one of {LABELS}")
    train = features.where((F.col("school_year_start") < before_year) & F.col(label).isNotNull())
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _pipeline(label).fit(train)
    finally:
        train.unpersist()


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` with the model's probability of the positive label as ``probability``."""
    scored = model.transform(rows)
    return scored.withColumn("probability", vector_to_array("probability")[1]).drop(
        "grade_vec", "features", "rawPrediction", "prediction"
    )


def risk_scores(
    student_panel: DataFrame, label: str, config: FlowConfig = DEFAULT_CONFIG, checkpoint: bool = True
) -> DataFrame:
    """Probability of ``label`` next year for every base-year student row, trained on earlier years.

    Columns: ele_id, school_year_start, grade, probability. The features are
    checkpointed to the shared folder (``checkpoint``), so training and
    scoring read one computation of the student histories.
    """
    features = student_features(student_panel, config)
    if checkpoint:
        features = reliable(features)
    model = fit_risk_model(features, label, config.base_year)
    base = features.where(F.col("school_year_start") == config.base_year)
    return score(model, base).select("ele_id", "school_year_start", "grade", "probability")


def calibration(features: DataFrame, label: str, holdout_year: int, bins: int = 10) -> DataFrame:
    """Reliability of the ``label`` model on a held-out year.

    The model is fitted on the years before ``holdout_year`` and scores that
    year's labelled rows; rows are put in equal-width probability bins (no
    global sort). Columns: model, bin, lower, upper, students, predicted
    (mean probability), observed (share with the label).
    """
    model = fit_risk_model(features, label, holdout_year)
    held = score(model, features.where((F.col("school_year_start") == holdout_year) & F.col(label).isNotNull()))
    b = F.least(F.floor(F.col("probability") * bins), F.lit(bins - 1)).cast("int")
    return (
        held.groupBy(b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("students"),
            F.avg("probability").alias("predicted"),
            F.avg(label).alias("observed"),
        )
        .select(
            F.lit(label).alias("model"),
            "bin",
            (F.col("bin") / F.lit(float(bins))).alias("lower"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("upper"),
            "students",
            "predicted",
            "observed",
        )
    )
