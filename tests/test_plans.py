"""Plan shape of the batch jobs: what would decide their cost on a large cluster.

* No Python evaluation: every expression stays in the JVM.
* No cartesian product or nested-loop join.
* No unpartitioned window or single-partition exchange, except over a table
  bounded by a handful of rows (one row per panel year).
* Building a job's DataFrame runs no Spark job.
* The flagship report prunes register columns, pushes the year filters into
  the scans and shuffles student-level rows exactly once.
"""

import contextlib
import io
import re

import pytest

from cohortflow.plans import jobs

# Jobs that train a model, learn national figures or checkpoint while they are built.
EAGER = {
    "best_method_forecast",
    "full_population_forecast",
    "headcount_nowcast",
    "pooled_flow_rates",
    "reconciled_forecast",
    "corrected_enrolment_report",
    "correction_forecast_impact",
    "markov_grade_projection",
    "dropout_risk_model",
    "repeat_risk_model",
    "risk_model_calibration",
}
# Single-partition steps that see a bounded number of rows.
SINGLE_PARTITION_OK = {
    "cohort_survival": "one row per panel year",
}
# Jobs that settle each year's table of communes by grades in Python, after all rows are counted.
PYTHON_ON_COUNTS = {"safe_headcount_release"}
PYTHON_OR_CROSS = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF",
                   "CartesianProduct", "BroadcastNestedLoopJoin")

LAZY_JOBS = sorted(
    name
    for name in dir(jobs)
    if not name.startswith("_")
    and callable(getattr(jobs, name))
    and getattr(getattr(jobs, name), "__module__", "") == jobs.__name__
    and name not in EAGER
)


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def built(spark, small_dir):
    """Each lazy job's DataFrame, and the Spark jobs run while building it."""
    sc = spark.sparkContext
    result = {}
    for name in LAZY_JOBS:
        group = f"build-{name}"
        sc.setJobGroup(group, "building a plan")
        df = getattr(jobs, name)(spark, small_dir)
        result[name] = (df, list(sc.statusTracker().getJobIdsForGroup(group)))
    sc.setJobGroup("tests", "tests")
    return result


def test_every_lazy_job_is_checked():
    assert "enrolment_report" in LAZY_JOBS and "forecast_interval" in LAZY_JOBS
    assert len(LAZY_JOBS) > 50


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_building_runs_no_spark_job(built, name):
    assert built[name][1] == []


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_and_no_cross_product(built, name):
    plan = plan_of(built[name][0])
    for node in PYTHON_OR_CROSS:
        if name in PYTHON_ON_COUNTS and node == "FlatMapGroupsInPandas":
            assert re.search(r"FlatMapGroupsInPandas.*?Sort.*?Exchange.*?HashAggregate.*?HashAggregate", plan, re.S)
            continue
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_single_partition_only_over_bounded_rows(built, name):
    plan = plan_of(built[name][0])
    if name not in SINGLE_PARTITION_OK:
        assert "SinglePartition" not in plan, name


def _scans(plan: str) -> list[str]:
    return [block for block in plan.split("\n\n") if re.match(r"\(\d+\) Scan parquet", block.strip())]


def test_report_prunes_columns_and_pushes_year_filters(built):
    plan = plan_of(built["enrolment_report"][0])
    registers = [s for s in _scans(plan) if "_enrolment.parquet" in s]
    assert len(registers) >= 2
    for scan in registers:
        assert "loaded_at" not in scan.split("ReadSchema:")[1]
        pushed = scan.split("PushedFilters:")[1].splitlines()[0]
        assert "GreaterThanOrEqual(school_year_start" in pushed
        assert "LessThanOrEqual(school_year_start" in pushed


def test_report_shuffles_student_rows_once(built):
    plan = plan_of(built["enrolment_report"][0])
    exchanges = re.findall(r"Exchange\s*\nInput \[\d+\]: [^\n]*\nArguments: ([^\n]*)", plan)
    assert exchanges, "no exchange found"
    by_student = [a for a in exchanges if "ele_id" in a]
    assert len(by_student) == 1, by_student


def test_dossiers_exchange_rows_once(built):
    plan = plan_of(built["student_dossier"][0])
    assert re.findall(r"Exchange\s*\nInput \[\d+\]: [^\n]*\nArguments: (\w+\(\w+)", plan) == ["hashpartitioning(ele_id"]
