"""cohortflow: cohort-flow enrolment analytics and forecasting on Spark.

Operators are pure functions from DataFrames to DataFrames; jobs in
``cohortflow.plans.jobs`` read a folder of tables and return a DataFrame.
"""

from .config import DEFAULT_CONFIG, FlowConfig

__all__ = ["DEFAULT_CONFIG", "FlowConfig"]
