"""Run one job from the command line and write its result as Parquet.

    python -m cohortflow enrolment_report /data/registers /data/out/report
    spark-submit --py-files cohortflow.zip cohortflow/__main__.py enrolment_report /data/registers /data/out/report

``/data/registers`` holds the register tables as ``<table>.parquet``. The
result is written to the output folder, which must not exist yet, so a
scheduled run never overwrites an earlier one. ``--base-year`` and
``--horizon`` move the forecast; ``--list`` prints the job names. Jobs that
maintain tables of their own (loads, merges, streams, publishing) also write
those under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
from dataclasses import replace
from typing import Callable

from cohortflow.config import DEFAULT_CONFIG, FlowConfig
from cohortflow.plans import jobs, pipelines
from cohortflow.streaming import jobs as streams


def available_jobs() -> dict[str, Callable]:
    """Every public job taking ``(spark, data_dir, config, ...)``, by name."""
    found = {}
    for module in (jobs, pipelines, streams):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:3] == ["spark", "data_dir", "config"]:
                found[name] = fn
    return found


def run_config(base_year: int | None, horizon: int | None) -> FlowConfig:
    config = DEFAULT_CONFIG if base_year is None else DEFAULT_CONFIG.with_base_year(base_year)
    return config if horizon is None else replace(config, horizon=horizon)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="cohortflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?")
    parser.add_argument("data_dir", nargs="?")
    parser.add_argument("output", nargs="?")
    parser.add_argument("--base-year", type=int)
    parser.add_argument("--horizon", type=int)
    parser.add_argument("--list", action="store_true", help="print the job names and exit")
    args = parser.parse_args(argv)
    registry = available_jobs()
    if args.list:
        print("\n".join(sorted(registry)))
        return
    if not (args.job and args.data_dir and args.output):
        parser.error("job, data_dir and output are required")
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see --list")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"cohortflow-{args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir, run_config(args.base_year, args.horizon))
    result.write.mode("errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
