"""The command line runs a job and writes its result where asked."""

import os
from collections import Counter
import tempfile
from dataclasses import replace

import pytest

from cohortflow import DEFAULT_CONFIG
from cohortflow.__main__ import available_jobs, main
from cohortflow.plans import jobs


def test_every_job_is_listed():
    names = available_jobs()
    assert {"enrolment_report", "forecast_interval", "register_load", "streaming_headcount"} <= set(names)
    assert "tagged_stream" not in names


def test_report_is_written_for_another_base_year(spark, small_dir, scratch):
    out = os.path.join(tempfile.mkdtemp(dir=scratch), "report")
    main(["enrolment_report", small_dir, out, "--base-year", "2022", "--horizon", "3"])
    written = spark.read.parquet(out)
    expected = jobs.enrolment_report(spark, small_dir, replace(DEFAULT_CONFIG.with_base_year(2022), horizon=3))
    assert written.columns == expected.columns
    assert written.columns[-1] == "2025"
    assert Counter(map(tuple, written.collect())) == Counter(map(tuple, expected.collect()))


def test_existing_output_is_not_overwritten(spark, small_dir, scratch):
    out = tempfile.mkdtemp(dir=scratch)
    with pytest.raises(Exception):
        main(["headcount_history", small_dir, out])
