"""Registers delivered in pieces, and published tables after their inputs change."""

import os
import time
import unicodedata

import pytest
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT_CONFIG
from cohortflow.functions.text import fold_text
from cohortflow.plans import jobs
from cohortflow.plans import pipelines as pl
from cohortflow.sources import source_path

from .compare import rows_of_spark

REGISTERS = ("primary_enrolment", "secondary_enrolment")


def _copy(spark, source, target, keep, mode="append"):
    for name in REGISTERS:
        spark.read.parquet(f"{source}/{name}.parquet").where(keep).coalesce(1).write.mode(mode).parquet(f"{target}/{name}.parquet")


def test_partial_years_and_late_rows_all_reach_the_report(spark, small_dir, scratch):
    data, out = f"{scratch}/tables", f"{scratch}/out"
    spark.read.parquet(f"{small_dir}/communes.parquet").write.parquet(f"{data}/communes.parquet")
    late = "(school_year_start = 2021 and ele_id % 5 = 0)"
    _copy(spark, small_dir, data, f"school_year_start < 2023 and not coalesce({late}, false)")
    pl.incremental_year_refresh(spark, data, output_root=out)
    _copy(spark, small_dir, data, "school_year_start >= 2023 and coalesce(ele_id % 2 = 0, true)")
    part = rows_of_spark(pl.incremental_year_refresh(spark, data, output_root=out))
    assert part == rows_of_spark(jobs.enrolment_report(spark, data))
    _copy(spark, small_dir, data, f"(school_year_start >= 2023 and ele_id % 2 <> 0) or {late}")
    want = rows_of_spark(jobs.enrolment_report(spark, small_dir))
    for _ in range(2):  # a repeated delivery changes nothing
        assert rows_of_spark(pl.incremental_year_refresh(spark, data, output_root=out)) == want


def test_a_register_written_again_replaces_its_rows(spark, small_dir, scratch):
    data, out = f"{scratch}/tables", f"{scratch}/out"
    spark.read.parquet(f"{small_dir}/communes.parquet").write.parquet(f"{data}/communes.parquet")
    _copy(spark, small_dir, data, "coalesce(ele_id % 3 = 0, true)")
    pl.incremental_year_refresh(spark, data, output_root=out)
    want = rows_of_spark(jobs.enrolment_report(spark, small_dir))
    for _ in range(2):  # Spark gives each file a new name every time
        _copy(spark, small_dir, data, "true", mode="overwrite")
        spark.catalog.refreshByPath(data)
        assert rows_of_spark(pl.incremental_year_refresh(spark, data, output_root=out)) == want


@pytest.mark.parametrize("job", [pl.register_load, pl.register_correction_merge, pl.forecast_publish, pl.flow_table])
def test_a_rewritten_file_of_equal_size_is_noticed(spark, small_dir, scratch, job):
    data, out = f"{scratch}/tables", f"{scratch}/out"
    for name in ("communes", "register_corrections"):
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{data}/{name}.parquet")
    _copy(spark, small_dir, data, "true")
    job(spark, data, output_root=out)
    root = [v for d, _, names in os.walk(out) for v in names if v == "_SUCCESS"]
    folder = f"{data}/secondary_enrolment.parquet"
    (name,) = [f for f in os.listdir(folder) if f.startswith("part-")]
    os.utime(f"{folder}/{name}", (time.time() + 5, time.time() + 5))  # same size, same folder time
    job(spark, data, output_root=out)
    assert len([v for d, _, names in os.walk(out) for v in names if v == "_SUCCESS"]) > len(root)


def test_no_valid_row_gives_an_empty_table(spark, small_dir, scratch):
    data = f"{scratch}/tables"
    _copy(spark, small_dir, data, "school_year_start = 1900")
    assert pl.register_load(spark, data, output_root=f"{scratch}/out").count() == 0


def test_every_letter_with_marks_folds_to_its_base(spark):
    letters = []
    for code in range(0x80, 0x30000):
        base = "".join(c for c in unicodedata.normalize("NFD", chr(code)) if not unicodedata.combining(c))
        if base != chr(code) and len(base) == 1 and base.isascii() and base.isalpha():
            letters.append((chr(code), base.lower()))
    folded = spark.createDataFrame([*letters, ("Cœur d'Æbel", "coeur d'aebel"), ("Frạnce", "france")], "text string, want string")
    assert len(letters) > 400 and folded.where(fold_text("text") != F.col("want")).collect() == []


def test_history_follows_the_report_grades(spark, small_dir):
    from dataclasses import replace

    low = replace(DEFAULT_CONFIG, report_grades=(7, 9))
    rows = spark.read.parquet(f"{small_dir}/secondary_enrolment.parquet").where("school_year_start between 2018 and 2023")
    total = jobs.headcount_history(spark, small_dir, low).agg(F.sum("tot")).first()[0]
    assert total == rows.where("niveau between 7 and 9").count()


def test_snapshots_never_shrink_as_time_passes(spark, small_dir):
    before = {}
    for moment in ("2019-12-01", "2021-12-01", "2022-06-15", "2030-01-01"):
        rows = [r.asDict() for r in jobs.register_snapshot_as_of(spark, small_dir, as_of=moment).collect()]
        now = {(r["register"], r["school_year_start"], r["com_id"]): list(r.values())[-1] for r in rows}
        assert all(now.get(k, 0) >= n for k, n in before.items()) and len(now) >= len(before)
        before = now
    assert before


def test_jobs_read_catalog_tables(spark, small_dir, scratch):
    spark.sql(f"create database school location '{scratch}/school'")
    try:
        for name in (*REGISTERS, "communes", "register_corrections"):
            spark.read.parquet(f"{small_dir}/{name}.parquet").write.saveAsTable(f"school.{name}")
        for job in (jobs.enrolment_report, pl.flow_table, pl.register_load, pl.forecast_publish, pl.register_correction_merge):
            own = {} if job is jobs.enrolment_report else {"output_root": f"{scratch}/out"}
            assert rows_of_spark(job(spark, "catalog:school", **own)) == rows_of_spark(job(spark, small_dir, **own))
        with pytest.raises(ValueError, match="not stored as files"):
            spark.sql("create view school.seen as select 1 x")
            source_path(spark, "catalog:school", "seen")
    finally:
        spark.sql("drop database school cascade")


def test_catalog_tables_hold_exactly_the_last_delivery(spark, odd_dir, small_dir, scratch):
    data, names = f"{scratch}/tables", {"register_schema": "t_dirty", "master_schema": "t_master"}

    def publish():
        return rows_of_spark(pl.register_catalog_tables(spark, data, output_root=f"{scratch}/out", **names))

    def deliver(source):
        for name in (*REGISTERS, "communes"):
            spark.read.parquet(f"{source}/{name}.parquet").write.mode("overwrite").parquet(f"{data}/{name}.parquet")
        spark.catalog.refreshByPath(data)

    try:
        for source in (odd_dir, small_dir):
            deliver(source)
            first = publish()
            assert publish() == first
            for schema, name in (("t_dirty", "primary_enrolment"), ("t_dirty", "secondary_enrolment"), ("t_master", "communes")):
                held, given = spark.table(f"{schema}.{name}"), spark.read.parquet(f"{source}/{name}.parquet")
                assert [(f.name, f.dataType) for f in held.schema] == [(f.name, f.dataType) for f in given.schema]
                assert held.exceptAll(given).isEmpty() and given.exceptAll(held).isEmpty()
                assert sum(r[2] for r in first if r[0] == f"{schema}.{name}") == given.count()
    finally:
        for schema in ("t_dirty", "t_master"):
            spark.sql(f"drop database if exists {schema} cascade")
