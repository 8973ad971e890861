"""Structured Streaming jobs over the register tables.

Every job reads its inputs as file streams, keeps its progress and state in
a checkpoint under the shared folder (``spark.checkpoint.dir`` or an explicit
``output_root``) and writes through ``foreachBatch`` with one output part or
version per micro-batch id. A restarted query replays an unfinished batch
with the same id and rows; a part of that id that is already complete is
kept, so nothing is lost or written twice. Calling a job runs the stream with
``availableNow`` (all files present, in bounded micro-batches) and returns
the table it maintains; calling it again over the same checkpoint only
processes files that arrived since.

Streaming state (the rows seen by de-duplication, the winning correction per
key) lives in the state store; for large state use the RocksDB provider,
which these jobs select for their own run when the session still has the
default provider.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..config import DEFAULT_CONFIG, FlowConfig
from ..functions import is_secondary_grade, resolve_residence
from ..operators import audits as au
from ..operators import corrections as cr
from ..operators import validation as va
from ..sources import read_stream, read_table, table_path
from ..sources import storage as st

DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

HEADCOUNT_SCHEMA = T.StructType(
    [
        T.StructField("com_id", T.IntegerType()),
        T.StructField("school_year_start", T.IntegerType()),
        T.StructField("tot", T.LongType()),
    ]
)

#: How the corrected registers are laid out.
PARTITIONS = ["register", "school_year_start"]
#: Partitions for which a task keeps files open at once; it sorts only the rows of further ones.
OPEN_PARTITIONS = 16


@contextmanager
def _rocksdb_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, unless the session names a provider of its own."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, DEFAULT_STATE_PROVIDER)
    if before == DEFAULT_STATE_PROVIDER:
        spark.conf.set(key, ROCKSDB_STATE_PROVIDER)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Tables written inside get a file per task and partition as ever, but tasks need not hold and sort their rows first.

    A number of open files that the session sets itself is kept.
    """
    key = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(key)
    if int(before) == 0:
        spark.conf.set(key, OPEN_PARTITIONS)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def stream_folder(spark: SparkSession, job: str, output_root: str | None, *identity: str) -> str:
    """Folder holding a stream job's checkpoint and tables, stable for the same inputs."""
    root = (output_root or f"{st.shared_root(spark)}/cohortflow").rstrip("/")
    digest = hashlib.sha1("\x00".join(identity).encode()).hexdigest()[:16]
    return f"{root}/streams/{job}/{digest}"


def _run(query_builder, checkpoint: str, batch_fn) -> None:
    query = (
        query_builder.option("checkpointLocation", checkpoint)
        .foreachBatch(batch_fn)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# Headcount.

def headcount_updates(secondary_stream: DataFrame, config: FlowConfig = DEFAULT_CONFIG) -> DataFrame:
    """Running secondary headcount per resolved commune and year, exact copies counted once.

    Rows are filtered to the history years and secondary grades before the
    de-duplication, so only rows that count are kept in its state. No
    watermark: a copy is recognised however late it arrives.
    """
    rows = secondary_stream.where(
        F.col("school_year_start").between(config.first_history_year, config.base_year)
        & is_secondary_grade("niveau", config)
    )
    return (
        rows.dropDuplicates()
        .groupBy(resolve_residence("com_id", "pays_res", config).alias("com_id"), "school_year_start")
        .agg(F.count(F.lit(1)).alias("tot"))
    )


def streaming_headcount(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Maintain the secondary headcount table from the register read as a stream.

    Each micro-batch brings the updated (commune, year) totals; the table, at
    most communes x years rows, is rewritten as a new version labelled by the
    batch id from the version before it.
    """
    folder = stream_folder(
        spark, "streaming_headcount", output_root, table_path(data_dir, "secondary_enrolment"), repr(config)
    )
    table = f"{folder}/headcount"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        label = f"{batch_id:012d}"
        if st.complete_version(spark, table, label) is not None:
            return
        previous = st.latest_version_before(spark, table, label)
        updates = batch.select("com_id", "school_year_start", "tot")
        merged = updates
        if previous is not None:
            kept = spark.read.schema(HEADCOUNT_SCHEMA).parquet(previous).join(
                updates.select("com_id", "school_year_start"), ["com_id", "school_year_start"], "left_anti"
            )
            merged = kept.unionByName(updates)
        st.write_version(merged.repartition(1), table, label)

    source = read_stream(spark, data_dir, "secondary_enrolment", max_files_per_trigger)
    with _rocksdb_state(spark):
        _run(headcount_updates(source, config).writeStream.outputMode("update"), f"{folder}/checkpoint", upsert)
    latest = st.latest_version(spark, table)
    if latest is None:
        return spark.createDataFrame([], HEADCOUNT_SCHEMA)
    return spark.read.schema(HEADCOUNT_SCHEMA).parquet(latest)


# Validation with quarantine.

def tagged_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Both registers read as streams and stacked on common columns."""
    return au.tagged_registers(
        read_stream(spark, data_dir, "primary_enrolment", max_files_per_trigger),
        read_stream(spark, data_dir, "secondary_enrolment", max_files_per_trigger),
    )


def register_stream_quarantine(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Validate register rows as they stream in; append clean rows and quarantined rows.

    A row is quarantined when its school year lies outside the history years,
    its student id is missing or its grade code is invalid, the first of
    these naming the reason; late rows are judged like any other. Returns the
    quarantine in its reported columns. The clean table sits beside it
    (``<folder>/clean``).
    """
    folder = stream_folder(
        spark,
        "register_stream_quarantine",
        output_root,
        table_path(data_dir, "primary_enrolment"),
        table_path(data_dir, "secondary_enrolment"),
        repr(config),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            st.append_batch(spark, va.clean_rows(batch, config), f"{folder}/clean", batch_id)
            st.append_batch(spark, va.quarantined_rows(batch), f"{folder}/quarantine", batch_id)
        finally:
            batch.unpersist()

    judged = va.judged(tagged_stream(spark, data_dir, max_files_per_trigger), config, require_student=True)
    _run(judged.writeStream.outputMode("append"), f"{folder}/checkpoint", append)
    schema = T.StructType(
        [
            T.StructField("register", T.StringType()),
            T.StructField("school_year_start", T.IntegerType()),
            T.StructField("ele_id", T.LongType()),
            T.StructField("com_id", T.IntegerType()),
            T.StructField("pays_res", T.StringType()),
            T.StructField("grade_code", T.IntegerType()),
            T.StructField("loaded_at", T.TimestampType()),
            T.StructField("reason", T.StringType()),
        ]
    )
    return st.read_appended(spark, f"{folder}/quarantine", schema).select(*va.QUARANTINE_VIEW)


# Corrections.

def register_correction_stream(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep corrected copies of both registers up to date with the correction feed, read as a stream.

    The winning correction per key is streaming state, and each micro-batch
    brings the keys whose winner changed. The batch merges them into the
    register tables and overwrites only the (register, school year)
    partitions that they touch. A deleted record stays as a row marked
    ``deleted``, so that no touched partition ends up empty and is left as it
    was. The arrival order and the batch split do not matter, as a later winner
    replaces an earlier one.

    The new partitions are first written beside the tables, under the id of
    the batch. If the overwriting stops half-way, the restarted batch repeats
    it from there. Those copies can be deleted while the stream is idle.

    The first batch starts from the registers as delivered. A new delivery of
    a register starts new tables, which take the whole feed again.
    """
    delivered = au.tagged_registers(
        read_table(spark, data_dir, "primary_enrolment"), read_table(spark, data_dir, "secondary_enrolment")
    )
    paths = [table_path(data_dir, name) for name in ("primary_enrolment", "secondary_enrolment")]
    folder = stream_folder(
        spark,
        "register_correction_stream",
        output_root,
        table_path(data_dir, "register_corrections"),
        st.input_fingerprint(spark, *paths),
    )
    tables = f"{folder}/registers"
    schema = delivered.withColumn("deleted", F.lit(False)).schema

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Cached behind an exchange: the state's own sort order cannot be kept where one plan reads the cache twice.
        batch = batch.repartition("ele_id").persist()
        try:
            if batch_id == 0:
                current = delivered.withColumn("deleted", F.lit(False))
            else:
                # At most two registers times their school years.
                touched = batch.select(*PARTITIONS).distinct().collect()
                here = [(F.col("register") == t.register) & (F.col("school_year_start") == t.school_year_start) for t in touched]
                current = spark.read.schema(schema).parquet(tables).where(reduce(or_, here, F.lit(False)))
            merged = cr.merge_corrections(current, batch).hint("rebalance", *map(F.col, PARTITIONS))
            with _unsorted_writes(spark):
                changed = st.publish_once(spark, merged, f"{folder}/changed", f"{batch_id:012d}", PARTITIONS)
        finally:
            batch.unpersist()
        writer = spark.read.schema(schema).parquet(changed).write.partitionBy(*PARTITIONS)
        with _unsorted_writes(spark):
            writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(tables)

    source = read_stream(spark, data_dir, "register_corrections", max_files_per_trigger)
    with _rocksdb_state(spark):
        _run(cr.winning_corrections(source).writeStream.outputMode("update"), f"{folder}/checkpoint", merge)
    if st.data_files(spark, tables) is None:
        return delivered
    return spark.read.schema(schema).parquet(tables).where("not deleted").select(*cr.REGISTER_COLUMNS)
