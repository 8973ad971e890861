"""Output locations and atomic table versions.

Jobs that write tables root their output in the shared folder that the
session names in ``spark.checkpoint.dir``. A table is a folder of versions;
each run writes a new version and Spark's commit marks it complete with
``_SUCCESS``. Readers take the newest complete version, so a run that stops
half-way leaves the table as it was and a rerun publishes the same content.
Nothing is ever deleted.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSION_PREFIX = "version-"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    On a local master with no setting, a fresh temporary folder is set as the
    checkpoint folder for this session; on a cluster the setting is required,
    because a machine-local folder would not be visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="cohortflow-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def reliable(df: DataFrame) -> DataFrame:
    """``df`` computed once and checkpointed to the shared checkpoint folder.

    Later reads take the written copy, so a lost executor costs a re-read
    instead of recomputing the plan, and every consumer shares one
    computation. The table is cached while the checkpoint writes it, so the
    write reads the cache instead of running the plan a second time.
    """
    shared_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def new_version_path(table_root: str, label: str | None = None) -> str:
    """Path of a fresh version of the table at ``table_root``.

    ``label`` orders versions (a zero-padded batch id, say); by default it is
    the current UTC time.
    """
    if label is None:
        label = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{table_root.rstrip('/')}/{VERSION_PREFIX}{label}-{uuid.uuid4().hex[:8]}"


def write_version(
    df: DataFrame, table_root: str, label: str | None = None, partition_by: list[str] | None = None
) -> str:
    """Write ``df`` as a new version of the table and return its path."""
    path = new_version_path(table_root, label)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Path of the newest complete version of the table, or None."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        key = name[len(VERSION_PREFIX):].rsplit("-", 1)[0]
        if best is None or key > best[0]:
            best = (key, status.getPath().toString())
    return None if best is None else best[1]


def read_latest(spark: SparkSession, table_root: str, schema=None) -> DataFrame | None:
    """Read the newest complete version of the table, or None if there is none."""
    path = latest_version(spark, table_root)
    if path is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


#: Raise it when a change to the code changes what the table-writing jobs publish.
RESULT_VERSION = 2


def data_files(spark: SparkSession, path: str) -> DataFrame | None:
    """``path``, ``modificationTime`` and ``length`` of each data file under ``path``, or None if it does not exist.

    Spark lists the files and reads none of them.
    """
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "modificationTime", "length")


def input_fingerprint(spark: SparkSession, *paths: str, extra: tuple[str, ...] = ()) -> str:
    """Digest of the files under ``paths``, of ``extra`` and of the result version.

    Every file counts with its path, length and modification time, so a rerun
    over unchanged inputs maps to the same label and can reuse a finished
    output, and any added, removed or rewritten file changes the label.
    """
    entries = [str(RESULT_VERSION), *extra]
    for path in paths:
        files = data_files(spark, path)
        if files is None:
            entries.append(f"{path}|missing")
            continue
        one = F.struct(*files.columns)
        entries.append(f"{path}|{tuple(files.agg(F.count('*'), F.bit_xor(F.xxhash64(one)), F.sum(F.hash(one).cast('long'))).first())}")
    return hashlib.sha1("\x00".join(entries).encode()).hexdigest()[:20]


def complete_version(spark: SparkSession, table_root: str, label: str) -> str | None:
    """Path of a complete version of the table carrying ``label``, or None."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    prefix = f"{VERSION_PREFIX}{label}-"
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                return status.getPath().toString()
    return None


def publish_once(
    spark: SparkSession,
    df: DataFrame,
    table_root: str,
    label: str,
    partition_by: list[str] | None = None,
) -> str:
    """Write ``df`` as the version ``label`` of the table unless it is already complete.

    A run that stopped half-way left only an incomplete folder, which readers
    ignore; the rerun writes a fresh folder with the same content. Returns
    the path of the complete version.
    """
    done = complete_version(spark, table_root, label)
    if done is not None:
        return done
    return write_version(df, table_root, label, partition_by)


BATCH_PREFIX = "batch-"


def append_batch(spark: SparkSession, df: DataFrame, table_root: str, batch_id: int) -> str:
    """Append ``df`` to the table as the part of micro-batch ``batch_id``, exactly once.

    A streaming query replays an unfinished batch with the same id and the
    same rows after a restart; if the part of that id is already complete it
    is kept and nothing is written, otherwise a fresh folder is written and an
    incomplete one is left for readers to ignore.
    """
    key = f"{batch_id:012d}"
    done = complete_batches(spark, table_root).get(key)
    if done is not None:
        return done
    path = f"{table_root.rstrip('/')}/{BATCH_PREFIX}{key}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def complete_batches(spark: SparkSession, table_root: str) -> dict[str, str]:
    """Path of the complete part of each batch of an appended table."""
    fs, root = _fs(spark, table_root)
    parts: dict[str, str] = {}
    for status in fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, f"{BATCH_PREFIX}*/_SUCCESS")) or []:
        part = status.getPath().getParent()
        parts.setdefault(part.getName()[len(BATCH_PREFIX):].rsplit("-", 1)[0], part.toString())
    return parts


def read_appended(spark: SparkSession, table_root: str, schema) -> DataFrame:
    """All complete parts of an appended table; empty if none."""
    parts = complete_batches(spark, table_root)
    if not parts:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*parts.values())


def latest_version_before(spark: SparkSession, table_root: str, label: str) -> str | None:
    """Path of the newest complete version whose label sorts before ``label``."""
    fs, root = _fs(spark, table_root)
    if not fs.exists(root):
        return None
    jvm = spark.sparkContext._jvm
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith(VERSION_PREFIX)):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        key = name[len(VERSION_PREFIX):].rsplit("-", 1)[0]
        if key < label and (best is None or key > best[0]):
            best = (key, status.getPath().toString())
    return None if best is None else best[1]
