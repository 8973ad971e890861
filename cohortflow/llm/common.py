"""Helpers shared by the text operators."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.storage import shared_root

#: A word is a run of characters other than the ASCII white space below.
WORD = r"[^\x20\x09-\x0D]+"
WHITE_SPACE = " \t\n\x0b\f\r"


def whole_text(column: str = "text") -> Column:
    """The text of a row; a missing text is an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key(*columns: str) -> list[Column]:
    """96 bits that name a row by the content of ``columns``, never null.

    Rows equal in ``columns`` share the key. It does not depend on how the
    table is split into partitions, so a retried or repeated run agrees.
    """
    return [F.xxhash64(*columns).alias("__k1"), F.hash(*columns).alias("__k2")]


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the ``used`` columns as they are and all others in one, out of the way of columns an operator adds."""
    return docs.select(*used, F.struct(*(c for c in docs.columns if c not in used)).alias("__others"))


def unpacked(df: DataFrame, columns: list[str]) -> DataFrame:
    """The original ``columns`` of a table that :func:`packed` made, in their order."""
    others = df.schema["__others"].dataType.names
    return df.select(*(F.col("__others")[c].alias(c) if c in others else c for c in columns))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared checkpoint folder and read back.

    Used for wide tables that several jobs must see with identical rows, also
    after an executor is lost. Spark's checkpoint folder is cleared by its owner.
    """
    path = f"{shared_root(df.sparkSession)}/text-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, for the operators whose tasks run Python."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A table of ``folder``, with the package at hand on the executors."""
    ship_package(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
