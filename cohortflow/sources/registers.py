"""Declared schemas and readers of the register tables.

Tables are read with their declared schema, never inferred, so a file with a
drifted type fails at read time instead of producing wrong counts. A table is
addressed either by a folder holding ``<name>.parquet`` or by a catalog name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

PRIMARY_SCHEMA = T.StructType(
    [
        T.StructField("school_year_start", T.IntegerType()),
        T.StructField("ele_id", T.LongType()),
        T.StructField("ele_com_id", T.IntegerType()),
        T.StructField("pays_res", T.StringType()),
        T.StructField("cycle_code", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

SECONDARY_SCHEMA = T.StructType(
    [
        T.StructField("school_year_start", T.IntegerType()),
        T.StructField("ele_id", T.LongType()),
        T.StructField("com_id", T.IntegerType()),
        T.StructField("pays_res", T.StringType()),
        T.StructField("niveau", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

COMMUNES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.IntegerType()),
        T.StructField("nom", T.StringType()),
    ]
)

CORRECTIONS_SCHEMA = T.StructType(
    [
        T.StructField("correction_id", T.LongType()),
        T.StructField("register", T.StringType()),
        T.StructField("school_year_start", T.IntegerType()),
        T.StructField("ele_id", T.LongType()),
        T.StructField("com_id", T.IntegerType()),
        T.StructField("pays_res", T.StringType()),
        T.StructField("grade_code", T.IntegerType()),
        T.StructField("action", T.StringType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "primary_enrolment": PRIMARY_SCHEMA,
    "secondary_enrolment": SECONDARY_SCHEMA,
    "communes": COMMUNES_SCHEMA,
    "register_corrections": CORRECTIONS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def source_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where the files of table ``name`` lie, for a folder of tables as for a catalog schema."""
    if not data_dir.startswith("catalog:"):
        return table_path(data_dir, name)
    qualified = f"{data_dir.removeprefix('catalog:')}.{name}"
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").where("col_name = 'Location'").first()
    if location is None:
        raise ValueError(f"{qualified} is not stored as files, so its changes cannot be noticed")
    return location["data_type"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    ``data_dir`` is a folder of Parquet tables or, as ``catalog:<schema>``, a
    schema of the session's catalog.
    """
    if data_dir.startswith("catalog:"):
        return read_catalog_table(spark, f"{data_dir.removeprefix('catalog:')}.{name}", name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_catalog_table(spark: SparkSession, qualified_name: str, name: str) -> DataFrame:
    """Read a catalog table and project it onto the declared columns of ``name``."""
    schema = SCHEMAS[name]
    df = spark.read.table(qualified_name)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass(frozen=True)
class Registers:
    """The inputs of the enrolment model."""

    primary: DataFrame
    secondary: DataFrame
    communes: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "Registers":
        return cls(
            primary=read_table(spark, data_dir, "primary_enrolment"),
            secondary=read_table(spark, data_dir, "secondary_enrolment"),
            communes=read_table(spark, data_dir, "communes"),
        )


# Files per micro-batch unless the caller says otherwise: a first run over a large
# table is split into bounded batches instead of one batch holding the whole table.
DEFAULT_FILES_PER_TRIGGER = 1000


def read_stream(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` from ``data_dir`` as a stream of its files, with the declared schema.

    A table stored as a folder streams its files as they arrive; a table
    stored as one file streams that file. ``max_files_per_trigger`` bounds
    the size of a micro-batch.
    """
    files = DEFAULT_FILES_PER_TRIGGER if max_files_per_trigger is None else max_files_per_trigger
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files)
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return reader.option("pathGlobFilter", jpath.getName()).parquet(jpath.getParent().toString())
    return reader.parquet(path)
