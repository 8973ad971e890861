"""Jobs that write tables: the clean register, the corrected registers, published forecasts.

Each job writes under the shared folder named by ``spark.checkpoint.dir``
(or an explicit ``output_root``) as an atomic table version labelled by a
fingerprint of its inputs and parameters. A rerun over the same inputs finds
the finished version and reuses it; a run that stopped half-way left only an
incomplete folder, which readers ignore, so the rerun publishes the same
table. Every job returns the table it wrote, read back.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig
from ..operators import audits as au
from ..operators import corrections as cr
from ..operators import deliveries as dl
from ..operators import flows as fl
from ..operators import history as hi
from ..operators import projection as pr
from ..operators import records as rec
from ..operators import report as rp
from ..operators import validation as va
from ..sources import SCHEMAS, Registers, read_table, source_path
from ..sources import storage as st
from . import forecast as fc

CLEAN_COLUMNS = ["register", "school_year_start", "ele_id", "com_id", "grade", "loaded_at"]
REGISTERS = ("primary_enrolment", "secondary_enrolment")


def _tables(spark: SparkSession, data_dir: str, names) -> list[str]:
    return [source_path(spark, data_dir, n) for n in names]


def _root(spark: SparkSession, output_root: str | None) -> str:
    return (output_root or f"{st.shared_root(spark)}/cohortflow").rstrip("/")


def _config_tag(config: FlowConfig) -> str:
    return repr(config)


def register_load(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
) -> DataFrame:
    """Validate both raw registers into a clean table and a quarantine.

    Registers are read with their declared schemas. A row is clean when its
    school year lies in the history years and its grade code maps to a panel
    grade; clean rows carry the resolved commune and the grade on one scale,
    repeats kept. Rejected rows go to the quarantine with their raw columns
    and the reason. The clean table is partitioned by school year.
    """
    primary = read_table(spark, data_dir, "primary_enrolment")
    secondary = read_table(spark, data_dir, "secondary_enrolment")
    judged = va.judged(au.tagged_registers(primary, secondary), config)
    label = st.input_fingerprint(spark, *_tables(spark, data_dir, REGISTERS), extra=("register_load", _config_tag(config)))
    root = _root(spark, output_root)
    clean = va.clean_rows(judged, config)
    clean_path = st.publish_once(
        spark, clean.hint("rebalance", "school_year_start"), f"{root}/clean_register", label, ["school_year_start"]
    )
    st.publish_once(spark, va.quarantined_rows(judged), f"{root}/register_quarantine", label, ["register"])
    return spark.read.schema(clean.schema).parquet(clean_path).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, output_root: str | None = None) -> DataFrame | None:
    """The newest complete quarantine written by ``register_load``."""
    return st.read_latest(spark, f"{_root(spark, output_root)}/register_quarantine")


def register_correction_merge(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
) -> DataFrame:
    """Apply the correction feed to both registers and write the corrected registers.

    The result is written once, partitioned by register and school year, so
    each register is its own folder (``register=primary`` and
    ``register=secondary``); ``corrections.native_register`` gives either in
    its own column names.
    """
    primary = read_table(spark, data_dir, "primary_enrolment")
    secondary = read_table(spark, data_dir, "secondary_enrolment")
    corrections = read_table(spark, data_dir, "register_corrections")
    corrected = cr.apply_corrections(au.tagged_registers(primary, secondary), cr.winning_corrections(corrections))
    label = st.input_fingerprint(
        spark, *_tables(spark, data_dir, (*REGISTERS, "register_corrections")), extra=("register_correction_merge",)
    )
    path = st.publish_once(
        spark, corrected.hint("rebalance", "register", "school_year_start"),
        f"{_root(spark, output_root)}/corrected_registers", label, ["register", "school_year_start"]
    )
    return spark.read.schema(corrected.schema).parquet(path).select(*cr.REGISTER_COLUMNS)


def forecast_publish(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Run the enrolment report for ``config`` and write it to a dated folder.

    The folder is ``<root>/forecast/base_year=<year>/horizon=<h>/run_date=<date>``;
    within it the report is an atomic version labelled by its inputs, so a
    rerun on the same day over the same inputs publishes nothing new.
    """
    regs = Registers.load(spark, data_dir)
    report = fc.enrolment_report(regs.primary, regs.secondary, regs.communes, config)
    day = (run_date or date.today()).isoformat()
    folder = (
        f"{_root(spark, output_root)}/forecast/base_year={config.base_year}/horizon={config.horizon}/run_date={day}"
    )
    label = st.input_fingerprint(
        spark, *_tables(spark, data_dir, (*REGISTERS, "communes")), extra=("forecast_publish", _config_tag(config))
    )
    path = st.publish_once(spark, report.repartition(1), folder, label)
    return spark.read.parquet(path).select(*report.columns)


def flow_table(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
) -> DataFrame:
    """Write the mean flows per commune and grade as the flow table and return it."""
    regs = Registers.load(spark, data_dir)
    table = fl.flow_table(fc.flow_model(regs.primary, regs.secondary, config).flows, config)
    label = st.input_fingerprint(spark, *_tables(spark, data_dir, REGISTERS), extra=("flow_table", _config_tag(config)))
    path = st.publish_once(spark, table, f"{_root(spark, output_root)}/flow_table", label)
    return spark.read.schema(table.schema).parquet(path)


def incremental_year_refresh(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
    new_year: int | None = None,
) -> DataFrame:
    """Refresh flows, history and the enrolment report after a delivery, with ``new_year`` as base year.

    ``data_dir`` holds the registers as they stand: a new school year is
    appended to them, a corrected delivery overwrites what it replaces, and
    the outputs follow whatever is there. The students are grouped once; flow
    table and forecast are read from the same small table of flows. Returns
    the refreshed report.
    """
    run_config = config if new_year in (None, config.base_year) else config.with_base_year(new_year)
    root = _root(spark, output_root)
    inputs = _tables(spark, data_dir, (*REGISTERS, "communes"))
    label = st.input_fingerprint(spark, *inputs, extra=("incremental_year_refresh", _config_tag(run_config)))
    path = st.complete_version(spark, f"{root}/enrolment_report", label)
    if path is None:
        regs = Registers.load(spark, data_dir)
        flows = st.reliable(fc.flow_model(regs.primary, regs.secondary, run_config).flows)
        st.publish_once(spark, fl.flow_table(flows, run_config), f"{root}/flow_table", label)
        pivot_path = st.publish_once(spark, hi.history_pivot(regs.secondary, run_config), f"{root}/history_pivot", label)
        totals = pr.forecast_totals(pr.cohort_projection_scaled(pr.grade_ladder(flows), run_config), run_config)
        wide = rp.history_with_forecast(spark.read.parquet(pivot_path), totals, run_config)
        path = st.publish_once(spark, rp.enrolment_report(wide, regs.communes, run_config).repartition(1), f"{root}/enrolment_report", label)
    return spark.read.parquet(path)


def student_year_record(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
) -> DataFrame:
    """Write one agreed record per student and school year, corrections applied and conflicts settled, and return it."""
    registers = au.tagged_registers(*(read_table(spark, data_dir, name) for name in REGISTERS))
    corrected = cr.apply_corrections(registers, cr.winning_corrections(read_table(spark, data_dir, "register_corrections")))
    records = rec.student_year_record(corrected, config)
    inputs = _tables(spark, data_dir, (*REGISTERS, "register_corrections"))
    label = st.input_fingerprint(spark, *inputs, extra=("student_year_record", _config_tag(config)))
    path = st.publish_once(
        spark, records.hint("rebalance", "school_year_start"), f"{_root(spark, output_root)}/student_year_record", label, ["school_year_start"]
    )
    return spark.read.schema(records.schema).parquet(path).select(*records.columns)


def delivery_gate(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
) -> DataFrame:
    """Judge each delivered school year and write the accepted ones as register tables, for :func:`accepted_registers` to read."""
    registers = {name: read_table(spark, data_dir, name) for name in REGISTERS}
    verdicts = st.reliable(dl.delivery_gate(au.tagged_registers(*registers.values()), config))
    passed = verdicts.where(F.col("verdict").isin(*dl.ACCEPTED)).select("register", "school_year_start").collect()  # registers x years
    label = _gate_label(spark, data_dir, config)
    for name, register in registers.items():
        years = [r.school_year_start for r in passed if name.startswith(r.register)]
        st.publish_once(spark, register.where(F.col("school_year_start").isin(*years)), f"{_root(spark, output_root)}/accepted/{name}", label)
    return verdicts


def _gate_label(spark: SparkSession, data_dir: str, config: FlowConfig) -> str:
    return st.input_fingerprint(spark, *_tables(spark, data_dir, REGISTERS), extra=("delivery_gate", _config_tag(config)))


def accepted_registers(
    spark: SparkSession, data_dir: str, config: FlowConfig = DEFAULT_CONFIG, output_root: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """The primary and the secondary register that the gate let through from the present delivery, judged now if need be."""
    root, label = f"{_root(spark, output_root)}/accepted", _gate_label(spark, data_dir, config)
    if not all(st.complete_version(spark, f"{root}/{name}", label) for name in REGISTERS):
        delivery_gate(spark, data_dir, config, output_root)
    primary, secondary = (
        spark.read.schema(SCHEMAS[name]).parquet(st.complete_version(spark, f"{root}/{name}", label)) for name in REGISTERS
    )
    return primary, secondary


def register_catalog_tables(
    spark: SparkSession,
    data_dir: str,
    config: FlowConfig = DEFAULT_CONFIG,
    output_root: str | None = None,
    register_schema: str = "dirty",
    master_schema: str = "masterdata",
) -> DataFrame:
    """Publish both registers and the communes as catalog tables and return an inventory read from them.

    A delivery is written to a folder of its own before the table is pointed
    at it, so readers see the old rows or the new ones, never a mixture, and a
    run that stops leaves the table as it was. The same delivery keeps its
    folder and changes nothing.
    """
    root, inventory = f"{_root(spark, output_root)}/catalog", None
    for name in (*REGISTERS, "communes"):
        schema = register_schema if name in REGISTERS else master_schema
        table, df = f"{schema}.{name}", read_table(spark, data_dir, name)
        label = st.input_fingerprint(spark, source_path(spark, data_dir, name), extra=("register_catalog_tables",))
        path = st.publish_once(spark, df, f"{root}/{schema}/{name}", label)
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
        if spark.catalog.tableExists(table):
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(table, path, "parquet", df.schema)
        yearly = name in REGISTERS
        year, loaded = ("school_year_start", F.max("loaded_at")) if yearly else (F.lit(None).cast("int"), F.lit(None).cast("timestamp"))
        held = spark.read.table(table).groupBy(*([year] if yearly else [])).agg(F.count(F.lit(1)).alias("rows"), loaded.alias("last_loaded_at"))
        rows = held.select(F.lit(table).alias("table_name"), F.col(year) if yearly else year.alias("school_year_start"), "rows", "last_loaded_at")
        inventory = rows if inventory is None else inventory.unionByName(rows)
    return inventory
