"""Drop lines that many documents share, with an index kept as levelled sorted runs.

Documents arrive in batches. The index maps a hash of each line to the number
of documents that hold it and to the largest id among them. It is a set of
sorted runs: a new batch is anti-joined with each run, which drops the lines
that the run has already settled, and what is left becomes a run of its own.
After every few runs of a level these are merged into one run of the next
level, so a batch meets few runs however long the history is. Counts of several
runs add up, whatever the order of the batches. Runs are stored in buckets of
the hash, so a batch is joined with them where they lie.

A line found in enough documents stays only in the one with the largest id.

Defined results: a null text is one empty line; lines shorter than
``min_chars`` are never dropped; rows without an id count as one document older
than all others, and rows that repeat an id as one document; an empty table
gives an empty result.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import WHITE_SPACE, row_key, stored, whole_text
from cohortflow.sources.storage import shared_root

NO_ID = -(2**63)


def line_keys(text: str, min_chars: int) -> list[bytes | None]:
    """128-bit hash of each line, trimmed and with A-Z lower-cased; None for short lines."""
    trimmed = (line.strip(WHITE_SPACE) for line in text.split("\n"))
    return [xxhash.xxh3_128_digest(x.encode().lower()) if len(x) >= min_chars else None for x in trimmed]


def with_line_keys(docs: DataFrame, min_chars: int, to: str = "__keys") -> DataFrame:
    @F.arrow_udf("array<binary>")
    def keys(texts: pa.Array) -> pa.Array:
        return pa.array([line_keys(x or "", min_chars) for x in texts.to_pylist()], pa.list_(pa.binary()))

    return docs.withColumn(to, keys("text"))


@dataclass
class Run:
    """One table of (``key``, ``n`` documents, ``last`` id), for joins and for unions.

    Spark takes a union of bucketed tables for one in buckets and would then
    leave its groups apart, so unions read the files without their buckets.
    """

    buckets: DataFrame
    rows: DataFrame


@dataclass
class LineIndex:
    """Runs of (``key``, ``n`` documents, ``last`` id) by level; a level holds fewer than ``fan_in`` runs."""

    min_docs: int = 3
    fan_in: int = 4
    levels: list[list[Run]] = field(default_factory=list)

    def lines(self) -> DataFrame | None:
        """One row per line over all runs."""
        return merged([run.rows for level in self.levels for run in level])

    def add(self, batch: DataFrame) -> None:
        """Take in (``key``, ``doc_id``) of documents that no earlier batch held."""
        new = batch.distinct().groupBy("key").agg(F.count("*").alias("n"), F.max("doc_id").alias("last"))
        for run in (run for level in self.levels for run in level):
            settled = run.buckets.where(F.col("n") >= self.min_docs).select(F.col("key").alias("__key"), F.col("last").alias("__last"))
            new = new.join(settled, (F.col("key") == F.col("__key")) & (F.col("last") <= F.col("__last")), "left_anti")
        self._put(new, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored_run(run))
        if len(self.levels[level]) == self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._put(merged([run.rows for run in full]), level + 1)


def stored_run(run: DataFrame) -> Run:
    """``run`` written in sorted buckets of its key.

    Spark keeps buckets for tables only, so the run is entered in the catalog
    until it has been looked up; its files stay.
    """
    spark, name = run.sparkSession, f"line_run_{uuid.uuid4().hex}"
    path, buckets = f"{shared_root(spark)}/{name}", int(spark.conf.get("spark.sql.shuffle.partitions"))
    run.write.format("parquet").bucketBy(buckets, "key").sortBy("key").option("path", path).saveAsTable(name)
    found = Run(spark.table(name), spark.read.schema(run.schema).parquet(path))
    spark.sql(f"DROP TABLE {name}")
    return found


def merged(runs: list[DataFrame]) -> DataFrame | None:
    if not runs:
        return None
    every = runs[0]
    for run in runs[1:]:
        every = every.union(run)
    return every if len(runs) == 1 else every.groupBy("key").agg(F.sum("n").alias("n"), F.max("last").alias("last"))


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, batches: int = 5) -> DataFrame:
    """``docs`` with shared lines removed from ``text``; adds ``n_lines`` (before) and ``n_dropped``.

    The table is taken in as ``batches`` batches of ids, as a crawl would deliver it.
    """
    lines = stored(
        with_line_keys(docs, min_chars).select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"),
                                               *row_key("doc_id", "text"), F.posexplode_outer("__keys").alias("line", "key"))
        .where("key is not null")
    )
    index = LineIndex(min_docs)
    for i in range(batches):
        index.add(lines.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == i).select("key", "doc_id"))
    shared = stored(index.lines().where(F.col("n") >= min_docs).select("key", "last"))
    dropped = (
        lines.join(shared, "key").where("doc_id < last").groupBy("__k1", "__k2")
        .agg(F.collect_set("line").alias("__drop"))
    )
    k1, k2 = row_key("doc_id", "text")
    split = F.split(whole_text(), "\n", -1)
    kept = F.array_except(F.sequence(F.lit(0), F.size("__lines") - 1), "__drop")
    rest = F.when(F.col("__drop").isNull(), whole_text()).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("__lines", i)), "\n")
    )
    return (
        docs.withColumns({"__k1": k1, "__k2": k2}).join(dropped, ["__k1", "__k2"], "left").withColumn("__lines", split)
        .withColumns({"text": rest, "n_lines": F.size("__lines").cast("long"),
                      "n_dropped": F.size(F.coalesce("__drop", F.array().cast("array<int>"))).cast("long")})
        .drop("__k1", "__k2", "__lines", "__drop")
    )
