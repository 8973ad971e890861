"""From raw documents to token ids: the stages of a training corpus, each written as Parquet before the next.

Every stage takes the documents its predecessor kept and returns them in the
same columns; the last one returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import byte_bpe, line_dedup, line_quality, simhash_tiles, source_mix
from cohortflow.llm.common import packed, ship_package, stored, table, tokenizer_file, unpacked


def keep_content(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose lines are mostly content."""
    model = line_quality.fit_line_field(docs, table(spark, folder, "labels"))
    return unpacked(line_quality.line_quality(packed(docs, "text"), model).where("kept"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that later documents hold too."""
    rest = unpacked(line_dedup.drop_shared_lines(packed(docs, "doc_id", "text")), docs.columns)
    return rest.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_tiles.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return source_mix.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, packed as little-endian unsigned 32-bit integers."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(docs, ranks)
    return encoded.select("doc_id", "lang", "source", F.expr("bigint(octet_length(ids) div 4)").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", keep_content),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    ship_package(spark)
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder))
    return docs
