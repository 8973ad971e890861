"""The text operators applied to whole tables, reduced to ids, counts and digests.

Each function takes the folder that holds the tables and returns one row per
document or page.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (
    byte_bpe,
    centroid_clusters,
    disclosure,
    html_template,
    imatch,
    line_dedup,
    line_quality,
    merkle_manifest,
    shard_shuffle,
    simhash_tiles,
    source_mix,
    token_blocks,
    vector_graph,
)
from cohortflow.llm.common import stored, table, tokenizer_file, whole_text
from cohortflow.sources.storage import shared_root


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and which documents the line field keeps."""
    docs = table(spark, folder, "documents")
    model = line_quality.fit_line_field(docs, table(spark, folder, "labels"))
    return line_quality.line_quality(docs, model).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_share"
    )


def shard_places(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document after a uniform shuffle into eight shards."""
    return shard_shuffle.shuffle_into_shards(table(spark, folder, "documents"), shards=8).select(
        "doc_id", (F.octet_length(whole_text()) + 1).cast("long").alias("size"), F.crc32(whole_text().cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def mix_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, beside the target of its source."""
    return source_mix.mix_sources(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id of its near-duplicate group."""
    return simhash_tiles.near_duplicates(table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def edited_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """How like the fingerprint of each text is to that of the text with its last half replaced, and to the next text's."""
    docs = table(spark, folder, "documents").select("doc_id", whole_text().alias("text"))
    lexicon = imatch.fit_lexicon(docs)
    pairs = imatch.with_next(imatch.add_fingerprint(docs, lexicon), "text", "fingerprint")
    n, half = F.char_length("text"), F.expr("char_length(text) div 2").cast("int")
    pairs = pairs.withColumn("edited", F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half)))
    pairs = imatch.add_fingerprint(pairs, lexicon, "edited", "edited_fingerprint")
    own = F.col("fingerprint")
    return pairs.select(
        "doc_id", n.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        imatch.likeness(own, F.col("edited_fingerprint")).alias("near_edited"),
        imatch.likeness(own, F.col("next_fingerprint")).alias("near_next"),
    )


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because later documents hold them too."""
    return line_dedup.drop_shared_lines(table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digest of each document's token ids and of the text decoded from them."""
    ranks = byte_bpe.read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(encoded, ranks).select(
        "doc_id", F.expr("bigint(octet_length(ids) div 4)").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each web page."""
    texts = html_template.extract_main_text(table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of each document's ids, read back from newly written token files."""
    path = f"{shared_root(spark)}/tokens-{uuid.uuid4().hex}"
    with open(tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        token_blocks.write_token_blocks(table(spark, folder, "documents"), f.read(), path, end_id=2)
    return token_blocks.read_token_blocks(spark, path).select(
        "doc_id", "start", F.expr("bigint(octet_length(ids) div 4)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that disclose it."""
    found = disclosure.find_disclosures(table(spark, folder, "documents"))

    def listed(spans: Column, kind: Column | None = None) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"] if kind is None else kind, s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = listed(F.col("entities"))
    return found.select(
        "doc_id", *map(count, disclosure.PATTERNS), F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, listed(F.col("disclosing"), F.lit("word"))), ",").alias("spans"),
    )


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of each vector, its distance to the centroid, and how tight the clusters are."""
    return centroid_clusters.cluster_vectors(table(spark, folder, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256")
    )


def manifest_proofs(spark: SparkSession, folder: str) -> DataFrame:
    """Place of each document in the dataset's tree of hashes, its proof, and whether the proof holds.

    To show that a changed text is noticed, every fifth document (by the
    checksum of its id) is checked with its capital letters lowered.
    """
    docs = table(spark, folder, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    capitals = "".join(map(chr, range(65, 91)))
    lowered = merkle_manifest.leaf_hash(*map(F.col, columns[:-1]), F.translate("text", capitals, capitals.lower()))
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, lowered)
    manifest = merkle_manifest.build(docs, *columns, also={"changed": changed})
    proved = merkle_manifest.prove(manifest).withColumn("folded", merkle_manifest.folded_root(F.coalesce("changed", "hash")))

    def digits(column: str) -> Column:
        return F.lower(F.hex(column))

    return proved.select(
        F.col("id").alias("doc_id"), digits("hash").alias("leaf"), digits("subroot").alias("subroot"), F.lit(manifest.root).alias("root"),
        F.sha2(digits("proof"), 256).alias("proof_sha256"), digits("folded").alias("folded_root"),
        (digits("folded") == F.lit(manifest.root)).alias("verified"),
    )


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = table(spark, folder, "embeddings")
    index = stored(vector_graph.build_index(vectors, ids=6))
    return vector_graph.nearest_vectors(index, vectors.where("vec_id % 50 = 0"), nearest=5)
