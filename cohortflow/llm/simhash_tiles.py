"""Group near-duplicate documents by SimHash, comparing fingerprints exactly in tiles.

A fingerprint has 64 bits, one for each bit position that is set in over half
of the hashes of the text's word shingles. Two fingerprints are linked when few
enough bits differ, and linked fingerprints form groups.

Distinct fingerprints are packed into tiles: sorted blocks that agree in
population count and in some bit range. Two fingerprints within ``radius`` bits
agree in at least one of ``radius`` + 1 disjoint ranges, and their population
counts differ by ``radius`` at most, so only tiles that meet both conditions
are compared, by exclusive-or and bit counts over whole blocks. No pair within
the radius is missed. A dense pair of tiles yields a spanning set of links, not
all pairs.

Defined results: a text without words has fingerprint 0 and is linked like any
other; rows without an id join groups but never name one unless all its rows
lack an id; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.common import WORD, packed, row_key, unpacked
from cohortflow.llm.components import connected_components
from cohortflow.sources.storage import reliable

_WORDS = re.compile(WORD.encode())
TILE = 4096


def simhash(text: str, shingle: int = 4, seed: int = 42) -> int:
    """The fingerprint of a text as a signed 64-bit number."""
    words = _WORDS.findall(text.encode().lower())  # lower-cases ASCII letters only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(shingle, len(words))))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), dtype=np.uint64)
    ones = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(np.int64)[0])


def link_tiles(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all of ``a`` and ``b`` (unsigned) that pairs within ``radius`` bits connect."""
    group = np.arange(len(b))
    for start in range(0, len(a), 512):
        near = np.bitwise_count(a[start : start + 512, None] ^ b[None, :]) <= radius
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            found = np.unique(group[near[i]])
            if len(found) > 1:
                group[np.isin(group, found[1:])] = found[0]
            yield int(a[start + i]), int(b[found[0]])
    for j in np.flatnonzero(group != np.arange(len(b))).tolist():
        yield int(b[j]), int(b[group[j]])


def bit_ranges(radius: int, distinct: int) -> list[tuple[int, int]]:
    """Shift and width of ``radius`` + 1 disjoint bit ranges; as wide as keeps a tile full, the whole table if small."""
    each = 64 // (radius + 1)
    width = min(each, max(0, (distinct // TILE).bit_length()))
    return [(i * each, width) for i in range(radius + 1)] if width else [(0, 0)]


def links(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) between the distinct ``fingerprint`` values within ``radius`` bits."""
    ranges = bit_ranges(radius, fingerprints.count())
    places = F.array(*(
        F.struct(F.lit(i).alias("range"), F.shiftrightunsigned("fingerprint", s).bitwiseAND((1 << w) - 1).alias("bits"))
        for i, (s, w) in enumerate(ranges)
    ))
    placed = (
        fingerprints.select("fingerprint", F.explode(places).alias("__at"))
        .select("__at.*", F.bit_count("fingerprint").cast("int").alias("ones"), "fingerprint")
        .repartitionByRange("range", "bits", "ones", "fingerprint")
        .sortWithinPartitions("range", "bits", "ones", "fingerprint")
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.column_stack([batch.column(i).to_numpy() for i in range(3)])
            values = batch.column(3).to_numpy()
            cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            edges = [0, *cuts.tolist(), len(values)]
            edges = sorted({*edges, *(i for lo, hi in zip(edges, edges[1:]) for i in range(lo, hi, TILE))})
            spans = [(lo, hi) for lo, hi in zip(edges, edges[1:]) if hi > lo]
            heads = [lo for lo, _ in spans]
            yield pa.record_batch(
                [*(batch.column(i).take(pa.array(heads, pa.int64())) for i in range(3)),
                 pa.array(values[heads]), pa.array([values[lo:hi].tobytes() for lo, hi in spans], pa.binary())],
                names=["range", "bits", "ones", "head", "tile"],
            )

    tiles = reliable(placed.mapInArrow(pack, "range int, bits long, ones int, head long, tile binary"))
    left = tiles.select("range", "bits", F.col("head").alias("__head"), F.col("ones").alias("__ones"), F.col("tile").alias("__tile"),
                        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"))
    pairs = left.join(tiles, ["range", "bits", "ones"]).where("__ones < ones or __head <= head").select("__tile", "tile")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in zip(*(batch.column(i).to_pylist() for i in range(2))):
                found = link_tiles(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), radius)
                ends = np.array([x for x in found if x[0] != x[1]], dtype=np.uint64).reshape(-1, 2).view(np.int64)
                if len(ends):
                    yield pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, its content key, ``fingerprint``, the ``root`` of its group and the group's smallest id, ``component_id``."""

    @F.arrow_udf("long")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(x or "", shingle) for x in texts.to_pylist()], pa.int64())

    rows = reliable(docs.select("doc_id", *row_key("doc_id", "text"), fingerprint("text").alias("fingerprint")))
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("__least"))
    groups = connected_components(links(smallest.select("fingerprint"), radius))
    named = smallest.join(groups, smallest["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "__least", F.coalesce("root", "fingerprint").alias("root")
    )
    names = named.groupBy("root").agg(F.min("__least").alias("component_id"))
    return rows.join(named.join(names, "root").select("fingerprint", "root", "component_id"), "fingerprint")


def drop_near_duplicates(docs: DataFrame, shingle: int = 4, radius: int = 4) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id, repeated rows once."""
    found = near_duplicates(docs, shingle, radius)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("__no"), "doc_id", "__k1", "__k2"))
    kept = found.groupBy("root").agg(first.alias("__first")).select("__first.__k1", "__first.__k2")
    k1, k2 = row_key("doc_id", "text")
    rows = packed(docs, "doc_id", "text").withColumns({"__k1": k1, "__k2": k2})
    return unpacked(rows.join(kept, ["__k1", "__k2"], "left_semi").dropDuplicates(["__k1", "__k2"]), docs.columns)
