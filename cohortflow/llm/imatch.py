"""I-Match fingerprints from terms in a band of document frequency.

The lexicon holds the terms whose share of documents lies in a chosen band:
common words say nothing about a text, and rare ones are often typing errors. A
fingerprint hashes the sorted distinct lexicon terms of a text, once for the
whole lexicon and once for each of several random subsets of it, so that a
small edit changes only the hashes of the subsets it touches. The share of
equal hashes is the likeness of two texts.

The lower end of the band bounds the lexicon: at most (mean distinct terms of a
text) / ``low`` terms can reach it, whatever the size of the table.

Defined results: equal texts have equal fingerprints; a text without lexicon
terms is fingerprinted by all its terms; texts without any word are alike; an
empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import WORD, whole_text

_WORDS = re.compile(WORD)
#: Of each random subset: one lexicon term in so many belongs to it. Short texts need rich subsets, long texts sparse ones.
RATES = np.repeat(np.array([16, 64, 256], dtype=np.uint64), 16)
_SALTS = np.arange(1, len(RATES) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_DIGITS = 4
_EMPTY = "-" * _DIGITS


def terms(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct lower-cased words of a text."""
    words = {w.strip(".,;:!?\"'()") for w in _WORDS.findall(text.lower())} - {""}
    return np.sort(np.fromiter((xxhash.xxh64_intdigest(w) for w in words), dtype=np.uint64, count=len(words)))


def fingerprint(text: str, lexicon: np.ndarray) -> str:
    """Hashes of the text's lexicon terms: all of them, then those in each random subset (4 hex digits each)."""
    own = terms(text)
    if len(lexicon) and len(own):
        at = np.minimum(np.searchsorted(lexicon, own), len(lexicon) - 1)
        inside = own[lexicon[at] == own]
        own = inside if len(inside) else own
    mixed = (own[None, :] ^ _SALTS[:, None]) * np.uint64(0xD6E8FEB86659FD93)
    member = (mixed >> np.uint64(40)) & (RATES[:, None] - np.uint64(1)) == 0  # rates are powers of two
    parts = [xxhash.xxh3_64_hexdigest(own.tobytes())[:_DIGITS]]
    parts += [xxhash.xxh3_64_hexdigest(own[m].tobytes())[:_DIGITS] if m.any() else _EMPTY for m in member]
    return "".join(parts)


def document_frequencies(docs: DataFrame) -> DataFrame:
    """In how many documents each term (by hash) occurs. Tasks count before they exchange."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, times, waiting = np.empty(0, np.uint64), np.empty(0, np.int64), []

        def merged() -> tuple[np.ndarray, np.ndarray]:
            every = np.concatenate([values, *waiting])
            weight = np.concatenate([times, np.ones(len(every) - len(values), np.int64)])
            found, at = np.unique(every, return_inverse=True)
            return found, np.bincount(at, weight, len(found)).astype(np.int64)

        for batch in batches:
            for text in batch.column(0).to_pylist():
                waiting.append(terms(text))
            if sum(map(len, waiting)) > 2_000_000:
                (values, times), waiting = merged(), []
        values, times = merged()
        for i in range(0, len(values), 100_000):
            yield pa.record_batch([pa.array(x[i : i + 100_000]) for x in (values.view(np.int64), times)], names=["term", "n"])

    return docs.select(whole_text()).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def fit_lexicon(docs: DataFrame, low: float = 0.001, high: float = 0.1) -> np.ndarray:
    """Sorted hashes of the terms in ``low`` to ``high`` of all documents (at least two)."""
    total = docs.count()
    band = document_frequencies(docs).where(F.col("n").between(max(2, low * total), max(2, high * total)))
    return np.sort(band.select("term").toPandas()["term"].to_numpy(dtype=np.int64).view(np.uint64))


def add_fingerprint(docs: DataFrame, lexicon: np.ndarray, text: str = "text", to: str = "fingerprint") -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("string")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(x or "", shared.value) for x in texts.to_pylist()], pa.string())

    return docs.withColumn(to, of(text))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal hashes among the subsets that hold a term of either text."""

    def one(fingerprint: Column, i: Column) -> Column:
        return F.substring(fingerprint, i * _DIGITS + 1, F.lit(_DIGITS))

    places = F.sequence(F.lit(0), F.lit(len(RATES)))
    used = F.size(F.filter(places, lambda i: (one(a, i) != _EMPTY) | (one(b, i) != _EMPTY)))
    same = F.size(F.filter(places, lambda i: (one(a, i) == one(b, i)) & (one(a, i) != _EMPTY)))
    return same / used


def with_next(docs: DataFrame, *columns: str, rows_per_part: int = 2_000) -> DataFrame:
    """Add ``next_<column>`` of the row that follows by ``doc_id`` (ids null first); after the last comes the first.

    The table is cut into id ranges of about equal length. The first row of each
    range is also sent to the range before it, so one exchange is enough and no
    range depends on another.
    """
    ids = F.coalesce("doc_id", F.lit(-(2**63)))
    parts = min(20_000, max(1, docs.count() // rows_per_part))
    inner = [i / parts for i in range(1, parts)]
    cuts = np.unique(docs.approxQuantile("doc_id", inner, 0.1 / parts) if inner else []).astype(np.int64)

    @F.arrow_udf("int")
    def part_of(values: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts, values.to_numpy(zero_copy_only=False), "right").astype(np.int32))

    firsts = sorted(docs.select(ids.alias("id")).groupBy(part_of("id").alias("part")).agg(F.min("id")).collect())
    heads = np.array([x for _, x in firsts], dtype=np.int64)
    before = np.roll(np.array([p for p, _ in firsts], dtype=np.int32), 1)

    @F.arrow_udf("array<int>")
    def places(values: pa.Array) -> pa.Array:
        values = values.to_numpy(zero_copy_only=False)
        own = np.searchsorted(cuts, values, "right").tolist()
        at = np.minimum(np.searchsorted(heads, values), len(heads) - 1)
        also = np.where(heads[at] == values, before[at], -1).tolist()
        return pa.array([[p] if q < 0 else [p, q] for p, q in zip(own, also)], pa.list_(pa.int32()))

    order = Window.partitionBy("__part").orderBy("__guest", "__id", *columns)
    return (
        docs.withColumn("__id", ids).select("*", F.posexplode_outer(places("__id")).alias("__guest", "__part"))
        .withColumns({f"next_{c}": F.lead(c).over(order) for c in columns}).where("__guest = 0")
        .drop("__id", "__guest", "__part")
    )
