"""Byte-level BPE encoding and decoding with a two-tier lookup.

A split pattern cuts a text into pieces. A minimal perfect hash of the
vocabulary resolves a piece that is a token as it stands. Any other piece is
merged from its bytes: a heap yields the pair with the lowest rank, leftmost
first, and a linked list joins its two neighbours, so a piece of n bytes takes
n log n steps even if it is a whole text without spaces.

Token ids are packed as little-endian unsigned 32-bit integers.

Defined results: a null text encodes to no ids; text that looks like a special
token is ordinary text; an empty table gives an empty result.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same pattern for the standard library's faster engine, equal on texts in which UNUSUAL finds nothing.
_PLAIN = re.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+""")
_UNUSUAL = re.compile("[\x1c-\x1f\x85²³¹¼-¾԰-\U0010ffff]")
_FULL = regex.compile(PATTERN)
#: Pieces whose ids a Python worker remembers before it starts afresh.
REMEMBERED = 1_000_000


def pieces(text: str) -> list[str]:
    return (_FULL if _UNUSUAL.search(text) else _PLAIN).findall(text)


class PerfectHash:
    """A minimal perfect hash: n keys get the slots 0 to n - 1, by hash and displace.

    Keys fall into buckets; each bucket, largest first, gets the first
    displacement that sends its keys to free slots.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.n, self.seeds = len(keys), np.zeros(max(1, len(keys) // 3), dtype=np.int64)
        hashes = [xxhash.xxh3_128_intdigest(k) for k in keys]
        buckets: dict[int, list[int]] = {}
        for h in hashes:
            buckets.setdefault(h % len(self.seeds), []).append(h >> 32)
        free = bytearray(b"\x01") * self.n
        for bucket, members in sorted(buckets.items(), key=lambda x: (-len(x[1]), x[0])):
            seed = 0
            while True:
                slots = {(h ^ (seed * 0x9E3779B97F4A7C15)) % self.n for h in members}
                if len(slots) == len(members) and all(free[s] for s in slots):
                    break
                seed += 1
            self.seeds[bucket] = seed
            for s in slots:
                free[s] = 0
        self.seeds = self.seeds.tolist()

    def slot(self, key: bytes) -> int:
        h = xxhash.xxh3_128_intdigest(key)
        return ((h >> 32) ^ (self.seeds[h % len(self.seeds)] * 0x9E3779B97F4A7C15)) % self.n


class Tokenizer:
    """Encodes and decodes with a table of ranks (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.tokens = ranks, {i: t for t, i in ranks.items()}
        self.hash = PerfectHash(list(ranks))
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * len(ranks)
        for token, rank in ranks.items():
            self.slots[self.hash.slot(token)] = token, rank
        self.known: dict[str, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is not a token."""
        n, ranks = len(piece), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            j = after[i]
            if j < 0 or j >= n or after[j] != end:
                continue  # one of the two parts has been merged meanwhile
            after[i], after[j] = end, -1
            if end < n:
                before[end] = i
                if (r := ranks.get(piece[i : after[end]])) is not None:
                    heappush(heap, (r, i, after[end]))
            if (h := before[i]) >= 0 and (r := ranks.get(piece[h:end])) is not None:
                heappush(heap, (r, h, end))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i : after[i]]])
            i = after[i]
        return out

    def resolve(self, piece: str) -> bytes:
        data = piece.encode()
        token, rank = self.slots[self.hash.slot(data)]
        return np.array([rank] if token == data else self.merge(data), dtype="<u4").tobytes()

    def encode(self, text: str) -> bytes:
        found, known = pieces(text), self.known
        new = set(found).difference(known)
        if new:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = set(found)
            known.update((p, self.resolve(p)) for p in new)
        return b"".join(map(known.__getitem__, found))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=2)
def _tokenizer(table: bytes) -> Tokenizer:
    """One per Python worker: built for the first batch, kept for later tasks."""
    return Tokenizer({base64.b64decode(t): int(r) for t, r in map(bytes.split, table.splitlines())})


def read_ranks(path: str) -> bytes:
    """The rank file (a token in base64 and its id on each line), read on the driver and sent with the tasks."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, table: bytes, text: str = "text", to: str = "ids") -> DataFrame:
    """Add the packed token ids of ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("binary")
    def of(texts: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(shared.value)
        return pa.array([tokenizer.encode(x or "") for x in texts.to_pylist()], pa.binary())

    return docs.withColumn(to, of(text))


def decode(docs: DataFrame, table: bytes, ids: str = "ids", to: str = "decoded") -> DataFrame:
    """Add the bytes that packed token ids stand for."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("binary")
    def of(packed: pa.Array) -> pa.Array:
        tokenizer = _tokenizer(shared.value)
        return pa.array([tokenizer.decode(x or b"") for x in packed.to_pylist()], pa.binary())

    return docs.withColumn(to, of(ids))
