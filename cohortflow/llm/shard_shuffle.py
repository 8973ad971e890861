"""Shuffle a table uniformly into shards of exact sizes with one exchange.

How many rows each input partition sends to each block of the output is drawn
from the multivariate hypergeometric distribution, which is how the counts of a
uniform shuffle are distributed. Rows are permuted inside their partition,
dealt out by those counts, exchanged, and permuted again inside their block.
Consecutive blocks form a shard; sizes of shards differ by one row at most.

The matrix of counts is never held whole. Its row for one partition comes from
walking down a tree that halves the partitions: each node splits what its
blocks still need between its halves, with a generator seeded by the node, so
every task finds the same numbers alone.

Defined results: rows are never compared, so nulls, long texts and repeated
rows are dealt like any other; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import stored

#: numpy draws hypergeometric numbers for populations under this size.
_NUMPY_LIMIT = 10**9


def draw(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` rows drawn without replacement are among the ``good`` ones."""
    total = good + bad
    if total < _NUMPY_LIMIT:
        return int(rng.hypergeometric(good, bad, sample)) if sample else 0
    if not good or not bad or sample in (0, total):
        return good if sample == total else min(good, sample)
    low, high = max(0, sample - bad), min(good, sample)
    mean = sample * good / total
    spread = math.sqrt(mean * (bad / total) * (total - sample) / (total - 1) + 0.5)

    def weight(k: int) -> float:
        return -sum(map(math.lgamma, (k + 1, good - k + 1, sample - k + 1, bad - sample + k + 1)))

    top = weight(min(high, max(low, (sample + 1) * (good + 1) // (total + 2))))
    while True:  # rejection by the ratio of two uniform numbers
        u, v = 1.0 - rng.random(), rng.random()
        k = math.floor(mean + 0.5 + (1.7156 * spread + 0.8989) * (v - 0.5) / u)
        if low <= k <= high and 2 * math.log(u) <= weight(k) - top:
            return k


def split(rng: np.random.Generator, needs: np.ndarray, rows: int) -> np.ndarray:
    """Share of the first ``rows`` rows in each block's needs, the rest of the rows taking what remains."""
    total = int(needs.sum())
    if total < _NUMPY_LIMIT:
        return rng.multivariate_hypergeometric(needs, rows, method="marginals")
    taken = np.zeros_like(needs)
    for i, need in enumerate(needs.tolist()):
        taken[i] = draw(rng, need, total - need, rows)
        total, rows = total - need, rows - int(taken[i])
    return taken


def partition_counts(starts: np.ndarray, blocks: np.ndarray, partition: int, seed: int) -> np.ndarray:
    """The matrix row of ``partition``: how many of its rows go to each block.

    ``starts`` has the number of rows before each partition and, last, of all.
    """
    low, high, needs = 0, len(starts) - 1, blocks
    while high - low > 1:
        mid = (low + high) // 2
        first = split(np.random.default_rng([seed, low, high]), needs, int(starts[mid] - starts[low]))
        low, high, needs = (low, mid, first) if partition < mid else (mid, high, needs - first)
    return needs


def shuffle_into_shards(docs: DataFrame, shards: int = 8, seed: int = 17, rows_per_block: int = 25_000) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless place in the shard.

    Write the result partitioned by ``shard`` and sorted by ``slot`` to get the
    files. The table is stored once first, so that the two passes over it see
    the same partitions. The driver holds one number per partition.
    """
    rows = stored(docs.withColumn("__row", F.monotonically_increasing_id()))
    counts = dict(rows.groupBy(F.shiftright("__row", 33)).count().collect())
    numbers = {p: i for i, p in enumerate(sorted(counts))}
    starts = np.cumsum([0] + [counts[p] for p in numbers])
    total = int(starts[-1])
    n_blocks = shards * max(1, math.ceil(total / shards / rows_per_block))
    blocks = np.diff([total * b // n_blocks for b in range(n_blocks + 1)])

    @F.arrow_udf("int")
    def deal(ids: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        out, parts = np.empty(len(ids), dtype=np.int32), ids >> 33
        for p in np.unique(parts):
            if dealt.get("partition") != p:
                per_block = partition_counts(starts, blocks, numbers[p], seed)
                order = np.random.default_rng([seed, numbers[p]]).permutation(counts[p])
                dealt.update(partition=p, to=np.repeat(np.arange(len(blocks), dtype=np.int32), per_block)[order])
            here = parts == p
            out[here] = dealt["to"][ids[here] & ((1 << 33) - 1)]
        return pa.array(out)

    dealt: dict = {}
    inside = Window.partitionBy("__block").orderBy(F.xxhash64("__row", F.lit(seed)), "__row")
    per_shard = n_blocks // shards
    before = F.expr(f"__block * {total}L div {n_blocks} - (__block div {per_shard}) * {total}L div {shards}")
    return (
        rows.withColumn("__block", deal("__row"))
        .withColumn("slot", F.row_number().over(inside) - 1 + before)
        .withColumn("shard", F.expr(f"int(__block div {per_shard})"))
        .drop("__row", "__block")
    )
