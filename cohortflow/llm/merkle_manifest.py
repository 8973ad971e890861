"""Manifest of a dataset as a tree of hashes, with a proof for each row.

A row is a leaf: the hash of its columns. Per group (source, say) leaves stand in
the order of their ids, and each run of 16 consecutive nodes is hashed into one
node of the next level until one is left, the group's root. The roots of the
groups form a tree of the same kind, whose last node names the whole dataset.

The proof of a leaf lists the other nodes of its run on every level up to the
root: whoever holds the row, its place and the proof can compute the root again.
Proofs are made for blocks of consecutive leaves. A block works out which nodes
its leaves need and cannot derive from one another, fetches these few at once,
derives the nodes above its leaves itself, and writes out each proof from there.

Defined results: rows without an id come first, rows without a group form one of
their own, which comes first; rows equal in id stand in the order of their
hashes; an empty table has no leaves and no root.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.common import stored
from cohortflow.sources.storage import reliable

#: Nodes hashed into one.
WIDTH = 16
#: Leaves that prove themselves together.
BLOCK = WIDTH**3
#: The tree over the roots of the groups.
TOP = -1


def leaf_hash(*columns: Column) -> Column:
    """Hash of a row: per column the count of UTF-8 bytes, a colon and the value, or ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts
    )), 256))


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``at``, the gapless place of each row in ``order``, sorting the table in ranges that tasks number alone."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = stored(ranges.withColumn("__row", F.monotonically_increasing_id()))
    part = F.shiftright("__row", 33).alias("__part")
    sizes = ranges.groupBy(part).count()
    before = F.sum("count").over(Window.orderBy("__part")) - F.col("count")  # one row for each range
    return (
        ranges.select("*", part).join(F.broadcast(sizes.select("__part", before.alias("__before"))), "__part")
        .withColumn("at", F.col("__before") + F.col("__row").bitwiseAND((1 << 33) - 1)).drop("__part", "__before", "__row")
    )


def grow(nodes: DataFrame) -> DataFrame:
    """All nodes of the trees over ``nodes`` (``tree``, ``at``, ``rows``: leaves of the tree, ``hash``), with their ``level``."""
    level, every = nodes.select("tree", F.lit(0).alias("level"), "at", F.col("rows").alias("width"), "hash"), []
    while True:
        every.append(level)
        run = F.array_sort(F.collect_list(F.struct("at", "hash")))
        text = F.lower(F.array_join(F.transform(run, lambda x: F.hex(x["hash"])), ""))
        level = reliable(
            level.where("width > 1").groupBy("tree", F.expr(f"at div {WIDTH}").alias("at"))
            .agg(F.first(F.expr(f"(width + {WIDTH - 1}) div {WIDTH}")).alias("width"), F.unhex(F.sha2(text, 256)).alias("hash"))
            .select("tree", F.lit(len(every)).alias("level"), "at", "width", "hash")
        )
        if level.isEmpty():
            nodes = every[0]
            for more in every[1:]:
                nodes = nodes.union(more)
            return nodes


@dataclass(frozen=True)
class Manifest:
    """``leaves`` with their places, the ``nodes`` of all trees and the ``root`` (None for an empty table).

    Leaves have the id and group of their row, ``hash``, ``tree`` (the place of
    the group), ``at`` (the place in the group), ``rows`` and ``subroot`` of the
    group, and the number of ``trees``.
    """

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def build(rows: DataFrame, *columns: str, id: str = "doc_id", group: str = "source", also: dict[str, Column] | None = None) -> Manifest:
    """The manifest over ``columns`` of ``rows``; ``also`` names further values to keep beside each leaf."""
    hashes = stored(rows.select(F.col(id).alias("id"), F.col(group).alias("group"), leaf_hash(*map(F.col, columns)).alias("hash"), *(
        value.alias(name) for name, value in (also or {}).items()
    )))
    leaves = numbered(hashes, "group", "id", "hash")
    groups = reliable(leaves.groupBy("group").agg(F.min("at").alias("first"), F.count("*").alias("rows")))
    trees = numbered(groups, "group").withColumnRenamed("at", "tree")
    same = F.col("group").eqNullSafe(F.col("__group"))
    leaves = leaves.join(trees.withColumnRenamed("group", "__group"), same).withColumn("at", F.col("at") - F.col("first")).drop("__group", "first")

    nodes = grow(leaves)
    roots = nodes.where("width = 1").select("tree", F.col("hash").alias("subroot"))
    count = groups.count()
    top = grow(roots.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("at"), F.lit(count).cast("long").alias("rows"), F.col("subroot").alias("hash")))
    root = top.where("width = 1").select(F.lower(F.hex("hash"))).first()
    leaves = leaves.join(roots, "tree").withColumn("trees", F.lit(count).cast("long"))
    return Manifest(leaves, nodes.union(top), root and root[0])


def widths(leaves: int) -> list[int]:
    """How many nodes each level of a tree has, from its leaves to its root."""
    out = [leaves]
    while out[-1] > 1:
        out.append(-(-out[-1] // WIDTH))
    return out


def run(at: int, width: int) -> range:
    """The places of the run that holds ``at`` on a level of ``width`` nodes."""
    first = at - at % WIDTH
    return range(first, min(first + WIDTH, width))


def missing(places: np.ndarray, leaves: int) -> Iterator[tuple[int, int]]:
    """Level and place of the fewest nodes that, with the leaves at ``places``, give the proofs of them all."""
    for level, width in enumerate(widths(leaves)[:-1]):
        runs = np.unique(places // WIDTH)
        needed = (runs[:, None] * WIDTH + np.arange(WIDTH)).ravel()
        yield from ((level, at) for at in np.setdiff1d(needed[needed < width], places).tolist())
        places = runs


def digest(nodes: list[bytes]) -> bytes:
    return sha256(b"".join(nodes).hex().encode()).digest()


def proofs(known: dict[tuple[int, int, int], bytes], places: list[int], tree: int, rows: int, trees: int) -> dict[int, bytes]:
    """The proof of each leaf at ``places``, given by tree, level and place the leaves and the nodes that :func:`missing` names."""
    steps, at = [], set(places)
    for of, leaves in ((tree, rows), (TOP, trees)):
        level = 0
        for level, width in enumerate(widths(leaves)[:-1], 1):
            steps.append((of, level - 1, width, at))
            at = {a // WIDTH for a in at}
            for a in at:
                if (of, level, a) not in known:
                    known[of, level, a] = digest([known[of, level - 1, s] for s in run(a * WIDTH, width)])
        if of == tree:
            known[TOP, 0, tree], at = known[tree, level, 0], {tree}
    rest = {0: b""}  # what follows in the proof of a node; the same for all nodes of a run
    for of, level, width, at in reversed(steps):
        rest = {a: b"".join(known[of, level, s] for s in run(a, width) if s != a) + rest[a // WIDTH] for a in at}
        if (of, level) == (TOP, 0):
            rest = {0: rest[tree]}
    return rest


def prove(manifest: Manifest, wanted: DataFrame | None = None) -> DataFrame:
    """``wanted`` rows of the manifest's leaves (by default all) with ``proof``: the hashes of all siblings, 32 bytes each, from leaf to root."""
    leaves = manifest.leaves if wanted is None else wanted
    block = F.expr(f"at div {BLOCK}").alias("__block")
    places = "tree long, __block long, of long, level int, at long"

    def coordinates(table: pa.Table) -> pa.Table:
        tree, place, rows, trees = (table.column(c)[0].as_py() for c in ("tree", "__block", "rows", "trees"))
        own = np.unique(table.column("at").to_numpy())
        needs = [(tree, *x) for x in missing(own, rows)] + [(TOP, *x) for x in missing(np.array([tree]), trees)]
        of, level, at = zip(*needs) if needs else ((), (), ())
        return pa.table({
            "tree": pa.array([tree] * len(of), pa.int64()), "__block": pa.array([place] * len(of), pa.int64()),
            "of": pa.array(of, pa.int64()), "level": pa.array(level, pa.int32()), "at": pa.array(at, pa.int64()),
        })

    needed = leaves.select("tree", block, "at", "rows", "trees").groupBy("tree", "__block").applyInArrow(coordinates, places)
    nodes = manifest.nodes.select(F.col("tree").alias("of"), "level", "at", "hash")
    fetched = needed.join(nodes, ["of", "level", "at"]).select("tree", "__block", "of", "level", "at", "hash")

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        if not own.num_rows:
            return own.append_column("proof", pa.array([], pa.binary()))
        tree, rows, trees = (own.column(c)[0].as_py() for c in ("tree", "rows", "trees"))
        places, hashes = own.column("at").to_pylist(), own.column("hash").to_pylist()
        known = dict(zip(zip(*(others.column(c).to_pylist() for c in ("of", "level", "at"))), others.column("hash").to_pylist()))
        known.update(((tree, 0, a), value) for a, value in zip(places, hashes))
        found = proofs(known, places, tree, rows, trees)
        return own.append_column("proof", pa.array([found[a] for a in places], pa.binary()))

    rows = leaves.withColumn("__block", F.expr(f"at div {BLOCK}"))
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in rows.schema)}, proof binary"
    return rows.groupBy("tree", "__block").cogroup(fetched.groupBy("tree", "__block")).applyInArrow(expand, schema).drop("__block")


def climbed(leaf: bytes, at: int, rows: int, tree: int, trees: int, proof: bytes) -> bytes:
    """The root that follows from a leaf, its place and its proof."""
    used = 0
    for place, leaves in ((at, rows), (tree, trees)):
        for width in widths(leaves)[:-1]:
            others, before = len(run(place, width)) - 1, place % WIDTH
            siblings, used = proof[used : used + 32 * others], used + 32 * others
            leaf = digest([siblings[: 32 * before], leaf, siblings[32 * before :]])
            place //= WIDTH
    return leaf


def folded_root(leaf: Column) -> Column:
    """The root that ``leaf`` leads to by the proof of its row; another root than the manifest's shows a changed row."""

    @F.arrow_udf("binary")
    def fold(*columns: pa.Array) -> pa.Array:
        return pa.array(map(climbed, *(x.to_pylist() for x in columns)), pa.binary())

    return fold(leaf, "at", "rows", "tree", "trees", "proof")
