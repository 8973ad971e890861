"""Vector clusters, nearest vectors and the dataset manifest against plain versions, on small made-up rows and odd tables."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from cohortflow.llm import centroid_clusters, merkle_manifest, queries, vector_graph

VECTORS = "vec_id long, embedding array<float>, label string, cluster string, __id int, score string"


def vectors(n=700, length=8):
    """Made-up vectors in lumps, with copies, a scaled copy, and rows that take no part."""
    r = np.random.default_rng(4)
    centres = r.normal(size=(12, length))
    rows = [(i, (centres[i % 12] + 0.3 * r.normal(size=length)).astype(np.float32).tolist(), "x", "y", 1, None) for i in range(n)]
    rows += [(1000 + i, rows[7][1], None, None, None, None) for i in range(60)]  # one vector that many rows share
    odd = [None, [], [0.0] * length, [None, *[1.0] * (length - 1)], [float("nan")] * length, [float("inf"), *[1.0] * (length - 1)], [1.0, 2.0]]
    return rows + [(2000 + i, v, None, None, None, None) for i, v in enumerate(odd)] + [(None, rows[3][1], None, None, None, None), rows[5]]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame(vectors(), VECTORS).repartition(5).cache()


def plain_clusters(rows, k, rounds, scale, seed):
    ids = [i for i, _ in rows]
    v = np.array([[int(np.floor(scale * float(x))) for x in e] for _, e in rows], dtype=object)
    first = sorted(range(len(ids)), key=lambda i: (ids[i] is None, hashlib.sha256(f"{seed}:{ids[i]}".encode()).hexdigest()))[:k]
    centroids = [list(v[i]) for i in first]
    for last in range(rounds + 1):
        far = [[sum((a - b) ** 2 for a, b in zip(x, c)) for c in centroids] for x in v]
        own = [d.index(min(d)) for d in far]
        if last == rounds:
            return sorted(((i, c, d[c]) for i, c, d in zip(ids, own, far)), key=str), centroids
        for c in set(own):
            members = [x for x, o in zip(v, own) if o == c]
            centroids[c] = [sum(column) // len(members) for column in zip(*members)]


@pytest.mark.parametrize("rounds", [0, 1, 6, 23])
def test_clusters_equal_a_plain_version(table, rounds, monkeypatch):
    monkeypatch.setattr(centroid_clusters, "HISTORY", 4)
    got = centroid_clusters.cluster_vectors(table, clusters=5, rounds=rounds, length=8, scale=100, seed=9).collect()
    sound = [(i, e) for i, e, *_ in vectors() if e and len(e) == 8 and all(x is not None and np.isfinite(x) for x in e)]
    want, centroids = plain_clusters(sound, 5, rounds, 100, 9)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in got), key=str) == want
    assert all(r.centroid == centroids[r.cluster] for r in got)
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    assert all(r.cluster_inertia == sum(x.distance for x in got if x.cluster == r.cluster) for r in got[:20])


def test_few_or_no_vectors_give_few_or_no_clusters(table, spark):
    assert centroid_clusters.cluster_vectors(table.where("false"), length=8).collect() == []
    three = centroid_clusters.cluster_vectors(table.where("vec_id < 3"), length=8).collect()
    assert sorted(r.cluster for r in three) == [0, 1, 2] and {r.distance for r in three} == {0}


def test_components_too_large_for_exact_distances_are_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        centroid_clusters.cluster_vectors(spark.createDataFrame([(1, [1e9, 1.0])], "vec_id long, embedding array<double>"), length=2).collect()


def plain_nearest(rows, queries, k):
    """For each query id the exact scores of its ``k`` best rows."""
    sound = [(i, np.array(e, dtype=float)) for i, e in rows if e and all(x is not None and np.isfinite(x) for x in e) and any(e)]
    out = {}
    for q, v in sound:
        if q in queries:
            scores = [(-(v @ w) / np.sqrt((v @ v) * (w @ w)), i) for i, w in sound if i != q and len(w) == len(v)]
            out[q] = sorted(-s for s, _ in scores)[-k:][::-1]
    return out


def test_nearest_vectors_recall_and_order(table):
    index = vector_graph.build_index(table, ids=6)
    got = vector_graph.nearest_vectors(index, table.where("vec_id % 10 = 0").dropDuplicates(["vec_id"]), nearest=5).collect()
    want = plain_nearest([(i, e) for i, e, *_ in vectors()], set(range(0, 3000, 10)), 5)
    found = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r)
    assert found.keys() == {q for q, scores in want.items() if scores}
    hits = sum(abs(r.score - s) < 1e-9 for q, rows in found.items() for r, s in zip(rows, want[q]))
    assert hits >= 0.95 * sum(map(len, want.values()))
    for q, rows in found.items():
        assert [r["rank"] for r in rows] == [1, 2, 3, 4, 5] and q not in {r.vec_id for r in rows}
        assert [(-r.score, r.vec_id) for r in rows] == sorted((-r.score, r.vec_id) for r in rows)
    assert [r.vec_id for r in found[1000]] == [7, 1001, 1002, 1003, 1004]  # ties go to smaller ids


def test_shards_and_small_tables(spark, table, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", 150)
    index = vector_graph.build_index(table, ids=6).cache()
    assert index.select("shard").distinct().count() >= 4
    sizes = index.groupBy("shard", "length").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("top")).collect()
    assert all(r.n == r.slots == r.top + 1 for r in sizes)
    got = vector_graph.nearest_vectors(index, table.where("vec_id in (3, 1000)"), nearest=3).collect()
    assert sorted((r.query_id, r["rank"]) for r in got) == [(q, k) for q in (3, 1000) for k in (1, 2, 3)]
    few = table.where("vec_id in (10, 11, 12)")
    got = vector_graph.nearest_vectors(vector_graph.build_index(few, ids=6), few, nearest=5).collect()
    assert sorted((r.query_id, r["rank"]) for r in got) == [(q, k) for q in (10, 11, 12) for k in (1, 2)]
    none = table.where("false")
    assert vector_graph.nearest_vectors(vector_graph.build_index(none, ids=6), none).collect() == []


def test_every_vector_can_be_reached():
    r = np.random.default_rng(2)
    lump = r.normal(size=16) + 0.001 * r.normal(size=(900, 16))
    own = vector_graph.unit(np.concatenate([lump, r.normal(size=(900, 16))]))
    edges = vector_graph.build(own)
    seen, wave = set(), {vector_graph.centre(own)}
    while wave:
        seen |= wave
        wave = set(edges[list(wave)].ravel().tolist()) - seen - {-1}
    assert len(seen) >= 0.999 * len(own)


def H(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([H("".join(levels[-1][i : i + 16])) for i in range(0, len(levels[-1]), 16)])
    return levels


def test_manifest_equals_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "BLOCK", 64)  # several blocks for a group
    r = random.Random(3)
    rows = [(i, r.choice(["a", "é", "Z", None]), r.choice(["x:1", "", None, "long " * 50]), i) for i in range(700)]
    rows += [(900, "single", "one row", 0), rows[4], rows[4], (None, "a", "no id", 1), (None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, at long").repartition(6)
    manifest = merkle_manifest.build(docs, "doc_id", "source", "text")
    got = merkle_manifest.prove(manifest).withColumn("folded", merkle_manifest.folded_root(F.col("hash"))).collect()

    groups = {}
    for i, source, text, _ in rows:
        leaf = H("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, text)))
        groups.setdefault(source, []).append((i is not None, i, leaf))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_levels([leaf for *_, leaf in sorted(groups[s], key=lambda x: (x[0], x[1] or 0, x[2]))]) for s in names]
    top = plain_levels([t[-1][0] for t in trees])
    assert manifest.root == top[-1][0] and len(got) == len(rows)
    for row in got:
        siblings = []
        for levels, at in ((trees[row.tree], row["at"]), (top, row.tree)):
            for nodes in levels[:-1]:
                first = at - at % 16
                siblings += [x for i, x in enumerate(nodes[first : first + 16], first) if i != at]
                at //= 16
        assert row.hash.hex() == trees[row.tree][0][row["at"]] and row.proof.hex() == "".join(siblings)
        assert row.folded.hex() == manifest.root


def test_a_few_rows_can_be_proved_alone_and_changes_are_noticed(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.col("id").cast("string").alias("text"))
    manifest = merkle_manifest.build(docs, "doc_id", "text")
    wanted = manifest.leaves.where("id in (0, 17, 18, 4999)")
    got = merkle_manifest.prove(manifest, wanted).withColumns({
        "right": merkle_manifest.folded_root(F.col("hash")),
        "wrong": merkle_manifest.folded_root(merkle_manifest.leaf_hash(F.col("id"), F.lit("another text"))),
    }).collect()
    assert len(got) == 4 and all(r.right.hex() == manifest.root != r.wrong.hex() for r in got)


def test_missing_nodes_are_those_that_cannot_be_derived():
    assert list(merkle_manifest.missing(np.arange(40), 40)) == []
    assert list(merkle_manifest.missing(np.array([0, 1]), 20)) == [(0, i) for i in range(2, 16)] + [(1, 1)]
    assert list(merkle_manifest.missing(np.array([19]), 20)) == [(0, 16), (0, 17), (0, 18), (1, 0)]
    assert list(merkle_manifest.missing(np.array([0]), 1)) == []


def test_an_empty_table_has_no_root(spark):
    manifest = merkle_manifest.build(spark.createDataFrame([], "doc_id long, source string, text string"), "doc_id", "text")
    assert manifest.root is None and merkle_manifest.prove(manifest).collect() == []


@pytest.mark.parametrize("query", [queries.vector_clusters, queries.vector_neighbours, queries.manifest_proofs])
def test_queries_run_on_odd_tables(spark, odd_dir, query):
    assert query(spark, odd_dir).count() > 0
