"""Clusters against a plain version that measures every distance."""

import hashlib
import math

import numpy as np

from keyflow.llm import clusters

VECTORS = "vec_id long, embedding array<float>, cluster string"


def plain_clusters(rows, k=8, rounds=10):
    usable = [(i, v) for i, v, *_ in rows if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    points = [(i, tuple(math.floor(1024 * float(x)) for x in v)) for i, v in usable]
    place = lambda p: (p[0] is None, hashlib.sha256(f"3:{p[0]}".encode()).hexdigest(), p[1])
    centers = [p for _, p in sorted(points, key=place)[:k]]
    away = lambda p, c: sum((x - y) ** 2 for x, y in zip(p, c))
    pick = lambda p: min(range(len(centers)), key=lambda c: (away(p, centers[c]), c))
    for _ in range(rounds):
        own = [[] for _ in centers]
        for _i, p in points:
            own[pick(p)].append(p)
        centers = [tuple(sum(x) // len(ps) for x in zip(*ps)) if ps else c for c, ps in zip(centers, own)]
    out = [(i, c := pick(p), away(p, centers[c])) for i, p in points]
    sums = [sum(d for _, c, d in out if c == k) for k in range(len(centers))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centers]
    return sorted(((i, c, d, sums[c], sum(sums), digest[c]) for i, c, d in out), key=str)


def random_rows(n, seed=5):
    rng = np.random.default_rng(seed)
    # Few different values, so that many distances tie.
    return [(i, [float(np.float32(x)) for x in rng.integers(-2, 3, 64) / 4 + rng.choice([0, 1e-3])], "x") for i in range(n)]


def test_clusters_equal_the_plain_version(spark):
    rows = random_rows(150)
    rows += [rows[3], (None, rows[5][1], None), (900, rows[5][1], None)]
    odd = [(901, None, None), (902, [1.0] * 63, None), (903, [float("nan")] * 64, None), (904, [None] + [0.0] * 63, None), (905, [float("inf")] * 64, None)]
    df = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    assert sorted(map(tuple, clusters.cluster_vectors(df).collect()), key=str) == plain_clusters(rows)


def test_few_or_no_vectors(spark):
    rows = random_rows(3)
    assert sorted(map(tuple, clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS)).collect()), key=str) == plain_clusters(rows)
    assert clusters.cluster_vectors(spark.createDataFrame([], VECTORS)).collect() == []


def test_alike_vectors_share_the_smaller_cluster(spark):
    rows = [(i, [0.5] * 64, None) for i in range(40)]
    assert {r["cluster"] for r in clusters.cluster_vectors(spark.createDataFrame(rows, VECTORS)).collect()} == {0}


def test_tournament_finds_the_nearest_centroid():
    rng = np.random.default_rng(1)
    points, centers = rng.integers(-9, 9, (500, 6)), rng.integers(-9, 9, (17, 6))
    far = ((points[:, None] - centers[None]) ** 2).sum(2)
    assert (clusters.nearest(points, centers) == far.argmin(1)).all()
