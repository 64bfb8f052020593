"""Clusters of vectors around k centroids, in exact integer arithmetic.

Vectors become integers once, so that every run gives the same clusters whatever
the number and order of tasks.  Lloyd's rounds follow: each vector goes to its
nearest centroid, and each centroid moves to the floored mean of its vectors.

The nearest centroid is found in a knockout tournament.  For centroids p and q
the plane half way between them is fixed by the integer normal 2 (q - p) and the
threshold q.q - p.p: a vector beyond it is nearer to q.  These are worked out once
a round for all pairs, and k - 1 tests per vector leave one winner.  A vector on
the plane is as near to both and stays with the smaller number.  Only the
distance to the winner is ever computed.

Tasks return one sum for each centroid, so a round shuffles a few rows per task
and no vectors, however many of them are alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from keyflow.llm.common import stored

DIMENSIONS, CENTROIDS, ROUNDS, SCALE, SEED = 64, 8, 10, 1024, 3
#: Scaled components beyond this count as this, so that squared distances fit in 64 bits.
LARGEST = 1 << 26


def integer_points(vectors: DataFrame, dimensions: int = DIMENSIONS, scale: int = SCALE) -> DataFrame:
    """vec_id and ``point``, the floored integers of ``scale`` times each component.

    Left out are vectors that are null, of another length, or that hold a null,
    NaN or infinite component."""
    parts = F.transform("embedding", lambda x: x.cast("double"))
    odd = F.exists(parts, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where((F.size("embedding") == dimensions) & ~odd)
    inside = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x * scale))
    return kept.select("vec_id", F.transform(parts, lambda x: F.floor(inside(x)).cast("int")).alias("point"))


def first_centroids(points: DataFrame, k: int = CENTROIDS, seed: int = SEED) -> np.ndarray:
    """The ``k`` points whose ids have the smallest hashes; fewer if there are fewer.

    Points without an id come last, and points with the same id by their components."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = points.select(order.alias("place"), "point").orderBy(F.asc_nulls_last("place"), "point").limit(k).collect()
    return np.array([r["point"] for r in rows], np.int64).reshape(len(rows), -1 if rows else 0)


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Number of each point's nearest centroid, by tests against bisecting planes."""
    normals = 2 * (centroids[None, :] - centroids[:, None])
    lengths = (centroids**2).sum(1)
    thresholds = lengths[None, :] - lengths[:, None]
    best = np.zeros(len(points), np.int64)
    for rival in range(1, len(centroids)):
        beyond = np.einsum("nd,nd->n", points, normals[best, rival]) > thresholds[best, rival]
        best[beyond] = rival
    return best


def squared_distances(points: np.ndarray, centroids: np.ndarray, best: np.ndarray) -> np.ndarray:
    return ((points - centroids[best]) ** 2).sum(1)


def _matrix(batch: pa.RecordBatch, dimensions: int) -> np.ndarray:
    return batch.column("point").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, dimensions)


def cluster_sums(points: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, np.ndarray]]:
    """For each centroid with points: their number, summed distance and summed components."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Columns: number of points, summed distance, then the summed components.
        total = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
        for batch in batches:
            x = _matrix(batch, centroids.shape[1])
            best = nearest(x, centroids)
            rows = np.column_stack([np.ones(len(x), np.int64), squared_distances(x, centroids, best), x])
            for c in np.unique(best):
                total[c] += rows[best == c].sum(0)
        cluster, place = np.indices(total.shape)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster.ravel().astype(np.int32)), pa.array(place.ravel().astype(np.int32)), pa.array(total.ravel())],
            ["cluster", "place", "total"],
        )

    parts = points.select("point").mapInArrow(sums, "cluster int, place int, total bigint")
    found = np.zeros((len(centroids), centroids.shape[1] + 2), np.int64)
    for cluster, place, total in parts.groupBy("cluster", "place").agg(F.sum("total")).collect():
        found[cluster, place] = total
    return {c: (int(row[0]), int(row[1]), row[2:]) for c, row in enumerate(found) if row[0]}


def final_centroids(points: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> np.ndarray:
    """Centroids after ``rounds`` rounds; one without points stays where it is."""
    centroids = first_centroids(points, k, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = centroids.copy()
        for c, (n, _distance, total) in cluster_sums(points, centroids).items():
            moved[c] = total // n
        if (moved == centroids).all():
            break  # Further rounds would change nothing.
        centroids = moved
    return centroids


def assigned(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and squared distance of every point."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch, centroids.shape[1])
            best = nearest(x, centroids)
            columns = [batch.column("vec_id"), pa.array(best.astype(np.int32)), pa.array(squared_distances(x, centroids, best))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    schema = StructType([points.schema["vec_id"], StructField("cluster", IntegerType()), StructField("distance", LongType())])
    return points.mapInArrow(assign, schema)


def cluster_vectors(vectors: DataFrame, k: int = CENTROIDS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Cluster every usable vector of ``vectors`` (vec_id, embedding).

    One row per vector: vec_id, cluster, distance (squared), cluster_inertia and
    inertia (distances summed over the cluster and over all), centroid_sha256 (of
    the cluster's final centroid, its components joined by commas).  Repeated rows
    are clustered each on its own.  Without a usable vector the result is empty."""
    points = stored(integer_points(vectors), "points")
    centroids = final_centroids(points, k, rounds, seed)
    sums = cluster_sums(points, centroids)
    inertia = sum(distance for _n, distance, _total in sums.values())
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    facts = [(c, distance, inertia, digest(c)) for c, (_n, distance, _total) in sums.items()]
    facts = F.broadcast(vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string"))
    return assigned(points, centroids).join(facts, "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
