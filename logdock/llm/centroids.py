"""Clustering vectors around centroids, in exact integers.

Vectors are turned into integers, and their distances to a few fixed pivots
are measured and stored once. In each round, the pivots tell how near a
centroid can be at best: two points lie at least as far apart as their
distances to any pivot differ. Only centroids that may still be the nearest
have their distance computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logdock.llm.vectors import lists, matrix
from logdock.session import materialize, read_table, ship_package

#: Integers from here on could make a squared distance of 64 components exceed 64 bits.
LIMIT = 1 << 27


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all others, exact."""
    return np.stack([np.einsum("ij,ij->i", d, d) for d in (points - other for other in others)], axis=1)


def nearest_centroids(points: np.ndarray, pivot_distances: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, ties to the smaller number, and the squared distance to it."""
    far = np.sqrt(pivot_distances.astype(np.float64))
    centroid_far = np.sqrt(_distances(centroids, pivots).astype(np.float64))
    least = np.zeros((len(points), len(centroids)))
    for k in range(len(pivots)):
        np.maximum(least, np.abs(far[:, k, None] - centroid_far[None, :, k]), out=least)
    least -= 1e-9 * (1 + max(far.max(initial=0), centroid_far.max(initial=0)))  # more than rounding can add
    guess = points - centroids[np.argmin(least, axis=1)]
    may_win = least <= np.sqrt(np.einsum("ij,ij->i", guess, guess).astype(np.float64))[:, None]
    best = np.full(len(points), np.iinfo(np.int64).max)
    cluster = np.zeros(len(points), np.int32)
    for k, centroid in enumerate(centroids):
        rows = np.flatnonzero(may_win[:, k])
        apart = points[rows] - centroid
        distance = np.einsum("ij,ij->i", apart, apart)
        nearer = distance < best[rows]
        best[rows[nearer]], cluster[rows[nearer]] = distance[nearer], k
    return cluster, best


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, width: int = 64) -> tuple[DataFrame, list[list[int]]]:
    """Cluster ``vectors`` (``vec_id``, ``embedding``); returns the members and the centroids.

    A component x counts as the integer floor(``scale`` * x). The first
    centroids are the vectors with the smallest hashes of their ids, so every
    run gives the same clusters. Each round assigns all vectors and moves each
    centroid to the floor of its members' mean; one without members stays. The
    members have ``vec_id``, ``cluster`` and ``distance`` (squared).

    Vectors take no part if they have another length than ``width``, hold null
    or non-finite components, or integers beyond ``LIMIT``. Vectors without an
    id are assigned but never start a cluster. Repeated rows count as often as
    they occur. Fewer vectors than ``clusters`` make fewer centroids, an empty
    table none. Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v.cast("double")) * scale < LIMIT))
    kept = vectors.select(F.col("vec_id").cast("long"), "embedding").where((F.size("embedding") == width) & sound)
    rank = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256)
    first = kept.where("vec_id is not null").orderBy(rank, "embedding").limit(clusters).collect()
    centroids = np.floor(np.array([r.embedding for r in first], np.float64).reshape(-1, width) * scale).astype(np.int64)
    pivots = centroids

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                points = np.floor(matrix(batch.column("embedding")) * scale).astype(np.int64)
                columns = [batch.column("vec_id"), lists(points, pa.int32()), lists(_distances(points, pivots), pa.int64())]
                yield pa.record_batch(columns, names=["vec_id", "point", "pivots"])

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        points, far = (batch.column(c).flatten().to_numpy().astype(np.int64).reshape(batch.num_rows, -1) for c in ("point", "pivots"))
        return points, *nearest_centroids(points, far, centroids, pivots)

    if not len(centroids):
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).limit(0), []
    stored = materialize(kept.mapInArrow(measure, "vec_id long, point array<int>, pivots array<long>"), "points")

    def add_up(centroids: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
            for batch in batches:
                if batch.num_rows:
                    points, cluster, _ = assigned(batch, centroids)
                    counts += np.bincount(cluster, minlength=len(centroids))
                    for k in np.unique(cluster):
                        sums[k] += points[cluster == k].sum(axis=0)
            yield pa.record_batch([pa.array(np.arange(len(sums))), lists(np.column_stack([counts, sums]), pa.int64())], names=["cluster", "sums"])

        return run

    for _ in range(rounds):
        parts = stored.mapInArrow(add_up(centroids), "cluster long, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
        totals = {(r.cluster, r.at): int(r.total) for r in parts.groupBy("cluster", "at").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")).collect()}
        centroids = np.array([[totals[k, i + 1] // totals[k, 0] for i in range(width)] if totals[k, 0] else centroids[k] for k in range(len(centroids))], np.int64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                _, cluster, distance = assigned(batch, centroids)
                yield pa.record_batch([batch.column("vec_id"), pa.array(cluster), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    return stored.mapInArrow(place, "vec_id long, cluster int, distance long"), centroids.tolist()


def clustered_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All ``embeddings`` of 64 components in 16 clusters, with the spread of each cluster and of all."""
    members, centroids = cluster_vectors(read_table(spark, folder, "embeddings"))
    members = materialize(members, "members")
    spread = {r.cluster: int(r.spread) for r in members.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("spread")).collect()}
    rows = [(k, spread.get(k, 0), sum(spread.values()), ",".join(map(str, c))) for k, c in enumerate(centroids)]
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, components string")
    # One row per cluster.
    return members.join(F.broadcast(facts), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
