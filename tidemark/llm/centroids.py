"""Clusters of vectors around centroids, in whole numbers.

Components are scaled and rounded down to integers, so every distance and every
mean is exact and the result doesn't depend on how Spark deals the rows.

The nearest centroid is found by Orchard's search.  Each centroid has a list of all
others, nearest first.  A vector walks the list of its best centroid so far and
jumps to the list of a closer one whenever it meets one.  It stops where the list
goes beyond twice its distance, strictly, as nothing closer can follow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_input
from tidemark.workspace import new_workspace

CENTROIDS = 40
ROUNDS = 5
SIZE = 64
#: Components are multiples of one over this; scaled ones may reach 2^27, so squares add up exactly.
SCALE = 256
#: Vectors compared at once.
BLOCK = 4096


def whole_vectors(vectors: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Scaled vectors with exactly ``size`` finite components, and which rows those are."""
    rows = np.flatnonzero(pc.equal(pc.list_value_length(vectors), size).fill_null(False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    finite = np.isfinite(values).all(axis=1)
    return np.floor(SCALE * values[finite]).astype(np.int64), rows[finite]


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distance of each row of ``a`` to the same row of ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


class Orchard:
    """Finds the nearest of a few centroids; of equally near ones, the one with the smallest number."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        apart = np.stack([_distances(centroids, c[None]) for c in centroids])
        self.lists = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.lists, axis=1)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, for each vector."""
        count = len(self.centroids)
        best = np.zeros(len(vectors), np.int64)
        distance = _distances(vectors, self.centroids[:1])
        place = np.zeros(len(vectors), np.int64)
        visited = np.zeros((len(vectors), count), bool)
        visited[:, 0] = True
        walking = np.arange(len(vectors))
        while len(walking):
            at, step = best[walking], place[walking]
            within = self.apart[at, step] <= 4 * distance[walking]
            met = self.lists[at, step]
            place[walking] += 1
            fresh = within & ~visited[walking, met]
            rows, met = walking[fresh], met[fresh]
            visited[rows, met] = True
            new = _distances(vectors[rows], self.centroids[met])
            closer = (new < distance[rows]) | ((new == distance[rows]) & (met < best[rows]))
            jumps = rows[closer]
            best[jumps], distance[jumps], place[jumps] = met[closer], new[closer], 0
            walking = walking[within & (place[walking] < count)]
        return best, distance


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Ids and scaled vectors of the usable rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            vectors, rows = whole_vectors(part["vector"], size)
            yield part["id"].take(pa.array(rows)), vectors


def first_centroids(rows: DataFrame, count: int, size: int, seed: int) -> np.ndarray:
    """The usable vectors whose ids have the smallest hashes; equal ids take the smaller vector first."""
    usable = (F.size("vector") == size) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    found = rows.where(usable).orderBy(order, "vector").limit(count).select("vector").toArrow()
    return whole_vectors(found["vector"].combine_chunks(), size)[0]


def means(rows: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The vectors' means around each centroid, rounded down; a centroid without vectors stays."""
    count, size = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Orchard(centroids)
        totals, members = np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for _, vectors in _blocks(batches, size):
            cluster, _ = search.nearest(vectors)
            order = np.argsort(cluster, kind="stable")
            found, starts, n = np.unique(cluster[order], return_index=True, return_counts=True)
            if len(found):
                totals[found] += np.add.reduceat(vectors[order], starts)
                members[found] += n
        at = np.flatnonzero(members)
        columns = [pa.array(at), pa.array(members[at]), pa.array(totals[at].tolist(), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["cluster", "members", "totals"])

    # Each task sends one row per centroid; sums of many tasks may exceed 64 bits.
    sums = rows.select("id", "vector").mapInArrow(add_up, "cluster long, members long, totals array<long>")
    sums = sums.select("cluster", "members", F.posexplode("totals").alias("place", "total"))
    sums = sums.groupBy("cluster", "place").agg(F.sum("members").alias("n"), F.sum(F.col("total").cast("decimal(20,0)")).alias("total"))
    out = centroids.copy()
    for row in sums.collect():  # at most one row per centroid and component
        out[row["cluster"], row["place"]] = int(row["total"]) // row["n"]
    return out


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    count: int = CENTROIDS,
    rounds: int = ROUNDS,
    size: int = SIZE,
    seed: int = 2,
) -> tuple[DataFrame, np.ndarray]:
    """Cluster of every usable vector (``id, cluster, distance``), and the final centroids.

    Vectors with another number of components, or with a null or non-finite one, are left out.
    ``distance`` is squared.  With fewer than ``count`` vectors each starts a cluster; without any,
    the result is empty.  Repeated rows are clustered as often as they occur.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    centroids = first_centroids(rows, count, size, seed)
    for _ in range(rounds if len(centroids) else 0):
        centroids = means(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Orchard(centroids) if len(centroids) else None
        for ids, found in _blocks(batches, size):
            if len(found):
                columns = [ids, *map(pa.array, search.nearest(found))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "cluster", "distance"])

    return rows.mapInArrow(assign, "id long, cluster long, distance long"), centroids


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all, and its centroid's digest."""
    found, centroids = cluster_vectors(read_input(spark, folder, "embeddings"))
    path = f"{new_workspace(spark, 'clusters')}/assigned"
    found.write.parquet(path)
    found = spark.read.parquet(path)
    inertia = {r["cluster"]: int(r["s"]) for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), digest) for i, digest in enumerate(digests)]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    clusters = F.broadcast(spark.createDataFrame(facts, schema))  # one row per centroid
    return found.select(F.col("id").alias("vec_id"), F.col("cluster").cast("int").alias("cluster"), "distance").join(clusters, "cluster")
