"""Cluster vectors around centroids, with Orchard's search for the nearest one.

Each centroid keeps a list of the others, nearest first.  The search for a vector walks the list of
the closest centroid known so far and changes to another list as soon as it meets a closer
centroid.  A centroid more than twice as far from the current one as the vector is cannot be closer, so the walk
ends there.  All vectors of a batch walk at once.

Vectors are rounded to integers first.  Distances and means are then exact, and the result does not depend on how
Spark deals the rows.  Only sums for each centroid leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.llm.common import read_columns
from tunelens.session import freeze

#: Rounded components of this size and more could overflow a squared distance.
TOO_LARGE = 2**26


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared Euclidean distance of each row of ``a`` to the same row of ``b``."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each integer vector, the smaller one of a tie, and the squared distance."""
    between = np.stack([squared_distances(centroids, c[None]) for c in centroids])
    lists = np.argsort(between, axis=1, kind="stable")
    nearest, place = np.zeros(len(vectors), np.int64), np.zeros(len(vectors), np.int64)
    distance = squared_distances(vectors, centroids[:1])
    visited = np.zeros((len(vectors), len(centroids)), bool)
    visited[:, 0] = True
    walking = np.arange(len(vectors))
    while len(walking):
        other = lists[nearest[walking], place[walking]]
        near_enough = between[nearest[walking], other] <= 4 * distance[walking]
        walking, other = walking[near_enough], other[near_enough]
        place[walking] += 1
        new = ~visited[walking, other]
        rows, other = walking[new], other[new]
        visited[rows, other] = True
        found = squared_distances(vectors[rows], centroids[other])
        closer = (found < distance[rows]) | ((found == distance[rows]) & (other < nearest[rows]))
        rows = rows[closer]
        nearest[rows], distance[rows], place[rows] = other[closer], found[closer], 0
        walking = walking[place[walking] < len(centroids)]
    return nearest, distance


def vectors_of(column: pa.ListArray) -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def new_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Means of the vectors nearest to each centroid, rounded down; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                rows = vectors_of(batch.column(0))
                nearest, _ = nearest_centroids(rows, centroids)
                for c in np.unique(nearest):
                    sums[c] += rows[nearest == c].sum(axis=0)
                counts += np.bincount(nearest, minlength=len(centroids))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(used, pa.int64()), "n": pa.array(counts[used], pa.int64()),
                                          "sums": pa.array(sums[used].tolist(), pa.list_(pa.int64()))})

    width = centroids.shape[1]
    parts = vectors.select("vector").mapInArrow(add_up, "cluster long, n long, sums array<long>")
    means = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *(F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"s{i}") for i in range(width)))
    moved = centroids.copy()
    for cluster, n, *sums in means.collect():  # one row for each centroid
        moved[cluster] = [int(s) // n for s in sums]
    return moved


def cluster_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", width: int = 64, scale: int = 64,
                    clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """(key, cluster, distance, cluster_inertia, inertia, centroid) of each vector.

    A component x counts as the integer floor(``scale`` * x).  The first centroids are the vectors with the smallest
    SHA-256 of seed and key.  In each round every vector goes to its nearest centroid, which then moves to the mean of its vectors, rounded
    down.  ``distance`` is squared, and the inertias are its sums over the cluster and over all vectors.

    Vectors that are null, of another width, with a null or non-finite component, or with one of 2**26 or more
    after rounding take no part.  Rows that repeat a key or a vector each count.  Fewer vectors than ``clusters`` make
    as many clusters; an empty table gives an empty result.  Other columns are ignored.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    able = (F.size(vector) == width) & F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * scale) < TOO_LARGE, F.lit(False)))
    vectors = freeze(table.where(able).select(F.col(key).alias("key"), whole.cast("array<long>").alias("vector")), "vectors")
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit("")))
    first = vectors.orderBy(F.sha2(named, 256), "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r[0] for r in first], np.int64).reshape(-1, width)
    for _ in range(rounds if len(first) else 0):
        centroids = new_centroids(vectors, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                nearest, distance = nearest_centroids(vectors_of(batch.column(1)), centroids)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(nearest.astype(np.int32)), pa.array(distance)], names=["key", "cluster", "distance"])

    key_type = vectors.schema["key"].dataType.simpleString()
    placed = freeze(vectors.mapInArrow(assign, f"key {key_type}, cluster int, distance long"), "clusters")
    inertia = {r[0]: r[1] for r in placed.groupBy("cluster").agg(F.sum("distance")).collect()}

    def of_cluster(values: list, kind: str) -> F.Column:
        return F.get(F.array(*map(F.lit, values)).cast(f"array<{kind}>"), F.col("cluster"))

    return placed.select(
        F.col("key").alias(key), "cluster", "distance", of_cluster([inertia.get(c, 0) for c in range(len(first))], "long").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), of_cluster(centroids.tolist(), "array<long>").alias("centroid"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every stored vector, with a checksum of its centroid."""
    placed = cluster_vectors(read_columns(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    return placed.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                         F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
