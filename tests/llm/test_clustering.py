"""Clusters of vectors against a plain computation with Python integers."""

import hashlib
import math

import numpy as np
import pytest

from tunelens.llm.clustering import cluster_vectors, nearest_centroids


def plain_clusters(rows, clusters, rounds):
    """The same clusters, every vector measured against every centroid."""
    vectors = [(k, [math.floor(64 * x) for x in v]) for k, v in rows]
    centroids = [v for _, v in sorted(vectors, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centroids)) for _, v in vectors]

    for _ in range(rounds):
        nearest = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (_, i) in zip(vectors, nearest) if i == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own)]
    return {k: (i, d, centroids[i]) for (k, _), (d, i) in zip(vectors, assign())}


def test_search_finds_the_nearest_centroid_and_the_first_of_a_tie():
    random = np.random.default_rng(1)
    centroids = random.integers(-4, 5, (12, 2))
    centroids[7] = centroids[3]
    vectors = np.concatenate([random.integers(-6, 7, (500, 2)), centroids])
    apart = ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)
    nearest, distance = nearest_centroids(vectors, centroids)
    assert nearest.tolist() == apart.argmin(axis=1).tolist()
    assert distance.tolist() == apart.min(axis=1).tolist()


@pytest.mark.parametrize("count", [400, 5])
def test_clusters_equal_a_plain_computation(spark, count):
    random = np.random.default_rng(2)
    values = (random.normal(size=(count, 8)) + random.integers(0, 3, (count, 1)) * 2).astype(np.float32)
    values[: count // 3] = values[0]  # a third of all rows holds one vector
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(-1, None), (-2, []), (-3, [1.0] * 7), (-4, [float("nan")] * 8), (-5, [float("inf")] * 8), (-6, [1.0] * 7 + [None]), (-7, [1e30] * 8)]
    table = spark.createDataFrame([(k, v, "x", 1) for k, v in rows + odd], "vec_id long, embedding array<float>, key string, cluster int")
    got = cluster_vectors(table.repartition(4), width=8).collect()
    want = plain_clusters(rows, 16, 3)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in got} == want
    assert {r["inertia"] for r in got} == {sum(d for _, d, _ in want.values())}
    assert all(r["cluster_inertia"] == sum(d for i, d, _ in want.values() if i == r["cluster"]) for r in got)


def test_repeated_and_missing_keys_and_an_empty_table(spark):
    table = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (None, [3.0, 3.0])], "vec_id long, embedding array<double>")
    got = cluster_vectors(table, width=2, clusters=2).collect()
    assert sorted((r["vec_id"] or 0) for r in got) == [0, 1, 1]
    assert cluster_vectors(table.limit(0), width=2).count() == 0
