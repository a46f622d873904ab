"""Approximate nearest neighbours through a low-dimensional stable projection.

Vectors are projected onto a few Gaussian directions.  The squared projected distance of
a pair, divided by its squared true distance, follows a chi-square distribution with as many
degrees of freedom as there are directions.  A kd-tree over the projected vectors of a block
yields a query's neighbours in order of projected distance; each is verified on the original
vectors, until the test says that a vector still unseen and nearer than the k-th best would
very likely have come up by now.

Vectors are dealt into blocks of bounded size, and queries into groups of bounded size.  Every
group of queries meets every block, each pair in a task of its own.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunelens.llm.common import read_columns

#: Directions (even, for the closed form of the chi-square test) and vectors in a leaf of the tree.
DIRECTIONS, LEAF = 8, 512


def chi_square_cdf(x: np.ndarray, directions: int = DIRECTIONS) -> np.ndarray:
    """Chance that a chi-square variable with an even number of degrees of freedom is at most ``x``."""
    half = np.minimum(x / 2, 700.0)
    term, total = np.ones_like(half), np.ones_like(half)
    for i in range(1, directions // 2):
        term = term * half / i
        total = total + term
    return 1.0 - np.exp(-half) * total


def projection(dimensions: int, directions: int = DIRECTIONS, seed: int = 7) -> np.ndarray:
    """The same Gaussian directions in every task."""
    return np.random.default_rng(seed).standard_normal((dimensions, directions))


class ProjectedTree:
    """kd-tree over projected vectors: its leaves with their bounding boxes."""

    def __init__(self, points: np.ndarray) -> None:
        self.points, leaves, open_nodes = points, [], [np.arange(len(points))]
        while open_nodes:
            node = open_nodes.pop()
            if len(node) <= LEAF:
                leaves.append(node)
                continue
            own = points[node]
            axis = np.ptp(own, axis=0).argmax()
            halves = np.argpartition(own[:, axis], len(node) // 2)
            open_nodes += [node[halves[:len(node) // 2]], node[halves[len(node) // 2:]]]
        self.leaves = leaves
        self.low = np.stack([points[x].min(axis=0) for x in leaves])
        self.high = np.stack([points[x].max(axis=0) for x in leaves])

    def nearest_first(self, q: np.ndarray):
        """(positions, squared projected distances) in ascending order, a leaf's worth of them at a time.

        The last value of each step is a squared distance that everything still to come has at least.
        """
        outside = np.maximum(0, np.maximum(self.low - q, q - self.high))
        bounds = (outside ** 2).sum(axis=1)
        order = np.argsort(bounds, kind="stable")
        waiting, far = np.zeros(0, np.int64), np.zeros(0)
        for n, leaf in enumerate(order):
            new = self.leaves[leaf]
            waiting = np.concatenate([waiting, new])
            far = np.concatenate([far, ((self.points[new] - q) ** 2).sum(axis=1)])
            next_bound = bounds[order[n + 1]] if n + 1 < len(order) else np.inf
            ready = far <= next_bound
            if ready.any():
                sure = np.flatnonzero(ready)
                sure = sure[np.argsort(far[sure], kind="stable")]
                yield waiting[sure], min(next_bound, far[~ready].min(initial=np.inf))
                waiting, far = waiting[~ready], far[~ready]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int, sure: float) -> list[tuple[int, int, float]]:
    """(query id, vector id, distance) of the ``k`` nearest found for each query; a query's own id is no candidate."""
    axes = projection(vectors.shape[1])
    tree = ProjectedTree(vectors @ axes)
    out = []
    for q, q_id, flat in zip(queries, query_ids, queries @ axes, strict=True):
        best_id, best = np.zeros(0, np.int64), np.zeros(0)
        for found, next_far in tree.nearest_first(flat):
            found = found[ids[found] != q_id]
            best_id = np.concatenate([best_id, ids[found]])
            best = np.concatenate([best, np.sqrt(((vectors[found] - q) ** 2).sum(axis=1))])
            keep = np.lexsort((best_id, best))[:k]
            best_id, best = best_id[keep], best[keep]
            if len(best) == k and next_far > 0 and (best[-1] == 0 or chi_square_cdf(np.float64(next_far / best[-1] ** 2)) >= sure):
                break
        out += zip([int(q_id)] * len(best), best_id.tolist(), best.tolist(), strict=True)
    return out


def usable(vector: Column) -> Column:
    """Whether a vector takes part: no null or non-finite component, and not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == math.inf))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 10,
                       sure: float = 0.9, block_rows: int = 20_000, group_queries: int = 2_000) -> DataFrame:
    """(query_id, rank, key, score): for each query row its ``k`` nearest other rows by Euclidean distance.

    ``sure`` is the chance with which the stopping test must exclude a nearer vector.  Ties go to the smaller
    key.  Rows with an unusable vector or a null key take no part, only vectors of equal length meet, and of rows
    that repeat a key one is kept.  With fewer candidates than ``k`` all are returned; an empty table gives an
    empty result.  Other columns are ignored.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("v"), is_query.alias("q"))
    rows = rows.where("id is not null").where(usable(F.col("v"))).withColumn("size", F.size("v"))
    rows = rows.groupBy("id").agg(F.min(F.struct("size", "v", "q")).alias("r")).select("id", "r.*")
    total, asked = rows.agg(F.count("*"), F.count(F.when(F.col("q"), 1))).first()
    blocks, groups = max(1, -(-total // block_rows)), max(1, -(-asked // group_queries))
    h = F.xxhash64("id")

    def sent_to_all(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    indexed = rows.select("size", F.pmod(h, F.lit(blocks)).cast("int").alias("block"), sent_to_all(groups).alias("group"), "id", "v")
    queries = rows.where("q").select("size", sent_to_all(blocks).alias("block"), F.pmod(h, F.lit(groups)).cast("int").alias("group"), "id", "v")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            held = held.sort_values("id")
            found = search_block(np.stack(asked["v"]), asked["id"].to_numpy(), np.stack(held["v"]), held["id"].to_numpy(), k, sure)
        return pd.DataFrame(found, columns=["query_id", "id", "score"]).astype({"query_id": "int64", "id": "int64", "score": "float64"})

    pair = ["size", "block", "group"]
    found = queries.groupBy(*pair).cogroup(indexed.groupBy(*pair)).applyInPandas(search, "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth stored vector."""
    vectors = read_columns(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
