"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelens.session import freeze


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``edges`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: link every larger neighbour of a node to the smallest one, then
    every smaller one.  The number of rounds grows with the logarithm of the longest path, and each
    round is written to the shared work folder.  Loops and repeated edges do no harm.
    """
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    now, before = freeze(now, "edges"), None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        larger = both.join(nearest, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        smaller = larger.join(lowest, F.col("a") == F.col("u"))
        now = freeze(smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                     .unionAll(lowest.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct(), "edges")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            named = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return named.unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
