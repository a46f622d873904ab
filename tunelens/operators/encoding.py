"""Dictionary encodings and quantile bucketing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunelens.operators.aggregates import approx_quantiles, exact_quantiles
from tunelens.session import freeze


def dense_index(df: DataFrame, key: str, count_name: str = "rows", idx_name: str = "idx",
                group: str | None = None) -> DataFrame:
    """Dictionary of ``key``: (key, rows, idx) with idx 0-based, most frequent first,
    ties by key ascending.  Null keys are left out.  With ``group``, each group
    value gets its own 0-based numbering (and the group column is kept).

    """
    groups = [group] if group else []
    counts = (df.where(F.col(key).isNotNull())
              .groupBy(*groups, key).agg(F.count(F.lit(1)).cast("long").alias(count_name)))
    numbered = number_rows(counts, [F.col(count_name).desc(), F.col(key).asc()], idx_name, groups)
    return numbered.select(*groups, key, count_name, idx_name)


def number_rows(rows: DataFrame, order: list[Column], idx_name: str = "idx", groups: Sequence[str] = ()) -> DataFrame:
    """``rows`` numbered from 0 in ``order``, within each of ``groups``; ``order`` must not leave ties.

    Built without one global window: the table is
    range-partitioned in index order and sorted within partitions, each row
    takes its position from a monotonically increasing id, and one small table
    of (partition, group) sizes gives the offsets.  The tagged table is written
    once so every use sees the same rows.
    """
    columns, order = rows.columns, [*[F.col(g).asc() for g in groups], *order]
    tagged = (rows.repartitionByRange(*order)
              .sortWithinPartitions(*order)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_mono", F.monotonically_increasing_id()))
    tagged = freeze(tagged, "dictionary_tagged")
    # per (partition, group): how many rows, and the id of the first one
    sizes = tagged.groupBy("_pid", *groups).agg(F.count(F.lit(1)).alias("_size"),
                                                F.min("_mono").alias("_first"))
    before = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", *groups, "_first",
                           F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(offsets, ["_pid", *groups])
            .select(*columns, (F.col("_off") + F.col("_mono") - F.col("_first")).cast("int").alias(idx_name)))


def index_ids(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """One dictionary for several id columns: rows (kind, id, rows, idx), where
    ``cols`` maps a kind name to its column; indexes are per kind.  All kinds
    are numbered in a single pass."""
    long = None
    for kind, col in cols.items():
        part = df.select(F.lit(kind).alias("kind"), F.col(col).cast("string").alias("id"))
        long = part if long is None else long.unionByName(part)
    return dense_index(long, "id", group="kind").select("kind", "id", "rows", "idx")


def index_labels(df: DataFrame, col: str, out: str = "label_index", count_name: str = "rows") -> DataFrame:
    """Class name to 0-based index, most frequent first, ties by name ascending."""
    return dense_index(df, col, count_name=count_name, idx_name=out)


def bucket_cuts(df: DataFrame, col: str, n: int = 6, rel_error: float = 0.0) -> DataFrame:
    """One row, column ``cuts``: the distinct n-quantile cut points of ``col``, ascending.

    With ``rel_error == 0`` cut j is the value at position ceil(j * count / n)
    (exact); otherwise any value within ``rel_error * count`` positions of it.
    """
    names = {f"q{j}": (j, n) for j in range(1, n)}
    if rel_error > 0:
        q = approx_quantiles(df, col, {k: j / n for k, (j, n) in names.items()}, rel_error)
    else:
        q = exact_quantiles(df, col, names)
    arr = F.array(*[F.col(k) for k in names])
    return q.select(F.sort_array(F.array_distinct(F.filter(arr, lambda x: x.isNotNull())))
                    .alias("cuts"))


def apply_buckets(df: DataFrame, col: str, cuts: DataFrame | list, out: str = "bucket") -> DataFrame:
    """Bucket = number of cut points <= value (left-closed buckets); null stays null.

    ``cuts`` is the one-row table from ``bucket_cuts`` (its at most n - 1 values
    are fetched as a literal, the cut points being part of the answer) or a
    list of cut points.
    """
    points = cuts if isinstance(cuts, list) else list(cuts.head()["cuts"] or [])
    value = F.col(col)
    size = F.lit(0)
    for p in sorted(set(points)):
        size = size + F.when(value >= F.lit(p), 1).otherwise(0)
    return df.withColumn(out, F.when(value.isNotNull(), size.cast("double")))


def quantile_buckets(df: DataFrame, col: str, n: int = 6, rel_error: float = 0.0, out: str = "bucket"):
    """Ordinal buckets from n-quantile cut points of ``col``; returns
    ``(cuts, bucketed)`` so the cut points stay visible (skewed data can
    collapse several cuts into one)."""
    cuts = bucket_cuts(df.where(F.col(col).isNotNull()), col, n, rel_error)
    points = list(cuts.head()["cuts"] or [])
    return points, apply_buckets(df, col, points, out)
