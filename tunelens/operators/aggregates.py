"""Counts, group totals, distinct counts, quantiles, summaries and correlations.

Every grouped aggregate here is decomposable (sum, count, min, max, distinct
count), so Spark combines partial results map-side before the shuffle: a key
holding a third of all rows reaches the reducer as one partial row per map task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tunelens.operators.filters import drop_incomplete
from tunelens.session import freeze


def row_count(df: DataFrame, where: Column | str | None = None, name: str = "rows") -> DataFrame:
    """One row: the number of rows, or of rows satisfying ``where``."""
    if where is None:
        return df.agg(F.count(F.lit(1)).alias(name))
    cond = F.expr(where) if isinstance(where, str) else where
    return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).alias(name))


def distinct_values(df: DataFrame, cols: str | Sequence[str]) -> DataFrame:
    """Distinct values (or value combinations) of ``cols``."""
    cols = [cols] if isinstance(cols, str) else list(cols)
    return df.select(*cols).distinct()


def cardinalities(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """Exact distinct counts, one column per ``{output: input}``; a null counts as one value."""
    exprs = []
    for out, col in cols.items():
        has_null = F.max(F.col(col).isNull().cast("int"))
        exprs.append((F.count_distinct(F.col(col)) + has_null).cast("long").alias(out))
    return df.agg(*exprs)


def approx_cardinalities(df: DataFrame, cols: dict[str, str], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of non-null values (relative std. deviation ``rsd``).

    Memory is fixed by ``rsd``, not by the data, so this suits quick profiling
    of very large tables.
    """
    return df.agg(*[F.approx_count_distinct(F.col(c), rsd).cast("long").alias(out)
                    for out, c in cols.items()])


def class_counts(df: DataFrame, col: str | Sequence[str], name: str = "rows") -> DataFrame:
    """Rows per class value (or value combination); null is its own class."""
    cols = [col] if isinstance(col, str) else list(col)
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def user_activity(df: DataFrame, user: str, weight: str, name: str = "total_plays") -> DataFrame:
    """Sum of ``weight`` per user (null when all of a user's weights are null)."""
    return df.groupBy(user).agg(F.sum(F.col(weight).cast("long")).alias(name))


def user_breadth(df: DataFrame, user: str, item: str, name: str = "songs") -> DataFrame:
    """Number of distinct non-null items per user.

    Planned as an aggregate on (user, item) followed by a count per user, so a
    heavy user's rows are spread over many tasks by item before they meet.
    """
    return df.groupBy(user).agg(F.count_distinct(F.col(item)).cast("long").alias(name))


def item_popularity(df: DataFrame, item: str, weight: str, name: str = "total_plays") -> DataFrame:
    """Sum of ``weight`` per item (null when all weights are null)."""
    return user_activity(df, item, weight, name)


def _position(fraction: float | tuple[int, int], n: str) -> Column:
    """1-based position ceil(fraction * n), exact for a rational (num, den); ``n`` names a column."""
    if isinstance(fraction, tuple):
        num, den = fraction
    else:
        den = 10 ** 9
        num = int(round(fraction * den))
        g = math.gcd(num, den)
        num, den = num // g, den // g
    return F.expr(f"(CAST({num} AS BIGINT) * {n} + {den - 1}) div {den}")


def exact_quantiles(df: DataFrame, col: str, fractions: dict[str, float | tuple[int, int]]) -> DataFrame:
    """Discrete quantiles: for each ``{name: fraction}`` the value at position
    ceil(fraction * n) of the n non-null values in ascending order.

    The values are first reduced to a (value, frequency) histogram, which is
    range-partitioned and written.  Positions are running sums within a partition
    plus the sizes of the partitions before it, so no task orders all distinct
    values.  Fractions may be rationals ``(num, den)`` so positions are exact.
    """
    hist = (df.where(F.col(col).isNotNull())
            .groupBy(F.col(col).alias("_v")).agg(F.count(F.lit(1)).alias("_c")))
    hist = freeze(hist.repartitionByRange("_v").withColumn("_pid", F.spark_partition_id()), "histogram")
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    sizes = hist.groupBy("_pid").agg(F.sum("_c").alias("_size"))
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"),
                           F.sum("_size").over(Window.partitionBy()).alias("_n"))
    running = Window.partitionBy("_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = (hist.withColumn("_upto", F.sum("_c").over(running)).join(offsets, "_pid")
           .select("_v", (F.col("_off") + F.col("_upto")).alias("_cum"), "_n"))
    return cum.agg(*[F.min(F.when(F.col("_cum") >= _position(frac, "_n"), F.col("_v"))).alias(name)
                     for name, frac in fractions.items()])


def approx_quantiles(df: DataFrame, col: str, fractions: dict[str, float], rel_error: float = 0.01) -> DataFrame:
    """Quantiles within a rank error of ``rel_error * n`` (Greenwald-Khanna sketches).

    Each answer is an actual data value; memory is fixed by ``rel_error``.
    """
    accuracy = max(1, int(math.ceil(1.0 / rel_error)))
    probs = list(fractions.values())
    arr = F.percentile_approx(F.col(col), probs, accuracy)
    return (df.where(F.col(col).isNotNull()).agg(arr.alias("_q"))
            .select(*[F.col("_q")[i].alias(name) for i, name in enumerate(fractions)]))


def quantiles(df: DataFrame, col: str, probs: Sequence[float] = (0.25,), rel_error: float = 0.0) -> DataFrame:
    """One row with a column ``q<i>`` per probability: exact discrete quantiles
    when ``rel_error`` is 0, sketch-based ones within ``rel_error * n`` ranks otherwise."""
    names = {f"q{i}": p for i, p in enumerate(probs)}
    if rel_error > 0:
        return approx_quantiles(df, col, names, rel_error)
    return exact_quantiles(df, col, names)


def describe_numeric(df: DataFrame, cols: Sequence[str], name: str = "attribute", together: int = 10) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, one row each.

    NaN counts like null.  ``together`` columns are aggregated at a time: an aggregate over
    all of a wide table's columns is too large to be compiled.  Each scan of a columnar table
    reads its own columns only, so nothing is read twice.
    """
    parts = [_describe(df, cols[i:i + together], name) for i in range(0, len(cols), together)]
    return reduce(DataFrame.unionAll, parts)


def _describe(df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    exprs = []
    for c in cols:
        v = F.when(~F.isnan(F.col(c)), F.col(c).cast("double"))
        exprs += [F.count(v).alias(f"{c}__n"), F.avg(v).alias(f"{c}__mean"),
                  F.stddev_samp(v).alias(f"{c}__sd"), F.min(v).alias(f"{c}__min"),
                  F.max(v).alias(f"{c}__max")]
    wide = df.agg(*exprs)
    rows = [F.struct(F.lit(c).alias(name), F.col(f"{c}__n").cast("long").alias("count"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__sd").alias("stddev"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
            for c in cols]
    return wide.select(F.inline(F.array(*rows)))


def average_ranks(rows: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One vector ``_v`` for each row: the rank of each of ``cols`` among all rows, equal values sharing their average.

    ``cols`` must hold no nulls.  Ranks come from a range-partitioned histogram of (column, value), so a value that most
    rows share is one entry there, and joining it back is a join whose large partitions Spark splits.
    """
    rows = freeze(rows.select(F.monotonically_increasing_id().alias("_row"), F.array(*cols).alias("_all")), "ranked-rows")
    values = rows.select("_row", F.posexplode("_all").alias("_c", "_x"))
    hist = values.groupBy("_c", "_x").agg(F.count(F.lit(1)).alias("_n"))
    hist = freeze(hist.repartitionByRange("_c", "_x").withColumn("_pid", F.spark_partition_id()), "histogram")
    before = Window.partitionBy("_c").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    offsets = (hist.groupBy("_c", "_pid").agg(F.sum("_n").alias("_size"))
               .select("_c", "_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off")))
    running = Window.partitionBy("_c", "_pid").orderBy("_x").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranks = (hist.withColumn("_upto", F.sum("_n").over(running)).join(offsets, ["_c", "_pid"])
             .select("_c", "_x", (F.col("_off") + F.col("_upto") - (F.col("_n") - 1) / 2).alias("_rank")))
    ranked = values.join(ranks, ["_c", "_x"]).groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_c", "_rank"))).alias("_r"))
    return ranked.select(array_to_vector(F.col("_r")["_rank"]).alias("_v"))


def correlation_matrix(df: DataFrame, cols: Sequence[str], method: str = "pearson") -> DataFrame:
    """All-pairs correlation, in long form (attr_a, attr_b, corr), over complete rows.

    ``method`` is "pearson", or "spearman" for the correlation of average ranks.
    Rows with a null or NaN in any of ``cols`` are left out first.  The matrix is
    computed by one distributed pass (MLlib); only the column-by-column result
    reaches the driver.  A constant column, or fewer than two rows, gives null;
    the diagonal is exactly 1 otherwise.
    """
    spark = df.sparkSession
    cols = list(cols)
    complete = drop_incomplete(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), cols)
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(complete).select("_v")
    # one pass: the row count and which columns are constant (their correlations are undefined);
    # grouped, as a summary of no rows at all is an error
    summary = Summarizer.metrics("count", "min", "max").summary(F.col("_v"))
    stats = vectors.groupBy(F.lit("all")).agg(summary.alias("_s")).select("_s.*").head()
    n = stats["count"] if stats else 0
    constant = [low == high for low, high in zip(stats["min"], stats["max"], strict=True)] if stats else []
    values: list[list[float | None]] = [[None] * len(cols) for _ in cols]
    if n >= 2:
        if method == "spearman":
            vectors = average_ranks(complete, cols)
        matrix = Correlation.corr(vectors, "_v").head()[0].toArray()
        for i in range(len(cols)):
            for j in range(len(cols)):
                v = float(matrix[i, j])
                if constant[i] or constant[j] or math.isnan(v):
                    values[i][j] = None
                elif i == j:
                    values[i][j] = 1.0
                else:
                    values[i][j] = max(-1.0, min(1.0, v))
    rows = [(a, b, values[i][j]) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    schema = StructType([StructField("attr_a", StringType()), StructField("attr_b", StringType()),
                         StructField("corr", DoubleType())])
    return spark.createDataFrame(rows, schema)


def correlated_pairs(corr: DataFrame, threshold: float = 0.7, absolute: bool = False,
                     both_orders: bool = False, include_perfect: bool = False) -> DataFrame:
    """Column pairs whose correlation lies above ``threshold`` (and below 1).

    Each unordered pair appears once with attr_a < attr_b unless ``both_orders``;
    ``absolute`` also admits strong negative correlations; ``include_perfect``
    admits |r| = 1 off the diagonal.
    """
    r = F.abs(F.col("corr")) if absolute else F.col("corr")
    cond = F.col("corr").isNotNull() & (r > F.lit(threshold))
    cond = cond & ((r <= 1.0) if include_perfect else (r < 1.0))
    order = (F.col("attr_a") != F.col("attr_b")) if both_orders else (F.col("attr_a") < F.col("attr_b"))
    return corr.filter(cond & order)


def collect_ordered(df: DataFrame, keys: Sequence[str], values: dict[str, str],
                    order_by: Sequence[Column], keep: Column | None = None) -> DataFrame:
    """Gather values into arrays ordered by ``order_by``, one row per key.

    The order is part of the collected structs and the array is sorted after
    collection, so it does not depend on row order within partitions.
    ``order_by`` entries are ascending sort keys (negate or flag nulls to
    change direction).  Rows failing ``keep`` add nothing to the arrays but
    still give their key a row (with empty arrays if nothing else is kept).
    """
    sort_fields = [c.alias(f"_k{i}") for i, c in enumerate(order_by)]
    payload = [F.col(src).alias(f"_p_{out}") for out, src in values.items()]
    item = F.struct(*sort_fields, *payload)
    if keep is not None:
        item = F.when(F.coalesce(keep, F.lit(False)), item)
    gathered = df.groupBy(*keys).agg(F.sort_array(F.collect_list(item)).alias("_items"))
    return gathered.select(*keys, *[F.col("_items")[f"_p_{out}"].alias(out) for out in values])


def activity_per_key(df: DataFrame, user: str, item: str, weight: str) -> tuple[DataFrame, DataFrame]:
    """Written per-key tables: (user, _n distinct items) and (item, _w total weight),
    null keys left out.  Pruning cuts and semi-joins both read them."""
    breadth = freeze(user_breadth(df.where(F.col(user).isNotNull()), user, item, "_n"), "user_breadth")
    popularity = freeze(item_popularity(df.where(F.col(item).isNotNull()), item, weight, "_w"),
                        "item_popularity")
    return breadth, popularity


def prune_inactive(df: DataFrame, user: str, item: str, weight: str,
                   fraction: tuple[int, int] = (1, 4),
                   per_key: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Keep rows of users above the ``fraction`` quantile of distinct items and of
    items above the same quantile of total ``weight``, strictly.

    Both cuts come from the unpruned table and are applied once.  Returns
    ``(pruned_rows, cuts)`` where ``cuts`` holds ``user_q`` and ``item_q``.
    Rows with a null user or item are dropped.  ``per_key`` passes tables from
    ``activity_per_key`` already written for ``df``.
    """
    # one row per user and per item; both feed a cut and a semi-join, so they are
    # computed once and written rather than re-derived from the rows four times
    breadth, popularity = per_key if per_key is not None else activity_per_key(df, user, item, weight)
    cuts_user = exact_quantiles(breadth, "_n", {"user_q": fraction})
    cuts_item = exact_quantiles(popularity, "_w", {"item_q": fraction})
    user_q = cuts_user.scalar()
    item_q = cuts_item.scalar()
    active = breadth.where(F.col("_n") > user_q).select(user)
    popular = popularity.where(F.col("_w") > item_q).select(item)
    pruned = df.join(active, user, "left_semi").join(popular, item, "left_semi")
    cuts = cuts_user.select(F.col("user_q").cast("long").alias("user_q"),
                            cuts_item.select(F.col("item_q").cast("long")).scalar().alias("item_q"))
    return pruned.select(*df.columns), cuts
