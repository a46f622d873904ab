"""Reproducible train/test splits.

By default (``method="hash"``) a split decides a row's side from a hash of a
seed and the row's own values (``row_fraction``), never from a random stream:
the answer does not depend on partitioning, task retries after a lost
executor, or which action recomputes the plan, and identical rows always land
on the same side.

``method="random"`` draws a seeded random number per row instead (the classic
``randomSplit`` / ``sampleBy`` behaviour).  Such a draw changes with
partitioning and with every recomputation, so the labelled rows are written
once and read back: every later use sees one and the same draw.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunelens.functions.columns import row_fraction
from tunelens.session import freeze


def _draw(df: DataFrame, seed: int, key_cols: Sequence[str] | None, method: str) -> Column:
    if method == "hash":
        return row_fraction(seed, *(key_cols or df.columns))
    if method == "random":
        return F.rand(seed)
    raise ValueError(f"method must be 'hash' or 'random', not {method!r}")


def _finish(df: DataFrame, method: str) -> DataFrame:
    return freeze(df, "random_split") if method == "random" else df


def random_split(df: DataFrame, weights: Sequence[float] = (0.8, 0.2), seed: int = 6,
                 labels: Sequence[str] = ("train", "test"), key_cols: Sequence[str] | None = None,
                 out: str = "split", method: str = "hash") -> DataFrame:
    """Label each row with one of ``labels``, chosen with probabilities ``weights``.

    The parts are disjoint and cover the input.  ``key_cols`` (default: every
    column) are the values hashed.
    """
    if len(weights) != len(labels):
        raise ValueError("weights and labels must have the same length")
    total = float(sum(weights))
    u = _draw(df, seed, key_cols, method)
    bounds, acc = [], 0.0
    for w in weights[:-1]:
        acc += w / total
        bounds.append(acc)
    expr = F.lit(labels[-1])
    for bound, label in reversed(list(zip(bounds, labels[:-1]))):
        expr = F.when(u < F.lit(bound), F.lit(label)).otherwise(expr)
    return _finish(df.withColumn(out, expr), method)


def stratified_split(df: DataFrame, label: str, fraction: float | Mapping[object, float] = 0.7,
                     seed: int = 1, key_cols: Sequence[str] | None = None, out: str = "split",
                     method: str = "hash") -> DataFrame:
    """Send about ``fraction`` of each class (of ``label``) to ``train``, the rest to ``test``.

    Each row is decided independently, so every class keeps its share and the
    class imbalance is preserved; a mapping gives each class its own fraction.
    """
    u = _draw(df, seed, key_cols, method)
    if isinstance(fraction, Mapping):
        frac: Column = F.lit(None).cast("double")
        for value, f in fraction.items():
            frac = F.when(F.col(label) == F.lit(value), F.lit(float(f))).otherwise(frac)
    else:
        frac = F.lit(float(fraction))
    return _finish(df.withColumn(out, F.when(u < frac, F.lit("train")).otherwise(F.lit("test"))), method)


def interaction_split(df: DataFrame, pinned: Column, test_fraction: float = 0.2, seed: int = 6,
                      key_cols: Sequence[str] | None = None, out: str = "split",
                      ensure_coverage: Sequence[str] = (), method: str = "hash") -> DataFrame:
    """Recommender split: rows where ``pinned`` holds (singleton users or items) are
    always ``train``; every other row is ``test`` with probability ``test_fraction``.

    The decision for unpinned rows is the one ``random_split`` would make with
    weights (1 - test_fraction, test_fraction) on the same key columns.
    ``ensure_coverage`` names key columns (such as the user) whose every value
    must keep a training row: rows of a value left with none go back to
    training, so the model can score that value's held-out rows.
    """
    u = _draw(df, seed, key_cols, method)
    threshold = F.lit(1.0 - float(test_fraction))
    side = F.when(F.coalesce(pinned, F.lit(False)), F.lit("train")).when(
        u < threshold, F.lit("train")).otherwise(F.lit("test"))
    out_df = _finish(df.withColumn(out, side), method)
    for key in ensure_coverage:
        covered = (out_df.where(F.col(out) == "train").select(F.col(key).alias("_covered")).distinct())
        out_df = (out_df.join(covered, out_df[key].eqNullSafe(covered["_covered"]), "left")
                  .withColumn(out, F.when(F.col("_covered").isNull(), F.lit("train")).otherwise(F.col(out)))
                  .drop("_covered"))
    return out_df
