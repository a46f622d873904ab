"""Global sorts and top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sort_rows(df: DataFrame, keys: Sequence[str | Column], ascending: bool | Sequence[bool] = True) -> DataFrame:
    """Global (range-partitioned) sort; one ``ascending`` flag applies to every key."""
    return df.orderBy(*keys, ascending=ascending)


def top_n(df: DataFrame, n: int, order_by: Sequence[Column], rank_name: str | None = "rank") -> DataFrame:
    """The first ``n`` rows of a sort, with an optional 1-based rank column.

    Planned as a per-task top-n followed by a merge of at most n rows per task
    (``TakeOrderedAndProject``), never a full sort.
    """
    head = df.orderBy(*order_by).limit(n)
    if rank_name is None:
        return head
    # The window runs over the n rows the limit kept, in one small partition.
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order_by)).cast("int"))
