"""Set operations."""

from __future__ import annotations

from pyspark.sql import DataFrame


def union_all(a: DataFrame, b: DataFrame, by_name: bool = True) -> DataFrame:
    """Concatenate, keeping duplicates; columns matched by name unless ``by_name=False``."""
    return a.unionByName(b) if by_name else a.union(b)


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b``; nulls compare equal."""
    return a.subtract(b)
