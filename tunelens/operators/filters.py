"""Projections, filters and row-level predicates."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType


def project(df: DataFrame, keep: Iterable[str | Column] | None = None,
            drop: Iterable[str] = (), rename: Mapping[str, str] | None = None) -> DataFrame:
    """Select, drop and rename columns; dropping or renaming an absent column is a no-op."""
    out = df.select(*keep) if keep is not None else df
    drop = [c for c in drop if c in out.columns]
    if drop:
        out = out.drop(*drop)
    if rename:
        present = {k: v for k, v in rename.items() if k in out.columns}
        if present:
            out = out.withColumnsRenamed(present)
    return out


def select_by_type(df: DataFrame, kind: str, first_n: int | None = None) -> DataFrame:
    """Keep the string (``kind="string"``) or numeric (``kind="numeric"``) columns."""
    if kind == "string":
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    elif kind == "numeric":
        names = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    else:
        raise ValueError(f"kind must be 'string' or 'numeric', not {kind!r}")
    if first_n is not None:
        names = names[:first_n]
    return df.select(*names)


def filter_rows(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows satisfying a native predicate (a Column or a SQL expression)."""
    return df.filter(predicate)


def drop_incomplete(df: DataFrame, cols: Iterable[str] | None = None) -> DataFrame:
    """Drop rows holding a null, or a NaN in a floating column, in any of ``cols``."""
    cols = list(cols) if cols is not None else df.columns
    types = {f.name: f.dataType.typeName() for f in df.schema.fields}
    conds = []
    for c in cols:
        cond = F.col(c).isNotNull()
        if types.get(c) in ("double", "float"):
            cond = cond & ~F.isnan(F.col(c))
        conds.append(cond)
    if not conds:
        return df
    pred = conds[0]
    for cond in conds[1:]:
        pred = pred & cond
    return df.filter(pred)


def replace_values(df: DataFrame, mapping: Mapping[str, str], cols: Iterable[str] | None = None) -> DataFrame:
    """Whole-value, case-sensitive substitution of string values."""
    return df.replace(dict(mapping), subset=list(cols) if cols is not None else None)


def binarize_label(df: DataFrame, col: str, positive: str, out: str = "label") -> DataFrame:
    """``out`` is 1 when ``col`` equals ``positive`` exactly, else 0 (null gives 0)."""
    return df.withColumn(out, F.when(F.col(col) == F.lit(positive), 1).otherwise(0).cast("int"))


def threshold_flags(df: DataFrame, cols: Mapping[str, str], threshold: float = 1.5) -> DataFrame:
    """For each ``{source: flag}``, flag = 1 when source >= threshold, else 0."""
    return df.withColumns({flag: F.coalesce((F.col(src) >= F.lit(threshold)).cast("int"), F.lit(0))
                           for src, flag in cols.items()})


def cut_fixed_width(lines: DataFrame, fields: Mapping[str, tuple[int, int]], col: str = "line",
                    keep: Iterable[str] = ()) -> DataFrame:
    """Columns cut from fixed-width text: ``{name: (start, length)}``, 1-based,
    counting characters; short lines give what exists."""
    return lines.select(*keep, *[F.substring(F.col(col), start, length).alias(name)
                                 for name, (start, length) in fields.items()])
