"""Column-level helpers.  Each returns a ``Column`` and stays inside codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number in plain or exponent form, or the literal NaN.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$|^NaN$"

_TWO_POW_53 = float(2 ** 53)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_fixed_width(line: str | Column, start: int, length: int) -> Column:
    """Characters ``start`` .. ``start + length - 1`` (1-based, counting characters).

    A short line yields what exists, possibly the empty string; nothing is trimmed.
    """
    return F.substring(_col(line), start, length)


def unwrap_key(value: str | Column, start: int = 2, length: int = 18) -> Column:
    """Strip one wrapping character (a quote) from an id such as ``'TR...'``."""
    return _col(value).substr(start, length)


def discounted_gain(gain: str | Column, rank: str | Column) -> Column:
    """``gain / log2(rank + 1)``, the DCG term of one ranked item."""
    return _col(gain).cast("double") / F.log2(_col(rank).cast("double") + F.lit(1.0))


def is_decimal_text(value: str | Column) -> Column:
    """True when the text is a decimal number (plain or exponent form) or ``NaN``."""
    return F.coalesce(_col(value).rlike(DECIMAL_PATTERN), F.lit(False))


def row_fraction(seed: int, *cols: str | Column) -> Column:
    """A number in [0, 1) fixed by ``seed`` and the values of ``cols``.

    Rows with equal values get equal fractions wherever they sit, so a split that
    compares this with a threshold does not change with partitioning, reruns or
    lost executors.  Nulls hash differently from every value.
    """
    parts = []
    for c in cols:
        col = _col(c)
        parts.append(F.isnull(col))
        parts.append(col)
    hashed = F.xxhash64(F.lit(int(seed)), *parts)
    return F.shiftrightunsigned(hashed, 11).cast("double") / F.lit(_TWO_POW_53)


def dataset_of_path(path: str | Column) -> Column:
    """The folder part of a path: everything before the last ``/``; ``''`` when none."""
    p = _col(path)
    return F.when(F.instr(p, "/") == 0, F.lit("")).otherwise(
        F.regexp_extract(p, r"^(.*)/[^/]*$", 1))
