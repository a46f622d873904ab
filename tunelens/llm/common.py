"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.session import table_path

#: The bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
#: The same separators as a Java regular expression class.
BLANK_CLASS = r"[\x20\x09-\x0D]"


def read_columns(spark: SparkSession, data_dir: str, table: str, columns: list[str]) -> DataFrame:
    """The named columns of a stored table; whatever else it holds is never read."""
    return spark.read.parquet(table_path(data_dir, table)).select(*columns)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def remove_all(text: Column, characters: str) -> Column:
    """``text`` without any of ``characters``."""
    for c in characters:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variation of it that no column of ``df`` has (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
