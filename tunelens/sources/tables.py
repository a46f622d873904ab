"""Declared schemas of the stored tables, and a reader that enforces them.

A table may be stored as Parquet or as the text files it was delivered in.

Reading with a declared schema (never inference) keeps types stable between
deliveries and lets the Parquet scan prune columns and push filters down.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tunelens.session import stored_path
from tunelens.sources.text import read_delimited, read_lines


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    # one row per delivered (user, song, play count) triplet
    "listens": _schema(("user_id", StringType()), ("song_id", StringType()),
                       ("play_count", IntegerType()), ("source_file", StringType())),
    # one row per line of the song/track mismatch report
    "mismatch_lines": _schema(("line", StringType()), ("source_file", StringType())),
    # one row per line of the manually accepted matches
    "accepted_lines": _schema(("line", StringType()), ("source_file", StringType())),
    # schema sidecar of the audio feature lines
    "feature_attributes": _schema(("position", IntegerType()), ("attribute_name", StringType()),
                                  ("attribute_type", StringType())),
    # one row per line of the audio feature files
    "feature_lines": _schema(("line", StringType()), ("source_file", StringType())),
    # one row per genre assignment
    "track_genres": _schema(("track_id", StringType()), ("genre", StringType())),
    # one row per stored file
    "file_listing": _schema(("path", StringType()), ("size_bytes", LongType()),
                            ("modified_at", TimestampType())),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema.

    Text deliveries (see ``stored_path``) hold the columns before ``source_file``, which is the name
    of the file a row stands in.  A field that does not parse is null.
    """
    path, schema = stored_path(spark, data_dir, name), SCHEMAS[name]
    if path.endswith(".parquet"):
        return spark.read.schema(schema).parquet(path)
    held = StructType([f for f in schema if f.name != "source_file"])
    rows = read_delimited(spark, path, held, sep="\t") if path.endswith(".tsv") else read_lines(spark, path).withColumnRenamed("value", "line")
    named = {"source_file": F.col("_metadata.file_name")} if "source_file" in schema.names else {}
    return rows.withColumns(named).select(*schema.names)
