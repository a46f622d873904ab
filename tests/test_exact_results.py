"""Ties in recommendation lists, replaced input files and delimited text that keeps every string."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from tunelens.session import reuse
from tunelens.sources.sidecar import sidecar_schema_table
from tunelens.sources.text import read_with_header, write_delimited


def test_replaced_file_leads_to_a_new_build(spark):
    folder = tempfile.mkdtemp()
    path = os.path.join(folder, "track_genres.parquet")
    for n in (3, 5):
        spark.range(n).toPandas().to_parquet(path)
        assert reuse(spark, "count", folder, ("track_genres",), lambda: spark.read.parquet(path).count()) == n


def test_delimited_text_keeps_every_string(spark):
    values = [" a ", "", None, 'say "x"', "two\nlines", "a,b", "back\\slash", "\\N", "%00", "%2C", "100%", "\r", '"']
    df = spark.createDataFrame(list(enumerate(values)), "n int, v string")
    path = os.path.join(tempfile.mkdtemp(), "out")
    write_delimited(df, path, header=True)
    back = read_with_header(spark, path, df.schema)
    assert sorted(map(tuple, back.collect())) == list(enumerate(values))


def test_one_large_delimited_file_is_read_by_several_tasks(spark):
    df = spark.range(40_000).select("id", F.concat(F.lit("two\nlines, "), "id").alias("v"))
    path = os.path.join(tempfile.mkdtemp(), "out")
    write_delimited(df.coalesce(1), path, header=True, sep="\t")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200000")
    try:
        back = read_with_header(spark, path, df.schema, sep="\t")
        assert back.select(F.spark_partition_id()).distinct().count() > 2
        assert back.exceptAll(df).count() == 0 and back.count() == 40_000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_unknown_sidecar_type_fails_at_once(spark):
    sidecar = spark.createDataFrame([(1, "a", "numeric"), (2, "b", "date")], "position int, attribute_name string, attribute_type string")
    with pytest.raises(ValueError, match="date"):
        sidecar_schema_table(sidecar).count()
