"""Operators on small hand-built inputs with known answers, including nulls,
ties and repeated keys."""

from __future__ import annotations

import gzip
import math
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType
from tunelens.operators import aggregates as agg
from tunelens.operators.encoding import apply_buckets, bucket_cuts, dense_index
from tunelens.operators.joins import exclude_keys
from tunelens.operators.sets import except_distinct
from tunelens.operators.splits import random_split, stratified_split
from tunelens.sources.sidecar import parse_delimited_lines, sidecar_schema_table
from tunelens.sources.text import count_records, list_files, read_delimited, write_delimited


def test_read_delimited_makes_malformed_fields_null(spark):
    # deliberately malformed lines, made up for the test
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("x,1\ny,?\nz\n")
    schema = StructType([StructField("k", StringType()), StructField("v", DoubleType())])
    rows = sorted(tuple(r) for r in read_delimited(spark, folder, schema).collect())
    assert rows == [("x", 1.0), ("y", None), ("z", None)]


def test_parse_lines_like_the_csv_reader(spark):
    # made-up feature lines for the test: well formed, blank, bad number, one extra field
    lines = spark.createDataFrame([("1.5,NaN,'a'",), ("",), ("?,2",), ("1,2,3,'x'",)], "line string")
    schema = StructType([StructField("a", DoubleType()), StructField("b", DoubleType()),
                         StructField("c", StringType())])
    rows = parse_delimited_lines(lines, schema).collect()
    assert len(rows) == 3
    got = {r["c"]: r for r in rows}
    assert got["'a'"]["a"] == 1.5 and math.isnan(got["'a'"]["b"])
    assert got[None]["a"] is None and got[None]["b"] == 2.0
    assert got["3"]["b"] == 2.0


def test_sidecar_rejects_unknown_types(spark):
    ok = spark.createDataFrame([(1, "a", " Numeric "), (2, "b", "STRING")], "position int, n string, t string")
    rows = sidecar_schema_table(ok, name="n", kind="t").orderBy("position").collect()
    assert [r["spark_type"] for r in rows] == ["double", "string"]
    bad = spark.createDataFrame([(1, "a", "date")], "position int, n string, t string")
    with pytest.raises(Exception):
        sidecar_schema_table(bad, name="n", kind="t").collect()


def test_count_records_counts_unterminated_and_gzip_lines(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "plain.txt"), "w") as f:
        f.write("1\n2\n3")
    with gzip.open(os.path.join(folder, "packed.txt.gz"), "wt") as f:
        f.write("a\n\nb\nc\n")
    open(os.path.join(folder, "empty.txt"), "w").close()
    counts = {os.path.basename(r["source_file"]): r["lines"] for r in count_records(spark, folder).collect()}
    assert counts == {"plain.txt": 3, "packed.txt.gz": 4}
    listing = {os.path.basename(r["path"]): r["size_bytes"] for r in list_files(spark, folder).collect()}
    assert listing["plain.txt"] == os.stat(os.path.join(folder, "plain.txt")).st_size


def test_write_delimited_refuses_existing_folder(spark):
    folder = os.path.join(tempfile.mkdtemp(), "out")
    df = spark.createDataFrame([("a", 1)], "k string, v int")
    write_delimited(df, folder, header=True)
    with pytest.raises(Exception):
        write_delimited(df, folder, header=True)


def test_exclude_keys_keeps_nulls_and_accepted(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), ("c",), (None,)], "k string")
    blocked = spark.createDataFrame([("b",), ("b",), ("c",)], "k string")
    accepted = spark.createDataFrame([("c",)], "k string")
    assert sorted(r[0] or "" for r in exclude_keys(df, blocked, "k").collect()) == ["", "a", "a"]
    kept = exclude_keys(df, blocked, "k", accepted=accepted)
    assert sorted(r[0] or "" for r in kept.collect()) == ["", "a", "a", "c"]


def test_except_distinct_is_null_safe(spark):
    a = spark.createDataFrame([(1,), (1,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(2,), (None,)], "v int")
    assert [r[0] for r in except_distinct(a, b).collect()] == [1]


@pytest.mark.parametrize("n,expected", [(4, 1), (5, 2), (10, 3)])
def test_exact_first_quartile(spark, n, expected):
    df = spark.createDataFrame([(i,) for i in range(1, n + 1)], "v int")
    assert agg.exact_quantiles(df, "v", {"q": (1, 4)}).head()["q"] == expected


def test_buckets_collapse_on_skewed_counts(spark):
    values = [1] * 60 + [2] * 15 + [3] * 7 + [5] * 8 + [20] * 10
    df = spark.createDataFrame([(v,) for v in values], "v int")
    cuts = bucket_cuts(df, "v", 6)
    assert cuts.head()["cuts"] == [1, 2, 5]
    counts = df.groupBy("v").count()
    got = {r["v"]: r["bucket"] for r in apply_buckets(counts, "v", cuts).collect()}
    assert got == {1: 1.0, 2: 2.0, 3: 2.0, 5: 3.0, 20: 3.0}


def test_dense_index_orders_by_frequency_then_key(spark):
    df = spark.createDataFrame([(x,) for x in ["z", "z", "b", "a", "c"]], "g string")
    got = {r["g"]: r["idx"] for r in dense_index(spark.createDataFrame(df.collect(), "g string").repartition(3), "g").collect()}
    assert got == {"z": 0, "a": 1, "b": 2, "c": 3}


def test_dense_index_matches_a_global_sort_on_many_keys(spark):
    df = spark.range(5000).select((F.col("id") % 1234).cast("string").alias("k"))
    got = dense_index(df, "k").orderBy("idx").collect()
    want = sorted(((-c, k) for k, c in __import__("collections").Counter(str(i % 1234) for i in range(5000)).items()))
    assert [r["k"] for r in got] == [k for _, k in want]
    assert [r["idx"] for r in got] == list(range(1234))


def test_splits_are_disjoint_and_partition_independent(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") % 10 == 0).cast("int").alias("y"))
    a = random_split(df, (0.8, 0.2), seed=6, key_cols=["id"])
    b = random_split(df.repartition(13), (0.8, 0.2), seed=6, key_cols=["id"])
    assert sorted(a.collect()) == sorted(b.collect())
    n_test = a.where("split = 'test'").count()
    assert abs(n_test - 4000) <= 4 * (0.16 * 20000) ** 0.5 + 1
    s = stratified_split(df, "y", 0.7, seed=1, key_cols=["id"])
    for y, n in ((0, 18000), (1, 2000)):
        n_train = s.where(f"y = {y} AND split = 'train'").count()
        assert abs(n_train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1


def test_describe_numeric_ignores_nan(spark):
    df = spark.createDataFrame([(1.0,), (3.0,), (float("nan"),), (None,)], "x double")
    r = agg.describe_numeric(df, ["x"]).head()
    assert (r["count"], r["mean"], r["min"], r["max"]) == (2, 2.0, 1.0, 3.0)
    assert abs(r["stddev"] - math.sqrt(2)) < 1e-12


def test_correlation_matrix_handles_constant_columns(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    got = {(r["attr_a"], r["attr_b"]): r["corr"] for r in agg.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("c", "c")] is None and got[("a", "c")] is None
    assert 0.99 < got[("a", "b")] < 1.0
    pairs = agg.correlated_pairs(agg.correlation_matrix(df, ["a", "b", "c"])).collect()
    assert [(p["attr_a"], p["attr_b"]) for p in pairs] == [("a", "b")]


def test_rank_correlation_of_a_value_that_most_rows_share(spark):
    draw = np.random.default_rng(4)
    x = np.where(draw.random((900, 3)) < 0.7, 2.0, draw.integers(-4, 9, (900, 3)) / 2)
    x[:, 1] += x[:, 0]
    df = spark.createDataFrame([*map(tuple, x.tolist()), (None, 1.0, 1.0)], "a double, b double, c double").repartition(7)
    got = {(r["attr_a"], r["attr_b"]): r["corr"] for r in agg.correlation_matrix(df, ["a", "b", "c"], "spearman").collect()}
    wanted = pd.DataFrame(x, columns=["a", "b", "c"]).rank().corr()
    assert all(abs(r - wanted.loc[a, b]) < 1e-12 for (a, b), r in got.items()) and len(got) == 9


@pytest.fixture
def ranking_case(spark):
    lists = spark.createDataFrame([("u", f"i{i}", i) for i in range(1, 6)], "user_id string, song_id string, rank int")
    truth = spark.createDataFrame([("u", "i1", 3.0), ("u", "i3", 1.0), ("u", "i9", 2.0)],
                                  "user_id string, song_id string, rating double")
    return lists, truth


def test_interaction_split_can_guarantee_training_rows(spark):
    from tunelens.operators.splits import interaction_split

    df = spark.range(4000).select((F.col("id") % 500).alias("u"), F.col("id").alias("s"))
    plain = interaction_split(df, F.lit(False), 0.5, seed=3, key_cols=["u", "s"])
    covered = interaction_split(df, F.lit(False), 0.5, seed=3, key_cols=["u", "s"], ensure_coverage=["u"])
    orphans = plain.groupBy("u").agg(F.count_if(F.col("split") == "train").alias("t")).where("t = 0").count()
    assert orphans > 0
    assert covered.groupBy("u").agg(F.count_if(F.col("split") == "train").alias("t")).where("t = 0").count() == 0
    assert covered.count() == df.count()


def test_fixed_width_cuts_and_wrappers(spark):
    from tunelens.operators.encoding import index_ids, quantile_buckets
    from tunelens.operators.filters import cut_fixed_width

    # made-up report lines for the test, shaped like the mismatch report
    lines = spark.createDataFrame([("ERROR: <SO0000000000000001 TR0000000000000001> x",), ("short",)], "line string")
    got = sorted(tuple(r) for r in cut_fixed_width(lines, {"song": (9, 18), "track": (28, 18)}).collect())
    assert got == [("", ""), ("SO0000000000000001", "TR0000000000000001")]
    values = [1] * 60 + [2] * 15 + [3] * 7 + [5] * 8 + [20] * 10
    df = spark.createDataFrame([(v, f"u{v}") for v in values], "v int, u string")
    cuts, bucketed = quantile_buckets(df, "v", 6)
    assert cuts == [1, 2, 5] and bucketed.where("v = 3").head()["bucket"] == 2.0
    idx = {(r["kind"], r["id"]): r["idx"] for r in index_ids(df, {"user": "u"}).collect()}
    assert idx[("user", "u1")] == 0 and idx[("user", "u2")] == 1


def test_dataset_sizes_skip_empty_files(spark):
    from tunelens.sources.text import dataset_sizes

    root = tempfile.mkdtemp()
    os.makedirs(os.path.join(root, "a"))
    os.makedirs(os.path.join(root, "b"))
    with open(os.path.join(root, "a", "x.txt"), "w") as f:
        f.write("hello\n")
    open(os.path.join(root, "a", "_SUCCESS"), "w").close()
    open(os.path.join(root, "b", "_SUCCESS"), "w").close()
    rows = dataset_sizes(spark, root).collect()
    assert [(os.path.basename(r["dataset"]), r["files"], r["total_bytes"]) for r in rows] == [("a", 1, 6)]


def test_size_shuffles_scales_with_input(spark, sf001):
    from tunelens.session import input_bytes, size_shuffles

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        total = input_bytes(spark, [sf001])
        assert total > 0
        assert size_shuffles(spark, [sf001], target_bytes=max(1, total // 50), min_partitions=1) in (50, 51)
        assert size_shuffles(spark, [sf001]) >= 2 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_collect_ordered_keeps_keys_with_nothing_kept(spark):
    df = spark.createDataFrame([("u1", "b", 2), ("u1", "a", 2), ("u1", "c", 5), ("u1", None, 9), ("u2", None, 1)],
                               "u string, s string, p int")
    order = [F.col("p").isNull(), -F.col("p"), F.col("s")]
    got = {r["u"]: (r["songs"], r["plays"]) for r in
           agg.collect_ordered(df, ["u"], {"songs": "s", "plays": "p"}, order, keep=F.col("s").isNotNull()).collect()}
    assert got == {"u1": (["c", "a", "b"], [5, 2, 2]), "u2": ([], [])}


def test_dense_index_numbers_each_group_from_zero(spark):
    import collections

    rows = [("a" if i % 3 else "b", str(i % 977)) for i in range(6000)]
    df = spark.createDataFrame(rows, "g string, k string").repartition(11)
    got = dense_index(df, "k", group="g").collect()
    for g in ("a", "b"):
        counts = collections.Counter(k for gg, k in rows if gg == g)
        want = [k for _, k in sorted((-c, k) for k, c in counts.items())]
        mine = [r["k"] for r in sorted((r for r in got if r["g"] == g), key=lambda r: r["idx"])]
        assert mine == want
        assert sorted(r["idx"] for r in got if r["g"] == g) == list(range(len(want)))


def test_row_level_wrappers(spark):
    from tunelens.operators import filters, joins, ordering, sets

    df = spark.createDataFrame([("Electronic", 2.0, "x"), ("Rock", 1.0, "y"), (None, 3.0, "numeric")],
                               "genre string, score double, t string")
    assert filters.project(df, drop=["nope"], rename={"nope": "x", "t": "kind"}).columns == ["genre", "score", "kind"]
    assert filters.select_by_type(df, "numeric").columns == ["score"]
    assert filters.select_by_type(df, "string", first_n=1).columns == ["genre"]
    replaced = [r["t"] for r in filters.replace_values(df, {"numeric": "double"}, ["t"]).collect()]
    assert sorted(replaced) == ["double", "x", "y"]
    flags = {r["genre"]: r["label"] for r in filters.binarize_label(df, "genre", "Electronic").collect()}
    assert flags == {"Electronic": 1, "Rock": 0, None: 0}
    marked = filters.threshold_flags(df, {"score": "hit"}, 1.5).orderBy("score").collect()
    assert [r["hit"] for r in marked] == [0, 1, 1]
    assert agg.row_count(df, F.col("score") > 1.5).head()["rows"] == 2
    assert agg.row_count(df).head()["rows"] == 3
    assert agg.distinct_values(df, "genre").count() == 3
    assert {r["genre"]: r["rows"] for r in agg.class_counts(df, "genre").collect()} == {"Electronic": 1, "Rock": 1, None: 1}
    assert [r["score"] for r in ordering.sort_rows(df, ["score"], ascending=False).collect()] == [3.0, 2.0, 1.0]
    top = ordering.top_n(df, 2, [F.col("score").desc()]).collect()
    assert [(r["rank"], r["score"]) for r in top] == [(1, 3.0), (2, 2.0)]
    assert sets.union_all(df, df).count() == 6
    keys = spark.createDataFrame([("Rock",), ("Rock",)], "genre string")
    assert [r["genre"] for r in joins.keep_keys(df, keys, "genre").collect()] == ["Rock"]
    truth = spark.createDataFrame([("Rock", 5.0)], "genre string, rating double")
    got = {r["genre"]: r["rating"] for r in joins.attach_truth(df, truth, ["genre"]).collect()}
    assert got == {"Electronic": None, "Rock": 5.0, None: None}


def test_sidecar_read_of_delimited_files_and_dataset_counts(spark):
    from tunelens.sources.sidecar import read_with_sidecar

    root = tempfile.mkdtemp()
    os.makedirs(os.path.join(root, "features"))
    # made-up feature lines for the test: one good, one with a bad number, one short
    with open(os.path.join(root, "features", "part-0.csv"), "w") as f:
        f.write("0.5,1.25,'TR0000000000000003'\n?,2,'TR0000000000000004'\n3\n")
    sidecar = spark.createDataFrame([(1, "b1", "NUMERIC"), (2, "b2", "numeric"), (3, "instance_name", "STRING")],
                                    "position int, attribute_name string, attribute_type string")
    rows = sorted((tuple(r) for r in read_with_sidecar(spark, os.path.join(root, "features"), sidecar).collect()),
                  key=str)
    assert rows == sorted([(0.5, 1.25, "'TR0000000000000003'"), (None, 2.0, "'TR0000000000000004'"),
                           (3.0, None, None)], key=str)
    per_dataset = count_records(spark, root, by="dataset").collect()
    assert [(os.path.basename(r["dataset"]), r["files"], r["lines"]) for r in per_dataset] == [("features", 1, 3)]


def test_random_method_splits_are_disjoint_covering_and_frozen(spark):
    from tunelens.operators.splits import interaction_split

    df = spark.range(20000).select(F.col("id"), (F.col("id") % 10 == 0).cast("int").alias("y"),
                                   (F.col("id") % 997 == 0).alias("pinned"))
    a = random_split(df, (0.8, 0.2), seed=6, method="random")
    assert a.count() == 20000 and a.select("id").distinct().count() == 20000
    n_test = a.where("split = 'test'").count()
    assert abs(n_test - 4000) <= 4 * (0.16 * 20000) ** 0.5 + 1
    assert sorted(map(str, a.collect())) == sorted(map(str, a.repartition(5).collect()))
    s = stratified_split(df, "y", 0.7, seed=1, method="random")
    for y, n in ((0, 18000), (1, 2000)):
        n_train = s.where(f"y = {y} AND split = 'train'").count()
        assert abs(n_train - 0.7 * n) <= 4 * (0.21 * n) ** 0.5 + 1
    i = interaction_split(df, F.col("pinned"), 0.2, seed=6, method="random")
    assert i.where("pinned AND split = 'test'").count() == 0


def test_dense_index_agrees_with_string_indexer(spark):
    from pyspark.ml.feature import StringIndexer

    rows = [(f"s{(i * 7919) % 301}",) for i in range(5000)] + [("tie_b",), ("tie_a",), ("tie_b",), ("tie_a",)]
    df = spark.createDataFrame(rows, "k string")
    labels = StringIndexer(inputCol="k", outputCol="i", stringOrderType="frequencyDesc").fit(df).labels
    mine = [r["k"] for r in dense_index(df, "k").orderBy("idx").collect()]
    assert mine == list(labels)


def test_reuse_rebuilds_when_input_files_change(spark):
    from tunelens.session import reuse

    # made-up listens rows for the test
    root = tempfile.mkdtemp()
    path = os.path.join(root, "listens.parquet")
    rows = [("u1", "s1", 1, "f")]
    spark.createDataFrame(rows, "user_id string, song_id string, play_count int, source_file string") \
        .write.parquet(path)
    builds = []

    def build():
        builds.append(1)
        return len(builds)

    assert reuse(spark, "probe", root, ("listens",), build) == 1
    assert reuse(spark, "probe", root, ("listens",), build) == 1
    spark.createDataFrame(rows, "user_id string, song_id string, play_count int, source_file string") \
        .write.mode("append").parquet(path)
    assert reuse(spark, "probe", root, ("listens",), build) == 2
