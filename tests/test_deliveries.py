"""Loading deliveries from text, and merging them."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same, duck
from tunelens.plans.deliveries import (
    MERGE_LISTEN_DELIVERIES_SQL,
    clean_text_deliveries,
    current_counts,
    current_parts,
    merge_deliveries,
    merge_into,
    merge_listen_deliveries,
)
from tunelens.sources.text import escaped_line

LISTENS = "user_id string, song_id string, play_count int, source_file string"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_merged_counts_match_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(merge_listen_deliveries(spark, data_dir), duck(data_dir), MERGE_LISTEN_DELIVERIES_SQL,
                ["user_id", "song_id", "play_count", "source_file"])


def test_order_and_repeats_of_merges_do_not_matter(spark):
    # made up for the test: a correction, a malformed correction, two counts in one delivery, a pair without a count
    data = [("u", "s", 1, "a"), ("u", "s", 5, "b"), ("u", "s", None, "c"), ("u", "t", 2, "a"), ("u", "t", 9, "a"),
            ("v", "s", None, "a"), ("v", "s", None, "b"), (None, "s", 1, "a"), ("v", None, 1, "a")]
    a, b, c = (spark.createDataFrame([r for r in data if r[3] == d], LISTENS) for d in "abc")
    expected = [("u", "s", 5, "b"), ("u", "t", 9, "a"), ("v", "s", None, "b")]
    assert rows(merge_deliveries(a, b, c)) == expected
    assert rows(merge_deliveries(merge_deliveries(merge_deliveries(c, b), a), b)) == expected


def test_a_small_delivery_rewrites_only_its_parts(spark, tmp_path):
    folder = f"{tmp_path}/counts"
    first = spark.range(200).select(F.format_string("u%d", "id").alias("user_id"), F.lit("s").alias("song_id"), F.lit(1).alias("play_count"), F.lit("a").alias("source_file"))
    merge_into(spark, folder, first, parts=8)
    before = current_parts(spark, folder)
    (tmp_path / "counts" / "00000001-8" / "part=3").mkdir(parents=True)  # left by a merge that was cut short
    second = spark.createDataFrame([("u7", "s", 5, "b"), (None, "s", 5, "b")], LISTENS)
    for _ in range(2):
        merge_into(spark, folder, second)
    after = current_parts(spark, folder)
    assert len(before) == 8 and sum(before[p] != after[p] for p in before) == 1
    assert rows(current_counts(spark, folder)) == rows(merge_deliveries(first, second))
    merge_into(spark, folder, second.limit(0))
    assert current_parts(spark, folder) == after


def test_text_keeps_every_id(spark, tmp_path):
    # made up for the test: ids with what ends fields and lines, with codes that look escaped, and padded ones
    ids = ["a\tb", "a\nb", "a\r\nb", "%09", "%2509", '"q"', "\\t", " s ", "é", "?"]
    data = [(i, i[::-1], n, "d/1.tsv") for n, i in enumerate(ids)] + [(None, "", None, "d/2.tsv")]
    line = escaped_line([F.col("user_id"), F.col("song_id"), F.coalesce(F.col("play_count").cast("string"), F.lit("?"))])
    spark.createDataFrame(data, LISTENS).select(line.alias("value"), "source_file").write.partitionBy("source_file").text(f"{tmp_path}/listens")
    for name in ("mismatches", "accepted"):
        spark.createDataFrame([("x" * 50,)], "value string").write.text(f"{tmp_path}/{name}")
    loaded = clean_text_deliveries(spark, *(f"{tmp_path}/{name}" for name in ("listens", "mismatches", "accepted")))
    assert rows(loaded) == sorted([*data[:-1], (None, None, None, "d/2.tsv")], key=repr)
