"""Jobs read tables stored as delivered text like those stored as Parquet."""

from __future__ import annotations

from pyspark.sql import functions as F

from tunelens.plans.reports import clean_listens_frame
from tunelens.sources.tables import read_table

TRIPLET = ["user_id", "song_id", "play_count"]


def test_clean_listens_from_text_equal_those_from_parquet(spark, sf001, tmp_path):
    exact = {"sep": "\t", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    read_table(spark, sf001, "listens").select(TRIPLET).write.options(**exact).csv(f"{tmp_path}/listens.tsv")
    for lines in ("mismatch_lines", "accepted_lines"):
        read_table(spark, sf001, lines).select(F.coalesce("line", F.lit(""))).write.text(f"{tmp_path}/{lines}.txt")
    text, table = (clean_listens_frame(spark, d).select(TRIPLET) for d in (str(tmp_path), sf001))
    assert text.count() > 0
    assert text.exceptAll(table).count() == 0 and table.exceptAll(text).count() == 0


def test_malformed_fields_are_null(spark, tmp_path):
    (tmp_path / "listens.tsv").write_text("u1\ts1\t3\nu2\ts2\tmany\nu3\n")  # made-up rows, the last two damaged on purpose
    rows = read_table(spark, str(tmp_path), "listens").orderBy("user_id").collect()
    assert [tuple(r) for r in rows] == [("u1", "s1", 3, "listens.tsv"), ("u2", "s2", None, "listens.tsv"), ("u3", None, None, "listens.tsv")]
