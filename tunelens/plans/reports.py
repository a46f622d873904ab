"""Mismatch reports: cutting ids out of fixed-width report lines, and the cleaning
of listens and genre labels against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.functions.columns import extract_fixed_width
from tunelens.operators.joins import exclude_keys
from tunelens.session import materialize, new_work_path
from tunelens.sources.tables import read_table
from tunelens.sources.text import write_delimited

# Jobs of this module, by name.
JOBS = (
    "parse_mismatch_reports",
    "clean_listens",
    "clean_listens_both_lists",
    "clean_genre_labels",
    "unmatched_label_tracks",
    "cleaning_audit",
    "mismatch_report_summary",
)

# 1-based (start, length) of the song id and track id in each report's lines.
MISMATCH_SONG = (9, 18)
MISMATCH_TRACK = (28, 18)
ACCEPTED_SONG = (11, 18)
ACCEPTED_TRACK = (30, 18)


def report_ids(lines: DataFrame, song: tuple[int, int], track: tuple[int, int]) -> DataFrame:
    """(song_id, track_id) cut from each report line, untrimmed."""
    return lines.select(extract_fixed_width("line", *song).alias("song_id"),
                        extract_fixed_width("line", *track).alias("track_id"))


def mismatch_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ids(read_table(spark, data_dir, "mismatch_lines"), MISMATCH_SONG, MISMATCH_TRACK)


def accepted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_ids(read_table(spark, data_dir, "accepted_lines"), ACCEPTED_SONG, ACCEPTED_TRACK)


def remove_reported_songs(listens: DataFrame, mismatches: DataFrame, accepted: DataFrame,
                          both_lists: bool = False) -> DataFrame:
    """Listens whose song is not reported as mismatched.

    By default a song on the accepted list is exempt; with ``both_lists`` every
    song named on either list is removed.  Null songs, repeats and repeated keys
    stay exactly as often as they occur.
    """
    if both_lists:
        blocked = mismatches.select("song_id").unionByName(accepted.select("song_id"))
        return exclude_keys(listens, blocked, on="song_id")
    return exclude_keys(listens, mismatches, on="song_id", accepted=accepted, accepted_key="song_id")


def clean_listens_frame(spark: SparkSession, data_dir: str, both_lists: bool = False) -> DataFrame:
    """Clean listens, lazily (not written)."""
    return remove_reported_songs(read_table(spark, data_dir, "listens"),
                                 mismatch_ids(spark, data_dir), accepted_ids(spark, data_dir),
                                 both_lists=both_lists)


def clean_labels_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels whose track is not on the mismatch report (accepted list unused)."""
    return exclude_keys(read_table(spark, data_dir, "track_genres"), mismatch_ids(spark, data_dir),
                        on="track_id", blocked_key="track_id")


def parse_mismatch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Song and track ids of every mismatch and accepted-match report line.

    One row per line (repeats kept), tagged with the list it came from.
    """
    return (mismatch_ids(spark, data_dir).select(F.lit("mismatch").alias("list"), "song_id", "track_id")
            .unionByName(accepted_ids(spark, data_dir)
                         .select(F.lit("accepted").alias("list"), "song_id", "track_id")))


def clean_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove listens of reported songs (accepted songs exempt) and write the result
    as a Parquet table; returns the written table."""
    return materialize(clean_listens_frame(spark, data_dir), new_work_path(spark, "clean_listens"))


def clean_listens_both_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variant cleaning removing every song on either list; written as a table."""
    return materialize(clean_listens_frame(spark, data_dir, both_lists=True),
                       new_work_path(spark, "clean_listens_both_lists"))


def clean_genre_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre labels of tracks not on the mismatch report, written as delimited text.

    The labels are first written as Parquet (exact nulls and strings, the
    returned table) and the delimited export is made from that copy.
    """
    table = materialize(clean_labels_frame(spark, data_dir), new_work_path(spark, "clean_genre_labels"))
    write_delimited(table, new_work_path(spark, "clean_genre_labels_tsv"), sep="\t")
    return table


def unmatched_label_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct labelled track ids (null included) that are not on the mismatch report."""
    return clean_labels_frame(spark, data_dir).select("track_id").distinct()


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts before and after each cleaning step.

    The listens are scanned once: each row is tagged, through a left join with a
    per-song table of (reported, accepted) flags, and the three listens counts
    are conditional counts over that single pass.  The labels likewise.
    """
    mism, acc = mismatch_ids(spark, data_dir), accepted_ids(spark, data_dir)
    song_flags = (mism.select("song_id", F.lit(1).alias("_rep"), F.lit(0).alias("_acc"))
                  .unionByName(acc.select("song_id", F.lit(0).alias("_rep"), F.lit(1).alias("_acc")))
                  .groupBy(F.col("song_id").alias("_song"))
                  .agg(F.max("_rep").alias("_rep"), F.max("_acc").alias("_acc")))
    listens = read_table(spark, data_dir, "listens").select("song_id")
    tagged = listens.join(song_flags, listens["song_id"] == song_flags["_song"], "left")
    reported = F.coalesce(F.col("_rep"), F.lit(0)) == 1
    accepted = F.coalesce(F.col("_acc"), F.lit(0)) == 1
    listen_counts = tagged.agg(
        F.count(F.lit(1)).alias("listens_raw"),
        F.count_if(~(reported & ~accepted)).alias("listens_clean"),
        F.count_if(~(reported | accepted)).alias("listens_clean_both_lists"))

    tracks = mism.select(F.col("track_id").alias("_track")).distinct()
    labels = read_table(spark, data_dir, "track_genres").select("track_id")
    tagged_labels = labels.join(tracks.withColumn("_hit", F.lit(True)),
                                labels["track_id"] == tracks["_track"], "left")
    kept = tagged_labels.where(F.col("_hit").isNull())
    label_counts = tagged_labels.agg(F.count(F.lit(1)).alias("labels_raw"),
                                     F.count_if(F.col("_hit").isNull()).alias("labels_clean"))
    distinct_kept = kept.agg((F.count_distinct("track_id")
                              + F.max(F.col("track_id").isNull().cast("int"))).alias("label_tracks_unmatched"))
    names = ["listens_raw", "listens_clean", "listens_clean_both_lists"]
    out = listen_counts.select(F.inline(F.array(*[F.struct(F.lit(n).alias("measure"),
                                                           F.col(n).cast("long").alias("rows")) for n in names])))
    out = out.unionByName(label_counts.select(F.inline(F.array(
        F.struct(F.lit("labels_raw").alias("measure"), F.col("labels_raw").cast("long").alias("rows")),
        F.struct(F.lit("labels_clean").alias("measure"), F.col("labels_clean").cast("long").alias("rows"))))))
    return out.unionByName(distinct_kept.select(F.lit("label_tracks_unmatched").alias("measure"),
                                                F.coalesce(F.col("label_tracks_unmatched"), F.lit(0))
                                                .cast("long").alias("rows")))


def mismatch_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report list: lines, distinct songs and tracks named, how many of those
    songs occur in the listens, and how many listens rows they cover.

    Shows how much each list can remove before any cleaning is applied.  The
    listens are scanned once and reduced to per-song row counts (combined
    map-side) before they meet the lists.
    """
    ids = (mismatch_ids(spark, data_dir).select(F.lit("mismatch").alias("list"), "song_id", "track_id")
           .unionByName(accepted_ids(spark, data_dir).select(F.lit("accepted").alias("list"), "song_id", "track_id")))
    per_song = (read_table(spark, data_dir, "listens").where(F.col("song_id").isNotNull())
                .groupBy("song_id").agg(F.count(F.lit(1)).alias("_rows")))
    base = ids.groupBy("list").agg(F.count(F.lit(1)).cast("long").alias("lines"),
                                   F.count_distinct("song_id").cast("long").alias("songs"),
                                   F.count_distinct("track_id").cast("long").alias("tracks"))
    hits = (ids.select("list", "song_id").distinct().join(per_song, "song_id")
            .groupBy("list").agg(F.count(F.lit(1)).cast("long").alias("songs_in_listens"),
                                 F.sum("_rows").cast("long").alias("listens_rows")))
    return (base.join(hits, "list", "left").fillna(0, ["songs_in_listens", "listens_rows"])
            .select("list", "lines", "songs", "tracks", "songs_in_listens", "listens_rows"))


# Reference SQL (DuckDB dialect, tables as views under their own names).
REPORT_SONGS_SQL = """
report AS (SELECT DISTINCT substring(line, 9, 18) AS song_id, substring(line, 28, 18) AS track_id
           FROM mismatch_lines),
accepted AS (SELECT DISTINCT substring(line, 11, 18) AS song_id FROM accepted_lines),
blocked AS (SELECT DISTINCT song_id FROM report
            WHERE song_id NOT IN (SELECT song_id FROM accepted)),
clean AS (SELECT l.* FROM listens l
          WHERE NOT EXISTS (SELECT 1 FROM blocked b WHERE b.song_id = l.song_id)),
clean_labels AS (SELECT g.* FROM track_genres g
                 WHERE NOT EXISTS (SELECT 1 FROM report r WHERE r.track_id = g.track_id))
"""

PARSE_MISMATCH_REPORTS_SQL = """
SELECT 'mismatch' AS list, substring(line, 9, 18) AS song_id, substring(line, 28, 18) AS track_id
FROM mismatch_lines
UNION ALL
SELECT 'accepted', substring(line, 11, 18), substring(line, 30, 18) FROM accepted_lines
"""

CLEAN_LISTENS_SQL = "WITH" + REPORT_SONGS_SQL + "SELECT * FROM clean"

CLEAN_LISTENS_BOTH_LISTS_SQL = """
WITH named AS (SELECT substring(line, 9, 18) AS song_id FROM mismatch_lines
               UNION SELECT substring(line, 11, 18) FROM accepted_lines)
SELECT l.* FROM listens l WHERE NOT EXISTS (SELECT 1 FROM named n WHERE n.song_id = l.song_id)
"""

CLEAN_GENRE_LABELS_SQL = "WITH" + REPORT_SONGS_SQL + "SELECT * FROM clean_labels"

UNMATCHED_LABEL_TRACKS_SQL = "WITH" + REPORT_SONGS_SQL + "SELECT DISTINCT track_id FROM clean_labels"

CLEANING_AUDIT_SQL = "WITH" + REPORT_SONGS_SQL + """,
both_clean AS (SELECT l.* FROM listens l WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT substring(line, 9, 18) AS s FROM mismatch_lines
                   UNION SELECT substring(line, 11, 18) FROM accepted_lines) n WHERE n.s = l.song_id))
SELECT 'listens_raw' AS measure, count(*)::BIGINT AS rows FROM listens
UNION ALL SELECT 'listens_clean', count(*) FROM clean
UNION ALL SELECT 'listens_clean_both_lists', count(*) FROM both_clean
UNION ALL SELECT 'labels_raw', count(*) FROM track_genres
UNION ALL SELECT 'labels_clean', count(*) FROM clean_labels
UNION ALL SELECT 'label_tracks_unmatched', count(*) FROM (SELECT DISTINCT track_id FROM clean_labels)
"""

MISMATCH_REPORT_SUMMARY_SQL = """
WITH ids AS (SELECT 'mismatch' AS list, substring(line, 9, 18) AS song_id, substring(line, 28, 18) AS track_id
             FROM mismatch_lines
             UNION ALL
             SELECT 'accepted', substring(line, 11, 18), substring(line, 30, 18) FROM accepted_lines),
per_song AS (SELECT song_id, count(*) AS n FROM listens WHERE song_id IS NOT NULL GROUP BY 1),
named AS (SELECT DISTINCT list, song_id FROM ids)
SELECT i.list, count(*)::BIGINT AS lines, count(DISTINCT i.song_id)::BIGINT AS songs,
       count(DISTINCT i.track_id)::BIGINT AS tracks,
       (SELECT count(*) FROM named n JOIN per_song p USING (song_id) WHERE n.list = i.list)::BIGINT
         AS songs_in_listens,
       (SELECT coalesce(sum(p.n), 0) FROM named n JOIN per_song p USING (song_id) WHERE n.list = i.list)::BIGINT
         AS listens_rows
FROM ids i GROUP BY i.list
"""
