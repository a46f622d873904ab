"""Deliveries of listens: loading them from text, and merging re-sent and corrected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunelens.plans.reports import ACCEPTED_SONG, ACCEPTED_TRACK, MISMATCH_SONG, MISMATCH_TRACK, remove_reported_songs, report_ids
from tunelens.session import freeze, input_bytes, names_in, new_work_path, stored_path
from tunelens.sources.tables import SCHEMAS, read_table
from tunelens.sources.text import read_escaped, read_lines

# Jobs of this module, by name.
JOBS = ("merge_listen_deliveries",)
COUNTED = ["user_id", "song_id", "play_count", "source_file"]
#: Stored listens for each part of the table of current counts.
PART_BYTES = 64 * 1024 * 1024


def clean_text_deliveries(spark: SparkSession, listens: str, mismatches: str, accepted: str) -> DataFrame:
    """Clean listens from delivered text, written as a table.

    ``listens`` is a folder of tab-delimited lines (see ``read_escaped``) in one subfolder
    ``source_file=...`` for each delivery; the reports are folders of plain lines.  A play count that is
    no number is null, and so is an empty id.
    """
    def ids(path: str, song: tuple[int, int], track: tuple[int, int]) -> DataFrame:
        return report_ids(read_lines(spark, path).withColumnRenamed("value", "line"), song, track)

    loaded = read_escaped(spark, listens, SCHEMAS["listens"], partition="source_file")
    cleaned = remove_reported_songs(loaded, ids(mismatches, MISMATCH_SONG, MISMATCH_TRACK), ids(accepted, ACCEPTED_SONG, ACCEPTED_TRACK))
    return freeze(cleaned, "clean-text-deliveries")


def merge_deliveries(*listens: DataFrame) -> DataFrame:
    """One row per user and song of all ``listens``: the count of the latest delivery that has one.

    Deliveries follow one another by ``source_file``; the largest of several counts in one delivery holds.
    The result is an input like any other, so deliveries may be merged one by one, in any order
    and repeatedly.  Rows with a null id are left out.
    """
    rows = listens[0].select(*COUNTED)
    for more in listens[1:]:
        rows = rows.unionByName(more.select(rows.columns))
    latest = F.max(F.struct(F.col("play_count").isNotNull().alias("counted"), "source_file", "play_count"))
    return (rows.dropna(subset=["user_id", "song_id"]).groupBy("user_id", "song_id").agg(latest.alias("latest"))
            .select("user_id", "song_id", "latest.play_count", "latest.source_file"))


def current_parts(spark: SparkSession, folder: str) -> dict[int, str]:
    """Where the latest version of each part of the table in ``folder`` is stored (see ``merge_into``)."""
    latest = {}
    for version in names_in(spark, folder):
        names = names_in(spark, f"{folder}/{version}")
        if "_SUCCESS" in names:  # else its job did not end
            latest |= {int(n.removeprefix("part=")): f"{folder}/{version}/{n}" for n in names if n.startswith("part=")}
    return latest


def current_counts(spark: SparkSession, folder: str, parts: list[int] | None = None) -> DataFrame:
    """The table in ``folder``, or only some of its parts: (user_id, song_id, play_count, source_file)."""
    paths = [path for part, path in current_parts(spark, folder).items() if parts is None or part in parts]
    return spark.read.schema(SCHEMAS["listens"]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS["listens"])


def merge_into(spark: SparkSession, folder: str, delivery: DataFrame, parts: int = 256) -> None:
    """Merge ``delivery`` into the table in ``folder``, which the first delivery creates.

    Users and songs are dealt into ``parts`` by hash.  A new version holds only the parts that the delivery touches, so a
    small one leaves the others as they are.  Older versions stay on disk, and readers of them are not disturbed.  A merge
    that was cut short has no effect and may be repeated.  One merge may run at a time.  The first one decides on the number
    of parts: choose it so that a part is about as large as one task can rewrite.
    """
    versions = names_in(spark, folder)
    parts = int(versions[0].split("-")[1]) if versions else parts
    part = F.pmod(F.xxhash64("user_id", "song_id"), F.lit(parts)).cast("int")
    new = freeze(merge_deliveries(delivery), "delivery")
    touched = [r[0] for r in new.select(part).distinct().collect()]  # at most one number for each part
    merged = merge_deliveries(current_counts(spark, folder, touched), new)
    merged.withColumn("part", part).repartition("part").write.partitionBy("part").parquet(f"{folder}/{len(versions):08d}-{parts}")


def merge_listen_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current play count per user and song: a stored table of the earlier deliveries, and the last one merged into it."""
    listens = read_table(spark, data_dir, "listens")
    last = F.col("source_file").eqNullSafe(F.lit(listens.agg(F.max("source_file")).first()[0]))
    folder = new_work_path(spark, "current-counts")
    for delivery in (listens.where(~last), listens.where(last)):
        merge_into(spark, folder, delivery, parts=1 + input_bytes(spark, [stored_path(spark, data_dir, "listens")]) // PART_BYTES)
    return current_counts(spark, folder)


MERGE_LISTEN_DELIVERIES_SQL = """
SELECT user_id, song_id, play_count, source_file
FROM listens
WHERE user_id IS NOT NULL AND song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY user_id, song_id
                           ORDER BY play_count IS NOT NULL DESC, source_file DESC, play_count DESC) = 1
"""
