"""Listening activity: totals, breadth, popularity, quartile cuts, pruning,
per-user rankings and the recommender's encoded, bucketed train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tunelens.operators import aggregates as agg
from tunelens.operators.encoding import apply_buckets, bucket_cuts, index_ids
from tunelens.operators.ordering import top_n
from tunelens.operators.splits import interaction_split as split_interactions
from tunelens.operators.splits import random_split
from tunelens.operators.windows import flag_singletons, top_k_per_group
from tunelens.plans.reports import REPORT_SONGS_SQL, clean_listens_frame
from tunelens.session import materialize, new_work_path, reuse
from tunelens.sources.tables import read_table
from tunelens.sources.text import read_with_header, write_delimited

# Jobs of this module, by name.
JOBS = (
    "listening_cardinalities",
    "approx_listening_cardinalities",
    "user_play_totals",
    "user_song_counts",
    "song_play_totals",
    "activity_quartiles",
    "approx_activity_quartiles",
    "prune_inactive",
    "most_active_users",
    "most_played_songs",
    "activity_histograms",
    "singleton_flags",
    "top_songs_per_user",
    "top_songs_per_user_no_ties",
    "listening_history_arrays",
    "user_song_index",
    "play_count_buckets",
    "approx_play_count_buckets",
    "weighted_random_split",
    "interaction_split",
    "delimited_round_trip",
    "listens_quality_report",
)

LISTEN_COLUMNS = ["user_id", "song_id", "play_count", "source_file"]
# Tables the clean and pruned listens are derived from.
LISTENS_INPUTS = ("listens", "mismatch_lines", "accepted_lines")

# Recommender defaults: held-out share and its seed, pruning quantile, rating buckets.
TEST_FRACTION = 0.2
SPLIT_SEED = 6
PRUNE_FRACTION = (1, 4)
RATING_BUCKETS = 6


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_listens_frame(spark, data_dir)


def listening_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct users and songs in the raw listens (null counts as a value)."""
    return agg.cardinalities(read_table(spark, data_dir, "listens"),
                             {"users": "user_id", "songs": "song_id"})


def approx_listening_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog estimates of distinct non-null users and songs (about 1% error)."""
    return agg.approx_cardinalities(read_table(spark, data_dir, "listens"),
                                    {"users": "user_id", "songs": "song_id"}, rsd=0.01)


def user_play_totals_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.user_activity(_clean(spark, data_dir), "user_id", "play_count", "total_plays")


def song_play_totals_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return agg.item_popularity(_clean(spark, data_dir), "song_id", "play_count", "total_plays")


def user_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null songs per user of the clean listens (null user as one group)."""
    return agg.user_breadth(_clean(spark, data_dir), "user_id", "song_id", "songs")


def _write_totals(spark: SparkSession, totals: DataFrame, name: str) -> DataFrame:
    table = materialize(totals, new_work_path(spark, name))
    write_delimited(table.orderBy(F.col("total_plays").desc_nulls_last(), table.columns[0]),
                    new_work_path(spark, f"{name}_csv"), header=True)
    return table


def user_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per user of the clean listens; also written as delimited text,
    highest first, for reporting."""
    return _write_totals(spark, user_play_totals_frame(spark, data_dir), "user_play_totals")


def song_play_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total plays per song of the clean listens; also written as delimited text,
    highest first."""
    return _write_totals(spark, song_play_totals_frame(spark, data_dir), "song_play_totals")


def _per_key(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct songs per user and total plays per song of the clean listens,
    written once per application and input state (quartiles and pruning share them)."""
    return reuse(spark, "activity_per_key", data_dir, LISTENS_INPUTS,
                 lambda: agg.activity_per_key(_clean(spark, data_dir), "user_id", "song_id", "play_count"))


def _quartile_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    breadth, popularity = _per_key(spark, data_dir)
    return (breadth.withColumnRenamed("_n", "songs"), popularity.withColumnRenamed("_w", "total_plays"))


def activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact first quartiles of distinct songs per user and of total plays per song."""
    breadth, popularity = _quartile_inputs(spark, data_dir)
    users = agg.exact_quantiles(breadth, "songs", {"q": PRUNE_FRACTION})
    songs = agg.exact_quantiles(popularity, "total_plays", {"q": PRUNE_FRACTION})
    return users.select(F.col("q").cast("long").alias("user_songs_q1"),
                        songs.select(F.col("q").cast("long")).scalar().alias("song_plays_q1"))


def approx_activity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """First quartiles within a rank error of 1% (constant-memory sketches)."""
    breadth, popularity = _quartile_inputs(spark, data_dir)
    users = agg.approx_quantiles(breadth, "songs", {"q": 0.25}, rel_error=0.01)
    songs = agg.approx_quantiles(popularity, "total_plays", {"q": 0.25}, rel_error=0.01)
    return users.select(F.col("q").cast("long").alias("user_songs_q1"),
                        songs.select(F.col("q").cast("long")).scalar().alias("song_plays_q1"))


def pruned_listens_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    # songs of the per-key tables are clean already, so keeping those songs leaves no reported one: no second pass for them
    pruned, _ = agg.prune_inactive(read_table(spark, data_dir, "listens"), "user_id", "song_id", "play_count",
                                   PRUNE_FRACTION, per_key=_per_key(spark, data_dir))
    return pruned


def prune_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean listens of users above the first quartile of distinct songs and songs
    above the first quartile of total plays; written as a table (once per
    application and input state)."""
    return reuse(spark, "pruned_listens", data_dir, LISTENS_INPUTS,
                 lambda: materialize(pruned_listens_frame(spark, data_dir), new_work_path(spark, "pruned_listens")))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten users with the most plays in the clean listens, with distinct songs.

    Total plays and distinct songs come from one fused aggregation; the top ten
    is a per-task top-n merge, not a global sort.
    """
    clean = _clean(spark, data_dir).where(F.col("user_id").isNotNull())
    per_user = (clean.groupBy("user_id")
                .agg(F.sum(F.col("play_count").cast("long")).alias("total_plays"),
                     F.count_distinct("song_id").cast("long").alias("songs"))
                .where(F.col("total_plays").isNotNull()))
    top = top_n(per_user, 10, [F.col("total_plays").desc(), F.col("user_id").asc()])
    return top.select("rank", "user_id", "total_plays", "songs")


def most_played_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most played songs of the clean listens, with their distinct listeners."""
    clean = _clean(spark, data_dir).where(F.col("song_id").isNotNull())
    per_song = (clean.groupBy("song_id")
                .agg(F.sum(F.col("play_count").cast("long")).alias("total_plays"),
                     F.count_distinct("user_id").cast("long").alias("listeners"))
                .where(F.col("total_plays").isNotNull()))
    top = top_n(per_song, 10, [F.col("total_plays").desc(), F.col("song_id").asc()])
    return top.select("rank", "song_id", "total_plays", "listeners")


def _power_of_two_floor(col: str) -> F.Column:
    """Largest power of two <= a positive integer, exactly (from its binary digits); 0 otherwise."""
    return F.expr(f"CASE WHEN `{col}` >= 1 THEN shiftleft(1L, length(bin(`{col}`)) - 1) ELSE 0L END")


def activity_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """How total plays spread over users and over songs of the clean listens:
    the number of users (kind 'user') and songs (kind 'song') whose total plays
    fall in each power-of-two band [low, 2 * low - 1] (band 0 holds totals of 0).

    Heavy tails show as long runs of thinly populated high bands.  Both sets of
    totals come from one scan (grouping sets over user and over song, combined
    map-side), and only one row per band is gathered.
    """
    clean = _clean(spark, data_dir)
    totals = (clean.groupingSets([["user_id"], ["song_id"]], "user_id", "song_id")
              .agg(F.sum(F.col("play_count").cast("long")).alias("_t"), F.grouping_id().alias("_gid")))
    # grouping id 1: grouped by user (song rolled up); 2: grouped by song
    kind = F.when(F.col("_gid") == 1, F.lit("user")).otherwise(F.lit("song"))
    key_present = F.when(F.col("_gid") == 1, F.col("user_id").isNotNull()).otherwise(F.col("song_id").isNotNull())
    banded = (totals.where(key_present & F.col("_t").isNotNull())
              .select(kind.alias("kind"), _power_of_two_floor("_t").alias("low")))
    return (banded.groupBy("kind", "low").agg(F.count(F.lit(1)).alias("entities"))
            .select("kind", "low", F.when(F.col("low") == 0, F.lit(0).cast("long"))
                    .otherwise(F.col("low") * 2 - 1).alias("high"), "entities"))


def singleton_flags_frame(pruned: DataFrame) -> DataFrame:
    return flag_singletons(pruned, {"user_once": "user_id", "song_once": "song_id"})


def singleton_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned listens with flags for users and songs occurring in exactly one row."""
    return singleton_flags_frame(prune_inactive(spark, data_dir))


def top_songs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five most played songs, ties kept (rank = 1 + rows played more)."""
    clean = _clean(spark, data_dir).where(F.col("user_id").isNotNull())
    ranked = top_k_per_group(clean, "user_id", "play_count", 5, ties="keep")
    return ranked.select("user_id", "song_id", "play_count", "rank")


def top_songs_per_user_no_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's five most played songs, ties broken by song id: at most five rows."""
    clean = _clean(spark, data_dir).where(F.col("user_id").isNotNull())
    ranked = top_k_per_group(clean, "user_id", "play_count", 5, ties="break",
                             tie_break=[F.col("song_id").asc_nulls_last()])
    return ranked.select("user_id", "song_id", "play_count", F.col("rank").cast("int"))


def listening_history_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's songs (and play counts) in one array, most played first."""
    clean = _clean(spark, data_dir).where(F.col("user_id").isNotNull())
    order = [F.col("play_count").isNull(), -F.col("play_count").cast("long"), F.col("song_id")]
    # a user whose songs are all null keeps a row, with empty arrays
    return agg.collect_ordered(clean, ["user_id"], {"songs": "song_id", "plays": "play_count"}, order,
                               keep=F.col("song_id").isNotNull())


def user_song_index_frame(pruned: DataFrame) -> DataFrame:
    return index_ids(pruned, {"user": "user_id", "song": "song_id"})


def user_song_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of users and songs of the pruned listens, 0-based, most frequent
    first; kept as a table for mapping results back to ids (written once per
    application and input state, and shared with the recommender's tables)."""
    return reuse(spark, "user_song_index", data_dir, LISTENS_INPUTS,
                 lambda: materialize(user_song_index_frame(prune_inactive(spark, data_dir)),
                                     new_work_path(spark, "user_song_index")))


def _bucket_table(pruned: DataFrame, rel_error: float) -> DataFrame:
    counts = pruned.where(F.col("play_count").isNotNull()).groupBy("play_count").agg(
        F.count(F.lit(1)).alias("rows"))
    # cut positions count rows, so quantiles are taken over the (value, rows) histogram's rows
    cuts = bucket_cuts(pruned.where(F.col("play_count").isNotNull()), "play_count",
                       RATING_BUCKETS, rel_error)
    return apply_buckets(counts, "play_count", cuts).select("play_count", "bucket", "rows")


def play_count_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six exact quantile buckets of pruned play counts, one row per distinct count."""
    return _bucket_table(prune_inactive(spark, data_dir), 0.0)


def approx_play_count_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six quantile buckets with cut points at rank error 0.001."""
    return _bucket_table(prune_inactive(spark, data_dir), 0.001)


def weighted_random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pruned listens labelled 'train' (weight 0.8) or 'test' (0.2), by a seeded
    hash of each row."""
    return random_split(prune_inactive(spark, data_dir), (1 - TEST_FRACTION, TEST_FRACTION),
                        seed=SPLIT_SEED, key_cols=LISTEN_COLUMNS)


def interaction_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Build the recommender inputs and write them as tables (once per
    application and input state).

    Returns ``index`` (the user/song dictionary), ``split`` (every pruned row with
    encoded ids, bucketed rating and side) and ``train`` / ``test`` (the two sides).
    """
    return reuse(spark, "interaction_tables", data_dir, LISTENS_INPUTS,
                 lambda: _build_interaction_tables(spark, data_dir))


def _build_interaction_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    pruned = prune_inactive(spark, data_dir)
    index = user_song_index(spark, data_dir)
    # The dictionary already counts each id's pruned rows, so one join per key
    # gives both the encoded id and the singleton flag.
    users = index.where(F.col("kind") == "user").select(
        F.col("id").alias("user_id"), F.col("idx").alias("user_idx"),
        (F.col("rows") == 1).cast("int").alias("user_once"))
    songs = index.where(F.col("kind") == "song").select(
        F.col("id").alias("song_id"), F.col("idx").alias("song_idx"),
        (F.col("rows") == 1).cast("int").alias("song_once"))
    flagged = pruned.join(users, "user_id").join(songs, "song_id")
    cuts = bucket_cuts(pruned.where(F.col("play_count").isNotNull()), "play_count", RATING_BUCKETS)
    rated = apply_buckets(flagged, "play_count", cuts, out="rating")
    sided = split_interactions(rated, (F.col("user_once") == 1) | (F.col("song_once") == 1),
                               TEST_FRACTION, SPLIT_SEED, key_cols=LISTEN_COLUMNS)
    encoded = sided.select("user_id", "song_id", "user_idx", "song_idx", "rating", "split")
    # one write, partitioned by side: the training and test tables are its two folders
    path = new_work_path(spark, "interaction_split")
    encoded.write.partitionBy("split").parquet(path)
    split = spark.read.parquet(path).select("user_id", "song_id", "user_idx", "song_idx", "rating", "split")
    train = spark.read.parquet(f"{path}/split=train")
    test = spark.read.parquet(f"{path}/split=test")
    return {"index": index, "split": split, "train": train, "test": test}


def interaction_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The recommender's train/test rows: encoded ids, bucketed ratings, singleton
    users and songs kept in training, the rest split 80/20."""
    return interaction_tables(spark, data_dir)["split"]


def delimited_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write user play totals as headed delimited text and reload them by header
    name with declared types."""
    totals = user_play_totals_frame(spark, data_dir)
    path = new_work_path(spark, "user_play_totals_roundtrip")
    write_delimited(totals, path, header=True)
    schema = StructType([StructField("user_id", StringType()), StructField("total_plays", LongType())])
    return read_with_header(spark, path, schema)


def listens_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation counts over the raw listens: nulls, malformed song ids, repeated
    rows and (user, song) keys with conflicting play counts.

    One scan and one chain of aggregates: rows are reduced to (user, song, play
    count) triples with their multiplicity (combined map-side), the triples to
    (user, song) pairs, and every measure is a sum over the pairs.
    """
    listens = read_table(spark, data_dir, "listens")
    triples = listens.groupBy("user_id", "song_id", "play_count").agg(F.count(F.lit(1)).alias("_n"))
    pairs = triples.groupBy("user_id", "song_id").agg(
        F.sum("_n").alias("_rows"),
        F.sum(F.when(F.col("play_count").isNull(), F.col("_n")).otherwise(0)).alias("_null_play"),
        F.count(F.lit(1)).alias("_triples"),
        F.count("play_count").alias("_plays"))
    bad_song = F.col("song_id").isNotNull() & ~F.col("song_id").rlike("^SO[A-Z0-9]{16}$")
    measures = pairs.agg(
        F.sum("_rows").alias("rows"),
        F.sum(F.when(F.col("user_id").isNull(), F.col("_rows")).otherwise(0)).alias("null_user"),
        F.sum(F.when(F.col("song_id").isNull(), F.col("_rows")).otherwise(0)).alias("null_song"),
        F.sum("_null_play").alias("null_play_count"),
        F.sum(F.when(bad_song, F.col("_rows")).otherwise(0)).alias("bad_song_id"),
        (F.sum("_rows") - F.sum("_triples")).alias("repeated_rows"),
        F.count_if(F.col("user_id").isNotNull() & F.col("song_id").isNotNull() & (F.col("_plays") >= 2))
        .alias("conflicting_keys"))
    names = ["rows", "null_user", "null_song", "null_play_count", "bad_song_id", "repeated_rows",
             "conflicting_keys"]
    return measures.select(F.inline(F.array(*[F.struct(F.lit(n).alias("measure"),
                                                       F.coalesce(F.col(n), F.lit(0)).cast("long").alias("rows"))
                                              for n in names])))


# Reference SQL (DuckDB dialect).
_CLEAN = "WITH" + REPORT_SONGS_SQL

LISTENING_CARDINALITIES_SQL = """
SELECT (count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS users,
       (count(DISTINCT song_id) + max(CASE WHEN song_id IS NULL THEN 1 ELSE 0 END))::BIGINT AS songs
FROM listens
"""

USER_PLAY_TOTALS_SQL = _CLEAN + "SELECT user_id, sum(play_count)::BIGINT AS total_plays FROM clean GROUP BY user_id"

USER_SONG_COUNTS_SQL = _CLEAN + "SELECT user_id, count(DISTINCT song_id)::BIGINT AS songs FROM clean GROUP BY user_id"

SONG_PLAY_TOTALS_SQL = _CLEAN + "SELECT song_id, sum(play_count)::BIGINT AS total_plays FROM clean GROUP BY song_id"

_QUARTILE_CTE = REPORT_SONGS_SQL + """,
breadth AS (SELECT user_id, count(DISTINCT song_id) AS v FROM clean WHERE user_id IS NOT NULL GROUP BY 1),
popularity AS (SELECT song_id, sum(play_count) AS v FROM clean WHERE song_id IS NOT NULL GROUP BY 1
               HAVING sum(play_count) IS NOT NULL),
bq AS (SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS pos, count(*) OVER () AS n FROM breadth)
       WHERE pos = (n + 3) // 4),
pq AS (SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS pos, count(*) OVER () AS n FROM popularity)
       WHERE pos = (n + 3) // 4),
pruned AS (SELECT c.* FROM clean c
           WHERE c.user_id IN (SELECT user_id FROM breadth WHERE v > (SELECT v FROM bq))
             AND c.song_id IN (SELECT song_id FROM popularity WHERE v > (SELECT v FROM pq)))
"""

ACTIVITY_QUARTILES_SQL = ("WITH" + _QUARTILE_CTE +
                          "SELECT (SELECT v FROM bq)::BIGINT AS user_songs_q1, (SELECT v FROM pq)::BIGINT AS song_plays_q1")

PRUNE_INACTIVE_SQL = "WITH" + _QUARTILE_CTE + "SELECT * FROM pruned"

MOST_ACTIVE_USERS_SQL = _CLEAN + """
SELECT (row_number() OVER (ORDER BY total_plays DESC, user_id))::INTEGER AS rank, user_id, total_plays, songs
FROM (SELECT user_id, sum(play_count)::BIGINT AS total_plays, count(DISTINCT song_id)::BIGINT AS songs
      FROM clean WHERE user_id IS NOT NULL GROUP BY user_id HAVING sum(play_count) IS NOT NULL)
ORDER BY total_plays DESC, user_id LIMIT 10
"""

MOST_PLAYED_SONGS_SQL = _CLEAN + """
SELECT (row_number() OVER (ORDER BY total_plays DESC, song_id))::INTEGER AS rank, song_id, total_plays, listeners
FROM (SELECT song_id, sum(play_count)::BIGINT AS total_plays, count(DISTINCT user_id)::BIGINT AS listeners
      FROM clean WHERE song_id IS NOT NULL GROUP BY song_id HAVING sum(play_count) IS NOT NULL)
ORDER BY total_plays DESC, song_id LIMIT 10
"""

SINGLETON_FLAGS_SQL = "WITH" + _QUARTILE_CTE + """
SELECT user_id, song_id, play_count, source_file,
       (CASE WHEN count(*) OVER (PARTITION BY user_id) = 1 THEN 1 ELSE 0 END)::INTEGER AS user_once,
       (CASE WHEN count(*) OVER (PARTITION BY song_id) = 1 THEN 1 ELSE 0 END)::INTEGER AS song_once
FROM pruned
"""

TOP_SONGS_PER_USER_SQL = _CLEAN + """
SELECT user_id, song_id, play_count, rnk::INTEGER AS rank FROM (
  SELECT user_id, song_id, play_count,
         rank() OVER (PARTITION BY user_id ORDER BY play_count DESC NULLS LAST) AS rnk
  FROM clean WHERE user_id IS NOT NULL) WHERE rnk <= 5
"""

TOP_SONGS_PER_USER_NO_TIES_SQL = _CLEAN + """
SELECT user_id, song_id, play_count, rnk::INTEGER AS rank FROM (
  SELECT user_id, song_id, play_count,
         row_number() OVER (PARTITION BY user_id ORDER BY play_count DESC NULLS LAST, song_id ASC NULLS LAST) AS rnk
  FROM clean WHERE user_id IS NOT NULL) WHERE rnk <= 5
"""

LISTENING_HISTORY_ARRAYS_SQL = _CLEAN + """
SELECT user_id,
       coalesce(list(song_id ORDER BY play_count DESC NULLS LAST, song_id) FILTER (WHERE song_id IS NOT NULL),
                []::VARCHAR[]) AS songs,
       coalesce(list(play_count ORDER BY play_count DESC NULLS LAST, song_id) FILTER (WHERE song_id IS NOT NULL),
                []::INTEGER[]) AS plays
FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
"""

USER_SONG_INDEX_SQL = "WITH" + _QUARTILE_CTE + """
SELECT 'user' AS kind, user_id AS id, count(*)::BIGINT AS rows,
       (row_number() OVER (ORDER BY count(*) DESC, user_id) - 1)::INTEGER AS idx
FROM pruned GROUP BY user_id
UNION ALL
SELECT 'song', song_id, count(*)::BIGINT, (row_number() OVER (ORDER BY count(*) DESC, song_id) - 1)::INTEGER
FROM pruned GROUP BY song_id
"""

PLAY_COUNT_BUCKETS_SQL = "WITH" + _QUARTILE_CTE + """,
vals AS (SELECT play_count AS v, row_number() OVER (ORDER BY play_count) AS pos, count(*) OVER () AS n
         FROM pruned WHERE play_count IS NOT NULL),
cuts AS (SELECT DISTINCT v FROM vals, range(1, 6) t(j) WHERE pos = (j * n + 5) // 6)
SELECT play_count, (SELECT count(*) FROM cuts WHERE cuts.v <= play_count)::DOUBLE AS bucket,
       count(*)::BIGINT AS rows
FROM pruned WHERE play_count IS NOT NULL GROUP BY play_count
"""

DELIMITED_ROUND_TRIP_SQL = USER_PLAY_TOTALS_SQL

LISTENS_QUALITY_REPORT_SQL = """
SELECT 'rows' AS measure, count(*)::BIGINT AS rows FROM listens
UNION ALL SELECT 'null_user', count(*) FILTER (WHERE user_id IS NULL) FROM listens
UNION ALL SELECT 'null_song', count(*) FILTER (WHERE song_id IS NULL) FROM listens
UNION ALL SELECT 'null_play_count', count(*) FILTER (WHERE play_count IS NULL) FROM listens
UNION ALL SELECT 'bad_song_id', count(*) FILTER (WHERE song_id IS NOT NULL
                                                 AND NOT regexp_full_match(song_id, 'SO[A-Z0-9]{16}')) FROM listens
UNION ALL SELECT 'repeated_rows', (SELECT count(*) FROM listens)
                                  - (SELECT count(*) FROM (SELECT DISTINCT user_id, song_id, play_count FROM listens))
UNION ALL SELECT 'conflicting_keys', count(*) FROM (
    SELECT user_id, song_id FROM listens
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL AND play_count IS NOT NULL
    GROUP BY 1, 2 HAVING count(DISTINCT play_count) >= 2)
"""

ACTIVITY_HISTOGRAMS_SQL = _CLEAN + """,
totals AS (SELECT 'user' AS kind, sum(play_count) AS t FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
           UNION ALL
           SELECT 'song', sum(play_count) FROM clean WHERE song_id IS NOT NULL GROUP BY song_id),
banded AS (SELECT kind, CASE WHEN t >= 1 THEN (1::BIGINT << (length(bin(t::BIGINT)) - 1)) ELSE 0 END AS low
           FROM totals WHERE t IS NOT NULL)
SELECT kind, low, CASE WHEN low = 0 THEN 0 ELSE low * 2 - 1 END::BIGINT AS high, count(*)::BIGINT AS entities
FROM banded GROUP BY kind, low
"""
