"""Listening-data jobs against their reference SQL, on the regular and the odd tables
(the odd tables hold nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from tests.conftest import duck
from tunelens.plans import activity


def test_approx_cardinalities_within_five_percent(spark, odd):
    exact = activity.listening_cardinalities(spark, odd).head()
    con = duck(odd)
    users, songs = con.sql("SELECT count(DISTINCT user_id), count(DISTINCT song_id) FROM listens").fetchall()[0]
    approx = activity.approx_listening_cardinalities(spark, odd).head()
    assert abs(approx["users"] - users) <= 0.05 * users
    assert abs(approx["songs"] - songs) <= 0.05 * songs
    assert exact["users"] >= users


def _positions(values, q):
    ordered = sorted(values)
    return [i + 1 for i, v in enumerate(ordered) if v == q]


def test_approx_quartiles_within_rank_error(spark, sf001):
    con = duck(sf001)
    approx = activity.approx_activity_quartiles(spark, sf001).head()
    users = [r[0] for r in con.sql(activity._CLEAN + "SELECT count(DISTINCT song_id) FROM clean "
                                   "WHERE user_id IS NOT NULL GROUP BY user_id").fetchall()]
    n = len(users)
    target = -(-n // 4)
    assert any(abs(p - target) <= 0.01 * n for p in _positions(users, approx["user_songs_q1"]))
    songs = [r[0] for r in con.sql(activity._CLEAN + "SELECT sum(play_count) FROM clean WHERE song_id IS NOT NULL "
                                   "GROUP BY song_id HAVING sum(play_count) IS NOT NULL").fetchall()]
    n = len(songs)
    target = -(-n // 4)
    assert any(abs(p - target) <= 0.01 * n for p in _positions(songs, approx["song_plays_q1"]))


def test_approx_buckets_never_decrease(spark, sf001):
    rows = sorted(activity.approx_play_count_buckets(spark, sf001).collect())
    buckets = [r["bucket"] for r in rows]
    assert buckets == sorted(buckets)
    exact = {r["play_count"]: r["rows"] for r in activity.play_count_buckets(spark, sf001).collect()}
    assert {r["play_count"]: r["rows"] for r in rows} == exact


def test_weighted_split_is_disjoint_and_stable(spark, odd):
    first = activity.weighted_random_split(spark, odd)
    n = first.count()
    test_rows = first.where("split = 'test'").count()
    assert abs(test_rows - 0.2 * n) <= 4 * (0.16 * n) ** 0.5 + 1
    again = activity.weighted_random_split(spark, odd).repartition(7)
    assert sorted(map(str, first.collect())) == sorted(map(str, again.collect()))


def test_interaction_split_keeps_singletons_in_training(spark, odd):
    split = activity.interaction_split(spark, odd)
    flags = activity.singleton_flags(spark, odd)
    assert split.count() == flags.count()
    pinned = (flags.where("user_once = 1 OR song_once = 1")
              .join(split.where("split = 'test'"), ["user_id", "song_id"], "left_semi"))
    assert pinned.count() == 0
    idx = split.groupBy("user_idx").agg({"user_id": "max"}).count()
    assert idx == split.select("user_id").distinct().count()
