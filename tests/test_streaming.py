"""Streaming cleaning and running totals: arriving files in several batches,
with a stop and restart from the checkpoint in between, end where the batch
jobs end."""

from __future__ import annotations

import os
import tempfile
import time


from tunelens.streaming.listens import current_totals, start_clean_listens, start_running_totals


def _deliver(spark, rows, folder, n):
    # made-up listens rows for the test, written as one delivery file
    scratch = tempfile.mkdtemp()
    out = os.path.join(scratch, "f")
    spark.createDataFrame(rows, "user_id string, song_id string, play_count int, source_file string") \
        .coalesce(1).write.parquet(out)
    part = [p for p in os.listdir(out) if p.endswith(".parquet")][0]
    dest = os.path.join(folder, f"{n:03d}.parquet")
    os.replace(os.path.join(out, part), dest)
    t = time.time() - 1000 + n
    os.utime(dest, (t, t))


def _run(q):
    q.awaitTermination()
    assert q.exception() is None


def test_stream_cleans_and_totals_survive_restart(spark):
    root = tempfile.mkdtemp()
    source, sink, ckpt = (os.path.join(root, n) for n in ("in", "clean", "ckpt"))
    tsink, tckpt = os.path.join(root, "totals"), os.path.join(root, "tckpt")
    os.makedirs(source)
    mism = spark.createDataFrame([("SOBAD", "TR1"), ("SOOK", "TR2")], "song_id string, track_id string")
    acc = spark.createDataFrame([("SOOK", "TR2")], "song_id string, track_id string")
    batches = [
        [("u1", "SOBAD", 3, "a"), ("u1", "SOX", 2, "a"), ("u2", "SOOK", 1, "a"), (None, "SOX", 4, "a")],
        [("u1", "SOX", 2, "b"), ("u1", "SOX", 2, "b"), ("u3", None, None, "b")],
        [("u2", "SOY", 5, "c"), ("u3", "SOBAD", 9, "c")],
    ]
    _deliver(spark, batches[0], source, 0)
    _run(start_clean_listens(spark, source, mism, acc, sink, ckpt))
    _run(start_running_totals(spark, sink, "user_id", tsink, tckpt))
    for i, rows in enumerate(batches[1:], start=1):
        _deliver(spark, rows, source, i)
    _run(start_clean_listens(spark, source, mism, acc, sink, ckpt))
    _run(start_running_totals(spark, sink, "user_id", tsink, tckpt))
    # a further restart with no new files changes nothing
    _run(start_clean_listens(spark, source, mism, acc, sink, ckpt))
    _run(start_running_totals(spark, sink, "user_id", tsink, tckpt))

    cleaned = sorted((tuple(r) for r in spark.read.parquet(sink).collect()), key=str)
    expected = sorted((r for b in batches for r in b if r[1] != "SOBAD"), key=str)
    assert cleaned == expected
    totals = {r["user_id"]: r["total_plays"] for r in current_totals(spark, tsink, "user_id").collect()}
    assert totals == {"u1": 6, "u2": 6, "u3": None, None: 4}


def test_small_files_share_a_batch(spark):
    root = tempfile.mkdtemp()
    source, sink, ckpt = (os.path.join(root, n) for n in ("in", "clean", "ckpt"))
    os.makedirs(source)
    reported = spark.createDataFrame([("SOBAD", "TR1")], "song_id string, track_id string")
    for i in range(4):
        _deliver(spark, [(f"u{i}", "SOX", i, "a"), (f"u{i}", "SOBAD", i, "a")], source, i)
    query = start_clean_listens(spark, source, reported, reported.limit(0), sink, ckpt)
    _run(query)
    # each batch goes through the whole report: there must not be one for each file
    assert query.lastProgress["batchId"] == 0
    assert {r["user_id"] for r in spark.read.parquet(sink).collect()} == {"u0", "u1", "u2", "u3"}
