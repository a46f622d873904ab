"""Streaming cleaning of arriving listens files and running play totals.

Both jobs keep their progress in a checkpoint folder: a stopped job restarted on
the same checkpoint resumes after the last committed batch, so no input is lost
or counted twice.  There is no event time in the data, so nothing is ever
dropped as late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tunelens.operators.joins import blocked_keys, exclude_keys
from tunelens.session import freeze, path_exists
from tunelens.sources.tables import SCHEMAS

# Keyed state of the running totals lives in RocksDB, off the JVM heap, so a
# million keys per partition do not pressure executor memory.
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Stored bytes of arriving files that one batch takes.
BATCH_BYTES = 1 << 30


def start_clean_listens(spark: SparkSession, source_dir: str, mismatches: DataFrame, accepted: DataFrame,
                        sink_dir: str, checkpoint_dir: str, files_per_batch: int | None = None,
                        source_format: str = "parquet", available_now: bool = True) -> StreamingQuery:
    """Clean listens files as they arrive in ``source_dir`` and append the kept
    rows to the Parquet table at ``sink_dir``.

    Files are read with the declared listens schema, oldest first, ``files_per_batch`` at a time
    or else as many as hold ``BATCH_BYTES``.  Reported songs (``mismatches`` less
    ``accepted``, both static (song_id, ...) tables) are removed with a
    stream-static anti-join.  Every batch goes through the whole report, so batches are sized by
    bytes: many small files do not multiply that work.  The report is read once when the
    stream starts.  The file sink commits each batch atomically with
    the checkpoint, which makes the output exactly-once.
    """
    limit = {"maxBytesPerTrigger": BATCH_BYTES} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    stream = spark.readStream.schema(SCHEMAS["listens"]).options(**limit).format(source_format).load(source_dir)
    reported = freeze(blocked_keys(mismatches, "song_id", accepted).distinct(), "reported-songs")
    cleaned = exclude_keys(stream, reported, on="song_id", blocked_key="_key").select(*SCHEMAS["listens"].fieldNames())
    writer = (cleaned.writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_running_totals(spark: SparkSession, cleaned_dir: str, key: str, sink_dir: str,
                         checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the total plays per ``key`` up to date from the cleaned listens table.

    The aggregation state (one running sum per key) is kept across batches.
    Each batch emits only the keys it changed ("update" mode) and writes them
    to ``sink_dir/batch_id=<n>``; a batch re-run after a failure is skipped
    when its first run committed, so the written history is exactly-once and
    nothing is ever deleted.  Read the current totals with ``current_totals``.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    stream = spark.readStream.schema(SCHEMAS["listens"]).parquet(cleaned_dir)
    totals = stream.groupBy(key).agg(F.sum(F.col("play_count").cast("long")).alias("total_plays"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink_dir}/batch_id={batch_id}"
        # A batch replayed after a restart carries the same rows as its first run;
        # once that run committed (its _SUCCESS marker exists) there is nothing to do.
        if path_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            return
        batch.write.mode("append").parquet(target)

    writer = (totals.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_totals(spark: SparkSession, sink_dir: str, key: str) -> DataFrame:
    """The latest total per key from the batches written by ``start_running_totals``."""
    history = spark.read.parquet(sink_dir)
    return history.groupBy(key).agg(F.max_by("total_plays", "batch_id").alias("total_plays"))
