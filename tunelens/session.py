"""Session helpers: building a session and finding the shared work folder.

Jobs that must write intermediate tables (to cut lineage, or because writing the
table is part of the job) put them under the folder the cluster names in
``spark.checkpoint.dir``.  Only when that setting is absent -- a laptop or a test --
do we create a private folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LOCAL_FALLBACK: dict[str, str] = {}
_REUSED: dict[tuple, object] = {}
HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
PYTHON_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def build_session(app_name: str = "tunelens", master: str | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with settings that suit these jobs.

    AQE stays on so joins against small lists are broadcast only after their
    runtime size is known, skewed sort-merge joins are split, and shuffle
    partitions are coalesced to the data actually produced.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prefer_hash_joins(spark: SparkSession) -> None:
    """Let joins whose one side has small partitions look rows up in a hash table, unless the session says otherwise.

    A sort-merge join sorts the large side as well, which spills it to disk and writes it in another order, where it packs worse.
    """
    if spark.conf.get(HASH_JOIN_SETTING) in ("0", "0b"):
        spark.conf.set(HASH_JOIN_SETTING, "128m")


def prefer_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python functions a few megabytes at a time, unless the session says otherwise.

    Spark and each Python worker hold a batch several times over, and whole texts soon fill the 64 MB that one may have by default.
    """
    if spark.conf.get(PYTHON_BATCH_SETTING) == "67108864b":
        spark.conf.set(PYTHON_BATCH_SETTING, "4m")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly in ``path``, sorted; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(p)
    return sorted(f.getPath().getName() for f in found)


def input_bytes(spark: SparkSession, paths: list[str]) -> int:
    """Total stored bytes under ``paths``, from file-system metadata only."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        if fs.exists(path):
            total += fs.getContentSummary(path).getLength()
    return int(total)


def size_shuffles(spark: SparkSession, paths: list[str], target_bytes: int = 128 * 1024 * 1024,
                  min_partitions: int | None = None) -> int:
    """Set ``spark.sql.shuffle.partitions`` so one partition of a full shuffle of the
    input is about ``target_bytes``, and return it.

    AQE starts from this number and coalesces small partitions, so it is an
    upper bound that keeps partitions small enough to sort and aggregate
    without heavy spilling at any scale.
    """
    cores = spark.sparkContext.defaultParallelism
    floor = min_partitions if min_partitions is not None else 2 * cores
    wanted = -(-input_bytes(spark, paths) // target_bytes)
    n = int(max(floor, wanted))
    spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(n))
    return n


def work_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables, read from ``spark.checkpoint.dir``.

    Falls back to a fresh private folder (also registered as the checkpoint
    directory) only for a local-mode session that names none; a cluster
    session without the setting is an error.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder: intermediate tables and "
                           "checkpoints must survive the loss of any one machine")
    app = sc.applicationId
    if app not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[app] = tempfile.mkdtemp(prefix="tunelens-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[app])
    return sc.getCheckpointDir().rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """A path that does not exist yet, unique to this call, under the work root."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as a table at ``path`` (which must not exist) and read it back.

    Cuts the lineage and freezes the rows, so later stages and repeated actions
    do not re-run upstream shuffles or non-deterministic steps.
    """
    df.write.format(fmt).mode("errorifexists").save(path)
    return df.sparkSession.read.format(fmt).load(path)


def freeze(df: DataFrame, name: str = "frozen") -> DataFrame:
    """Write ``df`` as a Parquet table under the work root and return the copy.

    Used for small derived tables that several later steps read: they are
    computed once, and later plans start from the written copy (one job, and
    a lineage cut that survives lost executors).
    """
    return materialize(df, new_work_path(df.sparkSession, name))


def table_path(data_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def stored_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where table ``name`` is stored: ``name.parquet`` or, as delivered, tab-separated ``name.tsv`` or lines in ``name.txt``."""
    forms = [table_path(data_dir, name), *(os.path.join(data_dir, f"{name}.{form}") for form in ("tsv", "txt"))]
    return next((p for p in forms if path_exists(spark, p)), forms[0])


def reuse(spark: SparkSession, name: str, data_dir: str, tables: tuple[str, ...], build):
    """Build a written intermediate (a table read back, a saved model) once per
    application and input state, and hand the same object to later jobs.

    The key is the application, ``name``, the data folder and a fingerprint of the input
    files of ``tables`` (names, lengths and modification times, reduced by a Spark job to one row), so
    new or replaced files lead to a fresh build.
    """
    files = spark.read.format("binaryFile").load([stored_path(spark, data_dir, t) for t in tables])
    one = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    state = tuple(files.agg(F.count(F.lit(1)), F.sum(one)).first())
    key = (spark.sparkContext.applicationId, name, data_dir, state)
    if key not in _REUSED:
        _REUSED[key] = build()
    return _REUSED[key]


def forget_reused() -> None:
    """Drop every intermediate remembered by ``reuse`` (the written tables stay)."""
    _REUSED.clear()
