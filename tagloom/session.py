"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_WORK: dict[str, str] = {}
#: Most input for one task of a Python decoder.  Decoded rows take about 15 times as much.
TASK_BYTES = 8 << 20


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tagloom",
                  driver_memory: str = "8g") -> SparkSession:
    """A session configured the way the operators expect (UTC, AQE on).
    ``driver_memory`` sizes the single JVM of a local session."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint dir).  Only a
    local-mode session without that setting gets a private temporary folder,
    which is then also registered as its checkpoint dir.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        _ensure_context_dir(spark, conf)
        return conf.rstrip("/")
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return str(jdir.get()).rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs on a cluster")
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_WORK:
        _LOCAL_WORK[key] = tempfile.mkdtemp(prefix="tagloom-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_WORK[key], "rdd-checkpoints"))
    return _LOCAL_WORK[key]


def _ensure_context_dir(spark: SparkSession, path: str) -> None:
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if not jdir.isDefined():
        spark.sparkContext.setCheckpointDir(path)


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder below the work root for one run of ``job``."""
    return f"{work_root(spark)}/tagloom/{job}/{uuid.uuid4().hex}"


def spread(df):
    """Round-robin the rows over the session's parallelism, or over more tasks if
    each would get more than ``TASK_BYTES`` of a large input, when a batch input has
    fewer partitions than that (one large file with a single row group), so that the
    Python steps after it run in parallel and their results stay small.  Inputs that
    are already spread, and streaming frames, are returned unchanged."""
    if df.isStreaming:
        return df
    plan = df._jdf.queryExecution().executedPlan().toString()
    if "Exchange" in plan or "AdaptiveSparkPlan" in plan:
        # Already shuffled into the session's partitions; asking a shuffled
        # plan for its partition count would run its stages early.
        return df
    target = df.sparkSession.sparkContext.defaultParallelism
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size < 1 << 50:  # Spark takes inputs of unknown size for larger ones.
        target = max(target, size // TASK_BYTES)
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def checkpoint(df, eager: bool = True):
    """Cut lineage with a reliable checkpoint in the shared folder."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=eager)
