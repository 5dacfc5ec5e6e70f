"""Session helpers: the shared work folder and a configured session."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
# Where a local session remembers the folder made for it; the key above is fixed once a session runs.
LOCAL_WORK_KEY = "groundtime.local.work.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A local-mode session without the setting gets a fresh folder of its own,
    since there every task shares one file system. A cluster session must name
    a shared folder; a machine-local default would lose data with an executor.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None) or spark.conf.get(LOCAL_WORK_KEY, None)
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="groundtime-")
    spark.conf.set(LOCAL_WORK_KEY, root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, never reused folder under the work root for one job's output."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/{label}/{stamp}-{uuid.uuid4().hex[:8]}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() write under the shared work root."""
    root = work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{root}/rdd-checkpoints")
    return root


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, work_dir: str | None = None) -> SparkSession:
    """A session with the settings these jobs are written for.

    `work_dir` is the shared folder for everything the jobs write; it becomes
    spark.checkpoint.dir, which cannot be changed once the session runs.

    Adaptive execution re-plans joins from runtime sizes, coalesces small
    shuffle partitions and splits skewed join partitions. Timestamps carry no
    zone, so the session runs in UTC.
    """
    builder = SparkSession.builder if work_dir is None else SparkSession.builder.config(CHECKPOINT_KEY, work_dir)
    return (
        builder.master(master)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


# What Spark says of a folder that nothing was written to yet.
NOTHING_WRITTEN = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table in a folder; None if nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() not in NOTHING_WRITTEN:
            raise
        return None


def materialize(df, label: str):
    """Write a DataFrame under the work root and read it back.

    Cuts the lineage and the plan at a shared, durable copy: later stages
    reuse it without recomputation, and a lost executor costs only the
    tasks reading it.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, f"stage/{label}")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
