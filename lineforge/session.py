"""Session helpers: a tuned builder and a shared work folder for jobs that stage data."""

from __future__ import annotations

import atexit
import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that matter for the jobs in this library; every one is a public Spark option.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "lineforge",
                  conf: dict[str, str] | None = None, hive: bool = False) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    ``hive`` connects the session catalog to the cluster's Hive metastore, so
    warehouse tables such as ``default.t1`` are read by name.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if hive:
        builder = builder.enableHiveSupport()
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, installing it as the context's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` names storage every executor can reach,
    and it is used as is.  Without it, a checkpoint folder already set on the
    context is used; only when neither exists and everything runs in one local
    process is a fresh local folder created.  On a cluster that case is an error,
    since executors would not see each other's files.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not re.match(r"local(\[|$)", sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="lineforge-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_made: list[str] = []


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint folder for one run's scratch output.

    Results may be read from it lazily, so it is removed when the process ends, or
    earlier by :func:`remove_work_dirs`.
    """
    root = ensure_checkpoint_dir(spark)
    path = os.path.join(root.rstrip("/"), "lineforge", f"{purpose}-{uuid.uuid4().hex[:12]}")
    if not _made:
        atexit.register(remove_work_dirs, spark)
    _made.append(path)
    return path


def remove_work_dirs(spark: SparkSession) -> None:
    """Remove the scratch folders this process has made."""
    jvm = spark.sparkContext._jvm
    while _made:
        try:
            path = jvm.org.apache.hadoop.fs.Path(_made.pop())
            path.getFileSystem(jvm.org.apache.hadoop.conf.Configuration()).delete(path, True)
        except Exception:  # the JVM may already be gone when the process ends
            return


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    Spark then knows its real size, so it broadcasts it in a join only if it is small.
    The shuffle files behind the result are deleted as soon as it is written.
    """
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
