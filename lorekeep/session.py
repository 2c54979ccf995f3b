"""Session helpers: a local session for development and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job is written for: adaptive execution re-plans joins and
# splits skewed partitions at run time.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, memory: str = "8g", extra: dict | None = None
) -> SparkSession:
    """A local session with the library's settings (for development and tests).

    In local mode the tasks run in the driver's JVM, so ``memory`` is its heap.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName("lorekeep")
    local_conf = {
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.driver.memory": memory,
    }
    for key, value in {**DEFAULT_CONF, **local_conf, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    share_library(spark)
    return spark


def share_library(spark: SparkSession) -> None:
    """Let Python workers import this library from the folder it was loaded from.

    Workers on other machines need it installed, or in a folder of the same path.
    """
    environment = spark.sparkContext.environment
    folder = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    known = [path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path]
    if folder not in known:
        environment["PYTHONPATH"] = os.pathsep.join([*known, folder])


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder, from ``spark.checkpoint.dir``.

    Where the session names none (a local run), a fresh local folder is set as
    the checkpoint folder and used instead.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    context = spark.sparkContext
    current = context.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not context.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    local = tempfile.mkdtemp(prefix="lorekeep-")
    context.setCheckpointDir(local)
    return local


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return os.path.join(shared_dir(spark), "lorekeep-runs", f"{job}-{uuid.uuid4().hex}")
