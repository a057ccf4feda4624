"""Session helpers: UTC clock, adaptive execution and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "finlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session configured the way the jobs expect.

    The jobs compute calendar dates in UTC and rely on adaptive execution
    to coalesce small shuffles and split skewed join partitions.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session clock to UTC; every calendar date in the jobs is a UTC date."""
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local-mode
    session without the setting gets a fresh private folder, which is then
    registered as its checkpoint folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="finlens-")
    sc.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")
