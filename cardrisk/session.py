"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app: str = "cardrisk", **conf: str) -> SparkSession:
    """A session with adaptive execution on, the UI off and UTC time.

    ``master`` is only set when given, so ``spark-submit`` keeps the cluster's.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster it must be set.  A local session without one gets a fresh
    temporary folder, registered as its checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="cardrisk-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def log_folder(spark: SparkSession, name: str) -> str:
    """The one place of a log that all runs with the same checkpoint folder share."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root, "cardrisk-logs", f"{name}.parquet")


def store_folder(spark: SparkSession, name: str, folder: str) -> str:
    """The one place of the store that a job keeps for the tables of ``folder``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return os.path.join(root, "cardrisk-stores", name, hashlib.sha256(folder.encode()).hexdigest()[:16])


def work_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    path = os.path.join(checkpoint_root(spark), "cardrisk-work", job, uuid.uuid4().hex[:12])
    return path
