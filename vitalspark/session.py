"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "vitalspark", conf: dict | None = None) -> SparkSession:
    """Return a SparkSession with the settings the library relies on.

    Times are interpreted in UTC, adaptive execution is on (it coalesces
    small shuffle partitions and splits skewed join partitions at run time).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from the session (``spark.checkpoint.dir``, as a cluster
    names it).  When the session names none, a local session gets a folder under the system
    temp directory; on a cluster, where executors share no such folder, that
    is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = os.path.join(os.environ.get("TMPDIR", "/tmp"), "vitalspark-checkpoints")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run's output."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
