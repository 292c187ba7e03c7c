"""Session helpers: building a session for the command line, and the shared folder jobs write into.

Jobs store their layers (bronze, silver, gold, quarantine, models) under a run folder inside the shared
folder that the cluster names in ``spark.checkpoint.dir``. The setting is read from the session; only a
local session without it gets a fresh folder of its own, so nothing on a cluster lands on one machine's disk.
"""

from __future__ import annotations

import os
import tempfile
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


def build_session(app_name: str = "obslake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the settings the jobs expect (UTC, adaptive execution, Arrow)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, from the session's ``spark.checkpoint.dir``.

    When the setting is absent, a local session gets a fresh folder of its own; on a cluster the setting
    is required, as a folder on one machine would not be visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="obslake-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    return os.path.join(root, "runs", f"{job}-{uuid.uuid4().hex[:12]}")
