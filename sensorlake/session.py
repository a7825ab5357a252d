"""Session helpers: building a session and finding the shared work folder.

Jobs that write tables put them under the folder the cluster names in its
checkpoint directory, so every executor can read them back and lineage can be
cut safely.  Only a local session without a checkpoint directory gets one
made for it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "sensorlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's checkpoint directory; a fresh local one only when unset
    on a local master."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if named := spark.conf.get("spark.checkpoint.dir", None):
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sensorlake-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder under the shared directory that no earlier run used."""
    return f"{shared_dir(spark)}/sensorlake-runs/{job}-{uuid.uuid4().hex[:12]}"
