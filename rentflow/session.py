"""Spark session settings and the shared work folder.

Jobs that write (mirrors, snapshots, report bundles, stream checkpoints) put
their output under the folder the cluster names in ``spark.checkpoint.dir``.
That folder is shared by every executor, so a lost executor never loses a
written table.  Only a local-mode session with no such setting gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew
# splitting, size estimates of file scans that allow for decompression (so a
# broadcast chosen from them stays within its limit), checkpoint files removed
# once nothing refers to them, and no web UI.
DEFAULT_CONF = {
    "spark.sql.sources.fileCompressionFactor": "4",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "rentflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    A local-mode session without one gets a new temporary folder, which is
    also registered as its checkpoint folder.  A cluster session without one
    is an error: a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            # Named after the context started: register it so checkpoint() can use it.
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="rentflow-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        local = path[len("file:"):]
        os.makedirs(local, exist_ok=True)
    elif "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
