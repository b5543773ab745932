"""Spark session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution (partition
# coalescing and skew splitting at run time) and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "pickwise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster, pass the cluster's master and a shuffle partition count sized
    so that one partition of the largest exchange fits an executor's memory.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their lineage cuts, snapshots and streaming checkpoints below
    it.  When the setting is missing in local mode (a laptop or a test), a
    fresh private folder is created under the system temporary folder and
    recorded in the session, so every later call in the same session agrees.
    On a cluster the setting is required: a machine-local folder would not
    survive the loss of the executor or driver that wrote it.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (HDFS, S3, ...) "
                               "for checkpoints and job output")
        import tempfile

        root = tempfile.mkdtemp(prefix="pickwise-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex[:12]}")
