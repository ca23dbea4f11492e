"""Session settings the jobs depend on: the shared checkpoint folder and run folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs, as named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with reliable checkpoints there, so a lost
    executor never forces a recomputation from the first round. On a local-mode
    session without the setting, a private folder is created for this process; a
    cluster session without it is an error, since a machine-local folder would
    not be visible to the other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="adlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/adlens-runs/{job}/{uuid.uuid4().hex}"
