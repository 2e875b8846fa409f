"""Shared working folders for jobs that write tables or checkpoints.

Jobs write under the folder the cluster names in ``spark.checkpoint.dir``
(shared storage every executor and the driver can reach). When a session has
none, a local session gets one under its warehouse folder; a cluster session
must name one, since a folder of the driver's own would hide files from the executors. Each run takes a fresh sub-folder, so runs
never overwrite or delete each other's files.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _strip_scheme(path: str) -> str:
    return path[len("file:") :] if path.startswith("file:") else path


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local session without one gets it under the warehouse."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = _strip_scheme(warehouse).rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")
