"""Session helpers: where jobs may write intermediate data.

Jobs that must write files before they can return rows (bulk loads, Avro round
trips, incremental merges) write below the shared folder that the cluster names
in ``spark.checkpoint.dir``. On a cluster that setting must be present; only a
local session without it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already given to the
    SparkContext). A local session without one gets a new temporary folder;
    a cluster session without one is an error, since a machine-local folder
    would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tessera-")
    sc.setCheckpointDir(root)
    resolved = sc.getCheckpointDir() or root
    return resolved.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path below the checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tessera/{name}-{uuid.uuid4().hex}"
