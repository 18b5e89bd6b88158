"""Where jobs keep the tables they write between steps.

On a cluster the shared folder is the one named by ``spark.checkpoint.dir`` (or set
with ``SparkContext.setCheckpointDir``); every executor can read it, so stored
intermediate tables and checkpoints survive the loss of an executor. Only a local
session without that setting gets a private folder, created fresh for the process.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[int, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up for local sessions only."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared folder for "
            "checkpoints and stored intermediate tables"
        )
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="starmart-")
        sc.setCheckpointDir(os.path.join(_LOCAL_ROOTS[key], "checkpoints"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared checkpoint root for this process's stored tables."""
    root = checkpoint_root(spark)
    return "/".join([root, "starmart", *parts])


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder under the work folder (one per call)."""
    return work_dir(spark, *parts, uuid.uuid4().hex)
