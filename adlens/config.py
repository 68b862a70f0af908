"""Session-level settings the jobs rely on: shared folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and multi-step jobs write their
    intermediate tables under it, so it must be a folder every executor can
    reach (a distributed file system on a cluster).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        # A single-machine session has no other executors to share with, so a
        # fresh local folder is as good as a shared one.
        configured = tempfile.mkdtemp(prefix="adlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint folder for tables that one run writes.

    Nothing here removes it: results may still be read from it. Clear the
    checkpoint folder once no session uses it.
    """
    return f"{checkpoint_dir(spark).rstrip('/')}/adlens-{name}-{uuid.uuid4().hex[:12]}"
