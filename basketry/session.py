"""Spark session helpers: the shared work folder."""

from __future__ import annotations

import tempfile
import threading

from pyspark.sql import SparkSession

_lock = threading.Lock()

def work_root(spark: SparkSession) -> str:
    """Folder for written tables, markers and streaming checkpoints.

    On a cluster this is the shared folder named by ``spark.checkpoint.dir``.
    A local session without that setting (tests, a laptop) gets a fresh
    folder under the system temporary directory, registered as the
    checkpoint folder of the session.
    """
    with _lock:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            root = spark.sparkContext.getCheckpointDir()
        if not root:
            if not spark.sparkContext.master.startswith("local"):
                raise RuntimeError(
                    "spark.checkpoint.dir must name a folder shared by all executors"
                )
            root = tempfile.mkdtemp(prefix="basketry-")
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
        return root.rstrip("/")
