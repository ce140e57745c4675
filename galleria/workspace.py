"""Where jobs put intermediate and scratch tables.

Jobs that need a place of their own (stream checkpoints, written snapshots of
a one-off run) use a fresh folder below the cluster's shared checkpoint folder,
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private temporary folder, and it is registered as the checkpoint folder so
later calls agree.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (set locally if missing)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # A remote (Spark Connect) session has no local context to ask.
        if configured:
            return configured.rstrip("/")
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = sc.getCheckpointDir() or configured
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="galleria-")
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder for one run of ``purpose`` below the checkpoint root."""
    return f"{checkpoint_root(spark)}/galleria/{purpose}/{uuid.uuid4().hex}"
