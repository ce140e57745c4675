"""Scratch folders live below the session's checkpoint folder and are never reused."""

from __future__ import annotations

from galleria.workspace import checkpoint_root, fresh_folder


def test_fresh_folders_are_new_and_below_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    first, second = fresh_folder(spark, "probe"), fresh_folder(spark, "probe")
    assert first != second
    assert first.startswith(root) and second.startswith(root)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert configured.rstrip("/").split(":")[-1] in root
