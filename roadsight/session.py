"""Where jobs keep their tables and checkpoints.

Both locations come from the session, so a cluster points every executor at
shared storage: tables live under ``spark.sql.warehouse.dir`` and lineage is cut
under ``spark.checkpoint.dir``.  A job never invents a machine-local folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def warehouse_root(spark: SparkSession) -> str:
    """Folder that holds the stored tables written by the jobs."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints, as configured on the session.

    Uses ``spark.checkpoint.dir``.  When the session has none, the checkpoint
    folder is placed inside the warehouse, which is shared storage as well.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root
