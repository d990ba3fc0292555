"""Session-level helpers: shared scratch folders under the checkpoint directory.

Jobs that must materialise intermediate data (stream checkpoints, report
folders, state stores) put it under the folder the cluster names in
``spark.checkpoint.dir``, which every executor can reach.  Only a session on
one machine may go without: it gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; set here only for a local session without one."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect sessions expose only the configuration.
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="sessionlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root, for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to a scratch folder and read back.

    Later steps then read the files instead of repeating the work, also after
    executors are lost.
    """
    path = scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
