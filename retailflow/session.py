"""Session settings the jobs rely on.

Purchase times are read and written in UTC, so every job pins the session
time zone.  Lineage cuts and streaming checkpoints go under the shared folder
the cluster names in ``spark.checkpoint.dir``; a job never picks a
machine-local folder on its own.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (purchase dates are UTC instants)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names.

    Reads ``spark.checkpoint.dir`` from the session (and the SparkContext's
    checkpoint directory).  Raises when neither is set: a job that cuts
    lineage must not fall back to a machine-local folder on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(for example an object-store or HDFS path) before running jobs "
            "that checkpoint"
        )
    return root


def checkpoint_for(spark: SparkSession, checkpoint: str | None, job: str, out: str) -> str:
    """The given checkpoint folder, or one for this job and output under the shared root."""
    return checkpoint or os.path.join(checkpoint_root(spark), f"{job}-{hashlib.sha256(out.encode()).hexdigest()[:16]}")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def materialised(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept as a table in the session's shared scratch folder."""
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
