"""Session settings the jobs rely on, and the shared scratch folder.

All times in the data carry no zone and are read as UTC, so every job pins the
session time zone.  Intermediate tables and streaming checkpoints go under the
folder the cluster names in ``spark.checkpoint.dir``; a job never falls back to
a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings applied by ``configure``: UTC session time, adaptive execution with
# partition coalescing and skew-join splitting, and small Arrow batches, because
# every running task holds some of them outside the JVM heap.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings every job assumes and return the session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder named by ``spark.checkpoint.dir``.

    Raises if the session names none: on a cluster a machine-local fallback
    would lose data when an executor goes away.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{shared_dir(spark)}/shopflow-{label}-{uuid.uuid4().hex}"
