"""Session settings and the shared storage location the jobs write to."""

from __future__ import annotations

import os
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time for parsed timestamps and the
# adaptive planner for runtime join strategy, partition coalescing and skew.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

# Landed tables compress about tenfold, so tasks of the usual size hold gigabytes once rows are sorted.
# With these, the number of tasks grows with the tables and the memory of one task does not.
LOAD_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}
LOAD_PARTITIONS = 600  # before the adaptive planner joins small ones


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to a session and return it."""
    for key, value in JOB_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    # Python workers import this package from where the driver has it, unless it is installed there.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[1]))
    return spark


def configure_loads(spark: SparkSession) -> SparkSession:
    """Apply the job settings and those for loads over whole landed tables; returns the session."""
    partitions = max(LOAD_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions")))
    for key, value in (LOAD_SETTINGS | {"spark.sql.adaptive.coalescePartitions.initialPartitionNum": str(partitions)}).items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return configure(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach; the
    jobs refuse to fall back to a machine-local folder there. In local mode
    an unset value is replaced by a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="tessera-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, label: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{checkpoint_root(spark)}/tessera/{label}-{uuid.uuid4().hex[:12]}"


def source_path(source_dir: str, table: str) -> str:
    """Path of one input table inside a folder of parquet tables."""
    return os.path.join(source_dir, f"{table}.parquet")
