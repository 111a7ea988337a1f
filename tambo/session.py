"""Session-level settings the jobs rely on.

Jobs never pick a machine-local folder: lineage is cut and intermediate
tables are written under the shared checkpoint folder the cluster names in
``spark.checkpoint.dir``; a session without one falls back to a folder under
the SQL warehouse directory, which is shared storage in a cluster setup.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from the configuration if not yet set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = f"{warehouse.rstrip('/')}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def join_by_hash(spark: SparkSession) -> None:
    """Let joins hash their smaller side where each of its parts is small, so that wide rows aren't sorted."""
    key = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
    if spark.conf.get(key) in ("0", "0b"):
        spark.conf.set(key, spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes"))


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables that jobs write for themselves (warehouses, stream state)."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def source_digest(source_dir: str) -> str:
    """A short name for an export folder."""
    return hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Shared folder of the star built from one export folder."""
    return f"{work_root(spark)}/tambo_warehouse/{source_digest(source_dir)}"
