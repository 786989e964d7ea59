"""Spark session settings the reports rely on."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every report assumes: adaptive execution re-plans joins and
# coalesces shuffle output at runtime, skew splitting protects the hot
# customers and self-service logins, and a fixed session zone keeps
# zone-less timestamps stable.
REPORT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


# Settings for a large cluster reading tens of terabytes: many initial shuffle
# partitions that adaptive execution coalesces to about 256 MB each, scan splits
# of the same size, and a RocksDB state store so stream state can exceed memory.
CLUSTER_CONF = {
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(512 * 1024 * 1024),
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "opsreports", cluster: bool = False, warehouse: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the report settings applied.

    ``cluster=True`` adds :data:`CLUSTER_CONF`; pass ``master=None`` to keep
    the master chosen by ``spark-submit``, and a ``shuffle_partitions`` sized
    for the data (adaptive execution coalesces small partitions).  ``warehouse``
    is the folder of new catalog tables.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if warehouse:
        builder = builder.config("spark.sql.warehouse.dir", warehouse)
    conf = dict(REPORT_CONF, **(CLUSTER_CONF if cluster else {}))
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage, and an unset folder is an
    error: executors could not see each other's files.  Only a local session
    gets a private folder for it.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="opsreports-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
