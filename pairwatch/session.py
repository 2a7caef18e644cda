"""Session helpers: the settings the jobs rely on, and where they may write."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# Settings every job expects.  UTC makes calendar days and hours mean UTC; AQE
# re-plans joins and coalesces shuffle partitions from runtime sizes; the RocksDB
# state store keeps streaming state off the JVM heap; a micro-batch stores only what
# it changed there, without looking up each key first to count them.
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

OUTPUT_DIR_CONF = "pairwatch.outputDir"
HEAVY_ROWS_CONF = "pairwatch.heavyKeyRows"


def build_session(app_name: str = "pairwatch", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings in ``BASE_CONF``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**BASE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_conf(spark)
    return spark


def apply_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on, on a running session."""
    for k, v in BASE_CONF.items():
        spark.conf.set(k, v)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the deployment must set it to shared storage.  Only a local session may leave
    it unset; its folder then lies under the warehouse folder.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = os.path.join(spark.conf.get("spark.sql.warehouse.dir").replace("file:", ""), "_checkpoints")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint directory, unique to this call."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs.

    ``pairwatch.outputDir`` when set, else ``pairwatch`` under the warehouse dir.
    """
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pairwatch"
    return root.rstrip("/")


def heavy_rows(spark: SparkSession) -> int:
    """Rows above which a key counts as heavy and is handled apart."""
    return int(spark.conf.get(HEAVY_ROWS_CONF, "1000000"))
