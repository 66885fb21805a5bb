"""Spark session settings and the shared work folder.

Jobs that cut lineage (``DataFrame.checkpoint``) or write stage tables need a
folder that every executor can reach. On a cluster that folder is named by
``spark.checkpoint.dir``; this module reads it from the session and never
falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around. AQE re-plans joins from runtime sizes
# (broadcasting small sides it has measured), splits skewed join partitions and
# coalesces small shuffle partitions. Timestamps are interpreted in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Joins with a side too large to broadcast but small per partition don't sort the other side.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "leadlens", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None,
                  extra_conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` should be a shared, fault-tolerant folder (HDFS, S3,
    ...) on a cluster. It is only applied when the session does not already
    name one.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not configured_checkpoint_dir(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the session names for checkpoints, if any."""
    conf_dir = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf_dir:
        return conf_dir.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        # setCheckpointDir(d) activates d/<uuid>; the shared folder is d.
        return active.rstrip("/").rsplit("/", 1)[0]
    return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for stage tables, models and stream state."""
    root = configured_checkpoint_dir(spark)
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder all executors can reach.")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared work root."""
    return f"{work_root(spark)}/leadlens/{name}-{uuid.uuid4().hex[:12]}"
