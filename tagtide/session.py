"""Spark session defaults for the jobs and for local runs.

The settings matter at scale: adaptive execution coalesces small shuffle
partitions, splits skewed join partitions and turns a sort-merge join into a
broadcast join only when the materialised side is proven small at run time.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


TARGET_PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, target_partition_bytes: int = TARGET_PARTITION_BYTES) -> dict:
    """Partition sizing for an input of ``input_bytes``: scan splits and the
    initial shuffle width aim at ``target_partition_bytes`` per task, so a
    task's share fits in executor memory and spills stay rare; adaptive
    execution then coalesces the shuffle partitions that turn out small.
    For 100 TB of snapshots this gives about 400,000 initial shuffle
    partitions, merged at run time to the sizes actually produced."""
    partitions = max(1, -(-int(input_bytes) // target_partition_bytes))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "tagtide",
                  shuffle_partitions: int | None = None, input_bytes: int | None = None,
                  **extra: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above.

    ``master`` is only needed for local runs; on a cluster the launcher sets
    it.  ``input_bytes`` sizes partitions for the data to be read (see
    ``sizing_conf``); ``shuffle_partitions`` overrides the shuffle width.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if input_bytes:
        conf.update(sizing_conf(input_bytes))
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra)
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(os.environ.get("TAGTIDE_LOG_LEVEL", "ERROR"))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for streaming checkpoints and lineage cuts.

    It is the folder named by ``spark.checkpoint.dir`` (or the SparkContext's
    checkpoint folder).  Where neither is set, a folder inside the session's
    warehouse is used and registered, since the warehouse already holds the
    tables and so lives on storage every executor reaches.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        path = f"{warehouse}/_checkpoints"
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Register the checkpoint folder with the SparkContext so that
    ``DataFrame.checkpoint()`` writes into it."""
    path = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path
