"""Session settings and the shared work folder.

Jobs that cut lineage or publish tables write under the cluster's shared
checkpoint folder (``spark.checkpoint.dir``), read from the session. Only
local sessions for tests and timing set one, and only when it is unset.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for tests and timing runs, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("ledgerloom")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for k, v in SQL_DEFAULTS.items():
        builder = builder.config(k, v)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not checkpoint_root(spark):
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    return sc.getConf().get("spark.checkpoint.dir") or None


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder.

    Without a checkpoint folder the session's table warehouse, the other
    location a cluster shares for written tables, is used instead.
    """
    root = checkpoint_root(spark) or spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir: jobs that write tables need a shared folder for their output")
    return f"{root.rstrip('/')}/ledgerloom/{name}-{uuid.uuid4().hex[:12]}"
