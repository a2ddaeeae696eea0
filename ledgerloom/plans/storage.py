"""Versioned Parquet tables with a manifest published last.

A table lives in ``<root>/<name>/``. Each write goes to a fresh version folder
``v=<id>``; only after Spark has committed every file of that version is the
one-row manifest ``_manifest`` replaced to point at it. Readers follow the
manifest, so they never see a half-written version, and a retried job writes
a new version instead of appending twice. Old versions are left for the
caller's retention policy.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


MANIFEST = "version string, published bigint"


def _manifests(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/manifest"


def path_missing(error: AnalysisException) -> bool:
    """True if reading failed only because nothing was written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def write_version(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new, unpublished version; returns its folder."""
    path = f"{root.rstrip('/')}/{name}/v={uuid.uuid4().hex[:16]}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def publish(spark: SparkSession, root: str, name: str, version_path: str) -> None:
    """Make a fully written version the table's current one."""
    row = spark.range(1).select(F.lit(version_path).alias("version"), F.lit(time.time_ns()).cast("bigint").alias("published"))
    row.coalesce(1).write.mode("append").json(_manifests(root, name))


def write_table(spark: SparkSession, df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> str:
    path = write_version(df, root, name, partition_by)
    publish(spark, root, name, path)
    return path


def current_version(spark: SparkSession, root: str, name: str) -> str | None:
    try:
        latest = spark.read.schema(MANIFEST).json(_manifests(root, name)).orderBy(F.desc("published")).first()
    except AnalysisException as error:
        if path_missing(error):
            return None
        raise
    return latest["version"] if latest else None


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    """The published version of a table, or None if none was published."""
    path = current_version(spark, root, name)
    return spark.read.parquet(path) if path else None
