"""Spark session setup, tuned for this library's jobs.

The library works with any session. None of these settings affects results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams would otherwise keep the checkpoints of every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single snapshot plan generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Omit codegen stage IDs from class names so generated classes are reused across queries.
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording the Python call site of every expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# In local mode the inputs are small, and Spark's defaults would leave most cores idle.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # Parquet has built-in checksums; a .crc sidecar for each daily file only slows writes.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("asknown").config(map=SETTINGS)
    if master:
        builder = builder.master(master).config(
            map=LOCAL_SETTINGS if is_local(master) else {}
        )
    return builder.config(map=dict(settings or {})).getOrCreate()


def is_local(master: str) -> bool:
    """Return whether the master URL selects single-JVM local mode."""
    return master == "local" or master.startswith("local[")


@contextmanager
def unless_configured(
    spark: SparkSession, setting: str, value: str | int
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless it is already set on the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)
