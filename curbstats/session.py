"""Spark session settings for running the jobs on a cluster."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on when they start their own session: adaptive execution (partition
# coalescing, skew splitting), UTC timestamps, no web UI, and split and shuffle sizes meant for
# large inputs; adaptive execution merges the many shuffle partitions when data is small.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.shuffle.partitions": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "curbstats", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """The active session as it is, or a new one with the job defaults."""
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
