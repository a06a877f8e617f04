"""SparkSession factory with defaults tuned for these jobs. The defaults do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULTS = {
    # Split skewed join partitions at a lower threshold, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when build-side partitions fit in memory, to avoid sorting transactions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Limit coalescing so that a small batch's many daily partitions are written in parallel.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # List a few hundred partition directories on the driver to avoid the overhead of a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Keep skewed blocks visible to adaptive execution beyond 2,000 shuffle partitions.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Speed up query planning and reuse the codegen cache across jobs and stream restarts.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "4000",
}


def build_session(
    app_name: str = "cardsieve",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULTS, **(settings or {})}).getOrCreate()
