"""Spark sessions for running the jobs."""

import os
import sys
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Disable the Spark UI and clean up checkpoint files once they are no longer referenced.
_COMMON_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Without its native library, Hadoop spawns a process for every local file it writes, so spawning must be cheap.
_LINUX_JVM_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseTransparentHugePages -XX:+UseParallelGC "
    "-XX:InitialRAMPercentage=12 -XX:ReservedCodeCacheSize=512m"
)


def get_job_session() -> SparkSession:
    """Return the active session, falling back to the ``spark-submit`` session, then to a local one on all cores."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        return (
            SparkSession.builder.appName("fleetpulse")
            .config(map=_COMMON_CONFIG)
            .getOrCreate()
        )
    return create_local_session(os.cpu_count() or 1)


def create_local_session(
    cores: int = 8, memory: str = "8g", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session tuned for inputs of up to a few gigabytes."""
    spark_conf = {
        **_COMMON_CONFIG,
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.showConsoleProgress": "false",
        # Per-file overhead dominates when writing many small company-day files, so keep all cores busy.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores),
        # Query setup dominates on small inputs, so reuse generated classes and minimize per-task allocation.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.codegen.useIdInClassName": "false",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "2m",
        "spark.driver.extraJavaOptions": (
            _LINUX_JVM_OPTIONS if sys.platform == "linux" else ""
        ),
        **(options or {}),
    }
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("fleetpulse")
        .config(map=spark_conf)
        .getOrCreate()
    )
