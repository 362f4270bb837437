"""SparkSession setup shared by the CLI and the tests."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONF = {
    # Joins on snapshots and loads rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
# In local mode, listing a store's directories on the driver is faster than launching a job with
# one task per directory.
LOCAL_SPARK_CONF = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` supplies it."""
    defaults = SPARK_CONF | (
        LOCAL_SPARK_CONF if (master or "").startswith("local[") else {}
    )
    builder = SparkSession.builder.appName("fundtrail").config(
        map={**defaults, **(extra_conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
