"""Build a SparkSession tuned for these jobs. The jobs also work with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on high-volume cards rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lower the thresholds: skew is measured by compressed size, and hot keys compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Streaming and iterative jobs reuse more plans than the default 100-class codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The JVM won't JIT-compile methods above this bytecode size, which wide-table cleaning exceeds.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("ledgerlens").config(
        map=DEFAULT_SPARK_CONF | dict(extra_conf or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
