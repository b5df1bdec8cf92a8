"""SparkSession configuration for the jobs in this package."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results; they improve performance and output readability.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task writes to only a few day or slot partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Settings that Spark reads only at startup. They override values passed to spark-submit.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The master and cluster size come from ``spark-submit``."""
    builder = SparkSession.builder.appName("footfall")
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    # Adaptive query execution coalesces small partitions but does not add any, so start high.
    shuffle_partitions = max(200, 4 * spark.sparkContext.defaultParallelism)
    for name, value in {
        **DEFAULT_SETTINGS,
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
    }.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
