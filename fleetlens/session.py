"""Build a Spark session tuned for these jobs.

The settings only affect performance; results do not depend on the session or its time zone.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that must be set before the application starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that the caller or spark-submit can override.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Splitting a skewed account or instance key is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Duplicate rows compress so well that the default threshold would miss their skewed partition.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Let a task hold one sketch per hour or instance type, avoiding sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # Telemetry compresses to about five bytes per row, so even small files are costly to process.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # For the same reason, file sizes alone would make large tables look small enough to broadcast.
    "spark.sql.sources.fileCompressionFactor": "20",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder_settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("fleetlens").config(map=builder_settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in DEFAULT_SETTINGS.items():
        if key not in builder_settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
