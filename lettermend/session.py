"""Spark session creation and configuration."""

from pyspark.sql import SparkSession


def build_session(
    name: str = "lettermend", options: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended config; master and resources come from spark-submit."""
    default_config = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        # Split skewed join partitions even if that introduces an extra shuffle.
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        # Payload processing is expensive per byte, so preserve parallelism even for small shuffles.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # One run generates more classes than the default cache holds, and streaming repeats runs.
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Recording a Python call site for every column makes plans several times slower to build.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    config = default_config | (options or {})
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Keep the last value of a duplicate JSON key; by default Spark rejects the whole document.

    This is the only session setting that affects results, so operators enable it themselves.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
