"""SparkSession configuration tuned for audio workloads."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These cannot be changed once Spark is running.
STARTUP_SETTINGS = {
    # Clean up checkpoint files once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of each column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job compiles more than the default 100 classes, and later stages reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
# Values set by the cluster or spark-submit take precedence over these defaults.
RECOMMENDED_SETTINGS = {
    # Broadcast manifests below this size to avoid shuffling the audio in joins.
    "spark.sql.autoBroadcastJoinThreshold": "32m",
    # Sketches are aggregated per corpus; above this many groups Spark uses sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # A 20 s clip is 640 KB, so the default of 4,096 rows would need gigabytes per scan task.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("uttermill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(overrides or {})}).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
