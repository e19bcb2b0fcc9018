"""Spark session configuration for the CLI."""

from pyspark.sql import SparkSession

SESSION_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Spark's default INT96 timestamps have no Parquet statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Capturing the call site of every column expression doubles the time to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Per-customer streaming state is too large for the heap; RocksDB stores it on the executors' local disks.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder() -> SparkSession.Builder:
    """Return a builder with this library's configuration. Master, memory and parallelism come from spark-submit."""
    return SparkSession.builder.appName("holdfast").config(map=SESSION_CONFIG)
