"""Spark sessions tuned for this library. Results do not depend on any of these settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STATE_PACKAGE = "org.apache.spark.sql.execution.streaming.state"

# Static settings that can only be set before Spark starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative jobs and restarted streams reuse more generated classes than the default 100.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Defaults that the cluster configuration, spark-submit or the caller can override.
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Telemetry compresses well, so file sizes underestimate its in-memory size. Use a lower
    # broadcast threshold for file-based estimates than for AQE runtime statistics.
    "spark.sql.autoBroadcastJoinThreshold": "1m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "16m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use RocksDB: state per driver and vehicle exhausts executor heap long before disk space.
    "spark.sql.streaming.stateStore.providerClass": f"{_STATE_PACKAGE}.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The default, INT96, has no statistics, which prevents row group pruning on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
    "spark.ui.showConsoleProgress": "false",
    # Each stream has its own session, so isolation would prevent sharing generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
    # Small files are worth splitting when there is no network overhead.
    "spark.sql.files.openCostInBytes": "512k",
    # The default manager spawns a process for every rename on the local file system.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. ``settings`` override all other configuration."""
    builder = SparkSession.builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    spark = builder.getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if key not in (settings or {}) and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a local Spark session with one shuffle partition per core."""
    parallelism_settings = {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }
    return build_session({**LOCAL_SETTINGS, **parallelism_settings, **(settings or {})})


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
