"""The live feed: Parquet files of reports that land in a folder in ``received_at`` order."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from fleetgauge.functions.clock import MINUTE, seconds_between
from fleetgauge.sources.tables import LIVE_SCHEMA

# Allowed lateness of a report in the real-time monitors.
MAX_DELAY_SECONDS = 10 * MINUTE


def stream_reports(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream from ``path``. ``max_batch_bytes`` splits a backlog into batches, oldest first."""
    reader = spark.readStream.schema(LIVE_SCHEMA)
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def delay_seconds() -> Column:
    """Return a report's arrival delay, which is negative if the vehicle's clock is ahead."""
    return seconds_between("event_time", "received_at")


def filter_on_time(reports: DataFrame, max_delay: int = MAX_DELAY_SECONDS) -> DataFrame:
    """Keep reports that arrived in under ``max_delay`` seconds and set a matching watermark.

    Filtering on each report's own delay makes results independent of batching: the watermark never
    passes an on-time report, and a clock that runs a year ahead cannot advance it.
    """
    is_on_time = (delay_seconds() >= 0) & (delay_seconds() < max_delay)
    return reports.filter(is_on_time).withWatermark(
        "event_time", f"{max_delay} seconds"
    )


def deduplicate_stream(reports: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream. Each row stays in state until the watermark passes it.

    Streaming ``dropDuplicates`` does no partial aggregation before its shuffle. A first pass salted
    with the input partition ID prevents a heavily duplicated row from skewing one task.
    """
    salted = reports.withColumn("_split", spark_partition_id()).dropDuplicates()
    return salted.drop("_split").dropDuplicates()
