"""Replay archived input through a streaming job, to backfill its table or to test a change.

The archive is written to the job's input folder unchanged, in order and in batches. The job is
restarted from its checkpoint for each batch, just as a scheduled job would be.
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, unix_date, unix_micros

from fleetgauge.plans.workspace import new_folder_path
from fleetgauge.session import overridden
from fleetgauge.sources.daily_files import stream_records, write_daily_files
from fleetgauge.sources.live_feed import stream_reports
from fleetgauge.streaming.running import RunningJob

Job = Callable[[DataFrame, str], RunningJob]

# Each batch runs as one micro-batch, so large archives use more batches to keep the state small.
MIN_BATCHES = 2
ROWS_PER_STATE_PARTITION = 500_000

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# When input runs out, Spark runs an extra no-data micro-batch to evict expired state. It is only
# needed at the end of the replay, because until then the next batch evicts that state anyway.
_NO_DATA_BATCHES_KEY = "spark.sql.streaming.noDataMicroBatches.enabled"


def replay_daily_files(lines: DataFrame, start_job: Job) -> DataFrame:
    """Replay archived ``lines`` as daily files, oldest day first, and return the job's result."""
    order_key = unix_date("file_day")
    return _replay(lines, order_key, write_daily_files, stream_records, start_job)


def replay_live_feed(reports: DataFrame, start_job: Job) -> DataFrame:
    """Replay recorded ``reports`` in order of arrival and return the job's result."""

    def write_batch(batch: DataFrame, input_folder: str) -> None:
        batch.write.mode("append").parquet(input_folder)

    order_key = unix_micros("received_at")
    return _replay(reports, order_key, write_batch, stream_reports, start_job)


def _replay(
    archive: DataFrame,
    order_key: Column,
    write_batch: Callable[[DataFrame, str], None],
    read_stream: Callable[[SparkSession, str], DataFrame],
    start_job: Job,
) -> DataFrame:
    spark = archive.sparkSession
    input_folder = new_folder_path(spark, "inbox")
    job_folder = new_folder_path(spark, "job")
    min_key, max_key, num_rows = (
        archive.agg(F.min(order_key), F.max(order_key), count("*")).fillna(0).first()
    )
    num_partitions = _state_partitions(spark, num_rows)
    num_batches = max(
        MIN_BATCHES, math.ceil(num_rows / (num_partitions * ROWS_PER_STATE_PARTITION))
    )
    bounds = sorted(
        {
            min_key + (max_key + 1 - min_key) * n // num_batches
            for n in range(num_batches + 1)
        }
    )
    for lower, upper in zip(bounds, bounds[1:]):
        write_batch(
            archive.filter((order_key >= lower) & (order_key < upper)), input_folder
        )
        settings = {
            _SHUFFLE_PARTITIONS_KEY: str(num_partitions),
            _NO_DATA_BATCHES_KEY: str(upper > max_key).lower(),
        }
        with overridden(spark, settings):
            job = start_job(read_stream(spark, input_folder), job_folder)
        job.query.awaitTermination()
    return job.result()


def _state_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the shuffle partition count, reduced for small archives: each writes files per batch."""
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_rows / ROWS_PER_STATE_PARTITION),
    )
    return min(int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY)), target_partitions)
