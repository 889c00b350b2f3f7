"""Streaming jobs that process daily files as they arrive, using the output of `stream_records`."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, datediff, raise_error

from fleetgauge.functions.clock import utc_day
from fleetgauge.functions.measures import average_speed_from_totals, speed_totals
from fleetgauge.operators.speed import DRIVER_DAY_KEYS
from fleetgauge.schema import RECORD_FIELDS
from fleetgauge.streaming.running import RunningJob, start_accumulating, start_appending


def start_speed_monitor(
    records: DataFrame, folder: str, every: str | None = None, max_late_days: int = 1
) -> RunningJob:
    """Incrementally maintain the average speed per driver and UTC day.

    A record is included if its file is dated 0 to ``max_late_days`` days after it. Each batch's
    totals are added to the affected days. The query is stateless and has no watermark, so a
    backlog of files gives the same result regardless of processing order.
    """
    missing_date_error = raise_error(
        "A daily file needs its date in its name or in that of its folder."
    )
    is_on_time = datediff(coalesce("file_day", missing_date_error), utc_day()).between(
        0, max_late_days
    )
    readings = records.filter(is_on_time).select(
        "driver_id", utc_day().alias("day"), "speed"
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*DRIVER_DAY_KEYS).agg(*speed_totals())

    job = start_accumulating(
        readings, aggregate_batch, folder, DRIVER_DAY_KEYS, col("day"), every
    )
    columns = (*DRIVER_DAY_KEYS, "records", average_speed_from_totals())
    return RunningJob(job.query, lambda: job.result().select(*columns))


def start_ingest(
    records: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Append every record, however late, to a table partitioned by event date (``day``)."""
    records_with_day = records.select(*RECORD_FIELDS, utc_day().alias("day"))
    return start_appending(records_with_day, folder, ["day"], every)
