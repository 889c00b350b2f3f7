"""Summary tables updated incrementally, one daily file at a time, without rereading history.

The tables store sums and counts, so rounding errors never accumulate. Merges are idempotent by
delivery name, and an interrupted merge leaves the table unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from fleetgauge.functions.measures import average_speed_from_totals
from fleetgauge.operators.speed import DRIVER_DAY_KEYS, daily_speed_totals
from fleetgauge.operators.summary import finalize_summary, summary_totals
from fleetgauge.sources.keyed_table import KeyedTable


class StoredSummary:
    """Driver summary over all records merged so far."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, ["driver_id"])

    def merge(self, records: DataFrame, delivery_id: str) -> bool:
        """Merge a delivery's records. Skip it and return False if it was already merged."""
        return self.table.add(summary_totals(records, "driver_id"), delivery_id)

    def read(self) -> DataFrame:
        """Return ``records`` and the ten summary measures for each driver."""
        return finalize_summary(self.table.read())


class StoredDailySpeeds:
    """Average speed per driver and day. Late-arriving records update only their own day."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, DRIVER_DAY_KEYS, day=col("day"))

    def merge(self, records: DataFrame, delivery_id: str) -> bool:
        """Merge a delivery's timestamped records. Skip it and return False if already merged."""
        return self.table.add(
            daily_speed_totals(records.dropna(subset="event_time")), delivery_id
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Return ``records`` and ``avg_speed`` for each driver and day."""
        return self.table.read(version).select(
            *DRIVER_DAY_KEYS, "records", average_speed_from_totals()
        )

    def latest_changes(self) -> DataFrame:
        """Return `read` with each row's previous average and change type for the latest merge."""
        version = self.table.version()
        current = self.read(version)
        previous = (
            self.read(version - 1) if version > 1 else self.read(version).limit(0)
        )
        change_type = (
            when(previous.records.isNull(), "inserted")
            .when(previous.records == current.records, "untouched")
            .otherwise("updated")
        )
        join_condition = [
            current[key].eqNullSafe(previous[key]) for key in DRIVER_DAY_KEYS
        ]
        return current.join(previous, join_condition, "left").select(
            current["*"],
            previous.avg_speed.alias("previous_avg_speed"),
            change_type.alias("change"),
        )
