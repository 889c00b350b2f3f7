"""Tables updated from the live feed. Each job takes the output of `stream_reports` and a folder.

All jobs are streaming aggregations, which partially aggregate before the shuffle, so neither the
shared login (a hot key) nor a burst of duplicates overloads a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count_if,
    histogram_numeric,
    isnotnull,
    lit,
    struct,
    when,
    window,
)

from fleetgauge.functions import measures
from fleetgauge.functions.clock import DAY, utc_day
from fleetgauge.plans.histograms import (
    nearest_rank_percentile,
    ranked_groups,
    speed_histogram,
)
from fleetgauge.sources.live_feed import (
    MAX_DELAY_SECONDS,
    delay_seconds,
    filter_on_time,
)
from fleetgauge.streaming.running import RunningJob, start_upserting


def start_driver_summary(
    reports: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain the behaviour summary per driver over all reports received so far."""
    summary = reports.groupBy("driver_id").agg(
        measures.row_count("reports"), *measures.summary_measures()
    )
    return start_upserting(summary, folder, ["driver_id"], every=every)


def start_sliding_speed(
    reports: DataFrame,
    folder: str,
    every: str | None = None,
    length: str = "5 minutes",
    slide: str = "1 minute",
) -> RunningJob:
    """Maintain each driver's average and max speed in windows of ``length``, one per ``slide``."""
    windows = (
        filter_on_time(reports)
        .groupBy("driver_id", window("event_time", length, slide))
        .agg(
            measures.row_count("reports"),
            measures.average_speed(),
            measures.max_speed(),
        )
        .transform(_with_window_start, "window_start")
    )
    keys = ["driver_id", "window_start"]
    return start_upserting(windows, folder, keys, utc_day("window_start"), every)


def start_status_board(
    reports: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Maintain each vehicle's latest report. Skip future-dated ones, which would block updates."""
    report = struct(
        "event_time", "received_at", "speed", "driver_id", "latitude", "longitude"
    )
    latest_reports = (
        reports.filter(isnotnull("plate") & (delay_seconds() >= 0))
        .groupBy("plate")
        .agg(F.max(report).alias("newest"))
        .select("plate", "newest.*")
        .select(
            "plate",
            "driver_id",
            "event_time",
            "received_at",
            "latitude",
            "longitude",
            "speed",
        )
    )
    return start_upserting(latest_reports, folder, ["plate"], every=every)


def start_feed_health(
    reports: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Count the undated, future-dated, on-time, delayed and stale reports per hour of arrival."""
    delay = delay_seconds()
    hourly_stats = (
        reports.withWatermark("received_at", "0 seconds")
        .groupBy(window("received_at", "1 hour"))
        .agg(
            measures.row_count("reports"),
            count_if(delay.isNull()).alias("undated"),
            count_if(delay < 0).alias("future"),
            count_if((delay >= 0) & (delay < MAX_DELAY_SECONDS)).alias("timely"),
            count_if((delay >= MAX_DELAY_SECONDS) & (delay < DAY)).alias("delayed"),
            count_if(delay >= DAY).alias("stale"),
            F.max(when(delay >= 0, delay)).alias("max_delay_secs"),
        )
        .transform(_with_window_start, "hour_start")
    )
    return start_upserting(
        hourly_stats, folder, ["hour_start"], utc_day("hour_start"), every
    )


def usual_top_speeds(records: DataFrame, percentile: int = 95) -> DataFrame:
    """Return the nearest-rank ``percentile`` of each driver's speeds as ``usual_top_speed``."""
    histogram = speed_histogram(_filter_valid_readings(records), ["driver_id"])
    return ranked_groups(histogram, ["driver_id"]).agg(
        nearest_rank_percentile(percentile).alias("usual_top_speed")
    )


def start_speed_vs_history(
    reports: DataFrame, folder: str, usual: DataFrame, every: str | None = None
) -> RunningJob:
    """Count the reports per driver and hour that exceed the stored `usual_top_speeds` baseline.

    The state is a histogram of the hour's speeds, exact because it has a bin for every plausible
    speed. The baseline can therefore be joined once per driver and hour instead of once per report.
    """
    num_bins = lit(measures.MAX_PLAUSIBLE_SPEED + 1)
    hourly_stats = (
        filter_on_time(_filter_valid_readings(reports))
        .groupBy("driver_id", window("event_time", "1 hour"))
        .agg(
            measures.row_count("reports"),
            measures.max_speed(),
            histogram_numeric(col("speed").cast("double"), num_bins).alias("speeds"),
        )
    )
    baseline = col("usual_top_speed")
    bins_above = F.filter(
        "speeds", lambda speed_bin: F.round(speed_bin["x"]) > baseline
    )
    count_above = aggregate(
        bins_above, lit(0.0), lambda acc, speed_bin: acc + speed_bin["y"]
    )

    def compare_to_baseline(batch: DataFrame) -> DataFrame:
        return batch.join(usual, "driver_id", "left").select(
            "driver_id",
            col("window.start").alias("hour_start"),
            "reports",
            "max_speed",
            baseline,
            when(baseline.isNotNull(), count_above.cast("bigint")).alias("above_usual"),
        )

    keys = ["driver_id", "hour_start"]
    return start_upserting(
        hourly_stats, folder, keys, utc_day("hour_start"), every, compare_to_baseline
    )


def _with_window_start(windows: DataFrame, name: str) -> DataFrame:
    return windows.withColumn("window", col("window.start")).withColumnRenamed(
        "window", name
    )


def _filter_valid_readings(df: DataFrame) -> DataFrame:
    return df.filter(isnotnull("driver_id") & measures.has_plausible_speed())
