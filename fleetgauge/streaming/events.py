"""Append-only event logs built from the live feed. Rows are written once and never retracted.

Each job takes the output of `stream_reports` and a folder.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, session_window, struct, zeroifnull

from fleetgauge.functions.clock import (
    DAY,
    MINUTE,
    seconds_between,
    time_buckets_around,
    time_bucket,
)
from fleetgauge.functions.measures import is_flag_set, row_count
from fleetgauge.operators.tracks import MAX_GAP_SECONDS
from fleetgauge.schema import RECORD_FIELDS, TRACK_KEYS
from fleetgauge.session import overridden
from fleetgauge.sources.live_feed import filter_on_time, deduplicate_stream
from fleetgauge.streaming.running import RunningJob, start_appending, with_pending_rows

# Merge sessions within each partition before the shuffle to limit skew from high-volume tracks.
LOCAL_SESSION_MERGE_SETTINGS = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}


def start_deduplicating(
    reports: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Deduplicate and append the reports that arrive within a day. State is kept for that long."""
    deduplicated = deduplicate_stream(
        filter_on_time(reports, DAY).select(*RECORD_FIELDS)
    )
    return start_appending(deduplicated, folder, every=every)


def start_sessions(
    reports: DataFrame, folder: str, every: str | None = None
) -> RunningJob:
    """Append each driving session once no on-time report can extend it.

    ``ended_moving`` means the signal was lost while the vehicle was moving. The job's result also
    includes sessions that are still open.
    """
    sessions = (
        filter_on_time(reports.dropna(subset=list(TRACK_KEYS)))
        .groupBy(
            *TRACK_KEYS, session_window("event_time", f"{MAX_GAP_SECONDS} seconds")
        )
        .agg(row_count(), F.max("speed"), F.max(struct("event_time", "speed")))
    )
    with overridden(reports.sparkSession, LOCAL_SESSION_MERGE_SETTINGS):
        job = start_appending(_finalize_sessions(sessions), folder, every=every)
    return with_pending_rows(
        job, folder, lambda state: _finalize_sessions(state.select("value.*"))
    )


def _finalize_sessions(sessions: DataFrame) -> DataFrame:
    """Build sessions from aggregated or state rows. Both end with the three aggregate columns."""
    return sessions.toDF(*sessions.columns[:-3], "reports", "max_speed", "last").select(
        *TRACK_KEYS,
        col("session_window.start").alias("start_time"),
        col("last.event_time").alias("end_time"),
        "reports",
        "max_speed",
        (zeroifnull("last.speed") > 0).alias("ended_moving"),
    )


def start_overspeed_then_brake(
    reports: DataFrame, folder: str, every: str | None = None, seconds: int = MINUTE
) -> RunningJob:
    """Append each pair of an overspeed event and a hard braking at most ``seconds`` after it.

    The join key includes a time bucket, so only a track's events that are close in time are compared.
    """

    def get_flagged_events(flag: str, time_alias: str, bucket: Column) -> DataFrame:
        flagged = filter_on_time(
            reports.dropna(subset=list(TRACK_KEYS)).filter(is_flag_set(flag))
        )
        deduplicated = deduplicate_stream(flagged.select(*TRACK_KEYS, "event_time"))
        return deduplicated.select(
            *TRACK_KEYS, col("event_time").alias(time_alias), bucket.alias("slot")
        )

    overspeed = get_flagged_events(
        "overspeed", "overspeed_time", explode(time_buckets_around(seconds, 0, seconds))
    )
    braking = get_flagged_events("rapid_slowdown", "brake_time", time_bucket(seconds))
    keys_match = [
        col(f"fast.{key}") == col(f"braking.{key}") for key in (*TRACK_KEYS, "slot")
    ]
    window_end = col("overspeed_time") + expr(f"INTERVAL {seconds:d} SECONDS")
    in_window = (col("brake_time") > col("overspeed_time")) & (
        col("brake_time") <= window_end
    )
    pairs = (
        overspeed.alias("fast")
        .join(braking.alias("braking"), [*keys_match, in_window])
        .select(
            *(f"fast.{key}" for key in TRACK_KEYS),
            "overspeed_time",
            "brake_time",
            seconds_between("overspeed_time", "brake_time").alias("gap_secs"),
        )
    )
    return start_appending(pairs, folder, every=every)
