"""Sessionise consecutive records into trips, stops, behaviour episodes and vehicle assignments."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from fleetgauge.functions import geo
from fleetgauge.functions.clock import MINUTE, seconds_between, time_bucket
from fleetgauge.functions.measures import is_flag_set, max_speed
from fleetgauge.operators.tracks import MAX_GAP_SECONDS, gps_fix, leg_km, track_blocks
from fleetgauge.plans import timeline
from fleetgauge.schema import DURATION_BEHAVIOURS, TRACK_KEYS

TRIP_KEYS = (*TRACK_KEYS, "trip_start")

_TRIPS = timeline.RunSplitter(
    TRACK_KEYS,
    ["event_time"],
    lambda prev, curr: seconds_between(prev["event_time"], curr["event_time"])
    <= MAX_GAP_SECONDS,
)
_STOPS = timeline.RunSplitter(
    TRACK_KEYS,
    ["event_time", "next_time"],
    lambda prev, curr: prev["next_time"] == curr["event_time"],
)
_EPISODES = replace(_STOPS, keys=[*TRACK_KEYS, "behaviour"])
_ASSIGNMENTS = timeline.RunSplitter(
    ["plate"], ["driver_id"], lambda prev, curr: prev == curr
)


def trips(records: DataFrame) -> DataFrame:
    """Return one row per trip, with its time range, maximum speed, first and last site and distance.

    The distance is the sum of the legs between valid positions, excluding implausible jumps.
    """
    valid_fix = when(geo.has_valid_position(), gps_fix())
    segmented = _TRIPS.cut(track_blocks(records)).withColumn("fix", valid_fix)
    tagged_fix = when(isnotnull("fix"), struct("fix", "piece"))
    segmented = segmented.withColumn(
        "before", timeline.latest_before(tagged_fix, timeline.block_window(TRACK_KEYS))
    )
    inner_leg_km = when(
        col("before.piece") == col("piece"), leg_km("before.fix", "fix")
    )
    segments = _TRIPS.pieces(
        segmented,
        max_speed(),
        F.sum(inner_leg_km).alias("inner_km"),
        _earliest_non_null("site_name", "event_time").alias("first_site"),
        _latest_non_null("site_name", "event_time").alias("last_site"),
        _earliest_non_null("fix", "event_time").alias("first_fix"),
        _latest_non_null("fix", "event_time").alias("last_fix"),
    )
    trip_window = Window.partitionBy(*_TRIPS.run).orderBy("first_time")
    segment_km = zeroifnull("inner_km") + zeroifnull(leg_km("fix_before", "first_fix"))
    return (
        segments.withColumn(
            "fix_before", timeline.latest_before("last_fix", trip_window)
        )
        .groupBy(*_TRIPS.run)
        .agg(
            F.max("last_time").alias("end_time"),
            F.sum("records").alias("records"),
            F.max("max_speed").alias("max_speed"),
            _earliest_non_null("first_site", "first_time").alias("first_site"),
            _latest_non_null("last_site", "first_time").alias("last_site"),
            F.sum(segment_km).alias("distance_km"),
        )
        .drop("lane")
    )


def with_trip_start(blocks: DataFrame, records: DataFrame) -> DataFrame:
    """Add ``trip_start`` to the `track_blocks` of ``records``, without shuffling them again.

    Only the trip in progress at the start of a block needs a lookup. No trip can be split within a
    time bucket of `MAX_GAP_SECONDS`, so the lookup is built from those buckets. A track has at most
    288 of them per day, regardless of its reporting frequency.
    """

    def get_latest_gap_end(
        end_column: str, start_column: str, window: WindowSpec
    ) -> Column:
        gap = seconds_between(lag(end_column).over(window), start_column)
        return F.max(when(gap > MAX_GAP_SECONDS, col(start_column))).over(
            timeline.cumulative_frame(window)
        )

    bucket_window = Window.partitionBy(*TRACK_KEYS).orderBy("first")
    block_window = timeline.block_window(TRACK_KEYS)
    track_start = F.min("first").over(timeline.cumulative_frame(bucket_window))
    trip_start_lookup = (
        records.dropna(subset=[*TRACK_KEYS, "event_time"])
        .groupBy(
            *TRACK_KEYS,
            timeline.block_of().alias("block"),
            time_bucket(MAX_GAP_SECONDS),
        )
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn(
            "start",
            coalesce(get_latest_gap_end("last", "first", bucket_window), track_start),
        )
        .groupBy(*TRACK_KEYS, "block")
        .agg(F.min("start").alias("earlier_start"))
    )
    # The blocks are already sorted for a sort-merge join. Without the hint Spark might broadcast them.
    return (
        blocks.withColumn(
            "trip_start", get_latest_gap_end("event_time", "event_time", block_window)
        )
        .join(trip_start_lookup.hint("merge"), [*TRACK_KEYS, "block"])
        .withColumn("trip_start", coalesce("trip_start", "earlier_start"))
        .drop("earlier_start")
    )


def behaviour_episodes(records: DataFrame) -> DataFrame:
    """Find runs of overspeed or neutral-slide flags, with their measured and reported seconds.

    An episode is ``closed`` if the record immediately after it has the end flag set. That record
    then provides its ``end_time`` and ``reported_secs``.
    """
    end_columns = [
        f"{name}_{suffix}" for name in DURATION_BEHAVIOURS for suffix in ("end", "secs")
    ]
    behaviours = [
        struct(
            when(is_flag_set(name), name).alias("behaviour"),
            is_flag_set(f"next.{name}_end").alias("closed"),
            col(f"next.{name}_secs").alias("secs"),
        )
        for name in DURATION_BEHAVIOURS
    ]
    blocks = track_blocks(records, ahead=MAX_GAP_SECONDS)
    flagged = (
        timeline.with_next(blocks, TRACK_KEYS, end_columns, MAX_GAP_SECONDS)
        .select(
            "*", col("next.event_time").alias("next_time"), inline(array(*behaviours))
        )
        .filter(isnotnull("behaviour"))
    )
    end_event = when(col("closed"), struct("next_time", "secs"))
    segments = _EPISODES.pieces(
        _EPISODES.cut(flagged),
        max_speed(),
        max_by(end_event, "event_time").alias("ending"),
    )
    last_end_event = max_by("ending", "last_time")
    end_time = coalesce(last_end_event["next_time"], F.max("last_time"))
    return (
        segments.groupBy(*_EPISODES.run)
        .agg(
            end_time.alias("end_time"),
            F.sum("records").alias("records"),
            F.max("max_speed").alias("max_speed"),
            last_end_event.isNotNull().alias("closed"),
            seconds_between("start_time", end_time).alias("measured_secs"),
            last_end_event["secs"].alias("reported_secs"),
        )
        .drop("lane")
    )


def vehicle_stops(records: DataFrame, min_seconds: int = MINUTE) -> DataFrame:
    """Find periods of at least ``min_seconds`` when a vehicle was stationary but still reporting.

    ``site_name`` is the stop's last reported site. ``ended_trip`` distinguishes parking from waiting.
    """
    blocks = track_blocks(records, ahead=MAX_GAP_SECONDS)
    stationary = (
        timeline.with_next(blocks, TRACK_KEYS, [], MAX_GAP_SECONDS)
        .filter(col("speed") == 0)
        .withColumn("next_time", col("next.event_time"))
    )
    segments = _STOPS.pieces(
        _STOPS.cut(stationary),
        _latest_non_null("site_name", "event_time").alias("site_name"),
        bool_or(isnull("next_time")).alias("ended_trip"),
    )
    return (
        segments.groupBy(*_STOPS.run)
        .agg(
            F.max("last_time").alias("end_time"),
            seconds_between("start_time", F.max("last_time")).alias("secs"),
            F.sum("records").alias("records"),
            _latest_non_null("site_name", "first_time").alias("site_name"),
            bool_or("ended_trip").alias("ended_trip"),
        )
        .filter(col("secs") >= min_seconds)
        .drop("lane")
    )


def vehicle_assignments(records: DataFrame) -> DataFrame:
    """Return each vehicle's driver history as contiguous, non-overlapping periods (SCD Type 2).

    ``valid_to`` is null for the latest period.
    """
    blocks = timeline.split_into_blocks(records.dropna(subset="driver_id"), ["plate"])
    next_time = lead("event_time").over(timeline.block_window(["plate"]))
    segments = _ASSIGNMENTS.pieces(
        _ASSIGNMENTS.cut(blocks.withColumn("next_time", next_time)),
        F.min("driver_id").alias("driver_id"),
        max_by("next_time", "event_time").alias("next_time"),
    )
    next_block_first_time = lead("first_time").over(_ASSIGNMENTS.along_lane)
    return (
        segments.withColumn("next_time", coalesce("next_time", next_block_first_time))
        .groupBy(*_ASSIGNMENTS.run)
        .agg(
            max_by("next_time", "last_time").alias("valid_to"),
            F.min("driver_id").alias("driver_id"),
            F.max("last_time").alias("last_seen"),
            F.sum("records").alias("records"),
        )
        .drop("lane")
        .withColumnRenamed("start_time", "valid_from")
    )


def _earliest_non_null(value_column: str, time_column: str) -> Column:
    return min_by(value_column, when(isnotnull(value_column), col(time_column)))


def _latest_non_null(value_column: str, time_column: str) -> Column:
    return max_by(value_column, when(isnotnull(value_column), col(time_column)))
