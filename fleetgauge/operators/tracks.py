"""Analyses that compare consecutive records of a track (one driver in one vehicle).

Tracks are deduplicated by timestamp, so re-sent records do not affect the results.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    sequence,
    struct,
    try_divide,
    when,
)

from fleetgauge.functions import geo
from fleetgauge.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    bucket_start,
    time_bucket,
)
from fleetgauge.functions.measures import (
    MAX_PLAUSIBLE_SPEED,
    has_plausible_speed,
    is_flag_set,
)
from fleetgauge.plans import timeline
from fleetgauge.plans.evaluation import evaluate_once
from fleetgauge.plans.workspace import store
from fleetgauge.schema import TRACK_KEYS

# A longer gap between records starts a new trip, and nothing is inferred across it.
MAX_GAP_SECONDS = 300

# A position change that implies a higher speed is treated as a GPS error.
MAX_DRIVABLE_KMH = 300


def track_blocks(records: DataFrame, back: int = 0, ahead: int = 0) -> DataFrame:
    """Apply `timeline.split_into_blocks` per track to records with a driver, plate and time."""
    return timeline.split_into_blocks(records, TRACK_KEYS, back, ahead)


def gps_fix() -> Column:
    """Build a struct of ``id``, ``event_time``, ``lat`` and ``lon``. Requires a valid position."""
    return struct("id", "event_time", *geo.parse_coordinates())


def implied_kmh(start: Column, end: Column) -> Column:
    """Return the speed required to travel from one `gps_fix` to a later one."""
    hours = seconds_between(start["event_time"], end["event_time"]) / HOUR
    return geo.distance_km(start, end) / hours


def leg_km(start: str, end: str) -> Column:
    """Return the distance between two `gps_fix` columns, or null if it is not drivable in time."""
    is_drivable = implied_kmh(col(start), col(end)) <= MAX_DRIVABLE_KMH
    return when(is_drivable, geo.distance_km(col(start), col(end)))


def position_jumps(records: DataFrame, max_kmh: float = MAX_DRIVABLE_KMH) -> DataFrame:
    """Find valid positions unreachable at ``max_kmh`` from the previous one, regardless of age."""
    window = timeline.block_window(TRACK_KEYS)
    current_fix = col("fix")
    previous_fix = col("before")
    is_jump = implied_kmh(previous_fix, current_fix) > max_kmh
    is_boundary = previous_fix.isNull() | col("closes_block")
    boundary_window = Window.partitionBy(
        *TRACK_KEYS, timeline.boundary_partition_key(is_boundary)
    ).orderBy("event_time")
    return (
        track_blocks(records)
        .filter(geo.has_valid_position())
        .withColumn("fix", gps_fix())
        .withColumns(
            {
                "before": lag(current_fix).over(window),
                "closes_block": isnull(lead("event_time").over(window)),
            }
        )
        .filter(is_boundary | is_jump)
        .withColumn(
            "before", coalesce(previous_fix, lag(current_fix).over(boundary_window))
        )
        .filter(is_jump)
        .select(
            "fix.id",
            previous_fix["id"].alias("previous_id"),
            *TRACK_KEYS,
            geo.distance_km(previous_fix, current_fix).alias("distance_km"),
            implied_kmh(previous_fix, current_fix).alias("implied_kmh"),
        )
    )


def speedometer_check(
    records: DataFrame, tolerance: float = 0.2, min_km: float = 10
) -> DataFrame:
    """Compare each vehicle's distance integrated from reported speeds with its GPS distance.

    All averages depend on the reported speeds. A vehicle is ``suspect`` if either distance is at
    least ``min_km`` and they differ by more than ``tolerance``, relative to the GPS distance.
    """
    # Over longer intervals, straight-line distance badly underestimates a winding road.
    readings = (
        track_blocks(records, ahead=MINUTE)
        .filter(has_plausible_speed() & geo.has_valid_position())
        .withColumn("fix", gps_fix())
    )
    speedometer_km = F.sum(_step_km())
    position_km = F.sum("km")
    exceeds_tolerance = F.abs(speedometer_km - position_km) > tolerance * position_km
    return (
        timeline.with_next(readings, TRACK_KEYS, ["speed", "fix"], MINUTE)
        .withColumn("km", evaluate_once(leg_km("fix", "next.fix")))
        .filter(isnotnull("km"))
        .groupBy("plate")
        .agg(
            count("*").alias("legs"),
            speedometer_km.alias("speedometer_km"),
            position_km.alias("position_km"),
            (
                (greatest(speedometer_km, position_km) >= min_km) & exceeds_tolerance
            ).alias("suspect"),
        )
    )


def harsh_speed_changes(records: DataFrame, min_kmh_per_sec: float = 10) -> DataFrame:
    """Find sudden changes between consecutive speeds, and whether the device ``flagged`` them."""
    lookback_seconds = int(MAX_PLAUSIBLE_SPEED / min_kmh_per_sec) + 1
    blocks = track_blocks(records, back=lookback_seconds)
    acceleration = col("kmh_per_sec")
    speed_delta = col("speed").cast("double") - col("previous.speed")
    flag = when(acceleration > 0, col("rapid_speedup")).otherwise(col("rapid_slowdown"))
    return (
        timeline.with_previous(blocks, TRACK_KEYS, ["id", "speed"], lookback_seconds)
        .filter(has_plausible_speed() & has_plausible_speed("previous.speed"))
        .withColumn(
            "kmh_per_sec",
            speed_delta / seconds_between("previous.event_time", "event_time"),
        )
        .filter(F.abs(acceleration) >= min_kmh_per_sec)
        .select(
            "id",
            col("previous.id").alias("previous_id"),
            "driver_id",
            "event_time",
            acceleration,
            when(acceleration > 0, "rapid_speedup")
            .otherwise("rapid_slowdown")
            .alias("kind"),
            flag.isNotNull().alias("flagged"),
        )
    )


def braking_context(records: DataFrame, seconds: int = MINUTE) -> DataFrame:
    """Return hard-braking events with the surrounding speeds and the track's last reported site."""
    window = timeline.block_window(TRACK_KEYS)
    span_micros = seconds * MICROS_PER_SECOND
    lookback = window.rangeBetween(-span_micros, -1)
    lookahead = window.rangeBetween(1, span_micros)
    has_next_in_block = timeline.in_own_block(lead("event_time").over(window))
    context_columns = {
        "max_speed_before": F.max("speed").over(lookback),
        "min_speed_after": F.min("speed").over(lookahead),
        "overspeed_before": count("overspeed").over(lookback) > 0,
        "last_site": last("site_name", ignorenulls=True).over(
            timeline.cumulative_frame(window)
        ),
    }
    flags = {
        "braking": is_flag_set("rapid_slowdown"),
        "closes_block": ~has_next_in_block.eqNullSafe(True),
    }
    output_columns = ["id", "driver_id", "event_time", "speed", *context_columns]
    flagged = store(
        track_blocks(records, back=seconds, ahead=seconds)
        .withColumns(context_columns | flags)
        .filter(timeline.in_own_block() & (col("braking") | col("closes_block")))
        .select(*output_columns, *flags, "plate", "block"),
        "brakings",
    )
    earlier_site = timeline.latest_before(
        "last_site", Window.partitionBy(*TRACK_KEYS).orderBy("block")
    )
    site_lookup = flagged.filter("closes_block").select(
        *TRACK_KEYS, "block", earlier_site.alias("earlier_site")
    )
    return (
        flagged.filter("braking")
        .join(site_lookup, [*TRACK_KEYS, "block"])
        .withColumn("last_site", coalesce("last_site", "earlier_site"))
        .select(*output_columns)
    )


def time_in_speed_bands(records: DataFrame, band_width: int = 10) -> DataFrame:
    """Return seconds and time share per driver and speed band.

    Speed is assumed constant until the next record.
    """
    total_secs = F.sum("secs").over(Window.partitionBy("driver_id"))
    return (
        _consecutive_pairs(records)
        .filter(isnotnull("next") & has_plausible_speed())
        .groupBy("driver_id", (col("speed") - col("speed") % band_width).alias("band"))
        .agg(F.sum(_step_seconds()).alias("secs"))
        .withColumn("time_share", col("secs") / total_secs)
    )


def behaviour_per_100km(records: DataFrame) -> DataFrame:
    """Return each driver's speed-derived distance and dangerous behaviour counts per 100 km."""
    is_measurable = has_plausible_speed() & has_plausible_speed("next.speed")
    distance = F.sum(when(is_measurable, _step_km()).otherwise(0))
    rates = [
        try_divide(100 * count(flag), distance).alias(f"{flag}_per_100km")
        for flag in ("rapid_speedup", "rapid_slowdown", "overspeed")
    ]
    return (
        _consecutive_pairs(records)
        .groupBy("driver_id")
        .agg(distance.alias("distance_km"), *rates)
    )


def minute_speed_series(records: DataFrame) -> DataFrame:
    """Resample each track's speed to the start of every minute, interpolating across short gaps."""
    last_time = coalesce("next.event_time", "event_time")
    minutes = sequence(time_bucket(MINUTE), time_bucket(MINUTE, last_time))
    minute = col("minute")
    speed = col("speed").cast("double")
    is_between_readings = (minute > col("event_time")) & (
        minute < col("next.event_time")
    )
    is_exact_match = minute == col("event_time")
    speed_delta = (
        (col("next.speed") - speed)
        * seconds_between("event_time", minute)
        / _step_seconds()
    )
    return (
        _consecutive_pairs(records, among=has_plausible_speed())
        .withColumn("minute", explode(minutes))
        .withColumn("minute", bucket_start(MINUTE, minute))
        .filter(is_exact_match | is_between_readings)
        .select(
            *TRACK_KEYS,
            minute,
            when(is_exact_match, speed).otherwise(speed + speed_delta).alias("speed"),
            (~is_exact_match).alias("interpolated"),
        )
    )


def _consecutive_pairs(records: DataFrame, among: Column | str = "true") -> DataFrame:
    """Filter track records by ``among`` and add the ``next`` one, or null if a long gap follows."""
    blocks = track_blocks(records, ahead=MAX_GAP_SECONDS).filter(among)
    return timeline.with_next(blocks, TRACK_KEYS, ["speed"], MAX_GAP_SECONDS)


def _step_km() -> Column:
    mean_speed = (col("speed").cast("double") + col("next.speed")) / 2
    return mean_speed * _step_seconds() / HOUR


def _step_seconds() -> Column:
    return seconds_between("event_time", "next.event_time")
