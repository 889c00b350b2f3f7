"""Detect routes shared by many trips and compute their driving metrics.

A trip's path is the set of segments it covers, where a segment (the ``stretch`` column) is a grid
cell and a heading. Trips on the same road therefore match regardless of entry point or reporting
frequency, while crossing or oncoming traffic does not. Each segment belongs to the route of the
longest trip covering it, and each trip is assigned to the route with the largest share of its
path. This avoids pairwise comparison of trips.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    atan2,
    avg,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    count_if,
    explode,
    flatten,
    floor,
    isnotnull,
    lit,
    min_by,
    nullifzero,
    pmod,
    radians,
    sequence,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgauge.functions import geo, measures
from fleetgauge.functions.clock import seconds_between
from fleetgauge.operators.tracks import MAX_GAP_SECONDS, gps_fix, leg_km, track_blocks
from fleetgauge.operators.trips import TRIP_KEYS, with_trip_start
from fleetgauge.plans import timeline
from fleetgauge.plans.sizing import spread
from fleetgauge.plans.skew import find_hot_groups, join_group_facts
from fleetgauge.plans.workspace import store, store_and_measure
from fleetgauge.schema import DANGEROUS_BEHAVIOURS, TRACK_KEYS
from fleetgauge.session import overridden

STRETCH_KM = 0.4
HEADINGS = 8

# Shorter legs are GPS jitter from a stationary receiver and have no heading.
MIN_LEG_KM = 0.03

# Trips that start in the same area are processed together, in buckets of about this many segments.
AREA_DEGREES = 0.25
BUNDLE_STRETCHES = 100_000

_STRETCH_DEGREES = math.degrees(STRETCH_KM / geo.EARTH_RADIUS_KM)

# Greater than the number of grid columns around the equator.
_COLUMNS = 2 ** math.ceil(math.log2(360 / _STRETCH_DEGREES + 2))

# Avoids a shuffle when the data is already partitioned by a subset of the join keys.
_JOIN_IN_PLACE = {"spark.sql.requireAllClusterKeysForCoPartition": "false"}


def common_routes(records: DataFrame, min_trips: int = 2) -> DataFrame:
    """Return usage, speeds and dangerous behaviour rates per route with at least ``min_trips``.

    ``relative_risk`` is the route's share of dangerous reports divided by that of all trips.
    """
    trips = store(trip_routes(records), "trips")
    danger_rate = try_divide(F.sum("dangerous"), F.sum("records"))
    behaviour_rates = [
        try_divide(100 * F.sum(f"{name}_count"), F.sum("distance_km")).alias(
            f"{name}_per_100km"
        )
        for name in DANGEROUS_BEHAVIOURS
    ]
    longest_trip = F.max(struct("distance_km", "trip_id", "start_lat", "start_lon"))
    return (
        trips.dropna(subset="route_id")
        .groupBy("route_id")
        .agg(
            longest_trip["start_lat"].alias("start_lat"),
            longest_trip["start_lon"].alias("start_lon"),
            measures.row_count("trips"),
            measures.distinct_drivers(),
            *measures.sum_columns(["records", "distance_km"]),
            avg("route_share").alias("avg_route_share"),
            measures.rounded_mean(F.sum("speed_sum"), F.sum("speed_readings")).alias(
                "avg_speed"
            ),
            F.max("max_speed").alias("max_speed"),
            *behaviour_rates,
            danger_rate.alias("danger_rate"),
        )
        .filter(col("trips") >= min_trips)
        .withColumn(
            "relative_risk", try_divide("danger_rate", trips.agg(danger_rate).scalar())
        )
    )


def trip_routes(
    records: DataFrame, min_share: float = 0.5, min_segments: int = 3
) -> DataFrame:
    """Return every trip with its assigned route and totals over its reports with a valid position.

    ``trip_id`` is the id of the trip's first report with a valid position, falling back to its
    first report. ``route_id`` is the id of the longest trip assigned to the route, and
    ``route_share`` is the fraction of the trip's path on that route. Both are null for a trip with
    fewer than ``min_segments`` segments or less than ``min_share`` on every route.
    """
    # Sort paths on the same road next to each other to improve compression.
    totals = _aggregate_trips(_build_legs(records)).sortWithinPartitions(
        array_min("path")
    )
    trips, metrics = store_and_measure(
        totals, "trips", stretches=zeroifnull(F.sum("stretches"))
    )
    eligible_trips = _assign_buckets(trips.filter(col("stretches") >= min_segments))
    trip_segments = spread(eligible_trips, ["bundle"], metrics["stretches"]).select(
        "bundle", explode("path").alias("stretch"), "trip_id", "stretches"
    )
    # Force a sort-merge join: Spark sizes exploded paths as if unexploded and might broadcast them.
    with_owners = join_group_facts(
        trip_segments.hint("merge"),
        _find_segment_owners(trip_segments),
        ["bundle", "stretch"],
        "traffic",
        "trip_id",
    )
    longest_trip_id = F.max(struct("stretches", "trip_id"))["trip_id"]
    best_match = F.max(struct("route_share", "owner"))
    with overridden(records.sparkSession, _JOIN_IN_PLACE):
        assignments = store(
            with_owners.groupBy("trip_id", "stretches", "owner")
            .agg((count("*") / col("stretches")).alias("route_share"))
            .filter(col("route_share") >= min_share)
            .groupBy("trip_id", "stretches")
            .agg(
                best_match["owner"].alias("owner"),
                best_match["route_share"].alias("route_share"),
            ),
            "followed",
        )
    # The trip that owns a route's segments may itself be assigned to another route.
    route_ids = assignments.groupBy("owner").agg(
        longest_trip_id.alias("route_id"), measures.row_count("trips")
    )
    with_route_ids = join_group_facts(
        assignments, route_ids, ["owner"], "trips", "trip_id"
    )
    route_lookup = with_route_ids.select("trip_id", "route_id", "route_share")
    return trips.drop("path").join(route_lookup, "trip_id", "left")


def _assign_buckets(trips: DataFrame) -> DataFrame:
    """Add ``bundle``, a bucket key that co-locates trips likely to share segments.

    Skewed areas are salted across as many buckets as needed. Buckets affect only partitioning,
    never the result.
    """
    grid_indices = (
        floor(col(name) / AREA_DEGREES) for name in ("start_lat", "start_lon")
    )
    with_area = trips.withColumn("area", F.hash(*grid_indices))
    area_sizes = with_area.groupBy("area").agg(*measures.sum_columns(["stretches"]))
    hot_areas = find_hot_groups(
        area_sizes, ["area"], "stretches", BUNDLE_STRETCHES
    ).toDF("area", "shards")
    salt = pmod(xxhash64("trip_id"), coalesce("shards", lit(1)))
    bucket = F.hash("area", salt)
    return with_area.join(broadcast(hot_areas), "area", "left").withColumn(
        "bundle", bucket
    )


def _find_segment_owners(trip_segments: DataFrame) -> DataFrame:
    """Return the trip count (``traffic``) and ``owner`` for each bucket and segment.

    The owner is the longest trip covering the segment across all buckets. A segment is shuffled
    once per bucket that contains it, regardless of the number of trips.
    """
    owner = F.max("longest").over(Window.partitionBy("stretch"))["trip_id"]
    longest_trip = F.max(struct("stretches", "trip_id"))
    return (
        trip_segments.groupBy("bundle", "stretch")
        .agg(longest_trip.alias("longest"), measures.row_count("traffic"))
        .select("bundle", "stretch", "traffic", owner.alias("owner"))
    )


def _build_legs(records: DataFrame) -> DataFrame:
    """Return each report's GPS ``fix``, the fix ``before`` it and, for plausible legs, the ``km``.

    A report without a valid position keeps its id and time, but its readings are set to null.
    """
    has_fix = isnotnull("fix")
    is_recent = seconds_between("before.event_time", "event_time") <= MAX_GAP_SECONDS
    reading_columns = ("speed", *DANGEROUS_BEHAVIOURS)
    return (
        with_trip_start(track_blocks(records, back=MAX_GAP_SECONDS), records)
        .withColumn("fix", when(geo.has_valid_position(), gps_fix()))
        .withColumn(
            "before", timeline.latest_before("fix", timeline.block_window(TRACK_KEYS))
        )
        .filter(timeline.in_own_block())
        .select(
            *TRIP_KEYS,
            "block",
            "id",
            "event_time",
            "fix",
            "before",
            when(has_fix & is_recent, leg_km("before", "fix")).alias("km"),
            *(when(has_fix, col(name)).alias(name) for name in reading_columns),
        )
    )


def _aggregate_trips(legs: DataFrame) -> DataFrame:
    """Aggregate each trip's start position, plausible speeds, distance, behaviour counts and path.

    Legs are pre-aggregated per block in the task that computed them, so they are never shuffled or
    stored. ``path`` holds distinct segments, so it grows with road coverage, not report count.
    """

    def merge_paths(path_col: str) -> Column:
        return array_distinct(flatten(collect_list(path_col))).alias("path")

    block_totals = (
        legs.withColumn("speed", when(measures.has_plausible_speed(), col("speed")))
        .withColumn("path", _leg_segments())
        .groupBy(*TRIP_KEYS, "block")
        .agg(
            min_by("fix", "fix.event_time").alias("fix"),
            min_by("id", "event_time").alias("id"),
            count("fix").alias("records"),
            F.sum("speed").alias("speed_sum"),
            count("speed").alias("speed_readings"),
            measures.max_speed(),
            zeroifnull(F.sum("km")).alias("distance_km"),
            count_if(measures.is_dangerous()).alias("dangerous"),
            *map(measures.behaviour_count, DANGEROUS_BEHAVIOURS),
            merge_paths("path"),
        )
    )
    first_fix = min_by("fix", "fix.event_time")
    count_columns = [f"{name}_count" for name in DANGEROUS_BEHAVIOURS]
    return (
        block_totals.groupBy(*TRIP_KEYS)
        .agg(
            coalesce(first_fix["id"], min_by("id", "block")).alias("trip_id"),
            first_fix["lat"].alias("start_lat"),
            first_fix["lon"].alias("start_lon"),
            *measures.sum_columns(["records", "speed_sum", "speed_readings"]),
            F.max("max_speed").alias("max_speed"),
            *measures.sum_columns(["distance_km", "dangerous", *count_columns]),
            merge_paths("path"),
        )
        .withColumn("stretches", nullifzero(size("path")).cast("bigint"))
    )


def _leg_segments() -> Column:
    """Return the segment ids of points interpolated along a leg, or null if it has no heading."""
    delta_lat = col("fix.lat") - col("before.lat")
    delta_lon = pmod(col("fix.lon") - col("before.lon") + 180, lit(360)) - 180
    bearing_turns = atan2(delta_lon * cos(radians("fix.lat")), delta_lat) / (
        2 * math.pi
    )
    heading = pmod(floor(bearing_turns * HEADINGS + 0.5), lit(HEADINGS))
    num_steps = ceil(2 * col("km") / STRETCH_KM)

    def encode_segment(step: Column) -> Column:
        fraction = (step - 0.5) / num_steps
        grid_row = floor((col("before.lat") + fraction * delta_lat) / _STRETCH_DEGREES)
        # Meridians converge, so a grid cell spans more degrees of longitude towards the poles.
        cell_width = _STRETCH_DEGREES / cos(radians(grid_row * _STRETCH_DEGREES))
        grid_col = floor(
            pmod(col("before.lon") + fraction * delta_lon, lit(360)) / cell_width
        )
        # Neighbouring segments get similar ids, which compress better than hashes.
        return (grid_row * _COLUMNS + grid_col) * HEADINGS + heading

    return when(
        col("km") >= MIN_LEG_KM, transform(sequence(lit(1), num_steps), encode_segment)
    )
