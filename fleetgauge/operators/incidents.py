"""Spatial analysis of hard braking events: nearby vehicles, nearest sites and density clusters.

Events with identical coordinates are first deduplicated into one spot, so duplicates enter a
distance join only once. Each spot's results are then joined back to its events.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, isnotnull, isnull, when

from fleetgauge.functions.clock import seconds_between, time_buckets_around, time_bucket
from fleetgauge.functions.geo import parse_coordinates, has_valid_position
from fleetgauge.functions.measures import is_flag_set, row_count
from fleetgauge.plans import proximity, skew
from fleetgauge.plans.density import density_clusters
from fleetgauge.plans.evaluation import evaluate_once
from fleetgauge.plans.workspace import store, store_and_count

# Sites whose distances differ by no more than this many metres are treated as equidistant.
DISTANCE_TOLERANCE_M = 0.001

# Expected number of sampled records from the smallest hotspot that skew detection should find.
_SAMPLES_PER_HOTSPOT = 25

_POSITION = ("lat", "lon")


def close_encounters(
    records: DataFrame, radius_m: float = 200, max_seconds: int = 30
) -> DataFrame:
    """Find other vehicles within ``radius_m`` and ``max_seconds`` of each hard braking event.

    Records far from every event are filtered out during the scan, and the rest are shuffled once.
    Only if sampling detects a hotspot within a time bucket are they deduplicated first, and the
    hotspots split across multiple tasks.
    """
    valid_records = records.dropna(subset=["plate", "event_time"])
    bucket_seconds = 2 * max_seconds

    def build_targets(df: DataFrame) -> DataFrame:
        return _with_valid_coordinates(df).select(
            col("plate").alias("other_plate"),
            col("event_time").alias("other_time"),
            is_flag_set("rapid_slowdown").alias("braked"),
            time_bucket(bucket_seconds).alias("slot"),
            evaluate_once(proximity.point()).alias("there"),
        )

    brakings, num_brakings = _get_hard_brakings(valid_records, "plate", "event_time")
    probe_buckets = explode(
        time_buckets_around(bucket_seconds, max_seconds, max_seconds)
    )
    probes = brakings.withColumn("here", proximity.point()).withColumn(
        "slot", probe_buckets
    )
    targets = proximity.prefilter_targets(
        probes, 2 * num_brakings, build_targets(valid_records), radius_m, "slot"
    )

    # Braking events are also targets, and each probes eight grid cubes in two time buckets.
    skew_threshold = skew.ROWS_PER_SHARD / 16
    fraction = min(_SAMPLES_PER_HOTSPOT / skew_threshold, 1.0)
    sample = build_targets(valid_records.sample(fraction, seed=0))
    is_skewed = (
        proximity.max_targets_per_key(sample, radius_m, "slot")
        > skew_threshold * fraction
    )
    if is_skewed:
        grouped_targets = targets.groupBy("other_plate", "other_time", "slot", "there")
        targets = store(
            grouped_targets.agg(bool_or("braked").alias("braked")), "sightings"
        )

    def find_encounters(spots: DataFrame) -> DataFrame:
        bucketed = spots.withColumn("slot", probe_buckets)
        return (
            proximity.join_within_radius(
                bucketed, targets, radius_m, "slot", split_crowds=is_skewed
            )
            .filter(col("plate") != col("other_plate"))
            .filter(F.abs(seconds_between("event_time", "other_time")) <= max_seconds)
            .groupBy("spot", "other_plate")
            .agg(
                proximity.chord_to_arc(F.min("chord")).alias("distance_m"),
                bool_or("braked").alias("other_braked"),
            )
        )

    return (
        _join_results_to_brakings(brakings, find_encounters)
        .filter(isnotnull("other_plate"))
        .select(
            "id", "plate", "event_time", "other_plate", "distance_m", "other_braked"
        )
    )


def nearest_sites(records: DataFrame, radius_m: float = 500) -> DataFrame:
    """Find the nearest named site within ``radius_m`` of each hard braking event without one."""
    sites = (
        _with_valid_coordinates(records.dropna(subset="site_name"))
        .groupBy(*_POSITION)
        .agg(F.min("site_name").alias("label"))
        .select("label", proximity.point().alias("there"))
    )
    brakings, _ = _get_hard_brakings(records.filter(isnull("site_name")))
    enriched = _join_results_to_brakings(
        brakings,
        lambda spots: proximity.find_nearest_label(
            spots, sites, radius_m, DISTANCE_TOLERANCE_M
        ),
    )
    return enriched.select("id", col("label").alias("nearest_site"), "distance_m")


def danger_zones(
    records: DataFrame, radius_m: float = 100, min_points: int = 5
) -> DataFrame:
    """Assign each hard braking event a ``role``, ``zone_id`` and ``zone_size`` using DBSCAN.

    An event is core if at least ``min_points`` events lie within ``radius_m``, otherwise border if
    a core event does, and otherwise noise. A zone's ID is the lowest id among its core events.
    """
    brakings, _ = _get_hard_brakings(records)
    clustered = _join_results_to_brakings(
        brakings, lambda spots: density_clusters(spots, radius_m, min_points)
    )
    role = when(col("core"), "core").when(~col("core"), "border").otherwise("noise")
    return clustered.select(
        "id",
        role.alias("role"),
        col("cluster").alias("zone_id"),
        col("cluster_points").alias("zone_size"),
    )


def _with_valid_coordinates(records: DataFrame) -> DataFrame:
    return records.filter(has_valid_position()).select("*", *parse_coordinates())


def _get_hard_brakings(records: DataFrame, *extra_keys: str) -> tuple[DataFrame, int]:
    """Return ``id``, position and ``extra_keys`` of geolocated hard brakings, and their count."""
    brakings = _with_valid_coordinates(records.dropna(subset="rapid_slowdown"))
    return store_and_count(brakings.select("id", *_POSITION, *extra_keys), "brakings")


def _join_results_to_brakings(
    brakings: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Group `_get_hard_brakings` rows into spots, apply ``transform`` and left-join the results.

    Each spot has the columns ``spot`` (lowest id), ``points`` (event count) and ``here`` (point).
    """
    join_keys = [column for column in brakings.columns if column != "id"]
    spots = brakings.groupBy(*join_keys).agg(
        F.min("id").alias("spot"), row_count("points")
    )
    results = spots.join(
        transform(spots.withColumn("here", proximity.point())), "spot", "left"
    )
    return skew.join_group_facts(brakings, results, join_keys, "points", "id")
