"""Detect vehicles shared by multiple drivers, either concurrently or at any time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import countDistinct, expr

from fleetgauge.functions.clock import MINUTE, bucket_start, time_bucket, utc_day
from fleetgauge.functions.measures import row_count
from fleetgauge.plans.components import connected_components
from fleetgauge.plans.skew import join_group_facts
from fleetgauge.plans.workspace import store
from fleetgauge.schema import TRACK_KEYS


def plate_overlaps(records: DataFrame) -> DataFrame:
    """Summarise the clock minutes with records from more than one driver, per plate and day."""
    minute = bucket_start(MINUTE, time_bucket(MINUTE)).alias("minute")
    track_minutes = (
        records.dropna(subset=[*TRACK_KEYS, "event_time"])
        .select(minute, *TRACK_KEYS)
        .distinct()
    )
    overlaps = (
        track_minutes.groupBy("minute", "plate")
        .agg(row_count("claims"))
        .filter("claims > 1")
    )
    return (
        join_group_facts(
            track_minutes, overlaps, ["minute", "plate"], "claims", "driver_id"
        )
        .groupBy("plate", utc_day("minute").alias("day"))
        .agg(
            countDistinct("minute").alias("contested_minutes"),
            countDistinct("driver_id").alias("drivers"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
        )
    )


def shared_vehicle_groups(records: DataFrame) -> DataFrame:
    """Group drivers into connected components linked by shared vehicles.

    ``group_id`` is the group's minimum driver ID; ``drivers`` and ``plates`` give its size.
    """
    tracks = store(records.select(*TRACK_KEYS).dropna().distinct(), "uses")
    # Linking each driver to the plate's minimum driver ID connects them without generating all pairs.
    representatives = tracks.groupBy("plate").agg(
        F.min("driver_id").alias("keeper"), row_count("users")
    )
    edges = join_group_facts(tracks, representatives, ["plate"], "users", "driver_id")
    members = store(
        connected_components(edges.selectExpr("driver_id AS a", "keeper AS b"))
        .withColumnRenamed("vertex", "driver_id")
        .join(
            edges.groupBy("driver_id").agg(
                expr("count_if(driver_id = keeper) AS plates_kept")
            ),
            "driver_id",
        ),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("driver_id").alias("group_id"),
        row_count("drivers"),
        F.sum("plates_kept").alias("plates"),
    )
    return join_group_facts(
        members, groups, ["component"], "drivers", "driver_id"
    ).select("driver_id", "group_id", "drivers", "plates")
