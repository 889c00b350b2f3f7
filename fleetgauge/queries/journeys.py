"""Queries on trips, routes and driver-vehicle assignments."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import routes, vehicles
from fleetgauge.operators import trips as runs
from fleetgauge.queries import definitions as sql
from fleetgauge.sources.tables import driving_records


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise records into trips, with distance, maximum speed and first and last sites."""
    return runs.trips(driving_records(spark, data_dir))


TRIPS_SQL = f"""
WITH numbered AS {sql.TRIPS},
fixes AS (
    SELECT *, {sql.DEGREES},
        lag(id) OVER (PARTITION BY driver_id, plate, trip ORDER BY event_time) AS previous_id
    FROM numbered WHERE {sql.VALID_POSITION}),
legs AS (
    SELECT b.id, {sql.distance_metres("a", "b")} / 1000 AS km
    FROM fixes a JOIN fixes b ON a.id = b.previous_id
    WHERE km * 3600 / {sql.seconds_between("a.event_time", "b.event_time")} <= 300)
SELECT driver_id, plate, min(event_time) AS start_time, max(event_time) AS end_time,
    count(*) AS records, max(speed) AS max_speed, arg_min(site_name, event_time) AS first_site,
    arg_max(site_name, event_time) AS last_site, coalesce(sum(km), 0) AS distance_km
FROM numbered LEFT JOIN legs USING (id) GROUP BY driver_id, plate, trip
"""


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site and duration of stops where zero speed was reported for a minute or more."""
    return runs.vehicle_stops(driving_records(spark, data_dir))


VEHICLE_STOPS_SQL = f"""
SELECT driver_id, plate, min(event_time) AS start_time, max(event_time) AS end_time,
    {sql.seconds_between("start_time", "end_time")} AS secs, count(*) AS records,
    arg_max(site_name, event_time) AS site_name, end_time = max(trip_end) AS ended_trip
FROM (
    SELECT *, count(*) FILTER (speed IS DISTINCT FROM 0) OVER {sql.TRACK_WINDOW} AS moves,
        max(event_time) OVER (PARTITION BY driver_id, plate, trip) AS trip_end
    FROM {sql.TRIPS})
WHERE speed = 0 GROUP BY driver_id, plate, trip, moves HAVING secs >= 60
"""


def trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each trip to a route and compute the fraction of its path on that route."""
    routed_trips = routes.trip_routes(driving_records(spark, data_dir))
    return routed_trips.select(
        "trip_id", *runs.TRIP_KEYS, "distance_km", "route_id", "route_share"
    )


def common_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speed and dangerous behaviour across routes shared by multiple trips."""
    return routes.common_routes(driving_records(spark, data_dir))


def vehicle_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vehicle's driver assignment history as validity intervals (SCD Type 2)."""
    return runs.vehicle_assignments(driving_records(spark, data_dir))


VEHICLE_ASSIGNMENTS_SQL = """
WITH kept AS (
    FROM driving_records
    WHERE plate IS NOT NULL AND driver_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY plate, event_time))
SELECT plate, min(event_time) AS valid_from,
    lead(min(event_time)) OVER (PARTITION BY plate ORDER BY min(event_time)) AS valid_to,
    driver_id, max(event_time) AS last_seen, count(*) AS records
FROM (
    SELECT *, row_number() OVER (PARTITION BY plate ORDER BY event_time)
        - row_number() OVER (PARTITION BY plate, driver_id ORDER BY event_time) AS spell
    FROM kept)
GROUP BY plate, driver_id, spell
"""


def vehicle_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of drivers linked by shared vehicles."""
    return vehicles.shared_vehicle_groups(driving_records(spark, data_dir))


VEHICLE_SHARING_GROUPS_SQL = """
WITH RECURSIVE uses AS (
    SELECT DISTINCT driver_id, plate FROM driving_records
    WHERE driver_id IS NOT NULL AND plate IS NOT NULL),
linked (driver_id, other) AS (
    SELECT driver_id, driver_id FROM uses
    UNION
    SELECT linked.driver_id, b.driver_id
    FROM linked JOIN uses a ON a.driver_id = other JOIN uses b USING (plate))
SELECT linked.driver_id, min(other) AS group_id, count(DISTINCT other) AS drivers,
    count(DISTINCT plate) AS plates
FROM linked JOIN uses ON uses.driver_id = other GROUP BY linked.driver_id
"""
