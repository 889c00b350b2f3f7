"""Geospatial queries on speeding and dangerous-driving hotspots."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import incidents, map_cells
from fleetgauge.queries import definitions as sql
from fleetgauge.sources.tables import driving_records


def _within_sql(radius_m: int) -> str:
    """Return a join condition for rows ``a`` and ``b`` at most ``radius_m`` metres apart.

    The latitude range is only a prefilter to speed up the join.
    """
    lat_delta = radius_m / 100_000
    return f"b.lat BETWEEN a.lat - {lat_delta} AND a.lat + {lat_delta} AND {sql.distance_metres('a', 'b')} <= {radius_m}"


def danger_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each grid cell's rate of overspeed or harsh driving, smoothed over its neighbours."""
    return map_cells.danger_cells(driving_records(spark, data_dir))


DANGER_CELLS_SQL = f"""
WITH cells AS (
    SELECT cell_lat, cell_lon, count(*) AS records, count(DISTINCT driver_id) AS drivers,
        count(coalesce(overspeed, rapid_speedup, rapid_slowdown)) AS dangerous
    FROM {sql.LOCATED_RECORDS} GROUP BY ALL)
SELECT a.*, a.dangerous / a.records AS danger_rate, sum(b.dangerous) / sum(b.records) AS area_rate
FROM cells a JOIN cells b ON abs(a.cell_lat - b.cell_lat) <= 1 AND abs(a.cell_lon - b.cell_lon) <= 1
GROUP BY ALL
"""


def local_speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records far above their grid cell's median speed, regardless of the overspeed flag."""
    return map_cells.speed_outliers(driving_records(spark, data_dir))


LOCAL_SPEED_OUTLIERS_SQL = f"""
SELECT id, driver_id, cell_lat, cell_lon, speed, median(speed) OVER cell AS median_speed,
    overspeed IS NOT NULL AS flagged
FROM {sql.LOCATED_RECORDS} WHERE speed BETWEEN 1 AND 250
WINDOW cell AS (PARTITION BY cell_lat, cell_lon)
QUALIFY count(*) OVER cell >= 30 AND speed > 1.5 * median_speed
"""


def overspeed_threshold_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each grid cell's overspeed threshold from the overspeed flags."""
    return map_cells.overspeed_thresholds(driving_records(spark, data_dir))


OVERSPEED_THRESHOLD_MAP_SQL = f"""
WITH moving AS (FROM {sql.LOCATED_RECORDS} WHERE speed BETWEEN 1 AND 250)
SELECT cell_lat, cell_lon, count(*) AS records, count(overspeed) AS flagged, threshold,
    count(*) FILTER ((overspeed IS NOT NULL) <> (speed >= threshold)) AS errors
FROM moving
JOIN (SELECT DISTINCT cell_lat, cell_lon, speed AS threshold FROM moving) USING (cell_lat, cell_lon)
GROUP BY cell_lat, cell_lon, threshold HAVING flagged >= 5 AND records - flagged >= 5
QUALIFY row_number() OVER (PARTITION BY cell_lat, cell_lon ORDER BY errors, threshold) = 1
"""


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible near misses: other vehicles within 200 m and 30 s of a hard-braking event."""
    return incidents.close_encounters(driving_records(spark, data_dir))


CLOSE_ENCOUNTERS_SQL = f"""
WITH located AS (SELECT *, epoch_us(event_time) AS micros FROM {sql.LOCATED_RECORDS})
SELECT a.id, a.plate, a.event_time, b.plate AS other_plate,
    min({sql.distance_metres("a", "b")}) AS distance_m, count(b.rapid_slowdown) > 0 AS other_braked
FROM located a JOIN located b ON b.micros BETWEEN a.micros - 30000000 AND a.micros + 30000000
WHERE a.rapid_slowdown IS NOT NULL AND a.plate <> b.plate AND {sql.distance_metres("a", "b")} <= 200
GROUP BY ALL
"""


def incident_nearest_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest reported site within 500 m of each hard-braking event with no site name."""
    return incidents.nearest_sites(driving_records(spark, data_dir))


INCIDENT_NEAREST_SITE_SQL = f"""
WITH located AS {sql.LOCATED_RECORDS},
brakings AS (FROM located WHERE rapid_slowdown IS NOT NULL AND site_name IS NULL),
nearest AS (
    SELECT a.id, b.site_name AS site, {sql.distance_metres("a", "b")} AS metres
    FROM brakings a JOIN (FROM located WHERE site_name IS NOT NULL) b ON {_within_sql(500)}
    QUALIFY metres <= min(metres) OVER (PARTITION BY a.id) + 0.001)
SELECT id, min(site) AS nearest_site, min(metres) AS distance_m
FROM brakings LEFT JOIN nearest USING (id) GROUP BY id
"""


def danger_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hard-braking events into arbitrarily shaped hotspots using DBSCAN."""
    return incidents.danger_zones(driving_records(spark, data_dir))


DANGER_ZONES_SQL = f"""
WITH RECURSIVE points AS (SELECT id, lat, lon FROM {sql.LOCATED_RECORDS} WHERE rapid_slowdown IS NOT NULL),
neighbours AS (SELECT a.id, b.id AS other FROM points a JOIN points b ON {_within_sql(100)}),
cores AS (SELECT id FROM neighbours GROUP BY id HAVING count(*) >= 5),
from_core AS (FROM neighbours WHERE id IN (FROM cores)),
reached (origin, id) AS (
    SELECT id, id FROM cores WHERE id NOT IN (SELECT other FROM from_core WHERE id < other)
    UNION
    SELECT origin, other FROM reached JOIN from_core USING (id)),
zones AS (SELECT id, min(origin) AS zone_id FROM reached GROUP BY id)
SELECT id,
    CASE WHEN id IN (FROM cores) THEN 'core' WHEN zone_id IS NULL THEN 'noise' ELSE 'border' END
        AS role,
    zone_id, nullif(count(zone_id) OVER (PARTITION BY zone_id), 0) AS zone_size
FROM points LEFT JOIN zones USING (id)
"""
