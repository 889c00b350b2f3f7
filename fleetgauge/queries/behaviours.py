"""Queries on the timing and patterns of risky driving behaviour."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import behaviour, tracks, trips
from fleetgauge.queries import definitions as sql
from fleetgauge.schema import BEHAVIOURS
from fleetgauge.sources.tables import driving_records


def hourly_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each behaviour's rate and relative risk by hour of the week."""
    return behaviour.hourly_risk_profile(driving_records(spark, data_dir))


HOURLY_RISK_PROFILE_SQL = f"""
SELECT *, flagged / nullif(records, 0) AS rate,
    rate / nullif(sum(flagged) OVER whole_week / sum(records) OVER whole_week, 0) AS relative_risk
FROM (
    SELECT weekday::INT AS weekday, hour::INT AS hour, behaviour,
        count(id) AS records, count(flag) AS flagged
    FROM (
        SELECT range // 24 + 1 AS weekday, range % 24 AS hour,
            unnest({list(BEHAVIOURS)}) AS behaviour
        FROM range(168))
    LEFT JOIN (
        SELECT *, isodow({sql.DAY}) AS weekday, hour(timezone('UTC', event_time)) AS hour
        FROM {sql.FLAGS}) USING (weekday, hour, behaviour)
    GROUP BY ALL)
WINDOW whole_week AS (PARTITION BY behaviour)
"""


def behaviour_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute record-level co-occurrence counts and lift for each pair of behaviours."""
    return behaviour.cooccurrence(driving_records(spark, data_dir))


BEHAVIOUR_COOCCURRENCE_SQL = " UNION ALL ".join(f"""
    SELECT '{a}' AS behaviour_a, '{b}' AS behaviour_b, count({a}) AS count_a, count({b}) AS count_b,
        count({a} || {b}) AS count_both,
        count_both * count(*) / nullif(count_a * count_b, 0) AS lift
    FROM driving_records
    """ for a in BEHAVIOURS for b in BEHAVIOURS if a < b)


def behaviour_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build overspeed and neutral-slide episodes with their measured and reported durations."""
    return trips.behaviour_episodes(driving_records(spark, data_dir))


BEHAVIOUR_EPISODES_SQL = f"""
WITH steps AS (
    SELECT *,
        lag(flag) OVER along IS NULL
            OR {sql.seconds_between("lag(event_time) OVER along", "event_time")} > 300 AS opens,
        lead(event_time) OVER along AS next_time,
        lead({sql.END_FLAG}) OVER along IS NOT NULL
            AND {sql.seconds_between("event_time", "next_time")} <= 300 AS next_ends,
        lead({sql.DURATION}) OVER along AS next_secs
    FROM {sql.FLAGS}
    WHERE behaviour IN ('overspeed', 'neutral_slide') AND id IN (SELECT id FROM {sql.TRACKS})
    WINDOW along AS (PARTITION BY driver_id, plate, behaviour ORDER BY event_time))
SELECT driver_id, plate, behaviour, start_time,
    arg_max(if(next_ends, next_time, event_time), event_time) AS end_time,
    count(*) AS records, max(speed) AS max_speed, arg_max(next_ends, event_time) AS closed,
    {sql.seconds_between("start_time", "end_time")} AS measured_secs,
    arg_max_null(if(next_ends, next_secs, NULL), event_time) AS reported_secs
FROM (
    SELECT *, max(event_time) FILTER (opens)
        OVER (PARTITION BY driver_id, plate, behaviour ORDER BY event_time) AS start_time
    FROM steps WHERE flag IS NOT NULL)
GROUP BY driver_id, plate, behaviour, start_time
"""


def braking_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the minute before and after each hard-braking event."""
    return tracks.braking_context(driving_records(spark, data_dir))


BRAKING_CONTEXT_SQL = f"""
SELECT id, driver_id, event_time, speed,
    max(speed) OVER earlier AS max_speed_before, min(speed) OVER later AS min_speed_after,
    count(overspeed) OVER earlier > 0 AS overspeed_before,
    last_value(site_name IGNORE NULLS) OVER along AS last_site
FROM {sql.TRACKS}
WINDOW along AS (PARTITION BY driver_id, plate ORDER BY epoch_us(event_time)),
    earlier AS (along RANGE BETWEEN 60000000 PRECEDING AND 1 PRECEDING),
    later AS (along RANGE BETWEEN 1 FOLLOWING AND 60000000 FOLLOWING)
QUALIFY rapid_slowdown IS NOT NULL
"""


def behaviour_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find behaviour sequences that occur in at least 2% of all trips."""
    return behaviour.frequent_sequences(driving_records(spark, data_dir))


BEHAVIOUR_SEQUENCES_SQL = f"""
WITH RECURSIVE numbered AS (SELECT id, driver_id, plate, trip FROM {sql.TRIPS}),
shown AS (
    SELECT numbered.*, event_time, behaviour
    FROM numbered JOIN {sql.FLAGS} USING (id) WHERE flag IS NOT NULL),
contained AS (
    SELECT driver_id, plate, trip, behaviour AS pattern, 1 AS pattern_length,
        min(event_time) AS finish
    FROM shown GROUP BY ALL
    UNION ALL
    SELECT driver_id, plate, trip, pattern || '>' || behaviour, pattern_length + 1, min(event_time)
    FROM contained JOIN shown USING (driver_id, plate, trip)
    WHERE event_time > finish AND pattern_length < 4 GROUP BY ALL)
SELECT pattern, pattern_length, count(*) AS trips,
    count(*) / (SELECT count(DISTINCT (driver_id, plate, trip)) FROM numbered) AS support
FROM contained WHERE pattern_length > 1 GROUP BY pattern, pattern_length HAVING support >= 0.02
"""


def oil_leak_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days on which each vehicle reported an oil leak."""
    return behaviour.oil_leak_streaks(driving_records(spark, data_dir))


OIL_LEAK_STREAKS_SQL = f"""
SELECT plate, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day)::INT AS days,
    count(*) AS leak_records, count(DISTINCT driver_id) AS drivers,
    max(day) = max(last_heard) AS ongoing
FROM (
    SELECT *, day - dense_rank() OVER (PARTITION BY plate ORDER BY day)::INT AS streak
    FROM (
        SELECT *, {sql.DAY} AS day, max(day) OVER (PARTITION BY plate) AS last_heard
        FROM driving_records WHERE plate IS NOT NULL AND event_time IS NOT NULL)
    WHERE oil_leak IS NOT NULL)
GROUP BY plate, streak
"""


def harsh_speed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect harsh speed changes between readings and check whether the device flagged them."""
    return tracks.harsh_speed_changes(driving_records(spark, data_dir))


HARSH_SPEED_CHANGES_SQL = f"""
SELECT id, previous_id, driver_id, event_time,
    (speed::DOUBLE - previous_speed) / gap AS kmh_per_sec,
    if(kmh_per_sec > 0, 'rapid_speedup', 'rapid_slowdown') AS kind,
    if(kmh_per_sec > 0, rapid_speedup, rapid_slowdown) IS NOT NULL AS flagged
FROM (
    SELECT *, lag(id) OVER {sql.TRACK_WINDOW} AS previous_id,
        lag(speed) OVER {sql.TRACK_WINDOW} AS previous_speed, {sql.SECONDS_SINCE_PREVIOUS} AS gap
    FROM {sql.TRACKS})
WHERE {sql.PLAUSIBLE_SPEED} AND previous_speed BETWEEN 0 AND 250 AND abs(kmh_per_sec) >= 10
"""


def behaviour_per_100km(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's harsh-driving and overspeed rates per 100 km."""
    return tracks.behaviour_per_100km(driving_records(spark, data_dir))


BEHAVIOUR_PER_100KM_SQL = f"""
SELECT driver_id,
    coalesce(sum((speed::DOUBLE + next_speed) / 2 * gap / 3600)
        FILTER (gap <= 300 AND {sql.PLAUSIBLE_SPEED} AND next_speed BETWEEN 0 AND 250), 0) AS distance_km,
    100 * count(rapid_speedup) / nullif(distance_km, 0) AS rapid_speedup_per_100km,
    100 * count(rapid_slowdown) / nullif(distance_km, 0) AS rapid_slowdown_per_100km,
    100 * count(overspeed) / nullif(distance_km, 0) AS overspeed_per_100km
FROM (
    SELECT *, lead(speed) OVER {sql.TRACK_WINDOW} AS next_speed, {sql.SECONDS_UNTIL_NEXT} AS gap
    FROM {sql.TRACKS})
GROUP BY driver_id
"""


def rolling_driving_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak rolling 24-hour driving time and fatigue minutes per driver and day."""
    return behaviour.rolling_driving_time(driving_records(spark, data_dir))


ROLLING_DRIVING_TIME_SQL = f"""
SELECT driver_id, day, count(*) AS driving_minutes, count(*) FILTER (tired) AS fatigue_minutes,
    max(minutes) AS peak_24h_minutes
FROM (
    SELECT *, count(*) OVER (PARTITION BY driver_id ORDER BY minute RANGE 1439 PRECEDING) AS minutes
    FROM (
        SELECT driver_id, {sql.DAY} AS day, floor(epoch(event_time) / 60) AS minute,
            count(fatigue) > 0 AS tired
        FROM driving_records
        WHERE driver_id IS NOT NULL AND event_time IS NOT NULL AND speed BETWEEN 1 AND 250
        GROUP BY ALL))
GROUP BY driver_id, day
"""
