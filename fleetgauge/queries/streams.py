"""Queries that replay archived data through the streaming jobs, with a restart midway."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.measures import distinct_drivers, row_count
from fleetgauge.plans.workspace import store
from fleetgauge.queries import definitions as sql
from fleetgauge.sources.tables import driving_records, live_reports, record_lines
from fleetgauge.streaming import alerts, daily, events, monitors
from fleetgauge.streaming.black_spots import BlackSpots
from fleetgauge.streaming.replay import replay_daily_files, replay_live_feed

_TIMELY_TRACKS = (
    f"(FROM {sql.on_time_reports()} WHERE driver_id IS NOT NULL AND plate IS NOT NULL)"
)


def stream_speed_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each driver's daily average speed from daily files arriving up to a day late."""
    return replay_daily_files(record_lines(spark, data_dir), daily.start_speed_monitor)


STREAM_SPEED_MONITOR_SQL = f"""
SELECT driver_id, {sql.DAY} AS day, count(*) AS records, {sql.AVG_SPEED}
FROM {sql.PARSED_LINES} WHERE file_day - day IN (0, 1) GROUP BY driver_id, day
"""


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming daily files to a table by event day and return daily totals."""
    ingested_records = replay_daily_files(
        record_lines(spark, data_dir), daily.start_ingest
    )
    return ingested_records.groupBy("day").agg(
        row_count(), distinct_drivers(), F.sum("speed").alias("speed_sum")
    )


STREAM_FILE_INGEST_SQL = f"""
SELECT {sql.DAY} AS day, count(*) AS records, count(DISTINCT driver_id) AS drivers,
    sum(speed)::BIGINT AS speed_sum
FROM {sql.PARSED_LINES} GROUP BY day
"""


def stream_driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each driver's behaviour summary from the live feed."""
    return replay_live_feed(
        live_reports(spark, data_dir), monitors.start_driver_summary
    )


STREAM_DRIVER_SUMMARY_SQL = f"""
SELECT driver_id, count(*) AS reports, {sql.MEASURES} FROM live_reports GROUP BY driver_id
"""


def stream_sliding_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each driver's speed over a five-minute window that slides every minute."""
    return replay_live_feed(live_reports(spark, data_dir), monitors.start_sliding_speed)


STREAM_SLIDING_SPEED_SQL = f"""
SELECT driver_id, to_timestamp(60 * (floor(epoch(event_time) / 60) - back)) AS window_start,
    count(*) AS reports, {sql.AVG_SPEED}, max(speed) AS max_speed
FROM (SELECT *, unnest(range(5)) AS back FROM {sql.on_time_reports()}) GROUP BY driver_id, window_start
"""


def stream_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest driver, position and speed for each vehicle."""
    return replay_live_feed(live_reports(spark, data_dir), monitors.start_status_board)


STREAM_LATEST_STATUS_SQL = """
SELECT plate, driver_id, event_time, received_at, latitude, longitude, speed
FROM live_reports WHERE plate IS NOT NULL AND event_time <= received_at
QUALIFY 1 = row_number() OVER (
    PARTITION BY plate
    ORDER BY event_time DESC, received_at DESC, speed DESC NULLS LAST, driver_id DESC NULLS LAST,
        latitude DESC NULLS LAST, longitude DESC NULLS LAST)
"""


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late, undated and future-dated reports per hour of arrival."""
    return replay_live_feed(live_reports(spark, data_dir), monitors.start_feed_health)


STREAM_FEED_HEALTH_SQL = f"""
SELECT {sql.floor_time("received_at", 3600)} AS hour_start, count(*) AS reports,
    count(*) FILTER (delay IS NULL) AS undated, count(*) FILTER (delay < 0) AS future,
    count(*) FILTER (delay >= 0 AND delay < 600) AS timely,
    count(*) FILTER (delay >= 600 AND delay < 86400) AS delayed,
    count(*) FILTER (delay >= 86400) AS stale, max(delay) FILTER (delay >= 0) AS max_delay_secs
FROM (SELECT *, {sql.seconds_between("event_time", "received_at")} AS delay FROM live_reports)
GROUP BY hour_start
"""


def stream_speed_vs_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare live speeds with each driver's historical 95th percentile speed, per hour."""
    baseline_speeds = store(
        monitors.usual_top_speeds(driving_records(spark, data_dir)), "usual-speeds"
    )
    start_query = partial(monitors.start_speed_vs_history, usual=baseline_speeds)
    return replay_live_feed(live_reports(spark, data_dir), start_query)


STREAM_SPEED_VS_HISTORY_SQL = f"""
WITH usual AS (
    SELECT driver_id, list(speed ORDER BY speed)[(95 * count(*) + 99) // 100] AS usual_top_speed
    FROM driving_records WHERE {sql.PLAUSIBLE_SPEED} GROUP BY driver_id)
SELECT driver_id, {sql.floor_time("event_time", 3600)} AS hour_start, count(*) AS reports,
    max(speed) AS max_speed, usual_top_speed,
    sum((speed > usual_top_speed)::INT)::BIGINT AS above_usual
FROM {sql.on_time_reports()} LEFT JOIN usual USING (driver_id)
WHERE driver_id IS NOT NULL AND {sql.PLAUSIBLE_SPEED} GROUP BY driver_id, hour_start, usual_top_speed
"""


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the reports in the live feed."""
    return replay_live_feed(live_reports(spark, data_dir), events.start_deduplicating)


STREAM_DEDUPLICATE_SQL = (
    f"SELECT DISTINCT {sql.RECORD_FIELD_LIST} FROM {sql.on_time_reports(86400)}"
)


def stream_driving_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports and flag sessions whose signal ended while the vehicle was moving."""
    return replay_live_feed(live_reports(spark, data_dir), events.start_sessions)


STREAM_DRIVING_SESSIONS_SQL = f"""
WITH instants AS (
    SELECT driver_id, plate, event_time, count(*) AS reports, max(speed) AS speed,
        {sql.SECONDS_SINCE_PREVIOUS} AS gap
    FROM {_TIMELY_TRACKS} GROUP BY driver_id, plate, event_time)
SELECT driver_id, plate, min(event_time) AS start_time, max(event_time) AS end_time,
    sum(reports)::BIGINT AS reports, max(speed) AS max_speed,
    arg_max(coalesce(speed > 0, false), event_time) AS ended_moving
FROM (SELECT *, count(*) FILTER (gap > 300) OVER {sql.TRACK_WINDOW} AS session FROM instants)
GROUP BY driver_id, plate, session
"""


def stream_overspeed_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit overspeed alerts, rate-limited to one every five minutes per driver and vehicle."""
    return replay_live_feed(
        live_reports(spark, data_dir), alerts.start_overspeed_alerts
    )


STREAM_OVERSPEED_ALERTS_SQL = f"""
WITH RECURSIVE instants AS (
    SELECT driver_id, plate, event_time AS alert_time, max(speed) AS speed
    FROM {_TIMELY_TRACKS} WHERE overspeed IS NOT NULL GROUP BY ALL),
alerts AS (
    SELECT driver_id, plate, min(alert_time) AS alert_time FROM instants GROUP BY ALL
    UNION ALL
    SELECT driver_id, plate, min(instants.alert_time)
    FROM alerts JOIN instants USING (driver_id, plate)
    WHERE {sql.seconds_between("alerts.alert_time", "instants.alert_time")} >= 300 GROUP BY ALL)
FROM alerts JOIN instants USING (driver_id, plate, alert_time)
"""


def stream_overspeed_then_brake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect overspeed events followed by hard braking within a minute."""
    return replay_live_feed(
        live_reports(spark, data_dir), events.start_overspeed_then_brake
    )


STREAM_OVERSPEED_THEN_BRAKE_SQL = f"""
WITH reports AS {_TIMELY_TRACKS}
SELECT DISTINCT driver_id, plate, a.event_time AS overspeed_time, b.event_time AS brake_time,
    {sql.seconds_between("a.event_time", "b.event_time")} AS gap_secs
FROM reports a JOIN reports b USING (driver_id, plate)
WHERE a.overspeed IS NOT NULL AND b.rapid_slowdown IS NOT NULL AND gap_secs > 0 AND gap_secs <= 60
"""


def stream_black_spot_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a warning when a vehicle comes within 300 m of a hard-braking hotspot."""
    black_spots = BlackSpots(driving_records(spark, data_dir))
    return replay_live_feed(live_reports(spark, data_dir), black_spots.start_warning)


STREAM_BLACK_SPOT_WARNINGS_SQL = f"""
WITH cells AS (
    SELECT TRY(floor(500 * latitude::DECIMAL(38, 30))::INT) AS cell_lat,
        TRY(floor(500 * longitude::DECIMAL(38, 30))::INT) AS cell_lon
    FROM driving_records WHERE {sql.VALID_POSITION} GROUP BY 1, 2
    HAVING count(rapid_slowdown) >= 5 AND 5 * count(rapid_slowdown) >= count(*)
), near AS (
    SELECT plate, cell_lat, cell_lon, event_time, min({sql.distance_metres("r", "s")}) AS distance_m
    FROM (SELECT *, {sql.DEGREES} FROM {sql.on_time_reports()} WHERE {sql.VALID_POSITION}) r
    JOIN (SELECT *, (cell_lat + 0.5) / 500 AS lat, (cell_lon + 0.5) / 500 AS lon FROM cells) s
    ON r.lat BETWEEN s.lat - 0.003 AND s.lat + 0.003
    WHERE plate IS NOT NULL GROUP BY 1, 2, 3, 4 HAVING distance_m <= 300
)
FROM near WINDOW approach AS (PARTITION BY plate, cell_lat, cell_lon ORDER BY event_time)
QUALIFY coalesce({sql.seconds_between("lag(event_time) OVER approach", "event_time")} > 300, true)
"""
