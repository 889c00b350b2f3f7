"""Data quality queries for raw lines and loaded records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from fleetgauge.jobs import cleaning
from fleetgauge.operators import quality, tracks, vehicles
from fleetgauge.plans.workspace import new_folder_path
from fleetgauge.queries import definitions as sql
from fleetgauge.schema import RECORD_FIELDS
from fleetgauge.sources.tables import driving_records, record_lines


def malformed_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine lines that permissive parsing would corrupt and return them with a reason."""
    lines = record_lines(spark, data_dir)
    return cleaning.quarantine_lines(lines, new_folder_path(spark, "lines")).quarantine


MALFORMED_LINE_QUARANTINE_SQL = f"""
SELECT line_id, file_day, line,
    if(regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*'), len(fields)::INT, NULL)
        AS field_count,
    CASE WHEN field_count IS NULL THEN 'bad_quoting'
        WHEN field_count < 8 THEN 'too_few_fields'
        WHEN field_count > 19 THEN 'too_many_fields'
        WHEN fields[5] IS NOT NULL AND speed IS NULL THEN 'bad_speed'
        WHEN fields[8] IS NOT NULL AND event_time IS NULL THEN 'bad_time'
        WHEN fields[13] IS NOT NULL AND neutral_slide_secs IS NULL
            OR fields[16] IS NOT NULL AND overspeed_secs IS NULL THEN 'bad_duration'
    END AS reason
FROM {sql.PARSED_LINES} WHERE reason IS NOT NULL
"""


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and return one row per record and failed validation rule."""
    records = driving_records(spark, data_dir)
    invalid_records = cleaning.quarantine_records(
        records, new_folder_path(spark, "records")
    ).quarantine
    return invalid_records.select(
        "id", explode("broken_rules").alias("rule"), "driver_id", "file_day"
    )


RECORD_VALIDATION_SQL = f"""
FROM (
    SELECT id, unnest([
        if(regexp_full_match(coalesce(driver_id, ''), ' *'), 'no_driver', NULL),
        if(regexp_full_match(coalesce(plate, ''), ' *'), 'no_plate', NULL),
        if(event_time IS NULL, 'no_time', NULL),
        if({sql.DAY} > file_day, 'future_time', NULL),
        if(NOT {sql.VALID_POSITION}, 'bad_position', NULL),
        if(NOT {sql.PLAUSIBLE_SPEED}, 'bad_speed', NULL),
        if(NOT regexp_full_match(direction, '[0-9]{{1,3}}') OR TRY_CAST(direction AS INT) > 359,
            'bad_direction', NULL),
        if(neutral_slide_secs < 0 OR overspeed_secs < 0, 'bad_duration', NULL)]) AS rule,
        driver_id, file_day
    FROM driving_records)
WHERE rule IS NOT NULL
"""


def deduplicate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated records so that re-sent duplicates do not inflate counts and totals."""
    records = driving_records(spark, data_dir)
    return cleaning.write_deduplicated(records, new_folder_path(spark, "deduplicated"))


DEDUPLICATE_RECORDS_SQL = f"""
SELECT min(id) AS id, {sql.RECORD_FIELD_LIST}, min(file_day) AS first_file_day, count(*) AS copies
FROM driving_records GROUP BY {sql.RECORD_FIELD_LIST}
"""


def conflicting_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (driver, vehicle, event time) keys that have conflicting reports."""
    return quality.conflicting_reports(driving_records(spark, data_dir))


CONFLICTING_REPORTS_SQL = f"""
SELECT driver_id, plate, event_time, count(*) AS records,
    count(DISTINCT ({sql.RECORD_FIELD_LIST})) AS versions, min(speed) AS min_speed, max(speed) AS max_speed,
    last(id ORDER BY file_day, id) AS latest_id
FROM driving_records
WHERE driver_id IS NOT NULL AND plate IS NOT NULL AND event_time IS NOT NULL
GROUP BY driver_id, plate, event_time HAVING versions > 1
"""


def file_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time, late, future-dated, undated and duplicate records per daily file."""
    return quality.file_delivery_audit(driving_records(spark, data_dir))


FILE_DELIVERY_AUDIT_SQL = f"""
SELECT file_day, count(*) AS records, count(*) FILTER (day = file_day) AS same_day,
    count(*) FILTER (day < file_day) AS late, count(*) FILTER (day > file_day) AS future,
    count(*) FILTER (day IS NULL) AS undated,
    count(DISTINCT day) FILTER (day < file_day) AS days_restated,
    count(*) FILTER (copy > 1) AS resent
FROM (
    SELECT file_day, {sql.DAY} AS day,
        row_number() OVER (PARTITION BY {sql.RECORD_FIELD_LIST} ORDER BY file_day, id) AS copy
    FROM driving_records)
GROUP BY file_day
"""


def field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each of the 19 fields: null count, distinct count, mode and maximum length."""
    return quality.field_profile(driving_records(spark, data_dir))


FIELD_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS field, coalesce(max(n) FILTER (value IS NULL), 0) AS null_count,
        count(value) AS distinct_count,
        first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL) AS top_value,
        coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count,
        max(length(value))::INT AS max_length
    FROM (SELECT {sql.text(name)} AS value, count(*) AS n FROM driving_records GROUP BY value)
    """ for name in RECORD_FIELDS)


def summary_distortion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how nonstandard flags and durations with no end flag inflate driver summaries."""
    return quality.summary_distortion(driving_records(spark, data_dir))


SUMMARY_DISTORTION_AUDIT_SQL = f"""
SELECT driver_id, behaviour, count(flag) AS counted, count(*) FILTER (flag = '1') AS confirmed,
    sum(secs)::BIGINT AS total_secs, (sum(secs) FILTER (ended = '1'))::BIGINT AS ended_secs,
    if(behaviour IN ('neutral_slide', 'overspeed'),
        count(*) FILTER (ended = '1' AND secs IS NULL), NULL) AS ends_without_secs
FROM (SELECT *, {sql.END_FLAG} AS ended, {sql.DURATION} AS secs FROM {sql.FLAGS})
GROUP BY driver_id, behaviour
"""


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive positions that imply an impossible driving speed."""
    return tracks.position_jumps(driving_records(spark, data_dir))


POSITION_JUMPS_SQL = f"""
WITH fixes AS (
    SELECT *, {sql.DEGREES}, lag(id) OVER {sql.TRACK_WINDOW} AS previous_id
    FROM {sql.TRACKS} WHERE {sql.VALID_POSITION})
SELECT b.id, b.previous_id, b.driver_id, b.plate, {sql.distance_metres("a", "b")} / 1000 AS distance_km,
    distance_km * 3600 / {sql.seconds_between("a.event_time", "b.event_time")} AS implied_kmh
FROM fixes a JOIN fixes b ON a.id = b.previous_id WHERE implied_kmh > 300
"""


def speedometer_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each vehicle's speeds with its positions to detect faulty or tampered devices."""
    return tracks.speedometer_check(driving_records(spark, data_dir))


SPEEDOMETER_CHECK_SQL = f"""
WITH fixes AS (
    SELECT *, {sql.DEGREES}, lead(id) OVER {sql.TRACK_WINDOW} AS next_id, {sql.SECONDS_UNTIL_NEXT} AS secs
    FROM {sql.TRACKS} WHERE {sql.PLAUSIBLE_SPEED} AND {sql.VALID_POSITION})
SELECT a.plate, count(*) AS legs, sum((a.speed + b.speed) / 2 * a.secs / 3600) AS speedometer_km,
    sum({sql.distance_metres("a", "b")}) / 1000 AS position_km,
    greatest(speedometer_km, position_km) >= 10
        AND abs(speedometer_km - position_km) > 0.2 * position_km AS suspect
FROM fixes a JOIN fixes b ON a.next_id = b.id
WHERE a.secs <= 60 AND 3.6 * {sql.distance_metres("a", "b")} / a.secs <= 300 GROUP BY a.plate
"""


def plate_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles with concurrent drivers, which suggests a cloned plate or incorrect login."""
    return vehicles.plate_overlaps(driving_records(spark, data_dir))


PLATE_OVERLAPS_SQL = f"""
SELECT plate, {sql.DAY} AS day, count(DISTINCT minute) AS contested_minutes,
    count(DISTINCT driver_id) AS drivers, min(minute) AS first_minute, max(minute) AS last_minute
FROM (
    SELECT *, {sql.floor_time("event_time", 60)} AS minute
    FROM driving_records WHERE plate IS NOT NULL AND event_time IS NOT NULL
    QUALIFY count(DISTINCT driver_id) OVER (PARTITION BY plate, minute) > 1)
GROUP BY plate, day
"""


def record_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing driver IDs and positions from adjacent reports and write the result."""
    repaired_records = cleaning.write_repaired(
        driving_records(spark, data_dir), new_folder_path(spark, "repaired")
    )
    driver_id = col("repaired_driver_id").alias("driver_id")
    return repaired_records.select(
        "id", driver_id, "lat", "lon", "driver_filled", "position_filled"
    )


RECORD_REPAIR_SQL = f"""
WITH sources AS (
    SELECT plate, event_time, driver_id, lat, lon,
        TRY_CAST(latitude AS DECIMAL(38, 30)) AS north,
        TRY_CAST(longitude AS DECIMAL(38, 30)) AS east
    FROM {sql.LOCATED_RECORDS} WHERE driver_id IS NOT NULL AND plate IS NOT NULL AND event_time IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY plate, event_time)
), flanked AS (
    SELECT r.id, r.driver_id, r.lat, r.lon, located, a AS before, b AS later,
        {sql.seconds_between("a.event_time", "r.event_time")} AS since,
        {sql.seconds_between("r.event_time", "b.event_time")} AS until,
        coalesce(since <= 300 AND until <= 300
            AND abs(a.north - b.north) <= 0.1 AND abs(a.east - b.east) <= 0.1
            AND a.driver_id = b.driver_id AND coalesce(r.driver_id, a.driver_id) = a.driver_id,
            false) AS repairable
    FROM (SELECT *, {sql.DEGREES}, {sql.VALID_POSITION} AS located FROM driving_records) r
    ASOF LEFT JOIN sources a ON r.plate = a.plate AND r.event_time > a.event_time
    ASOF LEFT JOIN sources b ON r.plate = b.plate AND r.event_time < b.event_time
)
SELECT id, if(repairable, before.driver_id, f.driver_id) AS driver_id,
    CASE WHEN located THEN f.lat
        WHEN repairable THEN (before.lat * until + later.lat * since) / (since + until) END AS lat,
    CASE WHEN located THEN f.lon
        WHEN repairable THEN (before.lon * until + later.lon * since) / (since + until) END AS lon,
    repairable AND f.driver_id IS NULL AS driver_filled,
    repairable AND NOT located AS position_filled
FROM flanked f
"""
