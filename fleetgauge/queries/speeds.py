"""Driver speed queries: daily averages, time series, trends and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetgauge.jobs.incremental import StoredDailySpeeds
from fleetgauge.operators import speed, thinning, tracks
from fleetgauge.plans.workspace import new_folder_path
from fleetgauge.queries import definitions as sql
from fleetgauge.sources.tables import driving_records


def daily_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speed per driver and day."""
    return speed.daily_speed(driving_records(spark, data_dir))


DAILY_AVG_SPEED_SQL = f"FROM {sql.daily_speeds('driving_records')}"


def daily_speed_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily average speeds with a row number ordered by driver and day."""
    return speed.numbered_daily_speed(driving_records(spark, data_dir))


DAILY_SPEED_SORTED_SQL = f"""
SELECT row_number() OVER (ORDER BY driver_id NULLS FIRST, day NULLS FIRST) AS row_num, *
{DAILY_AVG_SPEED_SQL}
"""


def speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's days and daily average speeds as two parallel arrays."""
    return speed.speed_series(driving_records(spark, data_dir))


SPEED_SERIES_SQL = f"""
SELECT driver_id, list(day::VARCHAR ORDER BY day) AS days,
    list(avg_speed ORDER BY day) AS avg_speeds
{DAILY_AVG_SPEED_SQL} WHERE day IS NOT NULL GROUP BY driver_id
"""


def speed_series_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's speed series as JSON arrays for charting."""
    return speed.series_json(speed_series(spark, data_dir))


SPEED_SERIES_JSON_SQL = sql.charts("driving_records")


def daily_speed_late_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily speeds from earlier files, upsert the latest file and return the changes.

    The latest file is merged twice to simulate a retry; the merge is idempotent.
    """
    records = driving_records(spark, data_dir)
    latest_file_day = records.agg(F.max("file_day")).first()[0]
    speed_table = StoredDailySpeeds(spark, new_folder_path(spark, "daily-speeds"))
    speed_table.merge(
        records.filter(col("file_day") < latest_file_day), "earlier files"
    )
    for _ in range(2):
        speed_table.merge(
            records.filter(col("file_day") == latest_file_day), str(latest_file_day)
        )
    return speed_table.latest_changes()


DAILY_SPEED_LATE_UPSERT_SQL = f"""
SELECT driver_id, {sql.DAY} AS day, count(*) AS records, {sql.AVG_SPEED},
    {sql.mean("sum(speed) FILTER (earlier)", "count(speed) FILTER (earlier)")}
        AS previous_avg_speed,
    CASE WHEN bool_and(earlier) THEN 'untouched' WHEN bool_or(earlier) THEN 'updated'
        ELSE 'inserted' END AS change
FROM (SELECT *, file_day < max(file_day) OVER () AS earlier FROM driving_records)
WHERE event_time IS NOT NULL GROUP BY driver_id, day
"""


def speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each driver's daily average with previous-day, rolling 7-day and fleet averages."""
    return speed.speed_trend(driving_records(spark, data_dir))


def _mean_over_sql(window: str) -> str:
    return sql.mean(f"sum(total) OVER {window}", f"sum(readings) OVER {window}")


SPEED_TREND_SQL = f"""
SELECT driver_id, day, {sql.mean("total", "readings")} AS avg_speed,
    {_mean_over_sql("day_before")} AS previous_day_avg_speed,
    {_mean_over_sql("last_week")} AS week_avg_speed,
    {_mean_over_sql("(PARTITION BY day)")} AS fleet_avg_speed
FROM (
    SELECT driver_id, {sql.DAY} AS day, sum(speed) AS total, count(speed) AS readings
    FROM driving_records WHERE event_time IS NOT NULL GROUP BY ALL)
WINDOW calendar AS (PARTITION BY driver_id ORDER BY day - DATE '1970-01-01'),
    day_before AS (calendar RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING),
    last_week AS (calendar RANGE 6 PRECEDING)
"""


def driver_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's exact median, 85th and 95th percentile speeds."""
    return speed.speed_percentiles(driving_records(spark, data_dir))


DRIVER_SPEED_PERCENTILES_SQL = f"""
SELECT driver_id, count(*) AS readings, quantile_cont(speed, 0.5) AS p50,
    quantile_cont(speed, 0.85) AS p85, quantile_cont(speed, 0.95) AS p95, max(speed) AS max_speed
FROM driving_records WHERE {sql.PLAUSIBLE_SPEED} GROUP BY driver_id
"""


def time_in_speed_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each driver spends in each 10 km/h speed band."""
    return tracks.time_in_speed_bands(driving_records(spark, data_dir))


TIME_IN_SPEED_BANDS_SQL = f"""
SELECT driver_id, speed // 10 * 10 AS band, sum(held) AS secs,
    sum(held) / sum(sum(held)) OVER (PARTITION BY driver_id) AS time_share
FROM (SELECT *, {sql.SECONDS_UNTIL_NEXT} AS held FROM {sql.TRACKS})
WHERE held <= 300 AND {sql.PLAUSIBLE_SPEED} GROUP BY driver_id, band
"""


def minute_speed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each track's irregular speed readings to one-minute intervals."""
    return tracks.minute_speed_series(driving_records(spark, data_dir))


MINUTE_SPEED_SERIES_SQL = f"""
WITH readings AS (FROM {sql.TRACKS} WHERE {sql.PLAUSIBLE_SPEED}),
minutes AS (
    SELECT DISTINCT driver_id, plate,
        to_timestamp((floor(epoch(event_time) / 60) + unnest(range(6))) * 60) AS minute
    FROM readings)
SELECT m.driver_id, m.plate, m.minute,
    if(a.event_time = m.minute, a.speed, a.speed + (b.speed - a.speed)
        * {sql.seconds_between("a.event_time", "m.minute")} / {sql.seconds_between("a.event_time", "b.event_time")})
        AS speed,
    a.event_time <> m.minute AS interpolated
FROM minutes m
ASOF JOIN readings a ON m.driver_id = a.driver_id AND m.plate = a.plate AND m.minute >= a.event_time
ASOF JOIN readings b ON m.driver_id = b.driver_id AND m.plate = b.plate AND m.minute <= b.event_time
WHERE {sql.seconds_between("a.event_time", "b.event_time")} <= 300
"""


def speed_curve_thinning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the points needed to chart each speed curve within a 10 km/h tolerance."""
    return thinning.simplify_speed_curves(driving_records(spark, data_dir))
