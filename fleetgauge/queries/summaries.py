"""Driving behaviour queries: summaries, breakdowns and rankings."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.jobs.behaviour_change import report_behaviour_change
from fleetgauge.jobs.incremental import StoredSummary
from fleetgauge.operators import summary
from fleetgauge.plans.workspace import new_folder_path
from fleetgauge.queries import definitions as sql
from fleetgauge.schema import BEHAVIOURS
from fleetgauge.sources.daily_files import read_records
from fleetgauge.sources.tables import driving_records, record_lines, restore_daily_files


def driver_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average speed, seven behaviour counts and two duration totals per driver."""
    return summary.driver_summary(driving_records(spark, data_dir))


DRIVER_SUMMARY_SQL = (
    f"SELECT driver_id, {sql.MEASURES} FROM driving_records GROUP BY driver_id"
)


def driver_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's average speed."""
    return summary.average_speed(driving_records(spark, data_dir))


DRIVER_AVG_SPEED_SQL = f"SELECT driver_id, avg_speed FROM ({DRIVER_SUMMARY_SQL})"


def driver_behaviour_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records flagged with each behaviour, per driver."""
    return summary.behaviour_counts(driving_records(spark, data_dir))


DRIVER_BEHAVIOUR_COUNTS_SQL = (
    f"SELECT driver_id, COLUMNS('_count$') FROM ({DRIVER_SUMMARY_SQL})"
)


def driver_duration_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each driver's reported neutral slide and overspeed durations, in seconds."""
    return summary.duration_totals(driving_records(spark, data_dir))


DRIVER_DURATION_TOTALS_SQL = (
    f"SELECT driver_id, COLUMNS('_secs$') FROM ({DRIVER_SUMMARY_SQL})"
)


def summary_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the summary of the loaded records, then merge the archived files one day at a time.

    The latest file is merged twice to simulate a retry; the merge is idempotent.
    """
    summary_table = StoredSummary(spark, new_folder_path(spark, "summary"))
    summary_table.merge(driving_records(spark, data_dir), "loaded records")
    daily_files_dir = restore_daily_files(spark, data_dir)
    file_days = record_lines(spark, data_dir).selectExpr("string(file_day)").distinct()
    days = sorted(day for (day,) in file_days.collect())
    for day in days + days[-1:]:
        summary_table.merge(
            read_records(spark, f"{daily_files_dir}/file_day={day}"), day
        )
    return summary_table.read()


SUMMARY_INCREMENTAL_MERGE_SQL = f"""
SELECT driver_id, count(*) AS records, {sql.MEASURES}
FROM (FROM driving_records UNION ALL BY NAME FROM {sql.PARSED_LINES})
GROUP BY driver_id
"""


def driver_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary by driver and day, with driver and day subtotals and a fleet total."""
    return summary.driver_day_totals(driving_records(spark, data_dir))


DRIVER_DAY_TOTALS_SQL = f"""
SELECT ['driver_day', 'driver', 'day', 'fleet'][grouping(driver_id, day) + 1] AS level,
    driver_id, day, count(*) AS records, {sql.MEASURES}
FROM (SELECT *, {sql.DAY} AS day FROM driving_records)
GROUP BY CUBE (driver_id, day) HAVING count(*) > 0
"""


def searched_summary(
    spark: SparkSession, data_dir: str, term: str = "school"
) -> DataFrame:
    """Aggregate records matching ``term`` per driver, alongside their overall average speed."""
    return summary.searched_summary(driving_records(spark, data_dir), term)


SEARCHED_SUMMARY_SQL = f"""
SELECT found.*, all_records, all_avg_speed
FROM (
    SELECT driver_id, count(*) AS records, {sql.MEASURES}
    FROM driving_records WHERE {sql.matches("'school'")} GROUP BY driver_id) found
JOIN (
    SELECT driver_id, count(*) AS all_records, {sql.mean()} AS all_avg_speed
    FROM driving_records GROUP BY driver_id) overall
ON found.driver_id IS NOT DISTINCT FROM overall.driver_id
"""


def site_behaviour_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the summary per non-empty site name, ignoring case and surrounding spaces."""
    return summary.site_summary(driving_records(spark, data_dir))


SITE_BEHAVIOUR_SUMMARY_SQL = f"""
SELECT lower(trim(site_name, ' ')) AS site, count(*) AS records,
    count(DISTINCT driver_id) AS drivers, {sql.MEASURES}
FROM driving_records WHERE site <> '' GROUP BY site
"""


def driver_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank drivers with at least 50 records by behaviour flags per 1,000 records."""
    return summary.risk_ranking(driving_records(spark, data_dir))


DRIVER_RISK_RANKING_SQL = f"""
SELECT *, rank() OVER (ORDER BY per_1000 DESC) AS risk_rank,
    (rank() OVER (ORDER BY per_1000) - 1) / count(*) OVER () AS safer_share
FROM (
    SELECT driver_id, count(*) AS records,
        {" + ".join(f"count({name})" for name in BEHAVIOURS)} AS incidents,
        1000 * incidents / records AS per_1000
    FROM driving_records WHERE driver_id IS NOT NULL GROUP BY driver_id HAVING records >= 50)
"""


def daily_top_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten drivers per day by total overspeed duration."""
    return summary.daily_top_speeders(driving_records(spark, data_dir))


DAILY_TOP_SPEEDERS_SQL = f"""
SELECT day,
    row_number() OVER (PARTITION BY day ORDER BY overspeed_total_secs DESC, driver_id)::INT
        AS place,
    driver_id, overspeed_total_secs, overspeed_count, max_speed
FROM (
    SELECT driver_id, {sql.DAY} AS day, {sql.MEASURES}, max(speed) AS max_speed
    FROM driving_records GROUP BY ALL)
WHERE driver_id IS NOT NULL AND day IS NOT NULL AND overspeed_total_secs > 0
QUALIFY place <= 10
"""


def driver_behaviour_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test the new daily files for significant changes in each driver's behaviour rates."""
    history = driving_records(spark, data_dir)
    new_files_dir = restore_daily_files(spark, data_dir)
    return report_behaviour_change(
        history, new_files_dir, new_folder_path(spark, "change")
    )


DRIVER_BEHAVIOUR_CHANGE_SQL = f"""
WITH flags AS (
    SELECT driver_id, plate, event_time, is_old,
        unnest({list(BEHAVIOURS)}) AS behaviour, unnest([{", ".join(BEHAVIOURS)}]) AS flag
    FROM (SELECT {sql.RECORD_FIELD_LIST}, true AS is_old FROM driving_records
        UNION ALL SELECT {sql.RECORD_FIELD_LIST}, false FROM {sql.PARSED_LINES})
    WHERE driver_id IS NOT NULL AND plate IS NOT NULL AND event_time IS NOT NULL
), reports AS (
    SELECT driver_id, behaviour, bool_or(is_old) AS was_known, (count(flag) > 0)::INT AS shows
    FROM flags GROUP BY driver_id, plate, event_time, behaviour
)
SELECT driver_id, behaviour,
    count(*) FILTER (was_known) AS old_reports, count(*) FILTER (NOT was_known) AS new_reports,
    avg(shows) FILTER (was_known) AS old_rate, avg(shows) FILTER (NOT was_known) AS new_rate,
    (new_rate - old_rate) / nullif(
        sqrt(avg(shows) * (1 - avg(shows)) * (1 / old_reports + 1 / new_reports)), 0) AS z_score,
    CASE WHEN z_score > 3 THEN 'worse' WHEN z_score < -3 THEN 'better' ELSE 'steady' END AS trend
FROM reports GROUP BY driver_id, behaviour HAVING least(old_reports, new_reports) >= 50
"""
