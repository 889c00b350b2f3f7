"""Queries that ingest the archived daily files and build dashboard outputs from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetgauge.jobs import dashboard
from fleetgauge.operators import quality, speed, summary
from fleetgauge.plans.workspace import new_folder_path
from fleetgauge.queries import definitions as sql
from fleetgauge.queries.quality import MALFORMED_LINE_QUARANTINE_SQL
from fleetgauge.schema import RECORD_FIELDS
from fleetgauge.sources import daily_files
from fleetgauge.sources.tables import record_lines, restore_daily_files


def load_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the daily files once into the ``records`` view, with typed columns and stable IDs."""
    daily_files.load_records(spark, restore_daily_files(spark, data_dir), "records")
    return spark.table("records")


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all 19 record fields directly from the daily files."""
    return daily_files.read_records(spark, restore_daily_files(spark, data_dir))


CSV_SCAN_SQL = f"SELECT {sql.RECORD_FIELD_LIST} FROM {sql.PARSED_LINES}"


def csv_quoted_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line containing quotes, along with its parsed fields."""
    quoted_lines = record_lines(spark, data_dir).filter(col("line").contains('"'))
    return daily_files.parse_lines(quoted_lines).select(
        "line_id", "line", *RECORD_FIELDS
    )


CSV_QUOTED_FIELDS_SQL = f"""
SELECT line_id, line, {sql.RECORD_FIELD_LIST} FROM {sql.PARSED_LINES} WHERE contains(line, '"')
"""


def csv_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each malformed line's failure reason and permissively parsed fields."""
    validated_lines = quality.check_lines(record_lines(spark, data_dir))
    return validated_lines.dropna(subset="reason").select(
        "line_id", "reason", *RECORD_FIELDS
    )


CSV_MALFORMED_ROWS_SQL = f"""
SELECT line_id, reason, {sql.RECORD_FIELD_LIST}
FROM {sql.PARSED_LINES} JOIN ({MALFORMED_LINE_QUARANTINE_SQL}) USING (line_id)
"""


def record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the daily files and assign each record a unique ID, for single-pass jobs."""
    return daily_files.with_record_id(csv_scan(spark, data_dir))


def records_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the ``records`` view for each vehicle's record count, driver count and time range."""
    daily_files.load_records(spark, restore_daily_files(spark, data_dir), "records")
    return spark.sql(_VEHICLE_USE)


_VEHICLE_USE = """
SELECT plate, count(DISTINCT id) AS records, count(DISTINCT driver_id) AS drivers,
    min(event_time) AS first_seen, max(event_time) AS last_seen
FROM records GROUP BY plate
"""

RECORDS_VIEW_SQL = f"""
WITH records AS (SELECT line_id AS id, * FROM {sql.PARSED_LINES}) {_VEHICLE_USE}
"""


def records_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the driver summary from cached records, as an interactive session would."""
    daily_files.load_records(
        spark, restore_daily_files(spark, data_dir), "records", cache=True
    )
    return summary.driver_summary(spark.table("records"))


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily files' driver summary as a labelled CSV report and read it back."""
    report_dir = new_folder_path(spark, "report")
    dashboard.write_report(
        summary.driver_summary(csv_scan(spark, data_dir)), report_dir
    )
    return dashboard.read_report(spark, report_dir)


SUMMARY_REPORT_SQL = (
    f"SELECT driver_id, {sql.MEASURES} FROM {sql.PARSED_LINES} GROUP BY driver_id"
)
RECORDS_CACHED_SQL = SUMMARY_REPORT_SQL


def speed_monitor_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each driver's daily speed series from the daily files as JSON and read it back."""
    charts_dir = new_folder_path(spark, "charts")
    dashboard.write_series(speed.speed_series(csv_scan(spark, data_dir)), charts_dir)
    return speed.series_json(dashboard.read_series(spark, charts_dir))


SPEED_MONITOR_CHARTS_SQL = sql.charts(sql.PARSED_LINES)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all three dashboard datasets from the daily files and return output metrics."""
    input_path = restore_daily_files(spark, data_dir)
    return dashboard.refresh_dashboard(
        spark, input_path, new_folder_path(spark, "dashboard")
    )


DASHBOARD_REFRESH_SQL = f"""
WITH records AS {sql.PARSED_LINES},
drivers AS (
    SELECT driver_id, count(speed) AS speeds, count(event_time) AS dated,
        count(DISTINCT {sql.DAY}) FILTER (speed IS NOT NULL) AS days_with_speed
    FROM records GROUP BY driver_id)
SELECT 'records' AS output, count(*) AS row_count, count(DISTINCT driver_id) AS drivers,
    count(speed) AS speed_values
FROM records
UNION ALL
SELECT 'summary', count(*), count(driver_id), count(*) FILTER (speeds > 0) FROM drivers
UNION ALL
SELECT 'speed_series', count(*), count(driver_id), coalesce(sum(days_with_speed), 0)::BIGINT
FROM drivers WHERE dated > 0
"""
