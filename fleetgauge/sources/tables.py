"""The fleet's Parquet tables, each stored as ``NAME.parquet`` in one data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, LongType, StructField, StructType, TimestampType

from fleetgauge.plans.workspace import new_folder_path
from fleetgauge.schema import RECORD_SCHEMA
from fleetgauge.sources.daily_files import write_daily_files

LOADED_SCHEMA = StructType(
    [StructField("id", LongType()), *RECORD_SCHEMA, StructField("file_day", DateType())]
)
LIVE_SCHEMA = StructType([*RECORD_SCHEMA, StructField("received_at", TimestampType())])
LINE_SCHEMA = "line_id bigint, file_day date, line string"
REQUEST_SCHEMA = (
    "request_id bigint, draw int, start bigint, length int,"
    " term string, order_by string, order_dir string"
)


def driving_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the loaded records, each with a unique ID and the date of its source file."""
    return spark.read.schema(LOADED_SCHEMA).parquet(
        f"{data_dir}/driving_records.parquet"
    )


def record_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of daily files that are not loaded yet, one row per line."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_dir}/record_lines.parquet")


def restore_daily_files(spark: SparkSession, data_dir: str) -> str:
    """Write the archived lines as daily files in a new shared folder and return its path."""
    folder = new_folder_path(spark, "daily-files")
    write_daily_files(record_lines(spark, data_dir), folder)
    return folder


def live_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded live feed, one row per delivery."""
    return spark.read.schema(LIVE_SCHEMA).parquet(f"{data_dir}/live_reports.parquet")


def browse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the record browser's request log without validating it."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(
        f"{data_dir}/browse_requests.parquet"
    )
