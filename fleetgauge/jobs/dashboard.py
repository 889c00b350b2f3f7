"""Build the datasets for the dashboard's records, summary and speeds pages from daily files.

Every job publishes atomically: a rerun replaces the output, and a failed run leaves it unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, count, lit, size
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from fleetgauge.functions.measures import distinct_drivers
from fleetgauge.operators.browse import select_browse_columns
from fleetgauge.operators.speed import speed_series
from fleetgauge.operators.summary import driver_summary, with_labels
from fleetgauge.schema import SUMMARY_LABELS
from fleetgauge.sources import exports
from fleetgauge.sources.daily_files import read_records, with_record_id
from fleetgauge.sources.versions import get_published_path, publishing

_SERIES_SCHEMA = "driver_id string, days array<string>, avg_speeds array<double>"
_REPORT_TYPES = {"driver_id": StringType(), "avg_speed": DoubleType()}
_REPORT_SCHEMA = StructType(
    [
        StructField(label, _REPORT_TYPES.get(name, LongType()))
        for name, label in SUMMARY_LABELS.items()
    ]
)


def write_report(summary: DataFrame, path: str) -> None:
    """Publish a driver summary as CSV, with display labels as column headers."""
    with publishing(summary.sparkSession, path) as version_dir:
        exports.write_csv(with_labels(summary), version_dir)


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the current report at ``path``, restoring the summary's column names."""
    return _read_report(spark, get_published_path(spark, path))


def write_series(series: DataFrame, path: str) -> None:
    """Publish speed series as JSON, one line per driver."""
    with publishing(series.sparkSession, path) as version_dir:
        exports.write_json_lines(series, version_dir)


def read_series(spark: SparkSession, path: str) -> DataFrame:
    """Read the current speed series at ``path``."""
    return exports.read_json_lines(
        spark, get_published_path(spark, path), _SERIES_SCHEMA
    )


def refresh_dashboard(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Publish ``records``, ``summary`` and ``speed_series`` together; return their `manifest`.

    The daily files are parsed once into ``records``; the other two are derived from that table.
    """
    parsed = select_browse_columns(with_record_id(read_records(spark, input_dir)))
    with publishing(spark, output_dir) as version_dir:
        parsed.write.parquet(f"{version_dir}/records")
        records = spark.read.schema(parsed.schema).parquet(f"{version_dir}/records")
        exports.write_csv(
            with_labels(driver_summary(records)), f"{version_dir}/summary"
        )
        exports.write_json_lines(speed_series(records), f"{version_dir}/speed_series")
    return manifest(spark, output_dir)


def read_published_records(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the records from the latest refresh for browsing."""
    return spark.read.parquet(f"{get_published_path(spark, output_dir)}/records")


def manifest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Count the rows, distinct drivers and non-null speeds in each published dashboard output."""

    def compute_stats(
        output_name: str, df: DataFrame, speed_count: Column
    ) -> DataFrame:
        return df.agg(
            lit(output_name).alias("output"),
            count("*").alias("row_count"),
            distinct_drivers(),
            coalesce(speed_count, lit(0)).alias("speed_values"),
        )

    version_dir = get_published_path(spark, output_dir)
    records = spark.read.schema("driver_id string, speed int").parquet(
        f"{version_dir}/records"
    )
    summary = _read_report(spark, f"{version_dir}/summary")
    series = exports.read_json_lines(
        spark, f"{version_dir}/speed_series", _SERIES_SCHEMA
    )
    return (
        compute_stats("records", records, count("speed"))
        .union(compute_stats("summary", summary, count("avg_speed")))
        .union(
            compute_stats(
                "speed_series", series, F.sum(size(array_compact("avg_speeds")))
            )
        )
    )


def _read_report(spark: SparkSession, report_dir: str) -> DataFrame:
    return exports.read_csv(spark, report_dir, _REPORT_SCHEMA).toDF(*SUMMARY_LABELS)
