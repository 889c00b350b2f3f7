"""Approximate queries that use materialised sketches and samples instead of the full dataset."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.operators import sketches
from fleetgauge.plans.workspace import store
from fleetgauge.queries import definitions as sql
from fleetgauge.sources.tables import browse_requests, driving_records


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily and overall fleet speed percentiles from materialised daily histograms."""
    histograms = sketches.daily_speed_histograms(driving_records(spark, data_dir))
    return sketches.speed_quantiles(store(histograms, "speed-histograms"))


APPROX_SPEED_QUANTILES_SQL = f"""
WITH readings AS (
    SELECT unnest([{sql.DAY}::VARCHAR, 'all']) AS period, speed
    FROM driving_records WHERE event_time IS NOT NULL AND {sql.PLAUSIBLE_SPEED})
SELECT period, percent, len(speeds) AS readings, speeds[(readings * percent + 99) // 100] AS speed
FROM (
    SELECT period, list(speed ORDER BY speed) AS speeds, unnest([50, 85, 95, 99]) AS percent
    FROM readings GROUP BY period)
"""


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active drivers and vehicles per day and trailing week from daily sketches."""
    daily_sketches = sketches.daily_activity_sketches(driving_records(spark, data_dir))
    return sketches.estimate_active_counts(store(daily_sketches, "activity-sketches"))


def approx_search_counts(
    spark: SparkSession, data_dir: str, fraction: float = 0.05
) -> DataFrame:
    """Estimate the match count for each logged search from a single materialised sample."""
    records = driving_records(spark, data_dir)
    requests = browse_requests(spark, data_dir)
    sample = store(sketches.uniform_sample(records, fraction), "sample")
    return sketches.estimate_term_counts(requests, sample, fraction, records.count())


def incident_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniformly sample five flagged records per driver and behaviour for manual review."""
    return sketches.review_sample(driving_records(spark, data_dir))
