"""Queries that fit models to the loaded records for comparison and prediction."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.models import (
    adjusted_speed,
    fatigue,
    forecast,
    overspeed_onset,
    peers,
    profiles,
    styles,
)
from fleetgauge.sources.tables import driving_records


def similar_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each driver's five nearest neighbours by behaviour, for benchmarking and coaching."""
    return peers.similar_drivers(driving_records(spark, data_dir))


def driver_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster drivers into four driving styles by their behaviour rates."""
    return styles.style_clusters(driving_records(spark, data_dir))


def unusual_driver_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each driver-day by its deviation from the fleet's typical behaviour profile."""
    return profiles.unusual_driver_days(driving_records(spark, data_dir))


def location_adjusted_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's average speed, controlling for location."""
    return adjusted_speed.location_adjusted_speed(driving_records(spark, data_dir))


def overspeed_onset_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier days and predict the probability of overspeed onset on the latest days."""
    return overspeed_onset.overspeed_onset(driving_records(spark, data_dir))


def fatigue_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how driving time, night driving and speed affect the odds of a fatigue warning."""
    return fatigue.fatigue_risk_factors(driving_records(spark, data_dir))


def daily_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's forecast and actual average speed for the latest day."""
    return forecast.daily_speed_forecast(driving_records(spark, data_dir))
