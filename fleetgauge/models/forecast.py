"""Forecast each driver's daily average speed from their history.

The forecast is a robust weighted mean of previous days. Days with few readings and outlier days
are downweighted, and the fleet mean acts as a prior worth a fraction of one day.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hypot,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from fleetgauge.functions.clock import utc_day
from fleetgauge.functions.measures import has_plausible_speed
from fleetgauge.plans.workspace import store_and_measure

# A day with this many readings has half the weight of a full day.
HALF_WEIGHT_READINGS = 15

# Weight of the fleet mean prior, in full days.
FLEET_WEIGHT = 0.2

# Scale of the pseudo-Huber loss: days further than this from the estimate are downweighted.
OUTLIER_KMH = 15
REWEIGHTING_ITERATIONS = 3


def daily_speed_forecast(records: DataFrame) -> DataFrame:
    """Return forecast and actual speed on the latest ``file_day`` for drivers with history."""
    latest_day = lit(records.agg(F.max("file_day")).first()[0]).cast("date")
    is_history = col("day") < latest_day
    speed = col("speed")
    weight = col("weight")
    estimate = col("forecast_speed")
    daily_speeds, fleet_stats = store_and_measure(
        records.dropna(subset="driver_id")
        .filter(has_plausible_speed() & (utc_day() <= latest_day))
        .groupBy("driver_id", utc_day().alias("day"))
        .agg(avg(speed).alias("speed"), count("*").alias("weight"))
        .withColumn(
            "weight", when(is_history, weight / (weight + HALF_WEIGHT_READINGS))
        ),
        "days",
        speed=zeroifnull(try_divide(F.sum(weight * speed), F.sum(weight))),
    )
    driver_window = Window.partitionBy("driver_id")

    def weighted_mean(day_weight: Column, fleet_weight: Column) -> Column:
        total = (
            F.sum(day_weight * speed).over(driver_window)
            + fleet_weight * fleet_stats["speed"]
        )
        return total / (F.sum(day_weight).over(driver_window) + fleet_weight)

    def pseudo_huber_weight(value: Column) -> Column:
        return 1 / hypot(lit(1), (value - estimate) / OUTLIER_KMH)

    daily_speeds = daily_speeds.withColumn(
        "forecast_speed", weighted_mean(weight, lit(FLEET_WEIGHT))
    )
    reweighted = weighted_mean(
        weight * pseudo_huber_weight(speed),
        FLEET_WEIGHT * pseudo_huber_weight(lit(fleet_stats["speed"])),
    )
    for _ in range(REWEIGHTING_ITERATIONS):
        daily_speeds = daily_speeds.withColumn("forecast_speed", reweighted)
    return (
        daily_speeds.withColumn(
            "history_days", count_if(is_history).over(driver_window)
        )
        .filter(~is_history & (col("history_days") > 0))
        .select(
            "driver_id", "day", "history_days", speed.alias("actual_speed"), estimate
        )
    )
