"""Speed monitoring: daily averages, time series, trends and percentiles per driver.

Windows and collected lists operate on daily aggregates rather than raw records, so their size is
bounded by the number of days.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    unix_date,
)

from fleetgauge.functions import measures
from fleetgauge.functions.clock import utc_day
from fleetgauge.plans.histograms import (
    interpolated_percentile,
    ranked_groups,
    speed_histogram,
)
from fleetgauge.plans.ordering import with_position
from fleetgauge.plans.workspace import store, store_and_count
from fleetgauge.sources.exports import to_json

DRIVER_DAY_KEYS = ("driver_id", "day")


def daily_speed_totals(records: DataFrame) -> DataFrame:
    """Return additive speed totals per driver and UTC day."""
    return records.groupBy("driver_id", utc_day().alias("day")).agg(
        *measures.speed_totals()
    )


def daily_speed(records: DataFrame, ordered: bool = False) -> DataFrame:
    """Return average speed per driver and UTC day. Undated records are grouped under a null day."""
    daily = daily_speed_totals(records).select(
        *DRIVER_DAY_KEYS, measures.average_speed_from_totals()
    )
    return daily.orderBy(*DRIVER_DAY_KEYS) if ordered else daily


def numbered_daily_speed(records: DataFrame) -> DataFrame:
    """Return `daily_speed` with a global ``row_num``, ordered by driver then day, nulls first."""
    daily, num_rows = store_and_count(daily_speed(records), "daily")
    ranked = with_position(daily, DRIVER_DAY_KEYS, num_rows)
    return ranked.select(col("position").alias("row_num"), *daily.columns)


def speed_series(records: DataFrame) -> DataFrame:
    """Return aligned ``days`` and ``avg_speeds`` arrays per driver, oldest day first."""
    # Collect pairs: collect_list drops nulls, so separate lists would misalign at a null average.
    points = sort_array(collect_list(struct("day", "avg_speed")))
    return (
        daily_speed(records.dropna(subset="event_time"))
        .groupBy("driver_id")
        .agg(
            points["day"].cast("array<string>").alias("days"),
            points["avg_speed"].alias("avg_speeds"),
        )
    )


def series_json(series: DataFrame) -> DataFrame:
    """Serialize the `speed_series` arrays to JSON for charts, with speeds to one decimal place."""
    return series.select(
        "driver_id",
        size("days").cast("bigint").alias("points"),
        to_json("days").alias("days_json"),
        to_json(col("avg_speeds").cast("array<decimal(11, 1)>")).alias(
            "avg_speeds_json"
        ),
    )


def speed_trend(records: DataFrame) -> DataFrame:
    """Return each driver's daily average speed with previous-day, 7-day and fleet averages."""

    def mean_over(window: WindowSpec) -> Column:
        total = F.sum("speed_sum").over(window)
        readings = F.sum("speed_readings").over(window)
        return measures.rounded_mean(total, readings)

    daily = store(daily_speed_totals(records.dropna(subset="event_time")), "daily")
    # One row per calendar day regardless of fleet size, so it is safe to broadcast.
    fleet_averages = daily.groupBy("day").agg(
        measures.rounded_mean(F.sum("speed_sum"), F.sum("speed_readings")).alias(
            "fleet_avg_speed"
        )
    )
    driver_window = Window.partitionBy("driver_id").orderBy(unix_date("day"))
    return daily.join(broadcast(fleet_averages), "day").select(
        *DRIVER_DAY_KEYS,
        measures.average_speed_from_totals(),
        mean_over(driver_window.rangeBetween(-1, -1)).alias("previous_day_avg_speed"),
        mean_over(driver_window.rangeBetween(-6, 0)).alias("week_avg_speed"),
        "fleet_avg_speed",
    )


def speed_percentiles(records: DataFrame) -> DataFrame:
    """Return the exact p50, p85, p95 and maximum of each driver's plausible speeds."""
    histogram = speed_histogram(
        records.filter(measures.has_plausible_speed()), ["driver_id"]
    )
    return ranked_groups(histogram, ["driver_id"]).agg(
        F.sum("readings").alias("readings"),
        *(
            interpolated_percentile(percent).alias(f"p{percent}")
            for percent in (50, 85, 95)
        ),
        measures.max_speed(),
    )
