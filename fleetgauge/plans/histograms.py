"""Exact speed percentiles from histograms.

Plausible speeds take only 251 values, so a group of any size is reduced to at most 251 rows before
the shuffle, and histograms from different periods can be merged by summing their counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when


def speed_histogram(readings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the ``readings`` per group and ``speed``."""
    return readings.groupBy(*keys, "speed").agg(count("*").alias("readings"))


def ranked_groups(histogram: DataFrame, keys: Sequence[str]) -> GroupedData:
    """Add cumulative and total counts, then group by ``keys`` for this module's percentiles."""
    group_window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "_at_or_below": F.sum("readings").over(group_window.orderBy("speed")),
            "_all": F.sum("readings").over(group_window),
        }
    ).groupBy(*keys)


def nearest_rank_percentile(percent: int) -> Column:
    """Aggregate to the lowest speed with at least ``percent`` % of the readings at or below it."""
    return _lowest_speed_where(100 * col("_at_or_below") >= percent * col("_all"))


def interpolated_percentile(percent: int) -> Column:
    """Aggregate to the given speed percentile, interpolating linearly between adjacent ranks."""
    # Ranks are scaled by 100 so the two adjacent readings are selected with integer arithmetic.
    scaled_rank = percent * (col("_all") - 1)
    scaled_cumulative_count = 100 * col("_at_or_below")
    lower = _lowest_speed_where(scaled_cumulative_count > scaled_rank)
    upper = _lowest_speed_where(scaled_cumulative_count > scaled_rank + 99)
    return lower + (upper - lower) * (F.max(scaled_rank) % 100) / 100


def _lowest_speed_where(condition: Column) -> Column:
    return F.min(when(condition, col("speed")))
