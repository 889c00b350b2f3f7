"""Analyses by map grid cell: danger rates, speed outliers and inferred overspeed thresholds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    isnotnull,
    least,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)

from fleetgauge.functions.geo import MAP_CELL, has_valid_position, map_cell
from fleetgauge.functions.measures import (
    sum_columns,
    distinct_drivers,
    is_dangerous,
    is_moving,
    is_flag_set,
    row_count,
)
from fleetgauge.plans.histograms import (
    interpolated_percentile,
    ranked_groups,
    speed_histogram,
)
from fleetgauge.plans.skew import join_group_facts


def with_map_cell(records: DataFrame) -> DataFrame:
    """Filter to records with a valid position and add ``cell_lat`` and ``cell_lon``."""
    return records.filter(has_valid_position()).select("*", *map_cell())


def danger_cells(records: DataFrame) -> DataFrame:
    """Return the fraction of dangerous records in each cell and in its 3x3 neighbourhood."""
    count_columns = ["records", "drivers", "dangerous"]
    cell_counts = (
        with_map_cell(records)
        .groupBy(*MAP_CELL)
        .agg(
            row_count(), distinct_drivers(), count_if(is_dangerous()).alias("dangerous")
        )
    )
    lat_offset = col("north")
    lon_offset = col("east")
    is_centre = (lat_offset == 0) & (lon_offset == 0)
    return (
        cell_counts.withColumn("north", explode(lit([-1, 0, 1])))
        .withColumn("east", explode(lit([-1, 0, 1])))
        .withColumns(
            {
                "cell_lat": col("cell_lat") + lat_offset,
                "cell_lon": col("cell_lon") + lon_offset,
            }
        )
        .groupBy(*MAP_CELL)
        .agg(
            *(F.max(when(is_centre, col(name))).alias(name) for name in count_columns),
            F.max(when(is_centre, col("dangerous") / col("records"))).alias(
                "danger_rate"
            ),
            (F.sum("dangerous") / F.sum("records")).alias("area_rate"),
        )
        .filter(isnotnull("records"))
    )


def speed_outliers(
    records: DataFrame, factor: float = 1.5, min_readings: int = 30
) -> DataFrame:
    """Return records faster than ``factor`` times the median moving speed in their cell."""
    moving = with_map_cell(records.filter(is_moving()))
    medians = (
        ranked_groups(speed_histogram(moving, MAP_CELL), MAP_CELL)
        .agg(
            F.sum("readings").alias("readings"),
            interpolated_percentile(50).alias("median_speed"),
        )
        .filter(col("readings") >= min_readings)
    )
    return (
        join_group_facts(moving, medians, MAP_CELL, "readings", "id")
        .filter(col("speed") > factor * col("median_speed"))
        .withColumn("flagged", is_flag_set("overspeed"))
        .select("id", "driver_id", *MAP_CELL, "speed", "median_speed", "flagged")
    )


def overspeed_thresholds(records: DataFrame, min_per_class: int = 5) -> DataFrame:
    """Find the speed in each cell that best separates overspeed records from unflagged ones.

    A ``threshold`` misclassifies flagged records below it and unflagged records at or above it.
    Cells need at least ``min_per_class`` records of each class.
    """
    cell_window = Window.partitionBy(*MAP_CELL)
    slower_window = cell_window.orderBy("speed").rowsBetween(
        Window.unboundedPreceding, -1
    )
    flagged = col("flagged")
    unflagged = col("records") - col("flagged")
    errors = F.sum(unflagged).over(cell_window) + zeroifnull(
        F.sum(flagged - unflagged).over(slower_window)
    )
    return (
        with_map_cell(records.filter(is_moving()))
        .groupBy(*MAP_CELL, "speed")
        .agg(row_count(), count("overspeed").alias("flagged"))
        .withColumn("errors", errors)
        .groupBy(*MAP_CELL)
        .agg(
            *sum_columns(["records", "flagged"]),
            min_by("speed", struct("errors", "speed")).alias("threshold"),
            F.min("errors").alias("errors"),
        )
        .filter(least(flagged, unflagged) >= min_per_class)
    )
