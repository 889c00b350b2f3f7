"""Speed and behaviour measures shared by the batch, incremental and streaming summaries."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, countDistinct, isnotnull, try_divide

from fleetgauge.schema import BEHAVIOURS, DANGEROUS_BEHAVIOURS, DURATION_BEHAVIOURS

MAX_PLAUSIBLE_SPEED = 250

# Partial aggregates used to derive average speed. Unlike averages, they are additive.
SPEED_TOTALS = ("records", "speed_sum", "speed_readings")


def is_flag_set(flag: str) -> Column:
    """Return whether a flag is set. Any non-null value counts, even ``0`` or a space."""
    return isnotnull(flag)


def is_dangerous() -> Column:
    """Return whether a record is flagged for overspeeding or a harsh change of speed."""
    return isnotnull(coalesce(*DANGEROUS_BEHAVIOURS))


def has_plausible_speed(speed_col: str = "speed") -> Column:
    """Return whether a speed is in range. Devices send -1, 255 or 999 for a missing reading."""
    return col(speed_col).between(0, MAX_PLAUSIBLE_SPEED)


def is_moving() -> Column:
    """Return whether the speed is plausible and above zero."""
    return col("speed").between(1, MAX_PLAUSIBLE_SPEED)


def row_count(alias: str = "records") -> Column:
    """Count the rows in each group."""
    return F.count("*").alias(alias)


def distinct_drivers() -> Column:
    """Count the distinct non-null driver ids in each group."""
    return countDistinct("driver_id").alias("drivers")


def max_speed() -> Column:
    """Return the maximum speed in each group."""
    return F.max("speed").alias("max_speed")


def rounded_mean(total: Column | str, count: Column | str) -> Column:
    """Return the mean to one decimal, rounding half away from zero; null if the count is zero."""
    return F.round(try_divide(total, count), 1)


def average_speed() -> Column:
    """Return the rounded mean speed of each group's records, including zeros but not nulls."""
    return rounded_mean(F.sum("speed"), F.count("speed")).alias("avg_speed")


def speed_totals() -> list[Column]:
    """Return the aggregate expressions for `SPEED_TOTALS`."""
    totals = (F.count("*"), F.sum("speed"), F.count("speed"))
    return [total.alias(name) for total, name in zip(totals, SPEED_TOTALS)]


def average_speed_from_totals() -> Column:
    """Compute the rounded average speed from a row's `SPEED_TOTALS` columns."""
    return rounded_mean("speed_sum", "speed_readings").alias("avg_speed")


def behaviour_count(behaviour: str) -> Column:
    """Count the records (not episodes) flagged with a behaviour."""
    return F.count(behaviour).alias(f"{behaviour}_count")


def duration_total(behaviour: str) -> Column:
    """Sum a behaviour's reported durations in seconds; null if none were reported."""
    return F.sum(f"{behaviour}_secs").alias(f"{behaviour}_total_secs")


def behaviour_totals() -> list[Column]:
    """Return aggregates for each behaviour's count, followed by its duration if it has one."""
    totals = []
    for behaviour in BEHAVIOURS:
        totals.append(behaviour_count(behaviour))
        if behaviour in DURATION_BEHAVIOURS:
            totals.append(duration_total(behaviour))
    return totals


def summary_measures() -> list[Column]:
    """Return the aggregate expressions for the ten behaviour summary measures."""
    return [average_speed(), *behaviour_totals()]


def sum_columns(columns: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its original name."""
    return [F.sum(column).alias(column) for column in columns]
