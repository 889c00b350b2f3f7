"""Report significant changes in driver behaviour relative to historical records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    expr,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from fleetgauge.functions.measures import is_flag_set
from fleetgauge.schema import BEHAVIOURS, TRACK_KEYS
from fleetgauge.sources import exports
from fleetgauge.sources.daily_files import read_records
from fleetgauge.sources.versions import get_published_path, publishing

_REPORT_KEYS = [*TRACK_KEYS, "event_time"]


def report_behaviour_change(history: DataFrame, input_dir: str, path: str) -> DataFrame:
    """Compute `behaviour_change` for new daily files, publish it as CSV and read it back."""
    spark = history.sparkSession
    changes = behaviour_change(history, read_records(spark, input_dir))
    with publishing(spark, path) as version_dir:
        exports.write_csv(changes, version_dir)
    return exports.read_csv(spark, get_published_path(spark, path), changes.schema)


def behaviour_change(
    old_df: DataFrame, new_df: DataFrame, min_reports: int = 50, z_threshold: float = 3
) -> DataFrame:
    """Compare old and new rates per driver and behaviour with a two-proportion z-test.

    Records with the same track and timestamp count as one report, which is old if any of them is.
    Drivers need at least ``min_reports`` in each period. ``trend`` is ``steady`` unless the
    absolute z-score exceeds ``z_threshold``.
    """

    def tag_period(records: DataFrame, is_old: bool) -> DataFrame:
        return records.select(*_REPORT_KEYS, *BEHAVIOURS, lit(is_old).alias("is_old"))

    def count_by_period(behaviour: str) -> Column:
        return struct(
            lit(behaviour).alias("behaviour"),
            count_if(col(behaviour) & col("is_old")).alias("old"),
            count_if(col(behaviour) & ~col("is_old")).alias("new"),
        )

    pooled_rate = expr("(old + new) / (old_reports + new_reports)")
    std_err = sqrt(
        pooled_rate * (1 - pooled_rate) * expr("1 / old_reports + 1 / new_reports")
    )
    z_score = try_divide(col("new_rate") - col("old_rate"), std_err)
    trend = when(z_score > z_threshold, "worse").when(z_score < -z_threshold, "better")
    return (
        tag_period(old_df, True)
        .union(tag_period(new_df, False))
        .dropna(subset=_REPORT_KEYS)
        .groupBy(*_REPORT_KEYS)
        .agg(
            bool_or("is_old").alias("is_old"),
            *(bool_or(is_flag_set(name)).alias(name) for name in BEHAVIOURS),
        )
        .groupBy("driver_id")
        .agg(
            count_if("is_old").alias("old_reports"),
            count_if(~col("is_old")).alias("new_reports"),
            array(*map(count_by_period, BEHAVIOURS)).alias("shown"),
        )
        .filter(least("old_reports", "new_reports") >= max(min_reports, 1))
        .select("*", inline("shown"))
        .selectExpr(
            "*", "old / old_reports AS old_rate", "new / new_reports AS new_rate"
        )
        .select(
            "driver_id",
            "behaviour",
            "old_reports",
            "new_reports",
            "old_rate",
            "new_rate",
            z_score.alias("z_score"),
            trend.otherwise("steady").alias("trend"),
        )
    )
