"""Per-driver behaviour summary, with its breakdowns and derived rankings.

Every summary uses partial aggregation, so a driver who accounts for most of the records does not
cause skew.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    grouping_id,
    isnotnull,
    lit,
    lower,
    row_number,
    trim,
    try_divide,
    when,
)

from fleetgauge.functions import measures
from fleetgauge.functions.clock import utc_day
from fleetgauge.functions.search import matches
from fleetgauge.plans.ordering import with_running_total
from fleetgauge.plans.skew import join_group_facts
from fleetgauge.plans.workspace import store_and_count
from fleetgauge.schema import BEHAVIOURS, DURATION_BEHAVIOURS, SUMMARY_LABELS

BEHAVIOUR_TOTALS = tuple(
    name for name in SUMMARY_LABELS if name not in ("driver_id", "avg_speed")
)
SUMMARY_TOTALS = (*measures.SPEED_TOTALS, *BEHAVIOUR_TOTALS)

# Minimum sample size for a driver's rates to be meaningful.
MIN_DRIVER_RECORDS = 50


def driver_summary(records: DataFrame) -> DataFrame:
    """Return the average speed, seven behaviour counts and two duration totals per driver."""
    return records.groupBy("driver_id").agg(*measures.summary_measures())


def average_speed(records: DataFrame) -> DataFrame:
    """Return the mean speed of each driver's records, rounded to one decimal."""
    return records.groupBy("driver_id").agg(measures.average_speed())


def behaviour_counts(records: DataFrame) -> DataFrame:
    """Count the records flagged with each behaviour, per driver."""
    return records.groupBy("driver_id").agg(*map(measures.behaviour_count, BEHAVIOURS))


def duration_totals(records: DataFrame) -> DataFrame:
    """Sum the reported neutral-slide and overspeed seconds per driver."""
    return records.groupBy("driver_id").agg(
        *map(measures.duration_total, DURATION_BEHAVIOURS)
    )


def with_labels(summary: DataFrame) -> DataFrame:
    """Rename the summary columns to their report headings."""
    return summary.withColumnsRenamed(SUMMARY_LABELS)


def summary_totals(records: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `SUMMARY_TOTALS` by ``keys``. The totals are additive, so results can be merged."""
    return records.groupBy(*keys).agg(
        *measures.speed_totals(), *measures.behaviour_totals()
    )


def finalize_summary(totals: DataFrame) -> DataFrame:
    """Convert `summary_totals` to ``records`` and the ten measures. Only this step rounds."""
    keys = [column for column in totals.columns if column not in SUMMARY_TOTALS]
    return totals.select(
        *keys, "records", measures.average_speed_from_totals(), *BEHAVIOUR_TOTALS
    )


def driver_day_totals(records: DataFrame) -> DataFrame:
    """Return the summary at four ``level``s: driver and day, driver, day, and the whole fleet."""
    levels = array(*map(lit, ["driver_day", "driver", "day", "fleet"]))
    # Pre-aggregate by driver and day, because the cube expands each input row into four.
    totals = (
        summary_totals(records.withColumn("day", utc_day()), "driver_id", "day")
        .cube("driver_id", "day")
        .agg(
            levels[grouping_id().cast("int")].alias("level"),
            *measures.sum_columns(SUMMARY_TOTALS),
        )
    )
    return finalize_summary(totals.select("level", "driver_id", "day", *SUMMARY_TOTALS))


def searched_summary(records: DataFrame, term: str) -> DataFrame:
    """Summarise each driver's matching records, with their overall count and average speed."""
    totals = summary_totals(
        records.withColumn("found", matches(term)), "driver_id", "found"
    )
    overall_speed = measures.rounded_mean(F.sum("speed_sum"), F.sum("speed_readings"))
    return (
        totals.groupBy("driver_id")
        .agg(
            *(
                F.sum(when(col("found"), col(name))).alias(name)
                for name in SUMMARY_TOTALS
            ),
            F.sum("records").alias("all_records"),
            overall_speed.alias("all_avg_speed"),
        )
        .filter(isnotnull("records"))
        .select(
            "driver_id",
            "records",
            measures.average_speed_from_totals(),
            *BEHAVIOUR_TOTALS,
            "all_records",
            "all_avg_speed",
        )
    )


def site_summary(records: DataFrame) -> DataFrame:
    """Return the summary per named site, ignoring case and leading or trailing spaces."""
    trimmed_name = trim("site_name")
    site_records = records.filter(trimmed_name != "").withColumn(
        "site", lower(trimmed_name)
    )
    return (
        summary_totals(site_records, "site", "driver_id")
        .groupBy("site")
        .agg(count("driver_id").alias("drivers"), *measures.sum_columns(SUMMARY_TOTALS))
        .select(
            "site",
            "records",
            "drivers",
            measures.average_speed_from_totals(),
            *BEHAVIOUR_TOTALS,
        )
    )


def risk_ranking(
    records: DataFrame, min_records: int = MIN_DRIVER_RECORDS
) -> DataFrame:
    """Rank drivers by incident rate (flags per record). Equal rates share a rank.

    ``safer_share`` is the fraction of ranked drivers with a lower rate.
    """
    drivers, driver_count = store_and_count(
        records.dropna(subset="driver_id")
        .groupBy("driver_id")
        .agg(measures.row_count(), sum(map(count, BEHAVIOURS)).alias("incidents"))
        .filter(col("records") >= min_records)
        .withColumn("per_1000", 1000 * col("incidents") / col("records")),
        "drivers",
    )
    rates = drivers.groupBy("per_1000").agg(measures.row_count("tied"))
    rates = with_running_total(rates, ["per_1000"], rates.count(), "tied")
    cumulative_count = col("running_total")
    return join_group_facts(drivers, rates, ["per_1000"], "tied", "driver_id").select(
        *drivers.columns,
        (driver_count - cumulative_count + 1).alias("risk_rank"),
        try_divide(cumulative_count - col("tied"), lit(driver_count)).alias(
            "safer_share"
        ),
    )


def daily_top_speeders(records: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` drivers by reported overspeed seconds for each day."""
    rank_window = Window.partitionBy("day").orderBy(
        desc("overspeed_total_secs"), "driver_id"
    )
    # Spark applies the top-N limit within each task, before shuffling the rows by day.
    return (
        records.dropna(subset=["driver_id", "event_time"])
        .groupBy("driver_id", utc_day().alias("day"))
        .agg(
            measures.duration_total("overspeed"),
            measures.behaviour_count("overspeed"),
            measures.max_speed(),
        )
        .filter(col("overspeed_total_secs") > 0)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "day",
            "place",
            "driver_id",
            "overspeed_total_secs",
            "overspeed_count",
            "max_speed",
        )
    )
