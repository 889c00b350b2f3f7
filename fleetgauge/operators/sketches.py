"""Compact histograms, sketches and samples that can be stored and queried instead of records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    least,
    lit,
    row_number,
    struct,
    when,
)

from fleetgauge.functions.chance import hash_uniform
from fleetgauge.functions.clock import utc_day
from fleetgauge.functions.measures import has_plausible_speed, row_count
from fleetgauge.operators.behaviour import explode_behaviours
from fleetgauge.operators.request_log import count_term_matches
from fleetgauge.plans.histograms import (
    nearest_rank_percentile,
    ranked_groups,
    speed_histogram,
)

# 2^15 HyperLogLog buckets give a standard error of 0.6% at 32 kB per sketch.
_SKETCH_LG_K = 15

_SKETCH_COLUMNS = {"drivers": "driver_id", "plates": "plate"}


def daily_speed_histograms(records: DataFrame) -> DataFrame:
    """Build daily speed histograms (at most 251 rows each), mergeable for multi-day percentiles."""
    readings = records.dropna(subset="event_time").filter(has_plausible_speed())
    return speed_histogram(readings.withColumn("day", utc_day()), ["day"])


def speed_quantiles(
    histograms: DataFrame, percentiles: Sequence[int] = (50, 85, 95, 99)
) -> DataFrame:
    """Compute percentiles from `daily_speed_histograms`, per day and overall (period ``all``)."""
    period = explode(array(col("day").cast("string"), lit("all")))
    merged = (
        histograms.withColumn("period", period)
        .groupBy("period", "speed")
        .agg(F.sum("readings").alias("readings"))
    )
    quantiles = [
        struct(
            lit(percent).alias("percent"),
            nearest_rank_percentile(percent).alias("speed"),
        )
        for percent in percentiles
    ]
    return (
        ranked_groups(merged, ["period"])
        .agg(F.sum("readings").alias("readings"), array(*quantiles).alias("quantiles"))
        .select("period", "readings", inline("quantiles"))
        .select("period", "percent", "readings", "speed")
    )


def daily_activity_sketches(records: DataFrame) -> DataFrame:
    """Return each day's record count and mergeable HyperLogLog sketches of drivers and plates."""
    # The sketch ignores empty strings, so prefix every value. Nulls stay null.
    sketches = [
        hll_sketch_agg(concat(lit(":"), column), _SKETCH_LG_K).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    ]
    dated_records = records.dropna(subset="event_time")
    return dated_records.groupBy(utc_day().alias("day")).agg(row_count(), *sketches)


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week distinct drivers and plates from daily activity sketches."""

    def get_current_day_value(value: Column) -> Column:
        return F.max(when(col("age") == 0, value))

    def estimate_weekly_count(sketch_col: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_col)).alias(
            f"week_{sketch_col}"
        )

    return (
        sketches.withColumn("age", explode(lit(list(range(7)))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            get_current_day_value(col("records")).alias("records"),
            *(
                get_current_day_value(hll_sketch_estimate(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
            *map(estimate_weekly_count, _SKETCH_COLUMNS),
        )
        .filter(isnotnull("records"))
    )


def uniform_sample(records: DataFrame, fraction: float) -> DataFrame:
    """Sample each record with probability ``fraction``, deterministically by hashing its id."""
    return records.filter(hash_uniform("id") <= fraction)


def estimate_term_counts(
    requests: DataFrame, sample: DataFrame, fraction: float, total: int
) -> DataFrame:
    """Estimate how many of ``total`` records match each logged term, using a `uniform_sample`."""
    total_count = lit(total).cast("bigint")
    estimate = least(
        F.round(col("records_filtered") / fraction).cast("bigint"), total_count
    )
    return count_term_matches(requests, sample).select(
        "term",
        total_count.alias("records_total"),
        when(col("term") == "", total_count)
        .otherwise(estimate)
        .alias("estimated_matches"),
    )


def review_sample(records: DataFrame, size: int = 5, seed: int = 0) -> DataFrame:
    """Return a reproducible uniform sample of ``size`` flagged records per driver and behaviour."""
    stratum_keys = ["driver_id", "behaviour"]
    flagged = explode_behaviours(records.dropna(subset="driver_id")).select(
        *stratum_keys, "id"
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy(
        hash_uniform(lit(seed), "behaviour", "id"), "id"
    )
    # Spark applies the limit in every task, so a large stratum is reduced before the shuffle.
    sampled = flagged.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= size
    )
    populations = flagged.groupBy(*stratum_keys).agg(row_count("population"))
    row_num = row_number().over(Window.partitionBy(*stratum_keys).orderBy("id"))
    return sampled.select(*stratum_keys, row_num.alias("slot"), "id").join(
        populations, stratum_keys
    )
