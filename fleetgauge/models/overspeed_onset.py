"""Predict the probability that a driver who is not overspeeding will be at their next record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    isnotnull,
    lead,
    lit,
    log,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgauge.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    seconds_between,
    bucket_start,
)
from fleetgauge.functions.geo import has_valid_position, map_cell
from fleetgauge.functions.measures import has_plausible_speed, is_flag_set, row_count
from fleetgauge.models.logistic import fit_logistic_regression
from fleetgauge.operators.tracks import MAX_GAP_SECONDS, track_blocks
from fleetgauge.plans import timeline
from fleetgauge.plans.skew import join_group_facts
from fleetgauge.plans.workspace import store, store_and_measure
from fleetgauge.schema import TRACK_KEYS

RECENT_SECONDS = 10 * MINUTE

# Smooth each driver's or cell's onset rate with this many pseudo-examples at the fleet-wide rate.
PRIOR_EXAMPLES = 50

_CONTEXT_FEATURES = ("speed_100", "standing", "above_recent_100", "recent_overspeed")


def overspeed_onset(records: DataFrame, days_before_latest: int = 2) -> DataFrame:
    """Train on the examples before a cutoff and return ``label`` and ``probability`` for the rest.

    The cutoff is midnight ``days_before_latest`` days before the latest file day. Each prediction
    depends only on the training set, its own record and the track's recent preceding records.
    """
    latest_day = records.agg(unix_date(F.max("file_day"))).first()[0] or 0
    cutoff = bucket_start(DAY, lit(latest_day - days_before_latest).cast("bigint"))
    is_training = col("training")
    examples, train_stats = store_and_measure(
        _build_examples(records, cutoff),
        "examples",
        size=count_if(is_training),
        onsets=count_if(is_training & col("label")),
    )
    fleet_rate = (train_stats["onsets"] + 0.5) / (train_stats["size"] + 1)
    probability = lit(fleet_rate)
    if 0 < train_stats["onsets"] < train_stats["size"]:
        examples = _target_encode(examples, ["driver_id", "cell"], fleet_rate)
        features = [*_CONTEXT_FEATURES, "driver_id_log_odds", "cell_log_odds"]
        train_df = examples.filter(is_training).withColumn("weight", lit(1))
        probability = fit_logistic_regression(
            train_df, features, train_stats["size"]
        ).probability()
    return examples.filter(~is_training).select(
        "id", "label", probability.alias("probability")
    )


def _build_examples(records: DataFrame, cutoff: Column) -> DataFrame:
    """Build examples from non-overspeed records, labelled by the next one within the gap limit."""
    window = timeline.block_window(TRACK_KEYS)
    recent_window = window.rangeBetween(-RECENT_SECONDS * MICROS_PER_SECOND, 0)
    speed = when(has_plausible_speed(), col("speed") / 100)
    recent_avg_speed = avg(speed).over(recent_window)
    is_training = col("next_time") < cutoff
    return (
        track_blocks(records, back=RECENT_SECONDS, ahead=MAX_GAP_SECONDS)
        .withColumns(
            {
                "next_time": lead("event_time").over(window),
                "label": isnotnull(lead("overspeed").over(window)),
                "speed_100": coalesce(speed, recent_avg_speed, lit(0.0)),
                "standing": speed.eqNullSafe(0),
                "above_recent_100": zeroifnull(speed - recent_avg_speed),
                "recent_overspeed": avg(is_flag_set("overspeed").cast("int")).over(
                    recent_window
                ),
            }
        )
        .filter(timeline.in_own_block() & ~is_flag_set("overspeed"))
        .filter(seconds_between("event_time", "next_time") <= MAX_GAP_SECONDS)
        .filter(is_training | (col("event_time") >= cutoff))
        .withColumn("cell", xxhash64(when(has_valid_position(), struct(*map_cell()))))
        .select(
            "id",
            "driver_id",
            "cell",
            *_CONTEXT_FEATURES,
            "label",
            is_training.alias("training"),
        )
    )


def _target_encode(
    examples: DataFrame, keys: Sequence[str], fleet_rate: float
) -> DataFrame:
    """Replace each key with ``KEY_log_odds``, its smoothed leave-one-out training log odds."""
    is_training = col("training")
    is_onset = col("training") & col("label")
    onsets = col("onsets") - is_onset.cast("int") + PRIOR_EXAMPLES * fleet_rate
    total = col("seen") - is_training.cast("int") + PRIOR_EXAMPLES
    count_exprs = [
        count_if(is_training).alias("seen"),
        count_if(is_onset).alias("onsets"),
    ]
    encoded = examples
    for key in keys:
        key_stats = examples.groupBy(key).agg(row_count("size"), *count_exprs)
        encoded = (
            join_group_facts(encoded, key_stats, [key], "size", "id")
            .withColumn(f"{key}_log_odds", log(onsets / (total - onsets)))
            .drop(key, "size", "seen", "onsets")
        )
    return store(encoded, "examples")
