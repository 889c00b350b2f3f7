"""Risk factors for fatigue warnings, estimated by logistic regression."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from fleetgauge.functions.clock import HOUR, seconds_between, utc_hour
from fleetgauge.functions.measures import has_plausible_speed, is_flag_set, row_count
from fleetgauge.models.logistic import fit_logistic_regression
from fleetgauge.operators.tracks import track_blocks
from fleetgauge.operators.trips import with_trip_start
from fleetgauge.plans.literals import literal_table
from fleetgauge.plans.workspace import store_and_measure

NIGHT_START_HOUR = 22
NIGHT_END_HOUR = 5


def fatigue_risk_factors(records: DataFrame) -> DataFrame:
    """Estimate fatigue warning odds ratios per trip hour, for night driving and per 100 km/h.

    The result is empty unless there are readings both with and without a warning.
    """
    features = {
        "trip_hours": seconds_between("trip_start", "event_time") / HOUR,
        "night": (utc_hour() >= NIGHT_START_HOUR) | (utc_hour() < NIGHT_END_HOUR),
        "speed_100": col("speed") / 100,
    }
    readings = with_trip_start(track_blocks(records), records).filter(
        has_plausible_speed()
    )
    # Features have low cardinality, so aggregating identical examples keeps each iteration cheap.
    examples, counts = store_and_measure(
        readings.withColumns(features)
        .groupBy(*features, is_flag_set("fatigue").alias("label"))
        .agg(row_count("weight")),
        "examples",
        examples=zeroifnull(F.sum("weight")),
        positives=zeroifnull(F.sum(when(col("label"), col("weight")))),
    )
    coefficients = {}
    if 0 < counts["positives"] < counts["examples"]:
        model = fit_logistic_regression(examples, list(features), counts["examples"])
        coefficients = {"intercept": model.intercept, **model.coefficients}
    return literal_table(
        records.sparkSession,
        [
            {"factor": name, "odds_ratio": math.exp(coefficients[name]), **counts}
            for name in coefficients
        ],
        "factor: string, odds_ratio: double, examples: bigint, positives: bigint",
    )
