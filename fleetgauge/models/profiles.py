"""Behaviour profiles: each driver's behaviour rates, standardised across the fleet."""

from collections.abc import Sequence
from itertools import combinations_with_replacement
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, lit

from fleetgauge.functions.clock import utc_day
from fleetgauge.functions.measures import row_count
from fleetgauge.operators.summary import MIN_DRIVER_RECORDS
from fleetgauge.plans.workspace import store_and_measure
from fleetgauge.schema import BEHAVIOURS


class Profiles(NamedTuple):
    """``size`` profile rows, each with group keys, ``records`` and one z-score per behaviour."""

    rows: DataFrame
    size: int


def build_profiles(
    records: DataFrame, keys: Sequence[str], min_records: int
) -> Profiles:
    """Build profiles for groups with at least ``min_records``. Zero-variance rates become 0."""
    rates = (
        records.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            row_count(),
            *((count(name) / count("*")).alias(name) for name in BEHAVIOURS),
        )
        .filter(col("records") >= min_records)
    )
    means = {f"{name}_mean": avg(name) for name in BEHAVIOURS}
    stddevs = {
        f"{name}_spread": expr(
            f"if(min({name}) < max({name}), stddev_pop({name}), NULL)"
        )
        for name in BEHAVIOURS
    }
    rates, stats = store_and_measure(
        rates, "shares", size=count("*"), **means, **stddevs
    )

    def standardise(name: str) -> Column:
        mean = stats[f"{name}_mean"]
        stddev = stats[f"{name}_spread"]
        return (col(name) - mean) / stddev if stddev else lit(0.0)

    rows = rates.withColumns({name: standardise(name) for name in BEHAVIOURS})
    return Profiles(rows, stats["size"])


def driver_profiles(records: DataFrame) -> Profiles:
    """Build a profile for every driver with at least ``MIN_DRIVER_RECORDS`` records."""
    return build_profiles(records, ["driver_id"], MIN_DRIVER_RECORDS)


def weighted_sum(weights: Sequence[float]) -> Column:
    """Return the dot product of a row's profile with ``weights``."""
    return expr(
        " + ".join(f"{name} * {float(w)!r}d" for name, w in zip(BEHAVIOURS, weights))
    )


def squared_distance(centroid: Sequence[float]) -> Column:
    """Return the squared Euclidean distance from a row's profile to ``centroid``."""
    diffs = [
        f"({name} - {float(value)!r}d)" for name, value in zip(BEHAVIOURS, centroid)
    ]
    return expr(" + ".join(f"{diff} * {diff}" for diff in diffs))


def unusual_driver_days(
    records: DataFrame,
    min_records: int = 20,
    threshold: float = 25,
    ridge: float = 0.01,
) -> DataFrame:
    """Score each driver-day by the squared Mahalanobis distance of its profile from the mean.

    A day is ``unusual`` if its score exceeds ``threshold``. ``ridge`` is added to the variances to
    keep the score finite when behaviours are perfectly correlated.
    """
    profiles = build_profiles(
        records.withColumn("day", utc_day()), ["driver_id", "day"], min_records
    ).rows
    pairs = combinations_with_replacement(BEHAVIOURS, 2)
    covariances = profiles.selectExpr(
        *(f"coalesce(avg({a} * {b}), 0)" for a, b in pairs)
    ).first()
    cov_upper = np.zeros((len(BEHAVIOURS), len(BEHAVIOURS)))
    cov_upper[np.triu_indices_from(cov_upper)] = covariances
    eigenvalues, eigenvectors = np.linalg.eigh(cov_upper, UPLO="U")
    whitening = (eigenvectors / np.sqrt(eigenvalues + ridge)).T
    score = sum(weighted_sum(axis) ** 2 for axis in whitening)
    scored = profiles.select("driver_id", "day", "records", score.alias("score"))
    return scored.withColumn("unusual", col("score") > threshold)
