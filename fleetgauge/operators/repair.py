"""Impute missing drivers and invalid positions from a vehicle's neighbouring reports."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from fleetgauge.functions.clock import (
    MICROS_PER_SECOND,
    time_buckets_around,
    time_bucket,
)
from fleetgauge.functions.geo import has_valid_position
from fleetgauge.operators.tracks import MAX_GAP_SECONDS
from fleetgauge.plans import timeline
from fleetgauge.plans.sieve import apply_bloom_filter
from fleetgauge.plans.skew import join_group_facts

# Interpolation is unreliable between neighbours further apart than this in either coordinate.
MAX_DEGREES_APART = Decimal("0.1")

_INSTANT = ["plate", "event_time"]
_COORDINATES = {"lat": "latitude", "lon": "longitude"}
_EXACT = "decimal(36, 32)"

# A Bloom filter loaded to this multiple of its capacity still rejects most irrelevant reports.
_SIEVE_OVERFILL = 4


def repair_records(
    records: DataFrame, context_records: DataFrame | None = None
) -> DataFrame:
    """Add ``repaired_driver_id``, ``lat``, ``lon``, ``driver_filled`` and ``position_filled``.

    Values are imputed from the vehicle's previous and next reports that have a driver and a valid
    position. Both must be close to the record in time and to each other in space, and have the same
    driver, which must match the record's if it has one. Positions are interpolated over time.

    ``context_records`` are used as additional neighbours but are not returned. They must already
    have the columns added by `with_default_repair_columns`.
    """
    prepared = with_default_repair_columns(records)
    candidates = _offers(
        prepared
        if context_records is None
        else prepared.unionByName(_near(context_records, records))
    )
    incomplete = prepared.filter(needs_repair()).select(*records.columns)
    with_candidates = with_default_repair_columns(
        join_group_facts(incomplete, candidates, _INSTANT, "_needy", "id")
    )

    candidate = col("_offer")
    driver = coalesce("driver_id", candidate["driver_id"])
    can_fill = candidate.isNotNull() & (driver == candidate["driver_id"])
    repaired = with_candidates.select(
        *records.columns,
        driver.alias("repaired_driver_id"),
        *(
            coalesce(name, when(can_fill, candidate[name])).alias(name)
            for name in _COORDINATES
        ),
        (can_fill & isnull("driver_id")).alias("driver_filled"),
        (can_fill & isnull("lat")).alias("position_filled"),
    )
    return repaired.unionByName(prepared.filter(~needs_repair()))


def with_default_repair_columns(records: DataFrame) -> DataFrame:
    """Add the output columns of `repair_records` without imputing any values."""
    coordinates = [
        when(col("_located"), col(raw_col).try_cast("double")).alias(name)
        for name, raw_col in _COORDINATES.items()
    ]
    return records.withColumn("_located", has_valid_position()).select(
        *records.columns,
        col("driver_id").alias("repaired_driver_id"),
        *coordinates,
        lit(False).alias("driver_filled"),
        lit(False).alias("position_filled"),
    )


def needs_repair() -> Column:
    """Return whether a record is incomplete but has the plate and time needed to find neighbours.

    Requires the columns added by `with_default_repair_columns`.
    """
    return ~_is_complete() & isnotnull("plate") & isnotnull("event_time")


def _is_complete() -> Column:
    return isnotnull("driver_id") & isnotnull("lat")


def _near(context_records: DataFrame, records: DataFrame) -> DataFrame:
    """Prefilter ``context_records`` to those close enough in time to repair one of ``records``.

    The filter may return false positives, but has no false negatives.
    """
    # With this bucket size, the lookup window around a record overlaps two buckets.
    bucket_seconds = 2 * MAX_GAP_SECONDS
    buckets = time_buckets_around(bucket_seconds, MAX_GAP_SECONDS, MAX_GAP_SECONDS)
    lookup_keys = records.select("plate", explode(buckets).alias("_slot"))
    bucketed = context_records.withColumn("_slot", time_bucket(bucket_seconds))
    filtered = apply_bloom_filter(
        bucketed, lookup_keys, lookup_keys.columns, 2 * records.count(), _SIEVE_OVERFILL
    )
    return filtered.drop("_slot")


def _offers(records: DataFrame) -> DataFrame:
    """Compute a candidate driver and position per plate and timestamp with incomplete records."""
    keyed_records = records.dropna(subset=_INSTANT)
    is_complete = _is_complete()
    micros = col("micros")
    before = col("before")
    after = col("after")
    event_micros = unix_micros("event_time").alias("micros")
    report = struct("id", "driver_id", event_micros, *_COORDINATES.values())
    longest_gap = greatest(micros - before["micros"], after["micros"] - micros)
    can_fill = before["driver_id"] == after["driver_id"]
    can_fill &= longest_gap <= MAX_GAP_SECONDS * MICROS_PER_SECOND
    fraction = (micros - before["micros"]) / (after["micros"] - before["micros"])
    interpolated = []
    for name, raw_col in _COORDINATES.items():
        can_fill &= (
            F.abs(after[raw_col].cast(_EXACT) - before[raw_col].cast(_EXACT))
            <= MAX_DEGREES_APART
        )
        start = before[raw_col].cast("double")
        end = after[raw_col].cast("double")
        interpolated.append((start + fraction * (end - start)).alias(name))
    candidate = when(
        can_fill, struct(before["driver_id"].alias("driver_id"), *interpolated)
    )

    window = timeline.block_window(["plate"])
    blocks = time_buckets_around(
        timeline.BLOCK_SECONDS, MAX_GAP_SECONDS, MAX_GAP_SECONDS
    )
    return (
        keyed_records.groupBy(*_INSTANT)
        .agg(
            F.min(when(is_complete, report)).alias("source"),
            count_if(~is_complete).alias("_needy"),
        )
        .select("*", event_micros, explode(blocks).alias("block"))
        .withColumn("before", timeline.latest_before("source", window))
        .withColumn(
            "after", timeline.latest_before("source", window.orderBy(desc("micros")))
        )
        .filter(timeline.in_own_block() & (col("_needy") > 0))
        .select(*_INSTANT, "_needy", candidate.alias("_offer"))
    )
