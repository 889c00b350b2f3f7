"""Shuffle partition sizing by row count, to keep per-task memory bounded.

Spark sizes tasks by compressed bytes, but telemetry grows tenfold once it is sorted or hashed.
The estimates here affect only partitioning, never the result.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, rand, row_number, when, xxhash64

from fleetgauge.plans.sieve import split_possible_duplicates

ROWS_PER_TASK = 500_000

# A task sorting this multiple of ROWS_PER_TASK still holds fewer rows than a full input split.
MAX_OVERFILL = 4

# Row count above which a key is hot, and the sampling fraction used to detect hot keys.
FLOOD_ROWS = 100_000
SAMPLE_SHARE = 0.001

# Track only this many of the hottest keys. Any other holds too small a fraction of rows to matter.
MAX_FLOODS = 10_000


class Measure(NamedTuple):
    """An aggregate expression and its row-level equivalent for a single-row group."""

    of_group: Column
    of_row: Column


def spread(rows: DataFrame, keys: Sequence[str], size: float | None) -> DataFrame:
    """Repartition ``rows`` by ``keys`` into bounded partitions for about ``size`` rows of work.

    If ``size`` is None, all of the session's shuffle partitions are used, without coalescing.
    """
    return rows.repartition(_task_count(rows.sparkSession, size), *keys)


def _task_count(spark: SparkSession, size: float | None) -> int:
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if size is not None:
        min_tasks = min(spark.sparkContext.defaultParallelism, num_tasks)
        num_tasks = max(min_tasks, math.ceil(size / ROWS_PER_TASK))
    return num_tasks


def aggregate_small_groups(
    rows: DataFrame, keys: Sequence[str], **measures: Measure
) -> DataFrame:
    """Compute ``groupBy(keys).agg(measures)`` for data whose keys are mostly unique.

    Map-side aggregation of such data holds a whole input split in memory, and so can a shuffle.
    Rows known to be unique therefore bypass both. The rest are repartitioned with `spread` and
    aggregated by sorting, which holds each row once where hash aggregation holds it twice. Only hot
    keys are aggregated map-side.
    """
    key_hash = xxhash64(*keys)
    row_count, hot_hashes = _count_rows_and_find_hot_keys(rows, key_hash)
    size = _unbuffered_size(rows.sparkSession, row_count)
    unskewed = rows.filter(~key_hash.isin(hot_hashes)) if hot_hashes else rows
    candidates, unique = split_possible_duplicates(
        unskewed, keys, _task_count(rows.sparkSession, size)
    )
    row_exprs = [measure.of_row.alias(name) for name, measure in measures.items()]
    aggregated = _aggregate_sorted(spread(candidates, keys, size), keys, measures)
    groups = unique.select(*keys, *row_exprs).union(aggregated)
    if not hot_hashes:
        return groups
    agg_exprs = [measure.of_group.alias(name) for name, measure in measures.items()]
    return groups.union(
        rows.filter(key_hash.isin(hot_hashes)).groupBy(*keys).agg(*agg_exprs)
    )


def _count_rows_and_find_hot_keys(
    rows: DataFrame, key_hash: Column
) -> tuple[int, list[int]]:
    """Return the row count and the ``key_hash`` values of hot keys, using a single scan."""
    # Unsampled rows are not hashed. They are counted together under a null key.
    sampled_hash = when(rand(seed=0) < SAMPLE_SHARE, key_hash)
    observation = Observation()
    hot_keys = (
        rows.select(sampled_hash.alias("hash"))
        .groupBy("hash")
        .count()
        .observe(observation, F.sum("count").alias("rows"))
        .filter(isnotnull("hash") & (col("count") > FLOOD_ROWS * SAMPLE_SHARE))
        .orderBy(desc("count"))
        .limit(MAX_FLOODS)
        .collect()
    )
    return observation.get["rows"] or 0, [row.hash for row in hot_keys]


def _unbuffered_size(spark: SparkSession, size: int) -> int:
    """Return the size to pass to `spread` for wide rows, capped if that avoids shuffle buffering.

    Spark streams shuffle output for partition counts up to the bypass merge threshold. Above it,
    Spark buffers a whole input split, so larger partitions are cheaper up to `MAX_OVERFILL`.
    """
    conf = spark.sparkContext.getConf()
    bypass_limit = (
        int(conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")) * ROWS_PER_TASK
    )
    return min(size, bypass_limit) if size <= MAX_OVERFILL * bypass_limit else size


def _aggregate_sorted(
    rows: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate by all ``keys`` using a sorted window. The hash only speeds up the sort."""
    window = Window.partitionBy("_hash", *keys).orderBy("_hash")
    frame = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    agg_exprs = [
        measure.of_group.over(frame).alias(name) for name, measure in measures.items()
    ]
    return (
        rows.withColumn("_hash", xxhash64(*keys))
        .select(*keys, *agg_exprs, row_number().over(window).alias("_copy"))
        .filter("_copy = 1")
        .drop("_copy")
    )
