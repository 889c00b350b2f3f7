"""Global row numbers and running totals without a single-partition sort.

Sampled boundaries range-partition the rows into buckets. Bucket counts give each bucket's starting
offset, which is added to a per-bucket window result. Boundaries and offsets are literals in the
plan, at most `MAX_BUCKETS` of each, so a retried task assigns every row the same position and no
checkpoint is needed. The sample affects only bucket balance, never the result.

``keys`` must uniquely identify a row, so that no frequent value can skew a bucket.
"""

import operator
from bisect import bisect_left
from collections.abc import Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    from_json,
    lit,
    row_number,
    struct,
    substring,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from fleetgauge.functions.chance import hash_uniform
from fleetgauge.plans.evaluation import evaluate_once
from fleetgauge.plans.literals import array_literal

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 2**7
MAX_BUCKETS = 2**16
SAMPLES_PER_BUCKET = 8

# Sampled string keys are truncated to keep their total length within this limit.
SAMPLE_CHARACTERS = 2**26


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    ranges: Sequence[tuple[int, int]] = (),
    sample_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``position``, the 1-based global row number, ascending by ``keys`` with nulls first.

    ``size`` is the row count. If ``ranges`` is given, only positions in those inclusive ranges are
    returned, and only the buckets containing them are shuffled. ``sample_by`` names columns that
    let sampling be pushed down to the scan, for rows that are expensive to compute.
    """
    buckets = Buckets.for_rows(df, keys, size, sample_by)
    bucketed = buckets.assign(df)
    offsets = buckets.starts(bucketed, count("*"))
    bucket_ranges = [
        tuple(bisect_left(offsets, pos) - 1 for pos in bounds) for bounds in ranges
    ]
    position = array_literal(offsets, "bigint")[buckets.number] + row_number().over(
        buckets.window
    )
    bucketed = buckets.only(bucketed, bucket_ranges) if bucket_ranges else bucketed
    numbered = bucketed.select(*df.columns, position.alias("position"))
    range_filters = [col("position").between(*bounds) for bounds in ranges]
    return numbered.filter(reduce(operator.or_, range_filters)) if ranges else numbered


def sort_with_position(
    df: DataFrame,
    keys: Sequence[str],
    size: int,
    partitions: int,
    descending: bool = False,
) -> DataFrame:
    """Like `with_position`, but also sort into ``partitions`` range partitions in the same shuffle.

    With ``descending``, rows are sorted and numbered in descending key order.
    """
    buckets = Buckets.for_rows(df, keys, size)
    bucketed = buckets.assign(df)
    if descending:
        bucketed = bucketed.withColumn("_bucket", buckets.count - 1 - buckets.number)
    partition_id = (buckets.number.cast("bigint") * partitions / buckets.count).cast(
        "int"
    )
    bucketed = bucketed.withColumn("_bucket", partition_id)
    sizes = dict(bucketed.groupBy(buckets.number).count().collect())
    offsets = list(accumulate((sizes.get(n, 0) for n in range(partitions)), initial=0))
    window = Window.partitionBy(buckets.number).orderBy(
        *map(desc if descending else asc, keys)
    )
    position = array_literal(offsets, "bigint")[buckets.number] + row_number().over(
        window
    )
    repartitioned = bucketed.repartitionById(partitions, buckets.number)
    return repartitioned.select(*df.columns, position.alias("position"))


def with_running_total(
    df: DataFrame, keys: Sequence[str], size: int, weight: str
) -> DataFrame:
    """Add ``running_total``, the cumulative sum of ``weight`` in ascending ``keys`` order."""
    buckets = Buckets.for_rows(df, keys, size)
    bucketed = buckets.assign(df)
    offset = array_literal(buckets.starts(bucketed, F.sum(weight)), "bigint")[
        buckets.number
    ]
    total = offset + F.sum(weight).over(buckets.window)
    return bucketed.select(*df.columns, total.alias("running_total"))


class Buckets:
    """A range partitioning of ``df`` by ``keys`` into ``count`` buckets of roughly equal weight.

    ``count`` is ``min_buckets`` rounded up to a power of two, capped at `MAX_BUCKETS`. ``share`` is
    each row's fraction of the total weight. Boundaries are deterministic for a given input.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        min_buckets: int,
        share: Column,
        sample_by: Sequence[str] = (),
    ):
        self._halvings = (min(max(min_buckets, 1), MAX_BUCKETS) - 1).bit_length()
        self.count = 2**self._halvings
        self._key_type = df.select(*keys).schema
        self.number = col("_bucket")
        self.window = Window.partitionBy(self.number).orderBy(*keys)

        sample_size = self.count * SAMPLES_PER_BUCKET
        string_keys = [
            key.name for key in self._key_type if isinstance(key.dataType, StringType)
        ]
        max_length = SAMPLE_CHARACTERS // (2 * sample_size * max(len(string_keys), 1))
        sampled = (
            df.filter(hash_uniform(*sample_by or keys) < share * sample_size)
            .withColumns({name: substring(name, 1, max_length) for name in string_keys})
            .orderBy(*keys)
            .limit(2 * sample_size)
        )
        self._sample = [
            key for (key,) in sampled.select(to_json(struct(*keys))).collect()
        ]

    @classmethod
    def for_rows(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        size: int,
        sample_by: Sequence[str] = (),
    ) -> "Buckets":
        """Create evenly sized buckets for ``size`` rows, each small enough for one task."""
        min_buckets = max(size // ROWS_PER_BUCKET, MIN_BUCKETS)
        return cls(df, keys, min_buckets, lit(1 / max(size, 1)), sample_by)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the bucket `number` column using a binary search with one projection per step."""
        df = df.withColumns({"_bucket": lit(0), "_key": struct(*self._key_type.names)})
        for width in (self.count >> step for step in range(self._halvings)):
            midpoint = self._fences(range(width // 2, self.count, width))[self.number]
            upper_half = when(col("_key") > midpoint, 1).otherwise(0)
            df = df.withColumn("_bucket", 2 * self.number + upper_half)
        return df.drop("_key")

    def starts(self, bucketed: DataFrame, weight: Column) -> list[int]:
        """Return the cumulative weight before each bucket, followed by the grand total."""
        weights = dict(bucketed.groupBy(self.number).agg(weight).collect())
        return list(
            accumulate((weights.get(n, 0) for n in range(self.count)), initial=0)
        )

    def only(self, bucketed: DataFrame, ranges: Sequence[tuple[int, int]]) -> DataFrame:
        """Filter to the given bucket ranges, adding key bounds so scans can skip row groups."""
        name = self._key_type.names[0]
        df, leading_key = bucketed, col(name)
        start = min(bounds[0] for bounds in ranges)
        stop = max(bounds[1] for bounds in ranges) + 1
        if 0 < start < self.count:
            lower_bound = self._fences([start])[0][name]
            df = df.filter(lower_bound.isNull() | (leading_key >= lower_bound))
        if stop < self.count:
            upper_bound = self._fences([stop])[0][name]
            df = df.filter(leading_key.isNull() | (leading_key <= upper_bound))
        df = df.withColumn("_bucket", evaluate_once(self.number))
        return df.filter(
            reduce(operator.or_, (self.number.between(*bounds) for bounds in ranges))
        )

    def _fences(self, buckets: Sequence[int]) -> Column:
        """Return an array of the exclusive lower bounds of the given buckets."""
        sample = self._sample or ["{}"]
        keys = ",".join(
            sample[len(sample) * bucket // self.count] for bucket in buckets
        )
        return from_json(lit(f"[{keys}]"), ArrayType(self._key_type))
