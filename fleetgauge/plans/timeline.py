"""Window operations over a timeline, such as one vehicle's reports, without a single-task sort.

A timeline is partitioned into blocks of `BLOCK_SECONDS`, and windows run within each block. Two
techniques make the result equal to that of one window over the whole timeline:

* Rows near a block boundary are replicated into the adjacent block as context for a bounded
  lookback or lookahead (`split_into_blocks`).
* Unbounded dependencies are resolved using only the first and last rows of each block, of which a
  timeline has just eight per day (`boundary_partition_key`, `RunSplitter`).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_micros,
    when,
)

from fleetgauge.functions.clock import (
    HOUR,
    seconds_between,
    time_buckets_around,
    time_bucket,
)
from fleetgauge.plans.sizing import spread

BLOCK_SECONDS = 6 * HOUR

# A block spans 21,600 seconds, so one with more records than this is skewed by duplicates.
FLOODED_BLOCK_ROWS = 100_000
FLOOD_CHECK_SHARE = 0.001

# Set this to true or false to declare whether blocks are skewed and skip the sampling check.
# That also skips the size estimate, so the shuffle uses ``spark.sql.shuffle.partitions`` tasks.
EXPECT_FLOODS = "spark.fleetgauge.expectFloods"


def split_into_blocks(
    records: DataFrame, keys: Sequence[str], back: int = 0, ahead: int = 0
) -> DataFrame:
    """Partition each timeline of ``keys`` into blocks, keeping the lowest id per timestamp.

    Drops records with a null key or ``event_time``, adds ``block`` and ``micros``, and replicates
    rows to allow a lookback of ``back`` seconds and a lookahead of ``ahead`` seconds. This takes
    one shuffle and one sort, which every `block_window` reuses. The partition count scales with the
    input. A separate deduplication shuffle runs only if a block is skewed.
    """
    valid_df = records.filter(
        " AND ".join(f"{name} IS NOT NULL" for name in (*keys, "event_time"))
    )
    size, is_skewed = _estimate_size_and_skew(valid_df, keys)
    if is_skewed:
        # Spark applies this window group limit map-side, dropping duplicates before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy("event_time", *keys).orderBy("id")
        )
        valid_df = (
            valid_df.withColumn("_copy", row_number).filter("_copy = 1").drop("_copy")
        )
    block = (
        explode(time_buckets_around(BLOCK_SECONDS, ahead, back))
        if back or ahead
        else block_of()
    )
    is_duplicate = lag("micros").over(
        block_window(keys).orderBy("micros", "id")
    ) == col("micros")
    blocks = valid_df.select(
        "*", block.alias("block"), unix_micros("event_time").alias("micros")
    )
    return (
        spread(blocks, [*keys, "block"], size)
        .withColumn("_is_copy", is_duplicate)
        .filter("_is_copy IS NOT TRUE")
        .drop("_is_copy")
    )


def _estimate_size_and_skew(
    df: DataFrame, keys: Sequence[str]
) -> tuple[float | None, bool]:
    """Return the estimated row count, if known, and whether any block is skewed.

    Uses `EXPECT_FLOODS` if set, otherwise a sample. This affects only the plan, never the result.
    """
    if expect_skew := df.sparkSession.conf.get(EXPECT_FLOODS, None):
        return None, expect_skew.lower() != "false"
    sample = df.select(*keys, "event_time").sample(FLOOD_CHECK_SHARE, seed=0)
    sizes = sample.groupBy(*keys, block_of()).count()
    sample_size, max_size = sizes.agg(F.sum("count"), F.max("count")).first()
    return (sample_size or 0) / FLOOD_CHECK_SHARE, (
        max_size or 0
    ) > FLOODED_BLOCK_ROWS * FLOOD_CHECK_SHARE


def block_of(time_col: Column | str = "event_time") -> Column:
    """Return the index of the block containing ``time_col``."""
    return time_bucket(BLOCK_SECONDS, time_col)


def in_own_block(time_col: Column | str = "event_time") -> Column:
    """Return whether ``time_col`` falls in the row's block; false for replicated context rows."""
    return col("block") == block_of(time_col)


def block_window(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by ``keys`` and block, ordered by time in microseconds."""
    return Window.partitionBy(*keys, "block").orderBy("micros")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the window's first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def latest_before(value: Column | str, window: WindowSpec) -> Column:
    """Return the last non-null ``value`` among the window's preceding rows."""
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def with_previous(
    blocks: DataFrame, keys: Sequence[str], columns: Sequence[str], max_gap: int
) -> DataFrame:
    """Add ``previous``, the prior row's event_time and ``columns``, if within ``max_gap`` seconds.

    ``blocks`` must have a lookback of at least ``max_gap``. Replicated context rows are dropped.
    """
    return _with_neighbour(blocks, keys, columns, max_gap, "previous", lag)


def with_next(
    blocks: DataFrame, keys: Sequence[str], columns: Sequence[str], max_gap: int
) -> DataFrame:
    """Like `with_previous`, but add the following row as ``next``."""
    return _with_neighbour(blocks, keys, columns, max_gap, "next", lead)


def _with_neighbour(
    blocks: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_gap: int,
    name: str,
    offset_fn: Callable[[Column], Column],
) -> DataFrame:
    is_within_gap = (
        F.abs(seconds_between("event_time", f"{name}.event_time")) <= max_gap
    )
    return (
        blocks.withColumn(
            name, offset_fn(struct("event_time", *columns)).over(block_window(keys))
        )
        .filter(in_own_block())
        .withColumn(name, when(is_within_gap, col(name)))
    )


def boundary_partition_key(is_boundary: Column) -> Column:
    """Return a window key that groups a timeline's boundary rows together and the rest by block."""
    return when(~is_boundary, col("block"))


@dataclass(frozen=True)
class RunSplitter:
    """Split timelines into runs of consecutive rows of any length (gaps and islands).

    ``continues(earlier, later)`` returns whether two consecutive rows belong to the same run. It
    receives each row as a struct of ``columns``.
    """

    keys: Sequence[str]
    columns: Sequence[str]
    continues: Callable[[Column, Column], Column]

    @property
    def run(self) -> list[str]:
        """The columns of `pieces` that identify a run. Grouping by them needs no shuffle."""
        return [*self.keys, "lane", "start_time"]

    @property
    def along_lane(self) -> WindowSpec:
        """A window over `pieces` where a block's last segment precedes the next block's first."""
        return Window.partitionBy(*self.keys, "lane").orderBy("first_time")

    def cut(self, blocks: DataFrame) -> DataFrame:
        """Add ``piece``, the 1-based index of each segment (a full or partial run) in its block."""
        window = block_window(self.keys)
        row = struct(*self.columns)
        flags = {
            "_breaks": ~self._goes_on(lag(row).over(window), row),
            "_closes_block": isnull(lead("event_time").over(window)),
        }
        segment_id = count_if("_breaks").over(cumulative_frame(window))
        return blocks.withColumns(flags).withColumn("piece", segment_id)

    def pieces(self, cut: DataFrame, *measures: Column) -> DataFrame:
        """Return one row per segment, with ``measures`` and the ``start_time`` of its whole run.

        Each row also has the segment's ``first_time``, ``last_time`` and row count, ``records``.
        """
        row = struct(*self.columns)
        is_first_segment = col("piece") == 1
        previous_row = lag("_last_row").over(self.along_lane)
        starts_run = ~(
            is_first_segment & self._goes_on(previous_row, col("_first_row"))
        )
        return (
            cut.groupBy(*self.keys, "block", "piece")
            .agg(
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                count("*").alias("records"),
                min_by(row, "event_time").alias("_first_row"),
                max_by(row, "event_time").alias("_last_row"),
                bool_or("_closes_block").alias("_closes_block"),
                *measures,
            )
            .withColumn(
                "lane", boundary_partition_key(is_first_segment | col("_closes_block"))
            )
            .withColumn("start_time", when(starts_run, col("first_time")))
            .withColumn(
                "start_time",
                F.max("start_time").over(cumulative_frame(self.along_lane)),
            )
        )

    def _goes_on(self, earlier: Column, later: Column) -> Column:
        return coalesce(self.continues(earlier, later), lit(False))
