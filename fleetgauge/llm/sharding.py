"""Assign documents to shards with best-fit decreasing bin packing, keeping duplicates together.

Groups are processed in descending size order, and each goes to the shard with the least remaining
capacity that still fits it. Groups of equal size are interchangeable, so the packing plan is
computed from a size histogram, whose length does not grow with the data. Spark then ranks the
groups by size and looks up each group's shard in the plan. Texts are read once and never shuffled.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sha2,
    substring,
    unhex,
)

from fleetgauge.llm.batches import lengths_to_offsets
from fleetgauge.llm.sorted_set import SortedSet
from fleetgauge.plans.literals import array_literal
from fleetgauge.plans.ordering import with_position
from fleetgauge.plans.skew import join_group_facts
from fleetgauge.plans.workspace import store, store_and_count

# Group sizes are rounded up to this many significant bits, which adds less than 0.05% and leaves
# fewer than 110,000 distinct sizes.
SIZE_BITS = 12

# The plan has one row per size, plus up to 64 per shard, because a shard that fills up for one
# size keeps at most half of its remaining capacity.
MAX_SHARDS = 1_000_000


class Placement(NamedTuple):
    """An assignment of the next ``groups`` groups of the given ``size`` to ``shard``."""

    size: int
    groups: int
    shard: int


def assign_shards(
    documents: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    row_overhead: int = 16,
    group_by: Column | str | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each input row.

    Pass either ``capacity`` (bytes per shard) to use as few shards as the heuristic can find, or
    ``shards`` to get that many of roughly equal size. An oversized group gets its own shard.
    A row's ``size`` is its UTF-8 text length plus ``row_overhead``. Rows with the same text, or the
    same ``group_by`` value, share a shard, and null is treated as empty. Slots start at 0 in each
    shard and are in pseudorandom order. Ties are broken by group hash, then by ID, so the result
    does not depend on partitioning. Rows with null or duplicate IDs each get their own slot.
    """
    if (capacity is None) == (shards is None) or min(
        capacity or shards or 0, row_overhead + 1
    ) < 1:
        raise ValueError(
            "Give a positive capacity or number of shards, and no negative overhead."
        )
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    group_key = col(group_by) if isinstance(group_by, str) else group_by
    group_key = (
        text_bytes if group_key is None else coalesce(group_key.cast("string"), lit(""))
    )
    rows_df, row_count = store_and_count(
        documents.select(
            "doc_id",
            (octet_length(text_bytes).cast("bigint") + row_overhead).alias("size"),
            crc32(text_bytes).alias("text_crc32"),
            unhex(substring(sha2(group_key, 256), 1, 32)).alias("group"),
            monotonically_increasing_id().alias("row"),
        ),
        "sizes",
    )
    groups_df = rows_df.groupBy("group").agg(
        F.count("*").alias("rows"), _round_up_size(F.sum("size"))
    )
    assignments_df = _assign_groups_to_shards(
        store(groups_df, "groups"), capacity, shards
    )
    rows_df = store(
        join_group_facts(rows_df, assignments_df, ["group"], "rows", "row").drop(
            "rows"
        ),
        "shards",
    )

    counts = dict(rows_df.groupBy("shard").count().collect())
    shard_offsets = list(
        accumulate((counts.get(n, 0) for n in range(max(counts, default=0))), initial=0)
    )
    slot = col("position") - 1 - array_literal(shard_offsets, "bigint")[col("shard")]
    ordered_df = with_position(rows_df, ["shard", "group", "doc_id", "row"], row_count)
    return ordered_df.select(
        "doc_id", "size", "text_crc32", "shard", slot.alias("slot")
    )


def pack_by_capacity(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[Placement]:
    """Pack a histogram of (size, group count) pairs, adding a shard when no existing one fits."""
    return list(_best_fit(sorted(histogram, reverse=True), capacity, range(0)))


def pack_by_shard_count(
    histogram: Sequence[tuple[int, int]], shards: int
) -> list[Placement]:
    """Pack groups into shards sized to the mean load, sending overflow to the least loaded one.

    Groups larger than the mean load get dedicated shards first, and the rest share the others.
    """
    sorted_histogram, oversized = sorted(histogram, reverse=True), []
    total_size = sum(size * num_groups for size, num_groups in sorted_histogram)
    while (
        sorted_histogram
        and sorted_histogram[0][0] * (shards - len(oversized)) > total_size
    ):
        size, num_groups = sorted_histogram.pop(0)
        oversized += [Placement(size, 1, len(oversized) + i) for i in range(num_groups)]
        total_size -= size * num_groups
    free_shards = range(len(oversized), shards)
    return [
        *oversized,
        *_best_fit(sorted_histogram, -(-total_size // len(free_shards)), free_shards),
    ]


def plan_by_block(placements: Sequence[Placement]) -> tuple[pa.Table, int]:
    """Return a table mapping position ranges (``after``, ``last``] to shards, and the block size.

    Each range is listed under every ``block`` of positions it overlaps. There are no more blocks
    than ranges, so a position joins to about two ranges on average, regardless of the shard count.
    """
    bounds = lengths_to_offsets([placement.groups for placement in placements])
    block_size = int(bounds[-1]) // max(len(placements), 1) + 1
    first_blocks = bounds[:-1] // block_size
    block_counts = (bounds[1:] - 1) // block_size - first_blocks + 1
    range_ids = np.repeat(np.arange(len(placements)), block_counts)
    columns = {
        "block": first_blocks[range_ids]
        + np.arange(len(range_ids))
        - lengths_to_offsets(block_counts)[range_ids],
        "after": bounds[range_ids],
        "last": bounds[range_ids + 1],
        "shard": np.array([placement.shard for placement in placements], np.int32)[
            range_ids
        ],
    }
    return pa.table(columns), block_size


def _best_fit(
    sorted_histogram: Sequence[tuple[int, int]], capacity: int, fixed_shards: range
) -> Iterator[Placement]:
    """Yield best-fit placements into ``fixed_shards``, or add shards as needed if it is empty.

    The best-fit shard stays the best fit while groups of the same size still fit, so those groups
    are assigned in one step.
    """
    shards_by_free_space, num_shards = SortedSet(), 0
    for shard in fixed_shards:
        shards_by_free_space.add((capacity, shard))
    for size, num_groups in sorted_histogram:
        while num_groups:
            if target := shards_by_free_space.ceiling((size, 0)) or (
                fixed_shards and shards_by_free_space.largest()
            ):
                shards_by_free_space.remove(target)
            elif num_shards < MAX_SHARDS:
                target = (capacity, num_shards)
                num_shards = num_shards + 1
            else:
                raise ValueError(
                    f"A capacity of {capacity} needs more than {MAX_SHARDS} shards."
                )
            free_space, shard = target
            num_assigned = min(num_groups, max(free_space // size, 1))
            shards_by_free_space.add((free_space - num_assigned * size, shard))
            num_groups -= num_assigned
            yield Placement(size, num_assigned, shard)


def _round_up_size(size: Column) -> Column:
    size = greatest(size, lit(1))
    step = F.pow(2.0, greatest(length(F.bin(size)) - SIZE_BITS, lit(0))).cast("bigint")
    return (size + pmod(-size, step)).alias("rounded")


def _assign_groups_to_shards(
    groups_df: DataFrame, capacity: int | None, shards: int | None
) -> DataFrame:
    """Assign each group to a shard and return ``group``, ``rows`` and ``shard``."""
    if (shards or 0) > MAX_SHARDS:
        raise ValueError(f"There can be at most {MAX_SHARDS} shards.")
    histogram = [tuple(row) for row in groups_df.groupBy("rounded").count().collect()]
    placements = (
        pack_by_shard_count(histogram, shards)
        if shards
        else pack_by_capacity(histogram, capacity)
    )
    num_groups = sum(count for _, count in histogram)
    plan, block_size = plan_by_block(placements[::-1])
    return (
        with_position(groups_df, ["rounded", "group"], num_groups)
        .withColumn("block", expr(f"(position - 1) DIV {block_size}"))
        .join(broadcast(groups_df.sparkSession.createDataFrame(plan)), "block")
        .filter("position > after AND position <= last")
        .select("group", "rows", "shard")
    )
