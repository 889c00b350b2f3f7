"""Salted joins that stay parallel when one join key accounts for most of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from fleetgauge.plans.workspace import store_and_count, store_and_measure

ROWS_PER_SHARD = 100_000
MAX_HOT_GROUPS = 100_000


def join_group_facts(
    rows: DataFrame, facts: DataFrame, keys: Sequence[str], size: str, spread_by: str
) -> DataFrame:
    """Join ``rows`` on ``keys`` to per-group ``facts``, whose ``size`` column holds the row count.

    Hot groups are salted; see `salted_join`. ``facts`` may omit small groups but must include all
    hot ones.
    """
    facts, metrics = store_and_measure(facts, "facts", largest=F.max(size))
    if (metrics["largest"] or 0) <= ROWS_PER_SHARD:
        return rows.join(facts, list(keys))
    return salted_join(
        rows, facts, keys, find_hot_groups(facts, keys, size, ROWS_PER_SHARD), spread_by
    )


def make_salted_joiner(
    rows: DataFrame, keys: Sequence[str], spread_by: str
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that joins ``rows`` to any per-group DataFrame on ``keys``.

    Group sizes are computed once, up front, and hot groups are salted in every join.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("_size"))
    hot_groups, count = store_and_count(
        find_hot_groups(sizes, keys, "_size", ROWS_PER_SHARD), "hot"
    )
    if not count:
        return lambda facts: rows.join(facts, list(keys))
    return lambda facts: salted_join(rows, facts, keys, hot_groups, spread_by)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_salt_by: str,
    right_salt_by: str,
) -> DataFrame:
    """Inner join two DataFrames that may both be skewed on ``keys``.

    Group sizes are computed first. Each hot group is salted in two dimensions: a hash of
    ``left_salt_by`` selects the grid row and a hash of ``right_salt_by`` selects the grid column.
    """
    sides = left.select(*keys, lit(True).alias("_left")).union(
        right.select(*keys, lit(False))
    )
    sizes = sides.groupBy(*keys, "_left").agg(F.count("*").alias("_size"))
    hot_groups, count = store_and_count(
        find_hot_groups(sizes, sides.columns, "_size", ROWS_PER_SHARD), "hot"
    )
    if not count:
        return left.join(right, list(keys))
    hot_left, hot_right = (
        hot_groups.filter(side).drop("_left") for side in ("_left", "NOT _left")
    )
    left, right = _add_salt(left, right, keys, hot_left, left_salt_by, "_row")
    right, left = _add_salt(right, left, keys, hot_right, right_salt_by, "_column")
    return left.join(right, [*keys, "_row", "_column"]).drop("_row", "_column")


def find_hot_groups(
    sizes: DataFrame, keys: Sequence[str], size: str, rows_per_shard: int
) -> DataFrame:
    """Return the ``keys`` of groups that need multiple shards, followed by their shard count.

    Only the `MAX_HOT_GROUPS` largest are returned, so the result can be broadcast. Any other group
    holds too small a fraction of the rows to matter.
    """
    return (
        sizes.filter(col(size) > rows_per_shard)
        .groupBy(*keys)
        .agg(ceil(F.max(size) / rows_per_shard).alias("_shards"))
        .orderBy(desc("_shards"), *keys)
        .limit(MAX_HOT_GROUPS)
    )


def salted_join(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    hot_groups: DataFrame,
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the groups from `find_hot_groups` across tasks.

    A hot group's rows are sharded by a hash of ``spread_by``, and its facts are replicated to each
    shard. Other groups join normally.
    """
    salted, replicated = _add_salt(rows, facts, keys, hot_groups, spread_by, "_shard")
    return salted.join(replicated, [*keys, "_shard"], how).drop("_shard")


def _add_salt(
    rows: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    hot_groups: DataFrame,
    spread_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Add ``salt_col``, assigning each row one of its group's shards and each fact all of them."""
    keys = list(keys)
    hot_groups = broadcast(hot_groups.toDF(*keys, "_shards"))
    num_shards = coalesce("_shards", lit(1))
    salted = rows.join(hot_groups, keys, "left").withColumn(
        salt_col, pmod(xxhash64(spread_by), num_shards)
    )
    shard_ids = explode(sequence(lit(0), num_shards - 1))
    replicated = facts.join(hot_groups, keys, "left").withColumn(salt_col, shard_ids)
    return salted.drop("_shards"), replicated.drop("_shards")
