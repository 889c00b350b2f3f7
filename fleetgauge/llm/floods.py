"""Skew handling for heavy hitters: rows with enough exact duplicates to overload a task.

Hash partitioning on row content cannot spread duplicates, and random salting would partition them
differently when a task is retried. Instead, each heavy hitter is processed once and its result is
joined back to the duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, when

from fleetgauge.plans.skew import find_hot_groups
from fleetgauge.plans.workspace import store, store_and_measure


class HeavyHitters:
    """Detects and deduplicates heavy hitters.

    ``thinned`` is ``df`` with one row per heavy hitter, and ``volume`` is its total weight.

    ``key`` is a compact value shared only by identical rows. A row is a heavy hitter if the total
    weight of its duplicates, excluding the first occurrence, exceeds ``limit``. Detection takes
    one scan and shuffles only keys.
    """

    def __init__(self, df: DataFrame, key: Column, weight: Column, limit: int):
        surplus = col("surplus")
        weights, metrics = store_and_measure(
            df.groupBy(key.alias("_flood")).agg(
                F.max(weight).alias("first"),
                (F.sum(weight) - F.max(weight)).alias("surplus"),
            ),
            "weights",
            volume=F.sum(col("first") + when(surplus <= limit, surplus).otherwise(0)),
            floods=count_if(surplus > limit),
        )
        self._rows = df
        self._key = key
        self._floods = None
        self.thinned = df
        self.volume = metrics["volume"] or 0
        if metrics["floods"]:
            hot_keys = find_hot_groups(weights, ["_flood"], "surplus", limit).select(
                "_flood"
            )
            self._floods = broadcast(store(hot_keys, "floods"))
            hot_rows, other_rows = self._split(df)
            self.thinned = other_rows.union(hot_rows.distinct())

    def restored(self, results: DataFrame) -> DataFrame:
        """Expand ``results`` back to one result per original row.

        ``results`` must hold one small row, including the key, for each ``thinned`` row.
        """
        if self._floods is None:
            return results
        hot_rows, other_rows = self._split(results)
        # Safe to broadcast: there is one row per hot key, and `find_hot_groups` caps their number.
        hot_results = broadcast(hot_rows.withColumn("_flood", self._key))
        expanded = self._rows.select(self._key.alias("_flood")).join(
            hot_results, "_flood"
        )
        return other_rows.unionByName(expanded.drop("_flood"))

    def _split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        condition = self._key == col("_flood")
        return df.join(self._floods, condition, "semi"), df.join(
            self._floods, condition, "anti"
        )
