"""A Parquet table with exactly-once upserts."""

from collections.abc import Callable, Collection, Iterable, Sequence
from functools import reduce
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import coalesce, collect_set, desc, lit, row_number
from pyspark.sql.types import StructType

from fleetgauge.functions.measures import sum_columns
from fleetgauge.plans.workspace import store_and_measure
from fleetgauge.sources.versions import VersionedFolder, unique_version_subfolder

# An upsert writes only the changed rows, as a patch. Partitions with more patches are compacted.
MAX_PATCHES = 16

# Maps each partition name, such as a day, to its subfolders: the base first, then its patches.
Parts = dict[str, list[str]]

_UNDATED = "undated"


class KeyedTable:
    """A table with one row per ``keys``. Null is treated as a regular key value.

    If ``day``, an expression over the keys, is given, the table is partitioned by day and a write
    only touches the affected partitions. Each write has a ``source`` and an increasing ``sequence``
    number. Both are committed with the rows, so a replayed write is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        day: Column | None = None,
    ):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)
        self._keys = list(keys)
        self._by_day = day is not None
        self._part = coalesce(lit(day).cast("string"), lit(_UNDATED))

    def version(self) -> int:
        """Return the current version, which is the number of commits."""
        return self._folder.version()

    def read(self, version: int | None = None) -> DataFrame:
        """Read the latest snapshot, or the snapshot at an earlier ``version``."""
        manifest = self._folder.note(self.version() if version is None else version)
        return self._rows(
            manifest["parts"].values(), StructType.fromJson(manifest["schema"])
        )

    def folders_in_use(self) -> list[str]:
        """List the current version's data folders. Any others are only needed by old versions."""
        parts = self._folder.note(self.version())["parts"].values()
        return sorted(
            f"{self._folder.path}/{subfolder}" for part in parts for subfolder in part
        )

    def upsert(self, changes: DataFrame, source: str, sequence: int = 0) -> bool:
        """Replace rows with matching keys and insert the rest. Return False if skipped.

        ``changes`` is evaluated only once.
        """
        return self._commit(self._patch, changes, source, sequence)

    def add(self, totals: DataFrame, source: str, sequence: int = 0) -> bool:
        """Add ``totals`` to rows with matching keys, inserting the rest. Return False if skipped."""
        return self._commit(self._add, totals, source, sequence)

    def _commit(
        self,
        write_fn: Callable[[DataFrame, Parts, int], Parts],
        df: DataFrame,
        source: str,
        sequence: int,
    ) -> bool:
        version = self.version()
        manifest = (
            self._folder.note(version) if version else {"parts": {}, "sources": {}}
        )
        if manifest["sources"].get(source, -1) >= sequence:
            return False
        manifest["parts"] |= write_fn(df, manifest["parts"], version + 1)
        manifest["sources"][source] = sequence
        manifest["schema"] = df.schema.jsonValue()
        self._folder.commit(version + 1, manifest)
        return True

    def _patch(self, changes: DataFrame, existing: Parts, version: int) -> Parts:
        patches = self._write(changes, version)
        parts = {
            name: existing.get(name, []) + patch for name, patch in patches.items()
        }
        if to_compact := [
            part for part in parts.values() if len(part) > 1 + MAX_PATCHES
        ]:
            parts |= self._write(self._rows(to_compact, changes.schema), version)
        return parts

    def _add(self, totals: DataFrame, existing: Parts, version: int) -> Parts:
        if existing and self._by_day:
            totals, metrics = store_and_measure(
                totals, "totals", parts=collect_set(self._part)
            )
            existing = {
                name: existing[name] for name in metrics["parts"] if name in existing
            }
        measures = [column for column in totals.columns if column not in self._keys]
        combined = (
            totals.unionByName(self._rows(existing.values(), totals.schema))
            if existing
            else totals
        )
        return self._write(
            combined.groupBy(*self._keys).agg(*sum_columns(measures)), version
        )

    def _rows(self, parts: Collection[list[str]], schema: StructType) -> DataFrame:
        """Return the latest row per key in ``parts``. Unpatched partitions skip deduplication."""
        unpatched_df = self._scan((part[0] for part in parts if len(part) == 1), schema)
        patch_dfs = [
            self._scan(filter(None, subfolders), schema).withColumn(
                "_patch", lit(index)
            )
            for index, subfolders in enumerate(
                zip_longest(*(p for p in parts if len(p) > 1))
            )
        ]
        if not patch_dfs:
            return unpatched_df
        row_num = row_number().over(
            Window.partitionBy(*self._keys).orderBy(desc("_patch"))
        )
        latest_df = (
            reduce(DataFrame.union, patch_dfs)
            .withColumn("_age", row_num)
            .filter("_age = 1")
        )
        return unpatched_df.union(latest_df.drop("_patch", "_age"))

    def _scan(self, subfolders: Iterable[str], schema: StructType) -> DataFrame:
        folders = [f"{self._folder.path}/{subfolder}" for subfolder in subfolders]
        return self._spark.read.schema(schema).parquet(*folders)

    def _write(self, df: DataFrame, version: int) -> Parts:
        subfolder = unique_version_subfolder(version)
        observation = Observation()
        df = df.observe(observation, collect_set(self._part).alias("parts"))
        writer = df.withColumn("part", self._part).write.partitionBy("part")
        writer.parquet(f"{self._folder.path}/{subfolder}")
        return {name: [f"{subfolder}/part={name}"] for name in observation.get["parts"]}
