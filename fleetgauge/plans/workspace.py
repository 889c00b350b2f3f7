"""Materialised intermediate results that survive executor loss.

Results are written to the shared directory set by ``spark.checkpoint.dir``. A temporary directory
is used as a fallback only when the setting is absent and Spark runs in local mode.
"""

import tempfile
import uuid
from functools import cache

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory, safe to delete once the application ends."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        root = _fallback_temp_dir().name
    return f"{root.rstrip('/')}/fleetgauge-{sc.applicationId}"


@cache
def _fallback_temp_dir() -> tempfile.TemporaryDirectory:
    """Return a temporary directory that is removed when Python exits."""
    return tempfile.TemporaryDirectory(prefix="fleetgauge-", ignore_cleanup_errors=True)


def new_folder_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def store(rows: DataFrame, label: str) -> DataFrame:
    """Eagerly materialise ``rows`` and truncate their lineage, for results read more than once.

    The data is written as Parquet, so readers can skip unneeded data and Spark plans with accurate
    size statistics.
    """
    path = new_folder_path(rows.sparkSession, label)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_and_measure(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """`store` the rows and evaluate ``aggregates`` over them in the same pass."""
    observation = Observation()
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return store(rows.observe(observation, *agg_exprs), label), observation.get


def store_and_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """`store` the rows and count them in the same pass."""
    stored, metrics = store_and_measure(rows, label, size=count("*"))
    return stored, metrics["size"]
