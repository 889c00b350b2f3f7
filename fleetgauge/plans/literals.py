"""Embed small Python values in a query plan as one JSON literal, which Spark constant-folds."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build an array column from ``values``. Unlike ``lit``, this avoids a JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def literal_table(spark: SparkSession, rows: Sequence[dict], schema: str) -> DataFrame:
    """Build a small DataFrame from ``rows`` and a ``schema`` such as ``"a: int, b: string"``.

    Unlike ``createDataFrame``, this does not require Python workers.
    """
    row_array = array_literal(rows, f"struct<{schema}>")
    return spark.range(1, numPartitions=1).select(inline(row_array))
