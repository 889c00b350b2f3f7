"""Deterministic pseudo-random values, so reruns and task retries sample the same rows."""

from pyspark.sql import Column
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def hash_uniform(*columns: Column | str) -> Column:
    """Hash ``columns`` to a uniformly distributed value in (0, 1]."""
    return (shiftrightunsigned(xxhash64(*columns), 11) + 1) / 2**53
