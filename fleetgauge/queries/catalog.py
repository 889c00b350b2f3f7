"""Registry of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.queries import (
    behaviours,
    browsing,
    estimates,
    journeys,
    loading,
    modelling,
    places,
    quality,
    speeds,
    streams,
    summaries,
)

_QUERY_MODULES = (
    loading,
    browsing,
    summaries,
    speeds,
    quality,
    behaviours,
    journeys,
    places,
    estimates,
    modelling,
    streams,
)

# Every public function defined in a query module is registered as a query.
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
