"""Prevent the optimiser from duplicating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array, explode


def evaluate_once(expression: Column) -> Column:
    """Evaluate ``expression`` once per row, as a single unit. Use at most once per ``select``.

    Predicate pushdown inlines a projected expression into every later filter that references it.
    Wrapping the expression in a generator acts as an optimisation barrier.
    """
    return explode(array(expression))
