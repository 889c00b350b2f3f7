"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration merges every vertex into the one with the lowest hash among itself and its
neighbours. The graph is expected to shrink by a constant factor regardless of its shape, so long
chains need only a logarithmic number of iterations. High-degree vertices are handled with partial
aggregation and joins salted by degree.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from fleetgauge.plans.shipping import register_pickle_by_value
from fleetgauge.plans.skew import find_hot_groups, salted_join
from fleetgauge.plans.workspace import store, store_and_count, store_and_measure

register_pickle_by_value(__name__)

# Once at most this many edges remain, contraction stops and a single task processes them.
REMAINDER_EDGES = 200_000

# Approximate shard size when a vertex's edges are salted for a join.
EDGES_PER_SHARD = 1_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``vertex`` in the undirected ``edges`` (``a``, ``b``).

    A component's ID is one of its vertices; which one is unspecified.
    """
    edges = store(edges.select("a", "b").distinct(), "edges")
    contractions = []
    for seed in count():
        contractions.append(_Contraction(edges, seed))
        edges, edge_count = store_and_count(contractions[-1].applied_to(edges), "edges")
        if edge_count <= REMAINDER_EDGES:
            break

    if edge_count:
        labels = edges.coalesce(1).mapInPandas(
            _label_remaining_components, contractions[-1].merged.schema
        )
    else:
        labels = contractions.pop().merged
    for contraction in reversed(contractions):
        labels = contraction.undone(labels)
    return labels


class _Contraction:
    """One contraction step. ``merged`` maps each ``vertex`` to the ``component`` it merges into."""

    def __init__(self, edges: DataFrame, seed: int):
        min_hash_vertex = when(
            xxhash64(lit(seed), "a") <= xxhash64(lit(seed), "b"), col("a")
        )
        targets = (
            edges.select(
                min_hash_vertex.otherwise(col("b")).alias("offer"),
                explode(array("a", "b")),
            )
            .groupBy(col("col").alias("vertex"))
            .agg(
                min_by("offer", xxhash64(lit(seed), "offer")).alias("component"),
                F.count("*").alias("degree"),
            )
        )
        targets, metrics = store_and_measure(targets, "merges", degree=F.max("degree"))
        self.merged = targets.drop("degree")
        self._hubs = None
        if (metrics["degree"] or 0) > EDGES_PER_SHARD:
            self._hubs = find_hot_groups(targets, ["vertex"], "degree", EDGES_PER_SHARD)

    def applied_to(self, edges: DataFrame) -> DataFrame:
        """Return the distinct edges of the contracted graph, excluding self-loops."""
        edges = self._join(edges, self.merged.toDF("a", "new_a"), "a", spread_by="b")
        edges = self._join(edges, self.merged.toDF("b", "new_b"), "b", spread_by="a")
        return (
            edges.where("new_a != new_b")
            .select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            )
            .distinct()
        )

    def undone(self, labels: DataFrame) -> DataFrame:
        """Propagate ``labels`` back to the vertices from before this contraction.

        A merged vertex without a label had no remaining edges and uses its own ID.
        """
        labels = labels.toDF("component", "final")
        labelled = self._join(
            self.merged, labels, "component", spread_by="vertex", how="left"
        )
        return labelled.select(
            "vertex", coalesce("final", "component").alias("component")
        )

    def _join(
        self,
        df: DataFrame,
        lookup: DataFrame,
        vertex: str,
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        if self._hubs is None:
            return df.join(lookup, vertex, how)
        return salted_join(df, lookup, [vertex], self._hubs, spread_by, how)


def _label_remaining_components(
    batches: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Run vectorised union-find: link each edge's higher root to the lower, then compress paths."""
    edges = pd.concat(list(batches))
    endpoints, vertices = pd.factorize(pd.concat([edges["a"], edges["b"]]), sort=True)
    a, b = endpoints.reshape(2, -1)
    root = np.arange(len(vertices))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    yield pd.DataFrame({"vertex": vertices, "component": vertices[root]})
