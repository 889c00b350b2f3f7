"""Exact DBSCAN that scales linearly, even in dense regions.

Following the grid method of Gan and Tao (SIGMOD 2015), locations (``spot``) are grouped into cubic
cells (``clump``) small enough that all locations in a cell are neighbours. A cell with enough
points is core without any distance checks, and clusters are the connected components of cells
rather than of points.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, when

from fleetgauge.functions.measures import row_count
from fleetgauge.plans import proximity
from fleetgauge.plans.components import connected_components
from fleetgauge.plans.skew import make_salted_joiner, join_group_facts
from fleetgauge.plans.workspace import store, store_and_measure

# Two cells with more locations than this are compared using bounding boxes instead of pairwise.
SPOTS_PER_CLUMP = 48


def density_clusters(locations: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Return ``spot``, ``core``, ``cluster`` and ``cluster_points`` for each non-noise location.

    Each input row has a unique ID ``spot``, distinct coordinates ``here`` and a ``points`` count.
    A cluster's ID is its minimum core ``spot``. Border locations take the lowest reachable cluster ID.
    """
    cell_size = 0.999 * radius / math.sqrt(3)
    is_dense = col("clump_spots") > max(SPOTS_PER_CLUMP, min_points)
    gridded = locations.select(
        "spot", "here", "points", proximity.cube("here", cell_size).alias("clump")
    )
    locations, metrics = store_and_measure(
        _with_core_flag(gridded, radius, min_points),
        "spots",
        crowded=count_if(is_dense),
    )
    core_locations = locations.filter("core")

    reachable_cells = store(
        _find_reachable_core_cells(locations.filter(~is_dense), core_locations, radius),
        "reaches",
    )
    edges = reachable_cells.filter("border IS NULL AND clump != reached").selectExpr(
        "clump a", "reached b"
    )
    if metrics["crowded"]:
        dense_locations = locations.filter(is_dense).selectExpr("here AS there")
        edges = edges.union(
            proximity.find_connected_cubes(dense_locations, cell_size, radius)
        )

    border_locations = reachable_cells.filter("border IS NOT NULL").select(
        "border", "reached"
    )
    join_locations = make_salted_joiner(
        core_locations.select("spot", "clump").union(border_locations),
        ["clump"],
        "spot",
    )
    members = store(
        join_locations(_assign_cell_clusters(core_locations, edges))
        .groupBy("spot")
        .agg(F.min("cluster").alias("cluster"))
        .join(locations.select("spot", "core", "points"), "spot"),
        "members",
    )
    cluster_sizes = members.groupBy("cluster").agg(
        F.sum("points").alias("cluster_points")
    )
    return join_group_facts(
        members.drop("points"), cluster_sizes, ["cluster"], "cluster_points", "spot"
    )


def _with_core_flag(locations: DataFrame, radius: float, min_points: int) -> DataFrame:
    """Add ``clump_spots`` and ``core``. Only locations in sparse cells need a neighbour count."""
    cell_counts = locations.groupBy("clump").agg(
        row_count("clump_spots"), F.sum("points").alias("clump_points")
    )
    with_counts = join_group_facts(
        locations, cell_counts, ["clump"], "clump_spots", "spot"
    )
    sparse_locations = with_counts.filter(col("clump_points") < min_points).select(
        "spot", "here"
    )
    targets = locations.selectExpr("here AS there", "points")
    neighbour_counts = (
        proximity.join_within_radius(
            sparse_locations, targets, radius, split_crowds=True
        )
        .groupBy("spot")
        .agg(F.sum("points").alias("neighbours"))
    )
    is_core = coalesce("neighbours", "clump_points") >= min_points
    return with_counts.join(neighbour_counts, "spot", "left").withColumn(
        "core", is_core
    )


def _find_reachable_core_cells(
    locations: DataFrame, core_locations: DataFrame, radius: float
) -> DataFrame:
    """Find cells (``reached``) that have a core location within ``radius`` of ``locations``.

    ``clump`` is the source cell. ``border`` is the source location, or null if that is core.
    """
    targets = core_locations.selectExpr("here AS there", "clump AS reached")
    border = when(~col("core"), col("spot")).alias("border")
    pairs = proximity.join_within_radius(locations, targets, radius, split_crowds=True)
    return pairs.select("clump", border, "reached").distinct()


def _assign_cell_clusters(core_locations: DataFrame, edges: DataFrame) -> DataFrame:
    """Set each core cell's ``cluster`` to the minimum core ``spot`` in its connected component."""
    components = connected_components(edges).withColumnRenamed("vertex", "clump")
    cells = store(
        core_locations.groupBy("clump")
        .agg(F.min("spot").alias("lowest"))
        .join(components, "clump", "left")
        .withColumn("component", coalesce("component", "clump")),
        "clumps",
    )
    cluster_ids = cells.groupBy("component").agg(
        F.min("lowest").alias("cluster"), row_count("clumps")
    )
    labelled = join_group_facts(cells, cluster_ids, ["component"], "clumps", "clump")
    return labelled.select("clump", "cluster")
