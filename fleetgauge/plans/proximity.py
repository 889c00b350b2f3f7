"""Exact geospatial distance joins that avoid all-pairs comparisons in dense areas.

Positions are converted to Earth-centred Cartesian coordinates in metres and indexed on a grid of
cubes, so the poles and the antimeridian need no special handling. Dense cubes are subdivided
recursively, and whole groups of points are accepted or pruned by their bounding boxes.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    col,
    count,
    explode,
    least,
    lit,
    sqrt,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from fleetgauge.functions.geo import EARTH_RADIUS_M
from fleetgauge.plans.sieve import apply_bloom_filter
from fleetgauge.plans.skew import grid_join, make_salted_joiner, join_group_facts
from fleetgauge.plans.workspace import store, store_and_count, store_and_measure

# Boxes with more points than this are subdivided rather than searched exhaustively, unless
# their total comparison count is so low that another pass would cost more.
POINTS_PER_BOX = 32
FEW_COMPARISONS = 10_000_000

# Floating-point error is of this magnitude, so smaller cubes would not separate any points.
_SMALLEST_SIDE_M = 1e-9

# A Bloom filter at this multiple of its capacity still rejects a quarter of non-matching rows.
_SIEVE_OVERFILL = 8

_AXES = "xyz"
_INDEX_BITS = 21


def point() -> Column:
    """Convert the ``lat`` and ``lon`` columns to a Cartesian (x, y, z) struct."""
    parallel_radius = f"{EARTH_RADIUS_M}d * cos(radians(lat))"
    return F.expr(
        f"struct({parallel_radius} * cos(radians(lon)) AS x, {parallel_radius} * sin(radians(lon)) AS y,"
        f" {EARTH_RADIUS_M}d * sin(radians(lat)) AS z)"
    )


def chord(left: str, right: str) -> Column:
    """Return the Euclidean distance in metres between two points, monotonic in arc length."""
    return _euclidean_norm(f"{left}.{axis} - {right}.{axis}" for axis in _AXES)


def arc_to_chord(arc_m: float) -> float:
    """Convert a great-circle distance in metres to a `chord` length."""
    return 2 * EARTH_RADIUS_M * math.sin(arc_m / (2 * EARTH_RADIUS_M))


def chord_to_arc(chord_m: Column) -> Column:
    """Convert a `chord` length to a great-circle distance in metres."""
    return 2 * EARTH_RADIUS_M * asin(chord_m / (2 * EARTH_RADIUS_M))


def cube(point_col: str, side: float) -> Column:
    """Return the id of the cube containing the point. Ids are unique for a ``side`` over 7 m."""
    return _cube_id(f"floor({point_col}.{axis} / {side!r}d)" for axis in _AXES)


def explode_nearby_cubes(
    df: DataFrame, point_col: str, side: float, radius: float
) -> DataFrame:
    """Explode each row into one per ``cube`` that may contain points within ``radius`` of it."""
    for axis in _AXES:
        low, high = (
            f"floor(({point_col}.{axis} {sign} {radius!r}d) / {side!r}d)"
            for sign in "-+"
        )
        df = df.withColumn(f"_{axis}", F.expr(f"explode(sequence({low}, {high}))"))
    indices = [f"_{axis}" for axis in _AXES]
    # Spark's size estimate ignores the exploded rows, so it might broadcast them without the hint.
    return df.withColumn("cube", _cube_id(indices)).drop(*indices).hint("merge")


def join_within_radius(
    probes: DataFrame,
    targets: DataFrame,
    radius: float,
    *extra_keys: str,
    split_crowds: bool = False,
) -> DataFrame:
    """Join points ``here`` to points ``there`` within ``radius`` metres and add their ``chord``.

    The caller must bound the rows per location on one side, for example by passing a time bucket
    in ``extra_keys``. ``probes`` are replicated eight times, so they should be the smaller side.
    With ``split_crowds``, both sides are counted first and hot cubes are salted by a full-row hash,
    so even rows at identical coordinates are distributed across tasks.
    """
    keys, (probes, targets) = ["cube", *extra_keys], _add_cube_join_keys(
        probes, targets, radius
    )
    if split_crowds:
        joined = grid_join(probes, targets, keys, "*", "*")
    else:
        joined = probes.join(targets, keys)
    return joined.withColumn("chord", chord("here", "there")).filter(
        col("chord") <= arc_to_chord(radius)
    )


def prefilter_targets(
    probes: DataFrame,
    max_probes: int,
    targets: DataFrame,
    radius: float,
    *extra_keys: str,
) -> DataFrame:
    """Drop most ``targets`` that `join_within_radius` would not match, without shuffling them."""
    probes, targets = _add_cube_join_keys(probes, targets, radius)
    keys = ["cube", *extra_keys]
    return apply_bloom_filter(
        targets, probes, keys, 8 * max_probes, _SIEVE_OVERFILL
    ).drop("cube")


def max_targets_per_key(targets: DataFrame, radius: float, *extra_keys: str) -> int:
    """Return the maximum number of ``targets`` that share a join key in `join_within_radius`."""
    sizes = targets.groupBy(cube("there", 2 * radius), *extra_keys).count()
    return sizes.agg(F.max("count")).first()[0] or 0


def _add_cube_join_keys(
    probes: DataFrame, targets: DataFrame, radius: float
) -> tuple[DataFrame, DataFrame]:
    """Add a ``cube`` join key to both sides so that any two points within ``radius`` match."""
    side = 2 * radius
    exploded_probes = explode_nearby_cubes(probes, "here", side, radius)
    return exploded_probes, targets.withColumn("cube", cube("there", side))


def find_nearest_label(
    probes: DataFrame, targets: DataFrame, radius: float, tolerance: float
) -> DataFrame:
    """Return ``distance_m`` to the nearest target within ``radius`` for each ``spot`` that has one.

    ``probes`` has a unique ``spot`` and a point ``here``; ``targets`` has distinct points ``there``
    and a ``label``. Targets at most ``tolerance`` metres further away than the nearest count as
    ties, and the lowest ``label`` among them is returned.
    """
    side = radius
    pending = explode_nearby_cubes(probes, "here", side, radius).withColumnRenamed(
        "cube", "parent"
    )
    indexed = targets.withColumns(
        {"parent": cube("there", side), "box": cube("there", side)}
    )
    is_dense = col("points") > POINTS_PER_BOX
    matches = []
    while True:
        indexed = store(indexed, "targets")
        boxes, metrics = store_and_measure(
            _find_candidate_boxes(pending, indexed, radius, tolerance),
            "boxes",
            comparisons=zeroifnull(F.sum(when(is_dense, col("points")))),
        )
        is_last_pass = (
            metrics["comparisons"] <= FEW_COMPARISONS or side < _SMALLEST_SIDE_M
        )
        leaf_boxes = boxes if is_last_pass else boxes.filter(~is_dense)
        matches.append(
            grid_join(leaf_boxes, indexed, ["box"], "spot", "there")
            .filter(chord("here", "there") <= col("reach"))
            .select("spot", "label", chord("here", "there").alias("chord"))
        )
        if is_last_pass:
            break
        side /= 4
        pending = boxes.filter(is_dense).withColumnRenamed("box", "parent")
        dense_boxes = boxes.filter(is_dense).select("box", "points").distinct()
        to_split = join_group_facts(
            indexed, dense_boxes, ["box"], "points", "there"
        ).drop("points")
        indexed = _subdivide_boxes(to_split, side)

    return (
        reduce(DataFrame.union, matches)
        .groupBy("spot", "label")
        .agg(chord_to_arc(F.min("chord")).alias("distance_m"))
        .withColumn("least", F.min("distance_m").over(Window.partitionBy("spot")))
        .filter(col("distance_m") <= col("least") + tolerance)
        .groupBy("spot")
        .agg(F.min("label").alias("label"), F.min("distance_m").alias("distance_m"))
    )


def _find_candidate_boxes(
    probes: DataFrame, indexed: DataFrame, radius: float, tolerance: float
) -> DataFrame:
    """For each probe, find the children of its ``parent`` boxes that may hold its nearest target.

    The distance to any sample point is an upper bound on the distance to the nearest target, which
    limits the probe's search radius, ``reach``.
    """
    min_sample_distance = F.min(chord("here", "sample")).over(
        Window.partitionBy("spot")
    )
    join_probes = make_salted_joiner(
        probes.select("spot", "here", "parent"), ["parent"], "spot"
    )
    return (
        join_probes(_bounding_boxes(indexed, "parent", "box"))
        .withColumn("gap", _min_box_distance("here", "here", "low", "high"))
        .filter(col("gap") <= radius)
        .withColumn(
            "reach", least(min_sample_distance + tolerance, lit(arc_to_chord(radius)))
        )
        .filter("gap <= reach")
        .select("spot", "here", "reach", "box", "points")
    )


def find_connected_cubes(points: DataFrame, side: float, radius: float) -> DataFrame:
    """Return the cube pairs ``a`` < ``b`` linked by two points ``there`` at most ``radius`` apart.

    A pair is resolved as soon as two sample points are within range or all its boxes are too far
    apart. Only the candidate boxes of unresolved pairs are subdivided.
    """
    max_chord = arc_to_chord(radius)
    indexed = points.select("there", cube("there", side).alias("box"))
    cubes = _bounding_boxes(indexed, "box")
    left = cubes.select(col("box").alias("a"), col("sample").alias("here"))
    right = cubes.select(col("box").alias("b"), col("sample").alias("there"))
    pending_pairs = (
        join_within_radius(left, right, radius + 4 * side)
        .filter("a < b")
        .selectExpr("a", "b", "a AS box_a", "b AS box_b")
    )
    indexed = indexed.withColumn("parent", col("box"))
    connected = []
    while True:
        boxes = store(_bounding_boxes(indexed, "parent", "box"), "boxes")
        children = boxes.select("parent", struct("*"))
        candidates = store(
            pending_pairs.join(children.toDF("box_a", "one"), "box_a")
            .join(children.toDF("box_b", "other"), "box_b")
            .filter(
                _min_box_distance("one.low", "one.high", "other.low", "other.high")
                <= max_chord
            )
            .withColumn("touch", chord("one.sample", "other.sample") <= max_chord)
            .selectExpr("a", "b", "touch", "one.box AS box_a", "other.box AS box_b"),
            "pairs",
        )
        connected.append(candidates.filter("touch").select("a", "b").distinct())
        pending_pairs, pending_count = store_and_count(
            candidates.drop("touch").join(connected[-1], ["a", "b"], "left_anti"),
            "pairs",
        )
        if not pending_count or side < _SMALLEST_SIDE_M:
            return reduce(DataFrame.union, connected)
        side /= 2
        pending_box_ids = pending_pairs.select(
            explode(array("box_a", "box_b")).alias("box")
        )
        box_sizes = boxes.join(pending_box_ids, "box", "left_semi").select(
            "box", "points"
        )
        to_split = join_group_facts(
            indexed, box_sizes, ["box"], "points", "there"
        ).drop("points")
        indexed = store(_subdivide_boxes(to_split, side), "points")


def _bounding_boxes(indexed: DataFrame, *keys: str) -> DataFrame:
    """Return each box's count of ``points``, ``low`` and ``high`` corners, and ``sample`` point."""

    def agg_per_axis(template: str, name: str) -> Column:
        fields = ", ".join(
            f"{template.format(f'there.{axis}')} AS {axis}" for axis in _AXES
        )
        return F.expr(f"struct({fields})").alias(name)

    return indexed.groupBy(*keys).agg(
        count("*").alias("points"),
        agg_per_axis("min({})", "low"),
        agg_per_axis("max({})", "high"),
        agg_per_axis("min_by({}, xxhash64(there))", "sample"),
    )


def _subdivide_boxes(indexed: DataFrame, side: float) -> DataFrame:
    child_box = xxhash64("box", cube("there", side))
    return indexed.withColumns({"parent": col("box"), "box": child_box})


def _min_box_distance(low: str, high: str, other_low: str, other_high: str) -> Column:
    """Return the minimum distance between two bounding boxes, each given by its corners."""
    return _euclidean_norm(
        f"greatest({low}.{axis} - {other_high}.{axis}, {other_low}.{axis} - {high}.{axis}, 0d)"
        for axis in _AXES
    )


def _euclidean_norm(components) -> Column:
    return sqrt(F.expr(" + ".join(f"({expr}) * ({expr})" for expr in components)))


def _cube_id(indices) -> Column:
    shifted = (
        f"shiftleft({index}, {axis * _INDEX_BITS})"
        for axis, index in enumerate(indices)
    )
    return F.expr(" ^ ".join(shifted))
