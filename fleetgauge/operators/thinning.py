"""Downsample speed curves by polyline simplification within an error tolerance.

Each trip is simplified in sections of bounded length, each of which keeps its endpoints. A second
pass jointly re-simplifies the segments around section boundaries, choosing from candidate points.
Points between two candidates are represented by their convex hull, so each section contributes
only a few points to that pass.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    expr,
    inline,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from fleetgauge.functions.clock import DAY, MICROS_PER_SECOND
from fleetgauge.functions.measures import has_plausible_speed
from fleetgauge.functions.polylines import (
    simplify_greedy,
    convex_hull_indices,
    simplify_polylines,
    distances_from_centreline,
)
from fleetgauge.operators.tracks import MAX_GAP_SECONDS, track_blocks
from fleetgauge.operators.trips import TRIP_KEYS, with_trip_start
from fleetgauge.plans.shipping import register_pickle_by_value
from fleetgauge.plans.workspace import store
from fleetgauge.schema import TRACK_KEYS

register_pickle_by_value(__name__)

SECTION_MICROS = DAY // 4 * MICROS_PER_SECOND

# Number of segments re-simplified on each side of a section boundary. New segments may end at the
# existing endpoints, at their hull vertices, or at the most central point per CANDIDATE_MICROS.
BOUNDARY_SEGMENTS = 32
CANDIDATE_MICROS = SECTION_MICROS // 72

_GAP_MICROS = MAX_GAP_SECONDS * MICROS_PER_SECOND

# Point roles after the first pass. The last three go to the second pass: a convex hull vertex, a
# candidate endpoint, and a kept point that starts the span around a section boundary.
_DROPPED, _KEPT, _CORNER, _CANDIDATE, _OPENER = range(5)


def simplify_speed_curves(records: DataFrame, tolerance: float = 10) -> DataFrame:
    """Return each track's plausible speeds, with ``kept`` flagging the points needed for a chart.

    Curves are split at long gaps. Linear interpolation between kept points is within ``tolerance``
    km/h of every dropped point. The point count is minimal for short curves and near-minimal for
    long ones.
    """

    @arrow_udf("array<tinyint>")
    def assign_roles(micros: pa.Array, speeds: pa.Array) -> pa.Array:
        offsets = np.append(0, np.cumsum(micros.value_lengths()))
        flattened = (column.flatten().to_numpy() for column in (micros, speeds))
        return pa.ListArray.from_arrays(
            offsets, _classify_points(*flattened, offsets, tolerance)
        )

    def resolve_boundary_roles(points: pa.Table) -> pa.Table:
        points = points.sort_by("micros")
        columns = (points[name].to_numpy() for name in ("micros", "speed", "role"))
        return points.drop_columns("role").append_column(
            "role", [_resolve_boundaries(*columns, tolerance)]
        )

    elapsed = unix_micros("event_time") - unix_micros("trip_start")
    points = store(
        with_trip_start(track_blocks(records), records)
        .filter(has_plausible_speed())
        .withColumn("micros", elapsed)
        .groupBy(*TRIP_KEYS, expr(f"micros DIV {SECTION_MICROS}"))
        .agg(sort_array(collect_list(struct("micros", "speed", "id"))).alias("point"))
        .withColumn("role", assign_roles("point.micros", "point.speed"))
        .select(*TRIP_KEYS, inline(arrays_zip("point", "role")))
        .select(
            *TRACK_KEYS, unix_micros("trip_start").alias("origin"), "point.*", "role"
        ),
        "points",
    )
    boundary_groups = points.filter(col("role") > _KEPT).groupBy(*TRACK_KEYS, "origin")
    return (
        points.filter(col("role") <= _KEPT)
        .unionByName(
            boundary_groups.applyInArrow(resolve_boundary_roles, points.schema)
        )
        .select(
            "id",
            *TRACK_KEYS,
            timestamp_micros(col("origin") + col("micros")).alias("event_time"),
            "speed",
            (col("role") == _KEPT).alias("kept"),
        )
    )


def _classify_points(
    times: np.ndarray, speeds: np.ndarray, section_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """First pass: simplify the sections delimited by ``section_offsets`` and assign point roles."""
    curve_offsets = np.union1d(
        section_offsets, np.flatnonzero(np.diff(times) > _GAP_MICROS) + 1
    )
    keep_mask = simplify_polylines(times, speeds, curve_offsets, tolerance)
    roles = np.where(keep_mask, _KEPT, _DROPPED).astype(np.int8)

    def get_kept_curve_indices(point_index: int) -> np.ndarray:
        i = curve_offsets.searchsorted(point_index, "right")
        return curve_offsets[i - 1] + np.flatnonzero(
            keep_mask[curve_offsets[i - 1] : curve_offsets[i]]
        )

    def get_hull_indices(endpoints: np.ndarray) -> list[int]:
        segments = [slice(first, last + 1) for first, last in pairwise(endpoints)]
        return [
            *endpoints,
            *(
                seg.start + i
                for seg in segments
                for i in convex_hull_indices(times[seg], speeds[seg])
            ),
        ]

    def mark_candidates(endpoints: np.ndarray) -> None:
        span = slice(endpoints[0], endpoints[-1] + 1)
        buckets = times[span] // CANDIDATE_MICROS
        distance_order = np.lexsort(
            (distances_from_centreline(times[span], speeds[span]), buckets)
        )
        central_indices = (
            endpoints[0] + distance_order[np.unique(buckets, return_index=True)[1]]
        )
        candidates = np.union1d(get_hull_indices(endpoints), central_indices)
        roles[get_hull_indices(candidates)] = _CORNER
        roles[candidates] = _CANDIDATE

    first_indices = section_offsets[:-1]
    last_indices = section_offsets[1:] - 1
    for last in last_indices[
        times[last_indices] % SECTION_MICROS + _GAP_MICROS >= SECTION_MICROS
    ]:
        mark_candidates(
            endpoints := get_kept_curve_indices(last)[-BOUNDARY_SEGMENTS - 1 :]
        )
        roles[endpoints[0]] = _OPENER
    # If a section has few segments, this merges the spans around its two boundaries.
    for first in first_indices[times[first_indices] >= SECTION_MICROS]:
        mark_candidates(get_kept_curve_indices(first)[: BOUNDARY_SEGMENTS + 1])
    return roles


def _resolve_boundaries(
    times: np.ndarray, speeds: np.ndarray, roles: np.ndarray, tolerance: float
) -> np.ndarray:
    """Second pass: mark the points around one trip's section boundaries as kept or dropped."""
    gap_at_boundary = (np.diff(times // SECTION_MICROS) > 0) & (
        np.diff(times) > _GAP_MICROS
    )
    starts = np.flatnonzero(np.append(True, gap_at_boundary) | (roles == _OPENER))
    keep_masks = [
        simplify_greedy(times[span], speeds[span], roles[span] != _CORNER, tolerance)
        for span in map(slice, starts, [*starts[1:], None])
    ]
    return np.where(np.concatenate(keep_masks), _KEPT, _DROPPED).astype(np.int8)
