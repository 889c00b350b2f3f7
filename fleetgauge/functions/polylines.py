"""Polyline simplification: select the points that approximate a curve within a tolerance."""

from collections.abc import Iterator

import numpy as np

from fleetgauge.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum curve length for the exact search, which takes quadratic time in the worst case.
EXACT_POINTS = 1024

# For longer curves, limits the number of start points tried for each additional segment.
MAX_ANCHORS = 128


def simplify_polylines(
    times: np.ndarray, speeds: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of points to keep for the curves delimited by ``offsets``, in linear time."""
    lengths = np.diff(offsets)
    is_short = lengths <= EXACT_POINTS
    keep = np.zeros(len(times), dtype=bool)
    short_mask = np.repeat(is_short, lengths)
    if is_short.any():
        short_offsets = np.append(0, np.cumsum(lengths[is_short]))
        keep[short_mask] = simplify_optimal(
            times[short_mask], speeds[short_mask], short_offsets, tolerance
        )
    for curve in map(slice, offsets[:-1][~is_short], offsets[1:][~is_short]):
        keep[curve] = simplify_greedy(
            times[curve], speeds[curve], ~keep[curve], tolerance
        )
    return keep


def simplify_greedy(
    times: np.ndarray, speeds: np.ndarray, is_candidate: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the candidate points to keep for a single curve.

    The candidates must contain a valid simplification. The search is breadth-first, adding one
    segment per step. It expands the furthest newly reached points and an evenly spaced sample of
    the others. The rest go on a stack for backtracking in case of a dead end.
    """
    predecessors = np.full(len(times), -1)
    predecessors[0], frontier, backtrack_stack = 0, np.array([0]), []
    while predecessors[-1] < 0:
        half = MAX_ANCHORS // 2
        anchors = np.append(
            frontier[:-half][:: max(len(frontier) // half, 1)], frontier[-half:]
        )
        if len(anchors) < len(frontier):
            backtrack_stack.append(np.setdiff1d(frontier, anchors))
        next_frontier = []
        for starts, ends in _fitting_lines(times, speeds, anchors, tolerance):
            is_new = is_candidate[ends] & (predecessors[ends] < 0)
            predecessors[ends[is_new]] = starts[is_new]
            next_frontier.append(ends[is_new & (predecessors[ends] == starts)])
        frontier = np.sort(np.concatenate(next_frontier))
        if not len(frontier):
            frontier = backtrack_stack.pop()

    keep = np.zeros(len(times), dtype=bool)
    point = len(times) - 1
    while not keep[point]:
        keep[point], point = True, predecessors[point]
    return keep


def convex_hull_indices(times: np.ndarray, speeds: np.ndarray) -> list[int]:
    """Return the convex hull's vertex indices. A line close to these is close to every point."""
    points = list(zip(range(len(times)), times.tolist(), speeds.tolist()))
    vertices = []
    for orientation in (1, -1):
        chain = []
        for point in points:
            while len(chain) > 1:
                (_, t0, v0), (_, t1, v1), (_, t2, v2) = *chain[-2:], point
                if orientation * ((t1 - t0) * (v2 - v0) - (v1 - v0) * (t2 - t0)) > 0:
                    break
                chain.pop()
            chain.append(point)
        vertices += [index for index, _, _ in chain]
    return vertices


def distances_from_centreline(times: np.ndarray, speeds: np.ndarray) -> np.ndarray:
    """Return each point's vertical distance from the centre of the narrowest enclosing strip."""
    vertices = convex_hull_indices(times, speeds)
    dt = np.diff(times[vertices])
    dv = np.diff(speeds[vertices])
    slopes = np.append(0, dv[dt > 0] / dt[dt > 0])
    widths = np.ptp(speeds[vertices] - slopes[:, None] * times[vertices], axis=1)
    intercepts = speeds - slopes[widths.argmin()] * (times - times[0])
    return np.abs(intercepts - (intercepts.min() + intercepts.max()) / 2)


def simplify_optimal(
    times: np.ndarray, speeds: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the fewest points to keep for the curves delimited by ``offsets``.

    Uses the Imai-Iri shortest-path algorithm, vectorized across curves. An earlier point remains
    an active anchor while some line from it is within tolerance of every point visited since.
    """
    size = len(times)
    first, last = offsets[:-1], offsets[1:] - 1
    is_last = np.zeros(size, dtype=bool)
    is_last[last] = True
    # best[i] encodes the shortest path to point i as segment count * size + last segment's anchor.
    best = np.full(size, np.iinfo(np.int64).max)
    is_straight = _is_straight(times, speeds, offsets, tolerance)
    best[first], best[last[is_straight]] = first, first[is_straight]
    anchors = cursors = first[~is_straight]
    low = np.full(len(anchors), -np.inf)
    high = np.full(len(anchors), np.inf)
    ends = anchors
    while len(anchors):
        active = ~is_last[ends] & (low <= high)
        anchors = anchors[active]
        ends = ends[active] + 1
        low = low[active]
        high = high[active]
        dt = times[ends] - times[anchors]
        dv = speeds[ends] - speeds[anchors]
        in_tolerance = (low <= dv / dt) & (dv / dt <= high)
        segment_counts = best[anchors[in_tolerance]] // size + 1
        np.minimum.at(
            best, ends[in_tolerance], segment_counts * size + anchors[in_tolerance]
        )

        cursors = cursors[~is_last[cursors]] + 1
        unbounded = np.full(len(cursors), np.inf)
        low = np.append(np.maximum(low, (dv - tolerance) / dt), -unbounded)
        high = np.append(np.minimum(high, (dv + tolerance) / dt), unbounded)
        anchors = np.append(anchors, cursors)
        ends = np.append(ends, cursors)

    keep = np.zeros(size, dtype=bool)
    path_points = last
    while len(path_points):
        keep[path_points] = True
        path_points = best[path_points] % size
        path_points = path_points[~keep[path_points]]
    return keep


def _is_straight(
    times: np.ndarray, speeds: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the curves that a single segment approximates within tolerance.

    Such curves, for example from parked vehicles, would otherwise keep every anchor active.
    """
    first, last = (
        np.repeat(end, np.diff(offsets)) for end in (offsets[:-1], offsets[1:] - 1)
    )
    dt = times[last] - times[first]
    dv = speeds[last] - speeds[first]
    scaled_error = np.abs((speeds - speeds[first]) * dt - dv * (times - times[first]))
    return np.logical_and.reduceat(scaled_error <= tolerance * dt, offsets[:-1])


def _fitting_lines(
    times: np.ndarray, speeds: np.ndarray, anchors: np.ndarray, tolerance: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and end indices of all segments from ``anchors`` that are within tolerance.

    Scans forward in windows of increasing size.
    """
    last, offset, window_size = len(times) - 1, 0, 16
    anchors = anchors[anchors < last, None]
    low, high = -np.inf, np.inf
    while len(anchors):
        ends = np.minimum(anchors + offset + np.arange(1, window_size + 1), last)
        dt = times[ends] - times[anchors]
        dv = speeds[ends] - speeds[anchors]
        low = np.maximum(low, np.maximum.accumulate((dv - tolerance) / dt, axis=1))
        high = np.minimum(high, np.minimum.accumulate((dv + tolerance) / dt, axis=1))
        in_tolerance = (low <= dv / dt) & (dv / dt <= high)
        yield np.broadcast_to(anchors, ends.shape)[in_tolerance], ends[in_tolerance]
        active = (low[:, -1] <= high[:, -1]) & (ends[:, -1] < last)
        anchors = anchors[active]
        low = low[active, -1:]
        high = high[active, -1:]
        offset = offset + window_size
        window_size = min(2 * window_size, 1024)
