"""Tests for speed curve simplification against a brute-force reference."""

import time
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.functions.polylines import simplify_optimal, simplify_polylines
from fleetgauge.operators.thinning import simplify_speed_curves
from fleetgauge.queries import definitions as sql
from fleetgauge.queries.speeds import speed_curve_thinning
from tests.building import make_records_df, report, sorted_rows
from tests.comparing import assert_same_table, run_sql

TOLERANCE = 10


def is_segment_within_tolerance(
    curve: list[tuple[int, int]], first: int, last: int
) -> bool:
    (t0, v0), (t1, v1) = curve[first], curve[last]
    return all(
        abs((v - v0) * (t1 - t0) - (v1 - v0) * (t - t0)) <= TOLERANCE * (t1 - t0)
        for t, v in curve[first + 1 : last]
    )


def count_min_required_points(curve: list[tuple[int, int]]) -> int:
    min_points = [1]
    for last in range(1, len(curve)):
        candidates_by_cost = sorted(range(last), key=min_points.__getitem__)
        min_points.append(
            1
            + next(
                min_points[i]
                for i in candidates_by_cost
                if is_segment_within_tolerance(curve, i, last)
            )
        )
    return min_points[-1]


def assert_curve_within_tolerance(curve: list[tuple[int, int]], keep_mask) -> None:
    assert keep_mask[0] and keep_mask[-1]
    assert all(
        is_segment_within_tolerance(curve, *endpoints)
        for endpoints in pairwise(np.flatnonzero(keep_mask))
    )


steps = st.tuples(st.sampled_from([1, 1, 2, 3, 60]), st.sampled_from(range(0, 65, 5)))


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(steps, min_size=1, max_size=25), min_size=1, max_size=4))
def test_simplify_optimal_keeps_minimum_number_of_points(step_sequences):
    curves = [
        list(zip(accumulate(gap for gap, _ in seq), (v for _, v in seq)))
        for seq in step_sequences
    ]
    times, speeds = np.concatenate(curves).T
    bounds = np.cumsum([0, *map(len, curves)])
    keep_masks = np.split(
        simplify_optimal(times, speeds, bounds, TOLERANCE), bounds[1:-1]
    )
    for curve, keep_mask in zip(curves, keep_masks):
        assert_curve_within_tolerance(curve, keep_mask)
        assert keep_mask.sum() == count_min_required_points(curve)


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_simplified_fleet_curves_are_within_tolerance_and_near_optimal(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    simplified = speed_curve_thinning(spark, data_dir).toArrow()
    readings = run_sql(
        f"""SELECT id, driver_id, plate, event_time, speed, epoch_us(event_time) AS micros,
            count(*) FILTER (gap > 300) OVER {sql.TRACK_WINDOW} AS curve
        FROM (SELECT *, {sql.SECONDS_SINCE_PREVIOUS} AS gap FROM {sql.TRACKS} WHERE {sql.PLAUSIBLE_SPEED})""",
        data_dir,
    )
    assert_same_table(
        simplified.drop_columns("kept"), readings.drop_columns(["micros", "curve"])
    )

    points = (
        readings.join(simplified.select(["id", "kept"]), "id")
        .sort_by("micros")
        .to_pandas()
    )
    min_point_count = 0
    for _, group in points.groupby(["driver_id", "plate", "curve"]):
        curve = list(zip(group["micros"].tolist(), group["speed"].tolist()))
        assert_curve_within_tolerance(curve, group["kept"].to_numpy())
        min_point_count += count_min_required_points(curve)
    assert points["kept"].sum() <= 1.01 * min_point_count


def test_long_curves_are_not_split_at_time_block_boundaries(spark):
    minutes = np.arange(25 * 60 + 1)
    noise = np.random.default_rng(0).integers
    speed_profiles = {
        "parked": 0 * minutes,
        "sloped": minutes // 7,
        "jittery": 50 + np.r_[0, noise(-9, 10, len(minutes) - 2), 0],
        "arched": (100 + 90 * np.sin(minutes / 300)).astype(int)
        + noise(-3, 4, len(minutes)),
        "wandering": np.clip(120 + np.cumsum(noise(-2, 3, len(minutes))), 0, 250),
        "busy": noise(0, 60, len(minutes)),
    }
    curves = {
        name: list(zip(range(0, 10**6, 60), v.tolist()))
        for name, v in speed_profiles.items()
    }
    curves["paused"] = [(t, 0) for t, _ in curves["parked"] if not 21_400 < t < 21_720]
    reports = [
        report(t, plate=name, speed=v) for name in curves for t, v in curves[name]
    ]
    simplified = sorted_rows(
        simplify_speed_curves(make_records_df(spark, reports)), "id", "plate", "kept"
    )
    keep_masks = {
        name: [is_kept for _, plate, is_kept in simplified if plate == name]
        for name in curves
    }

    assert (sum(keep_masks["parked"]), sum(keep_masks.pop("paused"))) == (2, 4)
    for name, keep_mask in keep_masks.items():
        optimal_mask = simplify_optimal(
            *np.transpose(curves[name]), np.array([0, len(keep_mask)]), TOLERANCE
        )
        assert_curve_within_tolerance(curves[name], keep_mask)
        assert sum(keep_mask) <= 1.5 * optimal_mask.sum(), name


def test_long_standstill_before_departure_is_simplified_quickly():
    seconds = np.arange(21_600)
    speeds = np.append(np.zeros(21_599, int), 80)
    start_time = time.process_time()
    keep_mask = simplify_polylines(seconds, speeds, np.array([0, 21_600]), TOLERANCE)
    assert time.process_time() - start_time < 1
    assert np.flatnonzero(keep_mask).tolist() == [0, 21_598, 21_599]
