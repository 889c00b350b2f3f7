"""Example-based tests for track analyses. Most cases cross the block boundary at midnight."""

from datetime import date

import pytest

from fleetgauge.operators import behaviour, tracks, trips
from tests.building import time_at, position, make_records_df, report, rows, sorted_rows


def test_trip_spans_midnight_and_splits_on_gaps_over_five_minutes(spark):
    records = [
        report(-200, speed=30, **position(0)),
        report(-200, speed=99, site_name="a copy with a higher id"),
        report(100, speed=50, site_name="Gate", latitude="N/A", longitude="10"),
        report(160, site_name="Depot", **position(3000)),
        report(170, **position(90_000)),
        report(470.5, **position(3000)),
    ]
    assert sorted_rows(
        trips.trips(make_records_df(spark, records)).drop("driver_id", "plate")
    ) == [
        (time_at(-200), time_at(170), 4, 50, "Gate", "Depot", pytest.approx(3)),
        (time_at(470.5), time_at(470.5), 1, None, None, None, 0),
    ]


def test_episode_is_closed_only_by_immediately_following_report(spark):
    records = [
        report(-20, overspeed="1", speed=90),
        report(-10, overspeed="0", overspeed_end="1", overspeed_secs=99),
        report(10, overspeed=" ", speed=95),
        report(25, overspeed_end="1", overspeed_secs=40),
        report(60, overspeed="1"),
        report(361, overspeed_end="1", overspeed_secs=5),
    ]
    episodes_df = trips.behaviour_episodes(make_records_df(spark, records))
    assert sorted_rows(episodes_df.drop("driver_id", "plate", "behaviour")) == [
        (time_at(-20), time_at(25), 3, 95, True, 45, 40),
        (time_at(60), time_at(60), 1, None, False, 0, None),
    ]


def test_returning_driver_starts_new_assignment_period(spark):
    driver_events = [
        (0, "ann"),
        (900_000, "ann"),
        (900_010, "bob"),
        (900_010, "cy"),
        (999_000, "ann"),
    ]
    records_df = make_records_df(
        spark, [report(time, driver_id=driver) for time, driver in driver_events]
    )
    assert sorted_rows(trips.vehicle_assignments(records_df).drop("plate")) == [
        (time_at(0), time_at(900_010), "ann", time_at(900_000), 2),
        (time_at(900_010), time_at(999_000), "bob", time_at(900_010), 1),
        (time_at(999_000), None, "ann", time_at(999_000), 1),
    ]


def test_vehicle_stops_flags_stops_that_end_a_trip(spark):
    speeds = [
        (-60, 0),
        (30, 0),
        (40, 20),
        (50, 0),
        (109, 0),
        (120, None),
        (130, 0),
        (400, 0),
    ]
    records_df = make_records_df(
        spark, [report(time, speed=speed) for time, speed in speeds]
    )
    stops = sorted_rows(
        trips.vehicle_stops(records_df), "start_time", "secs", "ended_trip"
    )
    assert stops == [(time_at(-60), 90, False), (time_at(130), 270, True)]


def test_braking_context_uses_one_minute_windows_and_unbounded_site_lookback(spark):
    records = [
        report(-500_000, site_name="Old Yard"),
        report(-51, speed=140, overspeed="1"),
        report(-50, speed=90),
        report(10, speed=200, rapid_slowdown="1"),
        report(70, speed=20, site_name="New Yard"),
        report(71, speed=0),
    ]
    context_df = tracks.braking_context(make_records_df(spark, records))
    assert rows(context_df) == [(4, "ann", time_at(10), 200, 90, 20, False, "Old Yard")]


def test_position_outlier_produces_outbound_and_return_jumps(spark):
    path = [(-30, 0), (0, 10_000), (30, 500), (60, 1000)]
    records_df = make_records_df(
        spark, [report(time, **position(north)) for time, north in path]
    )
    jumps = sorted_rows(
        tracks.position_jumps(records_df), "id", "previous_id", "implied_kmh"
    )
    assert jumps == [(2, 1, pytest.approx(1200)), (3, 2, pytest.approx(1140))]


def test_minute_speeds_are_interpolated_only_across_short_gaps(spark):
    speeds = [(-30, 10), (20, 999), (90, 50), (420, 70), (430, 0)]
    records_df = make_records_df(
        spark, [report(time, speed=speed) for time, speed in speeds]
    )
    assert sorted_rows(
        tracks.minute_speed_series(records_df), "minute", "speed", "interpolated"
    ) == [
        (time_at(0), 20, True),
        (time_at(60), 40, True),
        (time_at(420), 70, False),
    ]


def test_speedometer_check_flags_underreported_speed(spark):
    records = [
        report(30 * n, plate=plate, speed=speed, **position(1000 * n))
        for plate, speed in (("honest", 120), ("tampered", 90))
        for n in range(13)
    ]
    assert sorted_rows(tracks.speedometer_check(make_records_df(spark, records))) == [
        ("honest", 12, 12, pytest.approx(12), False),
        ("tampered", 12, 9, pytest.approx(12), True),
    ]


def test_report_matches_at_most_one_step_per_sequence(spark):
    records = [
        report(-10, overspeed="1", fatigue="1"),
        report(0),
        report(10, fatigue="1"),
        report(20, oil_leak="1"),
        report(9000),
    ]
    sequences_df = behaviour.frequent_sequences(
        make_records_df(spark, records), min_support=0.5
    )
    assert sorted_rows(sequences_df, "pattern", "support") == [
        ("fatigue>fatigue", 0.5),
        ("fatigue>fatigue>oil_leak", 0.5),
        ("fatigue>oil_leak", 0.5),
        ("overspeed>fatigue", 0.5),
        ("overspeed>fatigue>oil_leak", 0.5),
        ("overspeed>oil_leak", 0.5),
    ]


def test_rolling_driving_time_window_is_exactly_24_hours(spark):
    minutes = [1, 1.5, 2, 3, 1440, 1441, 1443]
    records_df = make_records_df(
        spark, [report(60 * minute, speed=50) for minute in minutes]
    )
    assert sorted_rows(behaviour.rolling_driving_time(records_df)) == [
        ("ann", date(2024, 3, 9), 3, 0, 3),
        ("ann", date(2024, 3, 10), 3, 0, 4),
    ]
