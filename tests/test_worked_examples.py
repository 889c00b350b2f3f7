"""Query tests with hand-computed results, covering ties, nulls and inclusive bounds."""

from datetime import date, timedelta

import pytest
from pytest import approx

from fleetgauge.functions.clock import DAY, HOUR
from fleetgauge.queries.catalog import QUERIES
from fleetgauge.streaming import black_spots
from tests.building import (
    MIDNIGHT,
    time_at,
    with_load_metadata,
    report,
    sorted_rows,
    write_tables,
)

DEFAULT_POSITION = {"latitude": "0.29", "longitude": "-0.001"}


def date_at_offset(offset: int) -> date:
    return MIDNIGHT.date() + timedelta(offset)


@pytest.fixture
def answer(spark, tmp_path):
    """Provide a helper that runs a query on reports and returns selected columns as sorted rows."""

    def run_query(
        query_name: str,
        reports: list[dict],
        columns: str = "",
        where: str = "true",
        **tables,
    ):
        data_dir = write_tables(
            tmp_path, driving_records=with_load_metadata(reports), **tables
        )
        return sorted_rows(
            QUERIES[query_name](spark, data_dir).filter(where), *columns.split()
        )

    return run_query


def test_browse_request_batch(answer):
    reports = [
        report(speed=5),
        report(),
        report(speed=9, site_name="a\\b"),
        report(speed=5),
    ]
    defaults = {"start": 0, "length": 3, "order_by": "speed", "order_dir": "asc"}
    overrides = [
        {},
        {"order_dir": "DESC", "start": 1, "length": 2**31 - 1},
        {"term": "A\\_"},
        {"start": 4},
        {"start": 2**63 - 1},
        {"length": 0},
        {"order_by": "file_day"},
        {"length": None},
    ]
    requests = [
        {"request_id": n, **defaults, **override}
        for n, override in enumerate(overrides)
    ]
    columns = "request_id valid records_total records_filtered row_num id"
    assert answer(
        "browse_request_batch", reports, columns, browse_requests=requests
    ) == [
        *[(0, True, 4, 4, 1, 2), (0, True, 4, 4, 2, 1), (0, True, 4, 4, 3, 4)],
        *[(1, True, 4, 4, 2, 1), (1, True, 4, 4, 3, 4), (1, True, 4, 4, 4, 2)],
        (2, True, 4, 1, 1, 3),
        *[(n, True, 4, 4, None, None) for n in (3, 4, 5)],
        *[(n, False, None, None, None, None) for n in (6, 7)],
    ]


def test_search_term_counts(answer):
    requests = [{"term": term} for term in (None, "", "%", "ANN", "ann ")]
    actual = answer(
        "search_term_counts",
        [report(), report(driver_id="Ann"), {}],
        browse_requests=requests,
    )
    assert actual == [
        ("", 3, 3, 2),
        ("%", 3, 2, 2),
        ("ANN", 3, 2, 2),
        ("ann ", 3, 0, 0),
    ]


def test_speed_trend(answer):
    reports = [report(n * DAY, speed=v) for n, v in [(0, 10), (0, 20), (6, 60), (7, 1)]]
    assert answer(
        "speed_trend", [*reports, report(driver_id=None, speed=1), report(None)]
    ) == [
        (None, date_at_offset(0), 1.0, None, 1.0, 10.3),
        ("ann", date_at_offset(0), 15.0, None, 15.0, 10.3),
        ("ann", date_at_offset(6), 60.0, None, 30.0, 60.0),
        ("ann", date_at_offset(7), 1.0, 60.0, 30.5, 1.0),
    ]


def test_driver_speed_percentiles(answer):
    reports = [report(None, speed=v) for v in (-1, 0, 10, 10, 50, 250, 251, None)]
    assert answer("driver_speed_percentiles", reports) == [
        approx(("ann", 5, 10, 130, 210, 250))
    ]


def test_time_in_speed_bands(answer):
    readings = [(0, 19), (0, 99), (300, 255), (310, 20), (410, 70), (711, 80)]
    actual = answer("time_in_speed_bands", [report(t, speed=v) for t, v in readings])
    assert actual == [("ann", 10, 300, 0.75), ("ann", 20, 100, 0.25)]


def test_driver_day_totals(answer):
    reports = [
        report(speed=10),
        report(speed=20),
        report(None, driver_id=None, speed=60),
    ]
    assert answer(
        "driver_day_totals", reports, "level driver_id day records avg_speed"
    ) == [
        ("day", None, None, 1, 60),
        ("day", None, date_at_offset(0), 2, 15),
        ("driver", None, None, 1, 60),
        ("driver", "ann", None, 2, 15),
        ("driver_day", None, None, 1, 60),
        ("driver_day", "ann", date_at_offset(0), 2, 15),
        ("fleet", None, None, 3, 30),
    ]


def test_search_match_summary(answer):
    reports = [
        report(site_name="PreSCHOOL", fatigue="0"),
        report(speed=7),
        report(driver_id="bo"),
    ]
    columns = "driver_id records avg_speed fatigue_count all_records all_avg_speed"
    assert answer("searched_summary", reports, columns) == [("ann", 1, None, 1, 2, 7.0)]


def test_site_behaviour_summary(answer):
    reports = [
        report(site_name=name) for name in (" CAFÉ ", "cafe", "cafe\t", "  ", None)
    ]
    reports.append(report(site_name="café", driver_id=None))
    actual = answer("site_behaviour_summary", reports, "site records drivers")
    assert actual == [("cafe", 1, 1), ("cafe\t", 1, 1), ("café", 2, 1)]


def test_driver_risk_ranking(answer):
    report_counts = {"a": 49, "b": 99, "c": 50, "too few": 49, None: 60}
    reports = [
        report(driver_id=name)
        for name, count in report_counts.items()
        for _ in range(count)
    ]
    reports += [
        report(driver_id="a", fatigue=" "),
        report(driver_id="b", fatigue="1", oil_leak="0"),
    ]
    assert answer("driver_risk_ranking", reports) == [
        ("a", 50, 1, 20, 1, approx(1 / 3)),
        ("b", 100, 2, 20, 1, approx(1 / 3)),
        ("c", 50, 0, 0, 3, 0),
    ]


def test_daily_top_speeders(answer):
    reports = [
        report(driver_id=name, overspeed_secs=5) for name in [*"abcdefghijZ", "j", None]
    ]
    reports += [report(DAY, overspeed_secs=secs) for secs in (1, -1)]
    actual = answer("daily_top_speeders", reports, "day place driver_id")
    assert actual == [
        (date_at_offset(0), rank, name) for rank, name in enumerate("jZabcdefgh", 1)
    ]


def test_record_validation(answer):
    reports = [
        report(DAY - 1, latitude="-90", longitude="180.0", speed=250, direction="359"),
        report(DAY, **DEFAULT_POSITION, speed=251, direction="360", overspeed_secs=-1),
        report(None, driver_id=" ", plate="", latitude="0", longitude="-0.0"),
    ]
    assert answer("record_validation", reports, "id rule") == [
        *[
            (2, rule)
            for rule in ("bad_direction", "bad_duration", "bad_speed", "future_time")
        ],
        *[(3, rule) for rule in ("bad_position", "no_driver", "no_plate", "no_time")],
    ]


def test_deduplicate_records(answer):
    reports = [
        report(file_day=date_at_offset(2)),
        report(file_day=date_at_offset(1)),
        report(plate="AB-1 "),
        {},
        {},
    ]
    actual = answer("deduplicate_records", reports, "id first_file_day copies")
    assert actual == [
        (1, date_at_offset(1), 2),
        (3, date_at_offset(0), 1),
        (4, date_at_offset(0), 2),
    ]


def test_conflicting_reports(answer):
    reports = [report(speed=5, file_day=date_at_offset(1))] * 2 + [
        report(),
        report(9),
        report(9),
    ]
    reports += [report(None, speed=1), report(None, speed=2)]
    assert answer("conflicting_reports", reports) == [
        ("ann", "AB-1", time_at(0), 3, 2, 5, 5, 2)
    ]


def test_file_delivery_audit(answer):
    reports = [
        report(file_day=date_at_offset(1)),
        *map(report, (0, -1, -2, -DAY - 1, DAY, None, None)),
    ]
    actual = answer("file_delivery_audit", reports)
    assert actual == [
        (date_at_offset(0), 7, 1, 3, 1, 2, 2, 1),
        (date_at_offset(1), 1, 0, 1, 0, 0, 1, 1),
    ]


def test_field_profile(answer):
    reports = [
        report(speed=9, site_name="🙂"),
        report(speed=10, site_name=""),
        report(),
    ]
    assert answer(
        "field_profile", reports, where="field IN ('fatigue', 'site_name', 'speed')"
    ) == [
        ("fatigue", 3, 0, None, 0, None),
        ("site_name", 1, 2, "", 1, 1),
        ("speed", 1, 2, "10", 1, 2),
    ]


def test_summary_distortion_audit(answer):
    reports = [
        report(overspeed="1", overspeed_secs=3),
        report(overspeed="0", overspeed_end="true", overspeed_secs=4),
        report(overspeed_end="1", overspeed_secs=5),
        report(overspeed_end="1"),
    ]
    behaviour_filter = "behaviour IN ('fatigue', 'neutral_slide', 'overspeed')"
    assert answer("summary_distortion_audit", reports, where=behaviour_filter) == [
        ("ann", "fatigue", 0, 0, None, None, None),
        ("ann", "neutral_slide", 0, 0, None, None, 0),
        ("ann", "overspeed", 2, 1, 12, 5, 1),
    ]


def test_plate_overlaps(answer):
    driver_events = [
        (0, "a"),
        (59, "b"),
        (60, "c"),
        (61, "c"),
        (62, None),
        (120, "a"),
        (121, "A"),
    ]
    actual = answer(
        "plate_overlaps", [report(t, driver_id=name) for t, name in driver_events]
    )
    assert actual == [("AB-1", date_at_offset(0), 2, 3, time_at(0), time_at(120))]


def test_hourly_risk_profile(answer):
    reports = [report(HOUR - 1, fatigue="0"), report(HOUR), report(None, fatigue="1")]
    actual = answer("hourly_risk_profile", reports)
    assert len(actual) == 1176
    assert set(actual) >= {
        (6, 0, "fatigue", 1, 1, 1.0, 2.0),
        (6, 1, "fatigue", 1, 0, 0.0, 0.0),
        (6, 1, "oil_leak", 1, 0, 0.0, None),
        (6, 2, "fatigue", 0, 0, None, None),
    }


def test_behaviour_cooccurrence(answer):
    actual = answer(
        "behaviour_cooccurrence",
        [{"fatigue": "1", "oil_leak": " "}, {"fatigue": "0"}, {}],
    )
    assert len(actual) == 21
    assert actual[:2] == [
        ("fatigue", "neutral_slide", 2, 0, 0, None),
        ("fatigue", "oil_leak", 2, 1, 1, 1.5),
    ]


def test_oil_leak_streaks(answer):
    leaks = [(DAY - 1, "ann"), (DAY, None), (3 * DAY, "ann")]
    reports = [report(t, driver_id=name, oil_leak="0") for t, name in leaks] + [
        report(4 * DAY - 1)
    ]
    assert answer("oil_leak_streaks", reports) == [
        ("AB-1", date_at_offset(0), date_at_offset(1), 2, 2, 1, False),
        ("AB-1", date_at_offset(3), date_at_offset(3), 1, 1, 1, True),
    ]


def test_harsh_speed_changes(answer):
    readings = [(0, 0), (2, 20), (2, 99), (4, 39), (5, 255), (6, 90), (7, 80)]
    reports = [report(t, speed=v, rapid_slowdown="0") for t, v in readings]
    assert answer("harsh_speed_changes", reports) == [
        (2, 1, "ann", time_at(2), 10, "rapid_speedup", False),
        (7, 6, "ann", time_at(7), -10, "rapid_slowdown", True),
    ]


def test_behaviour_per_100km(answer):
    reports = [
        report(t, speed=v, overspeed="1")
        for t, v in [(0, 40), (0, 9), (300, 80), (601, 80)]
    ]
    actual = answer("behaviour_per_100km", [*reports, report(driver_id="bo")])
    assert actual == [approx(("ann", 5, 0, 0, 60)), ("bo", 0, None, None, None)]


def test_vehicle_sharing_groups(answer):
    driver_plate_pairs = [
        ("a", "1"),
        ("b", "1"),
        ("b", "2"),
        ("Z", "2"),
        ("1", "a"),
        ("c", None),
        (None, "1"),
    ]
    actual = answer(
        "vehicle_sharing_groups",
        [report(driver_id=d, plate=p) for d, p in driver_plate_pairs],
    )
    assert actual == [
        ("1", "1", 1, 1),
        ("Z", "Z", 3, 2),
        ("a", "Z", 3, 2),
        ("b", "Z", 3, 2),
    ]


def test_danger_cells(answer):
    reports = [
        report(**DEFAULT_POSITION, overspeed="1", rapid_speedup="1"),
        report(**DEFAULT_POSITION, driver_id=None),
    ]
    reports += [
        report(latitude=latitude, longitude="0")
        for latitude in ("0.30", "0.309", "0.31", "0")
    ]
    assert answer("danger_cells", reports) == [
        (29, -1, 2, 1, 1, 0.5, 0.25),
        (30, 0, 2, 1, 0, 0, 0.2),
        (31, 0, 1, 1, 0, 0, 0),
    ]


def test_local_speed_outliers(answer):
    speeds = [39] * 15 + [41] * 13 + [60, 61, 0, 251]
    reports = [report(**DEFAULT_POSITION, speed=v) for v in speeds]
    reports += [report(latitude="5", longitude="5", speed=v) for v in [10] * 28 + [200]]
    assert answer("local_speed_outliers", reports) == [
        (30, "ann", 29, -1, 61, 40, False)
    ]


def test_overspeed_threshold_map(answer):
    reports = [report(**DEFAULT_POSITION, speed=v) for v in (30, 30, 30, 30, 60, 0)]
    reports += [
        report(**DEFAULT_POSITION, speed=v, overspeed="0") for v in (50, 70, 70, 70, 70)
    ]
    assert answer("overspeed_threshold_map", reports) == [(29, -1, 10, 5, 50, 1)]


def test_record_repair(answer):
    block_boundary = 6 * HOUR
    reports = [
        report(block_boundary - 100, latitude="0.7", longitude="5"),
        report(block_boundary - 100, latitude="9", longitude="9"),
        report(block_boundary, driver_id=None, latitude="N/A"),
        report(block_boundary, driver_id="bo"),
        report(block_boundary - 1),
        report(block_boundary + 300, latitude="0.8", longitude="5"),
    ]
    assert answer("record_repair", reports)[2:] == [
        approx((3, "ann", 0.725, 5, True, True)),
        (4, "bo", None, None, False, False),
        (5, "ann", None, None, False, False),
        (6, "ann", 0.8, 5, False, False),
    ]


def test_driver_behaviour_change(answer):
    # The first line duplicates a historical report, so that report also counts as flagged.
    lines = [
        {
            "file_day": date_at_offset(0),
            "line": f"ann,AB-1,,,,,,{time_at(t):%Y-%m-%d %H:%M:%S},{'1' * (t < 69)}",
        }
        for t in range(49, 100)
    ]
    actual = answer(
        "driver_behaviour_change", list(map(report, range(50))), record_lines=lines
    )
    assert actual[5:] == [
        approx(("ann", "rapid_speedup", 50, 50, 0.02, 0.38, 4.5, "worse")),
        ("ann", "throttle_stop", 50, 50, 0, 0, None, "steady"),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_stream_black_spot_warnings(answer, monkeypatch, broadcast_rows):
    monkeypatch.setattr(black_spots, "MAX_BROADCAST_ROWS", broadcast_rows)
    reports = [report(**DEFAULT_POSITION, rapid_slowdown="1")] * 5 + [
        report(**DEFAULT_POSITION)
    ] * 20
    positions = [
        (0, "0.293"),
        (0, "0.292"),
        (300, "0.291"),
        (500, "0.294"),
        (601, "0.291"),
    ]
    live_reports = [
        report(t, latitude=y, longitude="-0.001", received_at=time_at(t))
        for t, y in positions
    ]
    assert answer("stream_black_spot_warnings", reports, live_reports=live_reports) == [
        ("AB-1", 145, -1, time_at(0), approx(111.195, abs=1e-3)),
        ("AB-1", 145, -1, time_at(601), approx(0, abs=1e-3)),
    ]
