"""Example-based tests for coordinates, map cells and distance calculations."""

import pytest

from fleetgauge.operators import incidents, map_cells
from fleetgauge.plans import skew
from tests.building import (
    METRES_PER_DEGREE,
    position,
    make_records_df,
    report,
    sorted_rows,
)


def braking_report(seconds: float = 0, **fields) -> dict:
    return report(seconds, rapid_slowdown="1", **fields)


def test_map_cells_use_exact_decimal_parsing(spark):
    valid = {
        "0.29": 29,
        "-0.29": -29,
        "-0.2901": -30,
        "-0.00": 0,
        "007": 700,
        "-90.0": -9000,
    }
    invalid = ["90.0000000000000000001", "+1", "1.", "1e1", " 1", "1\n", "NaN", None]
    records = [report(latitude=text, longitude="1") for text in [*valid, *invalid]]
    result = map_cells.with_map_cell(make_records_df(spark, records))
    assert dict(sorted_rows(result, "latitude", "cell_lat")) == valid


def test_detects_encounters_across_antimeridian_and_pole(spark):
    records = [
        braking_report(latitude="0", longitude="179.9995"),
        report(30, plate="east", latitude="0", longitude="-179.9995"),
        report(30.001, plate="too late", latitude="0", longitude="180"),
        report(0, plate="too far", latitude="0", longitude="179.9977"),
        braking_report(latitude="89.9996", longitude="0"),
        braking_report(-30, plate="beyond", latitude="89.9996", longitude="180"),
    ]
    result = incidents.close_encounters(make_records_df(spark, records))
    assert sorted_rows(result, "id", "other_plate", "distance_m", "other_braked") == [
        (1, "east", pytest.approx(0.001 * METRES_PER_DEGREE), False),
        (5, "beyond", pytest.approx(0.0008 * METRES_PER_DEGREE), True),
        (6, "AB-1", pytest.approx(0.0008 * METRES_PER_DEGREE), True),
    ]


def test_salting_a_skewed_minute_preserves_all_encounters(spark, monkeypatch):
    monkeypatch.setattr(skew, "ROWS_PER_SHARD", 10)
    braking_reports = [
        braking_report(plate=f"braked {n}", **position(n)) for n in range(25)
    ]
    parked_reports = [report(plate=f"parked {n}", **position(0)) for n in range(60)]
    result = incidents.close_encounters(
        make_records_df(spark, braking_reports + parked_reports)
    )
    assert sorted_rows(result, "plate", "other_plate") == sorted(
        (incident["plate"], other["plate"])
        for incident in braking_reports
        for other in braking_reports + parked_reports
        if incident is not other
    )


def test_nearest_site_breaks_ties_by_name(spark):
    records = [
        braking_report(**position(0)),
        braking_report(**position(5000)),
        report(site_name="C", **position(300)),
        report(site_name="B", **position(-300.0005)),
        report(site_name="A", **position(0, 300.01)),
        report(site_name="too far", **position(5500.01)),
    ]
    result = incidents.nearest_sites(make_records_df(spark, records))
    assert sorted_rows(result) == [(1, "B", pytest.approx(300)), (2, None, None)]


def test_border_point_gets_lowest_zone_id_without_merging_zones(spark):
    west = [0, 0, 0, 10, 90]
    border = [180]
    east = [270, 350, 360, 360, 360]
    noise = [900]
    records = [
        braking_report(**position(0, metres)) for metres in west + border + east + noise
    ]
    zones = sorted_rows(incidents.danger_zones(make_records_df(spark, records)))
    assert [zone[1:] for zone in zones] == [
        *[("core", 1, 6)] * 5,
        ("border", 1, 6),
        *[("core", 7, 5)] * 5,
        ("noise", None, None),
    ]
