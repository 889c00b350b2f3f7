"""Tests for route detection on synthetic roads."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from fleetgauge.operators import routes
from fleetgauge.operators.routes import common_routes, trip_routes
from fleetgauge.plans import sizing
from fleetgauge.plans.timeline import BLOCK_SECONDS
from fleetgauge.plans.workspace import get_shared_folder
from fleetgauge.queries import definitions as sql
from fleetgauge.session import overridden
from fleetgauge.sources.tables import driving_records
from tests.building import position, make_records_df, report, rows, sorted_rows, values
from tests.comparing import assert_same_table, run_sql


def make_trip_reports(driver: str, points: list[dict], **fields) -> list[dict]:
    return [
        report(30 * n, driver_id=driver, **point, **fields)
        for n, point in enumerate(points)
    ]


def make_northbound_points(start: int, end: int, step: int) -> list[dict]:
    return [position(north) for north in range(start, end + step, step)]


def make_date_line_crossing_points(start: float) -> list[dict]:
    longitudes = ((start + n / 200 + 180) % 360 - 180 for n in range(12))
    return [
        {"latitude": "60.001", "longitude": f"{longitude:.4f}"}
        for longitude in longitudes
    ]


@pytest.fixture(scope="module")
def traffic(spark):
    points_with_outlier = make_northbound_points(0, 8000, 500)
    points_with_outlier[5] = position(900_000)
    return make_records_df(
        spark,
        [
            *make_trip_reports(
                "whole road",
                make_northbound_points(0, 10_000, 1000),
                speed=120,
                overspeed="1",
            ),
            *make_trip_reports(
                "part of it", make_northbound_points(2130, 6130, 200), speed=24
            ),
            *make_trip_reports("with a stray", points_with_outlier, speed=999),
            *make_trip_reports(
                "oncoming", make_northbound_points(10_000, 0, -500), speed=60
            ),
            *make_trip_reports(
                "oncoming too", make_northbound_points(9000, 4000, -500), speed=60
            ),
            *make_trip_reports(
                "crossing", [position(5000, east) for east in range(-3000, 3000, 500)]
            ),
            *make_trip_reports("parked", [position(5000, n % 2) for n in range(20)]),
            *make_trip_reports("date line", make_date_line_crossing_points(179.97)),
            *make_trip_reports(
                "date line too", make_date_line_crossing_points(179.982)
            ),
            *make_trip_reports("no position", [{"latitude": "N/A"}] * 5),
            report(None),
        ],
    )


def test_trips_with_same_road_and_direction_share_route(traffic):
    drivers_by_route = {}
    for driver, route in sorted_rows(trip_routes(traffic), "driver_id", "route_id"):
        drivers_by_route.setdefault(route, []).append(driver)
    assert drivers_by_route.pop(None) == ["no position", "parked"]
    assert list(drivers_by_route.values()) == [
        ["crossing"],
        ["date line", "date line too"],
        ["oncoming", "oncoming too"],
        ["part of it", "whole road", "with a stray"],
    ]


def test_common_routes_aggregates_speed_and_risk_metrics(traffic):
    routes_df = common_routes(traffic).orderBy("records", ascending=False)
    columns = ("trips", "records", "distance_km", "avg_speed", "overspeed_per_100km")
    northbound, southbound, _ = rows(routes_df, *columns, "relative_risk")
    assert northbound == pytest.approx((3, 49, 21, 57.0, 1100 / 21, 137 / 49))
    assert southbound == pytest.approx((2, 32, 15, 60.0, 0, 0))


@pytest.mark.parametrize("tables", ["fleet_dir", "awkward_dir"])
def test_trip_routes_returns_one_row_per_trip(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    trips_df = trip_routes(driving_records(spark, data_dir))
    expected_sql = f"""
        SELECT first(id ORDER BY NOT located, event_time) AS trip_id,
            count(*) FILTER (located) AS records
        FROM (SELECT *, {sql.VALID_POSITION} AS located FROM {sql.TRIPS})
        GROUP BY driver_id, plate, trip"""
    assert_same_table(
        trips_df.select("trip_id", "records"), run_sql(expected_sql, data_dir)
    )
    assert trips_df.filter("route_share NOT BETWEEN 0.5 AND 1").isEmpty()


def test_route_id_is_the_id_of_a_member_trip(spark):
    reports = [
        *make_trip_reports("long", make_northbound_points(0, 20_000, 500)),
        *make_trip_reports("overlapping", make_northbound_points(12_000, 24_000, 500)),
        *make_trip_reports("beyond", make_northbound_points(21_000, 24_000, 500)),
    ]
    actual = rows(
        trip_routes(make_records_df(spark, reports)).orderBy("trip_id"),
        "trip_id",
        "route_id",
    )
    assert actual == [(1, 1), (42, 1), (67, 67)]


def test_laps_across_blocks_are_stored_as_one_path_not_per_leg(spark):
    lap_points = make_northbound_points(0, 3800, 200) + make_northbound_points(
        4000, 200, -200
    )
    lap_reports = make_trip_reports("laps", lap_points * 50)
    assert 30 * len(lap_reports) > 2 * BLOCK_SECONDS
    records_df = make_records_df(
        spark, lap_reports + make_trip_reports("one lap", [*lap_points, position(0)])
    )
    folder = Path(get_shared_folder(spark))
    existing_dirs = set(folder.iterdir())
    actual = rows(
        common_routes(records_df), "trips", "records", "distance_km", "avg_route_share"
    )
    assert actual == [(2, 2041, pytest.approx(0.2 * 2039), 1)]
    written_files = [
        file
        for new_dir in set(folder.iterdir()) - existing_dirs
        for file in new_dir.glob("*.parquet")
    ]
    assert sum(pq.read_metadata(file).num_rows for file in written_files) < 100
    assert sorted_rows(trip_routes(records_df), "trip_id", "stretches") == [
        (1, 20),
        (2001, 20),
    ]


def test_exploded_path_partition_count_scales_with_stretch_count(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20)
    original_join = routes.join_group_facts
    join_inputs = []

    def capture_join_input(df, *args):
        join_inputs.append(df)
        return original_join(df, *args)

    monkeypatch.setattr(routes, "join_group_facts", capture_join_input)
    reports = [
        row
        for n in range(30)
        for row in make_trip_reports(f"d{n}", make_northbound_points(0, 4000, 1000))
    ]
    assert (
        rows(trip_routes(make_records_df(spark, reports)), "route_id") == [(146,)] * 30
    )
    assert (join_inputs[0].count(), join_inputs[0].rdd.getNumPartitions()) == (300, 15)


def test_exploded_paths_join_to_owners_without_shuffle(traffic, monkeypatch, capsys):
    original_store = routes.store

    def explain_and_store(df, label):
        df.explain()
        return original_store(df, label)

    monkeypatch.setattr(routes, "store", explain_and_store)
    with overridden(
        traffic.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        trip_routes(traffic)
    plan = capsys.readouterr().out
    assert "explode(path" in plan
    assert not re.search(r"Exchange .*\bstretch#", plan)


def test_skewed_road_remains_one_route_across_areas_and_partitions(spark, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(routes, "BUNDLE_STRETCHES", 80)
    original_spread = routes.spread
    partition_loads = []

    def capture_partition_loads(*args):
        repartitioned_df = original_spread(*args)
        loads_df = repartitioned_df.groupBy(spark_partition_id()).agg(
            F.sum("stretches").alias("load")
        )
        partition_loads.extend(values(loads_df, "load"))
        return repartitioned_df

    monkeypatch.setattr(routes, "spread", capture_partition_loads)
    long_trip_reports = make_trip_reports(
        "from afar", make_northbound_points(-60_000, 4000, 1000)
    )
    local_reports = [
        row
        for n in range(200)
        for row in make_trip_reports(f"d{n}", make_northbound_points(0, 4000, 1000))
    ]
    actual_df = trip_routes(make_records_df(spark, long_trip_reports + local_reports))
    assert rows(actual_df, "route_id", "route_share") == [(1, 1)] * 201
    assert sum(partition_loads) == 2160
    assert max(partition_loads) < 1000
