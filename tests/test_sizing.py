"""Tests that partition count grows with input size while partition size stays bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetgauge.operators.trips import vehicle_assignments
from fleetgauge.plans import sizing, timeline
from tests.building import time_at, make_records_df, report, sorted_rows, values


@pytest.mark.parametrize("vehicles", [200, 800])
def test_timelines_are_sorted_in_partitions_of_bounded_size(
    spark, monkeypatch, vehicles
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 400)
    monkeypatch.setattr(timeline, "FLOOD_CHECK_SHARE", 0.5)
    plates = [f"P-{n:03}" for n in range(vehicles)]
    shifts = list(enumerate(["ann"] * 6 + ["bob"] * 4))
    records_df = make_records_df(
        spark,
        [
            report(n, plate=plate, driver_id=driver)
            for plate in plates
            for n, driver in shifts
        ],
    )
    blocks_df = timeline.split_into_blocks(records_df, ["plate"])
    assert max(values(blocks_df.groupBy(spark_partition_id()).count(), "count")) < 800
    periods = [
        (time_at(0), time_at(6), "ann", time_at(5), 6),
        (time_at(6), None, "bob", time_at(9), 4),
    ]
    assert sorted_rows(vehicle_assignments(records_df)) == [
        (plate, *period) for plate in plates for period in periods
    ]
