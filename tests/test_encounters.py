"""Tests for shuffle volume and intermediate storage in the close-encounter search."""

from pathlib import Path

from fleetgauge.operators.incidents import close_encounters
from fleetgauge.plans import proximity, sieve
from fleetgauge.plans.workspace import get_shared_folder
from tests.building import position, make_records_df, report, sorted_rows, values


def test_prefilter_prunes_targets_when_probes_exceed_bloom_filter_capacity(
    spark, monkeypatch
):
    monkeypatch.setattr(sieve, "MAX_WORDS", 100)
    locations = spark.range(20_000).selectExpr("id", "id / 250 AS lat", "10d AS lon")
    probes = locations.filter("id % 100 = 0").select(proximity.point().alias("here"))
    targets = locations.select("id", proximity.point().alias("there"))
    candidate_ids = set(
        values(proximity.prefilter_targets(probes, 200, targets, 100), "id")
    )
    assert candidate_ids >= set(range(0, 20_000, 100))
    assert len(candidate_ids) < 5000


def test_reports_outside_hotspots_are_not_materialized_and_duplicates_add_no_encounters(
    spark,
):
    other_vehicle_reports = [
        report(n, plate="CD-2", **position(10 * n)) for n in range(20)
    ]
    records = make_records_df(
        spark, [report(rapid_slowdown="1", **position(0)), *other_vehicle_reports * 3]
    )
    shared_dir = Path(get_shared_folder(spark))
    existing_paths = set(shared_dir.glob("sightings-*"))
    encounters = close_encounters(records)
    assert sorted_rows(encounters, "id", "other_plate", "distance_m") == [
        (1, "CD-2", 0)
    ]
    assert set(shared_dir.glob("sightings-*")) == existing_paths
